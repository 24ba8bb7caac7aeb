"""The late-event audit against a brute-force scan of the log in order."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewatch.model import LOG_RECORD_SCHEMA, Rule
from ratewatch.operators.audit import late_event_audit, missed_detections
from ratewatch.sources.tables import DELIVERY_SCHEMA
from tests.helpers import UTC, window_rows

BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)


def brute_force(rows, lateness):
    """rows: (arrival, partition, offset, epoch or None); scan in log order."""
    valid = sorted((r for r in rows if r[3] is not None), key=lambda r: (r[0], r[1], r[2]))
    out, best = {}, None
    for arrival, _, _, e in valid:
        hour = arrival.replace(minute=0, second=0, microsecond=0)
        records, late = out.get(hour, (0, 0))
        out[hour] = (records + 1, late + (1 if best is not None and e < best - lateness else 0))
        best = e if best is None else max(best, e)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_audit_matches_a_scan_in_log_order(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(rnd.randint(1, 80)):
        arrival = BASE + dt.timedelta(seconds=rnd.choice([0, 1, 1, 2, 3600, 3601, 7300]) + rnd.random())
        e = rnd.choice([None, 1000 + rnd.randint(-5, 5), 1000 + rnd.randint(0, 3000), 4102444800])
        rows.append((arrival, rnd.randint(0, 2), i, e))
        if rnd.random() < 0.2:  # the same record landed twice
            rows.append(rows[-1])
    got = {r["hour"].replace(tzinfo=UTC): (r["records"], r["late"]) for r in late_event_audit(as_log(spark, rows), 1).collect()}
    assert got == brute_force(rows, 1)


def test_records_that_arrived_at_one_moment(spark):
    rnd = random.Random(7)
    rows = [(BASE, rnd.randint(0, 5), i, rnd.randint(0, 10_000)) for i in range(5000)]
    found = late_event_audit(as_log(spark, rows), 1).collect()
    assert [(r["records"], r["late"]) for r in found] == list(brute_force(rows, 1).values())


def test_missed_detections(spark):
    """Delivery 1 reaches second 1000, so windows that end by 999 are closed."""
    rule = Rule(10, 1, 2, 600, 1)
    rows = [(1, None, "click", 1000), (1, "a", "click", 980), (1, "b", "click", 985)]
    rows += [(2, "a", "click", 980)] * 2 + [(2, "b", "click", 995)] * 3
    deliveries = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    found = missed_detections(deliveries, rule)
    counts = found.withColumnRenamed("full_count", "count")
    assert window_rows(counts) == [(s, s + 10, "a", 3) for s in range(971, 981)] + [
        (s, s + 10, "b", 3) for s in range(986, 990)
    ]
    assert {(r["ip"], r["stream_count"]) for r in found.collect()} == {("a", 1), ("b", 0)}
    assert missed_detections(deliveries, Rule(10, 1, 2, 600, 100)).count() == 0
    assert missed_detections(deliveries.where("delivery = 2"), rule).count() == 0


def as_log(spark, rows):
    return spark.createDataFrame(
        [
            (b"k", None if e is None else json.dumps({"ip": "a", "action": "c", "epochSeconds": e}).encode(), "events", p, o, a)
            for a, p, o, e in rows
        ],
        LOG_RECORD_SCHEMA,
    )
