"""The wire format: decoding payloads, encoding events, expanding submissions,
and the feed checks."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewatch.model import SUBMISSION_SCHEMA
from ratewatch.operators import events as ev
from tests.helpers import UTC, events_df, log_df

# Made-up payloads covering what a dirty feed carries.
PAYLOADS = [
    ('{"ip":"a","action":"c","epochSeconds":5,"x":1}', ("a", "c", 5)),
    ('{"action":"c","epochSeconds":5}', (None, "c", 5)),
    ('{"ip":"a","action":"c"}', ("a", "c", None)),
    ('{"ip":"a","action":"c","epochSeconds":"5"}', ("a", "c", None)),
    ('{"ip":"a","action":"c","epochSeconds":5.5}', ("a", "c", None)),
    ('{"ip":"a","action":"c","epochseconds":5}', ("a", "c", None)),
    ('{"IP":"a","action":"c","epochSeconds":5}', (None, "c", 5)),
    ('{"ip":"10\\u002e0","action":" click","epochSeconds":-3}', ("10.0", " click", -3)),
    ('{"event":{"ip":"a"},"ip":"b","action":"c","epochSeconds":1}', ("b", "c", 1)),
    ("{'ip':'a','action':'c','epochSeconds':5}", (None, None, None)),
    ('{"ip": ', (None, None, None)),
    ("nope", (None, None, None)),
    ("", (None, None, None)),
    ("null", (None, None, None)),
    ('[{"ip":"a","action":"c","epochSeconds":5}]', (None, None, None)),
    (b"\xff\xfe\x00junk", (None, None, None)),
    ('{"ip":5,"action":true,"epochSeconds":5}', (None, None, 5)),
    ('{"ip":["a"],"action":{"b":"c"},"epochSeconds":5}', (None, None, 5)),
    ('{"ip":"a","action":"c","epochSeconds":5} junk', (None, None, None)),
    ('{"ip":"a","action":"c","epochSeconds":5},{"ip":"b"}', (None, None, None)),
    ('{"ip":"a","action":"c","epochSeconds":5}{"ip":"b"}', (None, None, None)),
    *(
        ('{"ip":"a","action":"c","epochSeconds":5}' + rest, (None, None, None))
        for rest in ("]", "] junk", "],[1", "} junk", ",", "]}", ',{"checksum":1}', ',{"checksum":1}]', "//")
    ),
    ('{"ip":"a","action":"c","epochSeconds":5,"checksum":"x"}\n', ("a", "c", 5)),
    (None, (None, None, None)),
]


def test_decode_bad_payloads(spark):
    records = log_df(spark, [p for p, _ in PAYLOADS])
    got = [(r["ip"], r["action"], r["epochSeconds"]) for r in ev.decode_events(records, keep=("offset",)).orderBy("offset").collect()]
    assert got == [want for _, want in PAYLOADS]


def test_decode_outcomes(spark):
    payloads = [
        '{"ip":"a","action":"c","epochSeconds":5}',
        '{"ip":"","action":"CLICK","epochSeconds":4102444800}',  # empty ip and year 2100 are valid
        "nope",
        '{"action":"c","epochSeconds":5}',
        '{"ip":"a","action":"c"}',
        '{"ip":"a","action":"c","epochSeconds":1000000000000000}',
    ]
    records = log_df(spark, payloads)
    reasons = [r["reason"] for r in ev.validate_event_records(records).orderBy("offset").collect()]
    assert reasons == [None, None, "unparsable", "no_ip", "no_time", "time_out_of_range"]
    report = {r["outcome"]: r["records"] for r in ev.decode_quality_report(records).collect()}
    assert report == {"valid": 2, "unparsable": 1, "no_ip": 1, "no_time": 1, "time_out_of_range": 1}


def submissions(spark, lists):
    at = dt.datetime(2026, 3, 2, 0, 0, 7, 900000, tzinfo=UTC)
    return spark.createDataFrame([(i, ips, at) for i, ips in enumerate(lists)], SUBMISSION_SCHEMA)


def test_expand_submissions_keeps_every_token(spark):
    subs = submissions(spark, ["1.2.3.4,5.6.7.8", "a, b,,a,", "", "１０.０.０.１"])
    rows = ev.expand_submissions(subs).orderBy("submission_id", "position").collect()
    got = [(r["submission_id"], r["position"], r["ip"], r["action"], r["epochSeconds"]) for r in rows]
    t = 1772409607  # post time cut to whole seconds
    assert got == [
        (0, 1, "1.2.3.4", "click", t),
        (0, 2, "5.6.7.8", "click", t),
        (1, 1, "a", "click", t),
        (1, 2, " b", "click", t),
        (1, 3, "", "click", t),
        (1, 4, "a", "click", t),
        (1, 5, "", "click", t),
        (2, 1, "", "click", t),
        (3, 1, "１０.０.０.１", "click", t),
    ]


text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))), min_size=1, max_size=40))
def test_encode_then_decode_gives_the_rows_back(spark, rows):
    events = events_df(spark, rows)
    records = ev.encode_events(events)
    back = ev.decode_events(records).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    for r, (ip, _, _) in zip(records.collect(), events.collect()):
        assert r["key"] == (None if ip is None else ip.encode("utf-8"))
        json.loads(r["value"].decode("utf-8"))  # strict JSON


def test_dedupe_and_mismatch(spark):
    rows = [
        (b"a", b'{"ip":"a","action":"c","epochSeconds":1}', "events", 0, 0),
        (b"a", b'{"ip":"a","action":"c","epochSeconds":1}', "events", 0, 0),  # landed twice
        (b"a", b'{"ip":"a","action":"c","epochSeconds":1}', "events", 0, 1),  # sent twice
        (b"a ", b'{"ip":"a","action":"c","epochSeconds":1}', "events", 1, 0),
        (b"a ", b'{"ip":"a","action":"c","epochSeconds":1}', "events", 1, 0),
        (None, b'{"ip":"b","action":"c","epochSeconds":1}', "events", 1, 1),
        (b"b", b'{"action":"c","epochSeconds":1}', "events", 1, 2),
        (b"B", b'{"ip":"b","action":"c","epochSeconds":1}', "events", 2, 0),
    ]
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    records = spark.createDataFrame(
        [(*r, at) for r in rows], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    assert ev.dedupe_log_records(records).count() == 6
    got = sorted((r["partition"], r["offset"], r["key_text"], r["ip"]) for r in ev.key_payload_mismatch(records).collect())
    assert got == [(1, 0, "a ", "a"), (2, 0, "B", "b")]


def test_published_records_have_offsets_of_their_own(spark, scratch):
    from ratewatch.sources.event_log import publish_events, read_event_log
    from ratewatch.sources.tables import Source

    target = Source(scratch + "/log")
    records = ev.encode_events(events_df(spark, [("a", 1), ("a", 1), ("b", 2)] * 5))
    publish_events(records, target)
    publish_events(records, target)
    log = read_event_log(spark, target)
    assert log.count() == ev.dedupe_log_records(log).count() == 30
    assert log.select("partition", "offset").distinct().count() == 30


def test_each_payload_is_parsed_once_and_without_interpreted_functions(spark):
    records = spark.createDataFrame([(b"{}",)], "value binary")
    decoded = ev.decode_events(records).where("ip = 'a' and epochSeconds > 5")
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "lambda" not in plan
