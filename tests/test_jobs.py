"""Jobs whose result has no equivalent SQL (processing-time stamps, free JSON
spacing, free partition numbers), checked by their laws at sf0.01."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from ratewatch.operators.events import decode_events
from ratewatch.plans import event_log, request_events, submissions
from ratewatch.sources.tables import read_table
from tests.helpers import duck, norm


def test_published_records_decode_back_and_share_partitions_by_key(spark, sf01):
    published = request_events.publish_events(spark, sf01)
    rows = published.collect()
    original = read_table(spark, sf01, "request_events").collect()
    decoded = decode_events(published).collect()
    assert collections.Counter(map(tuple, decoded)) == collections.Counter(map(tuple, original))
    partitions = collections.defaultdict(set)
    for r in rows:
        if r["key"] is not None:
            partitions[bytes(r["key"])].add(r["partition"])
    assert partitions and all(len(p) == 1 for p in partitions.values())
    assert {r["partition"] for r in rows} <= set(range(6))


def test_submission_records_carry_each_token(spark, sf01):
    records = submissions.submission_ingest_job(spark, sf01).collect()
    tokens = submissions.expand_submissions(spark, sf01).collect()
    want = {(t["submission_id"], t["position"]): t for t in tokens}
    assert len(records) == len(want)
    for r in records:
        t = want[(r["submission_id"], r["position"])]
        payload = json.loads(bytes(r["value"]).decode("utf-8"))
        assert payload == {"ip": t["ip"], "action": "click", "epochSeconds": t["epochSeconds"]}
        assert bytes(r["key"]) == t["ip"].encode("utf-8")


def test_stamped_marks_share_one_processing_time(spark, sf01):
    marks = request_events.stamp_detections(spark, sf01).collect()
    detections = request_events.detect_bots(spark, sf01).collect()
    assert collections.Counter(r["ip"] for r in marks) == collections.Counter(r["ip"] for r in detections)
    assert len({r["marked_at"] for r in marks}) == 1


def test_merged_lookup_replaces_only_flagged_keys(spark, sf01):
    merged = {r["kv_key"]: r for r in request_events.merge_active_lookup(spark, sf01).collect()}
    before = {r["kv_key"]: r for r in read_table(spark, sf01, "kv_snapshot").collect()}
    latest = {f"bots:{r['ip']}": r for r in request_events.latest_per_ip(spark, sf01).collect()}
    assert set(merged) == set(before) | set(latest)
    stamps = {merged[k]["written_at"] for k in latest}
    assert len(stamps) == 1
    for key, row in merged.items():
        if key in latest:
            new = latest[key]
            assert (row["window"]["start"], row["window"]["end"], row["count"]) == (
                new["window_start"],
                new["window_end"],
                new["count"],
            )
            assert (row["expires_at"] - row["window"]["end"]).total_seconds() == 600
        else:
            assert tuple(map(norm, row)) == tuple(map(norm, before[key]))


def test_history_job_adds_one_mark_per_flagged_ip(spark, sf01):
    new_marks = event_log.bot_history_job(spark, sf01).collect()
    con = duck(sf01)
    flagged = {
        r[0]
        for r in con.execute(
            f"SELECT DISTINCT ip FROM ({event_log.DETECT_BOTS_FROM_LOG_SQL}) AS d WHERE ip IS NOT NULL"
        ).fetchall()
    }
    assert {r["ip"] for r in new_marks} == flagged
    assert len(new_marks) == len(flagged) and len({r["marked_at"] for r in new_marks}) == 1


def test_snapshot_lookup_lists_latest_windows_with_write_time_expiry(spark, sf01):
    rows = event_log.active_lookup_snapshot_job(spark, sf01).collect()
    incremental = {r["ip"]: r for r in event_log.active_lookup_incremental_job(spark, sf01).collect()}
    assert {r["ip"] for r in rows} == set(incremental)
    for r in rows:
        inc = incremental[r["ip"]]
        assert (r["window_start"], r["window_end"], r["count"]) == (
            inc["window_start"],
            inc["window_end"],
            inc["count"],
        )
    assert len({r["expires_at"] for r in rows}) == 1


def test_validated_records_land_in_two_tables(spark, sf01):
    out = event_log.validate_event_records(spark, sf01)
    counts = {r["reason"]: r["n"] for r in out.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == read_table(spark, sf01, "event_log").count()
    assert counts[None] > 0 and set(counts) - {None} <= {"unparsable", "no_ip", "no_time", "time_out_of_range"}
