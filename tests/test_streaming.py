"""Streaming behaviour: late data, the lookup's release rule, restarts and
retried batches, and the event archive. Each test feeds Parquet deliveries into
its own source folder and runs the stream until the available input is done."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratewatch.model import EVENT_SCHEMA, LOG_RECORD_SCHEMA, SPEC, Rule
from ratewatch.operators.events import encode_events
from ratewatch.sources import stores
from ratewatch.sources.tables import Source
from ratewatch.streaming import counts, jobs
from ratewatch.streaming.detections import open_windows, start_detections
from ratewatch.streaming.runs import finish
from tests.helpers import UTC, events_df, window_rows

A, B = "1.2.3.4", "5.6.7.8"


def deliver(df, folder: str, name: str, order: int) -> None:
    """Write one delivery as a single file whose modification time orders it."""
    target = os.path.join(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(target)
    for f in os.listdir(target):
        stamp = 1_700_000_000 + order
        os.utime(os.path.join(target, f), (stamp, stamp))


def as_log(spark, df, first_offset=0):
    records = encode_events(df)
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    return records.select(
        "key",
        "value",
        F.lit("events").alias("topic"),
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.lit(at).alias("timestamp"),
    ).select([F.col(f.name).cast(f.dataType) for f in LOG_RECORD_SCHEMA.fields])


def per_ip(rows):
    out = {}
    for _, _, ip, _ in rows:
        out[ip] = out.get(ip, 0) + 1
    return out


@pytest.mark.parametrize("mode,expected", [("update", {"a": 10, "b": 10, "d": 6}), ("complete", {"a": 10, "b": 10, "c": 10, "d": 10})])
def test_late_events_count_only_in_open_windows(spark, scratch, mode, expected):
    src = os.path.join(scratch, "src")
    deliver(events_df(spark, [("a", 1000)]), src, "1", 1)
    deliver(events_df(spark, [("b", 100)]), src, "2", 2)
    deliver(events_df(spark, [("c", 100), ("d", 995)]), src, "3", 3)
    stream = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    sink = os.path.join(scratch, "sink")
    rule = Rule(10, 1, 0, 600, 1)
    finish(start_detections(stream, mode, sink, os.path.join(scratch, "ckpt"), rule), 300)
    rows = stores.read_emitted(spark, sink) if mode == "update" else stores.read_last_batch(spark, sink)
    assert per_ip(window_rows(rows)) == expected


def burst(spark):
    """A sends five requests a second from 1000 to 1011, B one every three."""
    rows = [(A, t) for t in range(1000, 1012) for _ in range(5)] + [(B, t) for t in range(990, 1100, 3)]
    return events_df(spark, rows)


def test_incremental_lookup_releases_while_traffic_flows(spark, scratch):
    rule = Rule(10, 1, 20, 10, 1)
    src = os.path.join(scratch, "log")
    targets = jobs.Targets(
        lookup=os.path.join(scratch, "lookup"),
        history=os.path.join(scratch, "history"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    source = Source(src, "parquet", {"recursiveFileLookup": "true"})
    deliver(as_log(spark, burst(spark)), src, "1", 1)
    finish(jobs.run_bot_detection(spark, source, targets, rule), 300)
    deliver(as_log(spark, events_df(spark, [(B, 5000)]), 10_000), src, "2", 2)
    finish(jobs.run_bot_detection(spark, source, targets, rule), 300)
    lookup = stores.read_lookup(spark, targets.lookup).collect()
    assert [(r["ip"], int(r["expires_at"].timestamp())) for r in lookup] == [(A, 1027)]
    assert not [r for r in lookup if r["expires_at"].timestamp() > 5000]  # nobody live at 5000


def test_snapshot_lookup_keeps_everyone_while_traffic_flows(spark, scratch):
    rule = Rule(10, 1, 20, 10, 1)
    src = os.path.join(scratch, "log")
    lookup_dir, ckpt = os.path.join(scratch, "lookup"), os.path.join(scratch, "ckpt")
    source = Source(src, "parquet", {"recursiveFileLookup": "true"})
    deliver(as_log(spark, burst(spark)), src, "1", 1)
    finish(jobs.run_snapshot_lookup(spark, source, lookup_dir, ckpt, rule), 300)
    deliver(as_log(spark, events_df(spark, [(B, 5000)]), 10_000), src, "2", 2)
    before = dt.datetime.now(UTC)
    finish(jobs.run_snapshot_lookup(spark, source, lookup_dir, ckpt, rule), 300)
    rows = stores.read_snapshot_lookup(spark, lookup_dir).collect()
    assert [r["ip"] for r in rows] == [A]
    written = rows[0]["expires_at"].replace(tzinfo=UTC) - dt.timedelta(seconds=rule.ttl)
    assert written >= before - dt.timedelta(seconds=5)  # stamped by the last batch


def test_a_run_keeps_its_last_two_snapshots(spark, scratch):
    src, lookup = os.path.join(scratch, "log"), os.path.join(scratch, "lookup")
    for k in range(4):
        deliver(as_log(spark, events_df(spark, [(A, 100)] * 21), 100 * k), src, str(k), k)
    source = Source(src, "parquet", {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    finish(jobs.run_snapshot_lookup(spark, source, lookup, os.path.join(scratch, "ckpt")), 300)
    assert len([name for name in os.listdir(lookup) if name.startswith("batch=")]) == 2
    assert [r["count"] for r in stores.read_snapshot_lookup(spark, lookup).collect()] == [84]


def test_restart_and_retried_batch_leave_one_mark(spark, scratch):
    src = os.path.join(scratch, "log")
    targets = jobs.Targets(
        lookup=os.path.join(scratch, "lookup"),
        history=os.path.join(scratch, "history"),
        checkpoint=os.path.join(scratch, "ckpt"),
        detections=os.path.join(scratch, "detections"),
    )
    source = Source(src, "parquet", {"recursiveFileLookup": "true"})
    deliver(as_log(spark, events_df(spark, [(A, 100)] * 15)), src, "1", 1)
    finish(jobs.run_bot_detection(spark, source, targets, SPEC), 300)
    assert stores.read_history(spark, targets.history).count() == 0

    deliver(as_log(spark, events_df(spark, [(A, 100)] * 6), 100), src, "2", 2)
    writer = jobs.store_writer(spark, targets, SPEC)

    def write_then_fail(batch, batch_id):
        writer(batch, batch_id)
        raise RuntimeError("made-up failure after the write")

    stream = jobs.detection_stream(spark, source, SPEC)
    failing = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", targets.checkpoint)
        .foreachBatch(write_then_fail)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        finish(failing, 300)
    finish(jobs.run_bot_detection(spark, source, targets, SPEC), 300)

    assert window_rows(stores.read_emitted(spark, targets.detections)) == [(s, s + 10, A, 21) for s in range(91, 101)]
    marks = stores.read_history(spark, targets.history).collect()
    assert len(marks) == 1 and marks[0]["ip"] == A
    lookup = stores.read_lookup(spark, targets.lookup).collect()
    assert [(r["ip"], r["count"], int(r["window_end"].timestamp())) for r in lookup] == [(A, 21, 110)]


def test_archive_appends_by_event_date(spark, scratch):
    src, archive, ckpt = (os.path.join(scratch, n) for n in ("log", "archive", "ckpt"))
    source = Source(src, "parquet", {"recursiveFileLookup": "true"})
    first = events_df(spark, [(A, 86399), (A, 86400), (None, None), (B, 10**15)])
    deliver(as_log(spark, first), src, "1", 1)
    finish(jobs.run_event_archive(spark, source, archive, ckpt), 300)
    deliver(as_log(spark, events_df(spark, [(A, 86400)]), 100), src, "2", 2)
    finish(jobs.run_event_archive(spark, source, archive, ckpt), 300)
    rows = stores.read_archive(spark, archive).collect()
    dates = sorted((r["event_date"].isoformat() if r["event_date"] else "null") for r in rows)
    assert dates == ["1970-01-01", "1970-01-02", "1970-01-02", "null", "null"]
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in os.listdir(os.path.join(archive, "batch=0"))


def test_state_is_kept_in_rocksdb(spark, scratch):
    src = os.path.join(scratch, "src")
    deliver(events_df(spark, [(A, 100)] * 21 + [(B, 100)] * 3), src, "1", 1)
    stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    sink = os.path.join(scratch, "sink")
    query = finish(start_detections(stream, "update", sink, os.path.join(scratch, "ckpt"), SPEC), 300)
    assert window_rows(stores.read_emitted(spark, sink)) == [(s, s + 10, A, 21) for s in range(91, 101)]
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics)


@pytest.mark.parametrize("mode", ["append", "update"])
def test_windows_before_1970_are_found(spark, scratch, mode):
    src, sink = os.path.join(scratch, "src"), os.path.join(scratch, "sink")
    deliver(events_df(spark, [(A, -100)] * 21 + [(B, 50)]), src, "1", 1)
    stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    finish(start_detections(stream, mode, sink, os.path.join(scratch, "ckpt"), SPEC), 300)
    rows = spark.read.parquet(sink) if mode == "append" else stores.read_emitted(spark, sink)
    assert window_rows(rows) == [(s, s + 10, A, 21) for s in range(-109, -99)]


def run_deliveries(spark, scratch, deliveries, mode, rule=SPEC):
    """Run a detection stream over made-up deliveries, one micro-batch each."""
    src = os.path.join(scratch, "src")
    for k, rows in enumerate(deliveries):
        deliver(events_df(spark, rows), src, str(k), k)
    options = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
    stream = spark.readStream.schema(EVENT_SCHEMA).options(**options).parquet(src)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    return finish(start_detections(stream, mode, sink, checkpoint, rule), 300), sink, checkpoint


def test_neighbouring_windows_share_their_state(spark, scratch):
    _, _, checkpoint = run_deliveries(spark, scratch, [[(A, 104)]], "update")
    assert spark.read.format("statestore").load(checkpoint).count() == 2
    assert window_rows(open_windows(spark, checkpoint)) == [(s, s + 10, A, 1) for s in range(95, 105)]


def test_late_requests_leave_closed_windows_of_an_open_group(spark, scratch):
    rows = [[(B, 995)], [(B, 995)], [(A, 990)]]
    _, sink, _ = run_deliveries(spark, scratch, rows, "update", Rule(10, 1, 0, 600, 1))
    late = [r for r in window_rows(stores.read_emitted(spark, sink)) if r[2] == A]
    assert late == [(s, s + 10, A, 1) for s in range(985, 991)]


def test_an_update_emits_raised_windows_only(spark, scratch):
    rows = [[(A, 100), (A, 104)], [(A, 109)]]
    _, sink, _ = run_deliveries(spark, scratch, rows, "update", Rule(10, 1, 0, 600, 60))
    second = spark.read.schema(stores.DETECTIONS_SCHEMA).parquet(os.path.join(sink, "batch=1"))
    raised = {100: 3, **dict.fromkeys(range(101, 105), 2), **dict.fromkeys(range(105, 110), 1)}
    assert window_rows(second) == [(s, s + 10, A, n) for s, n in raised.items()]


def test_a_write_to_the_state_needs_one_read(spark, scratch):
    query, _, _ = run_deliveries(spark, scratch, [[(A, 100)] * 21 + [(B, 300)]], "append")
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert 0 < metrics["rocksdbGetCount"] <= metrics["rocksdbPutCount"]


def test_both_stores_use_one_detection(spark, scratch, monkeypatch):
    kept = []
    for name in ("lookup_rows", "history_marks"):
        rows = getattr(counts, name)
        monkeypatch.setattr(counts, name, lambda found, *a, f=rows: kept.append(found.is_cached) or f(found, *a))
    src = os.path.join(scratch, "log")
    deliver(as_log(spark, events_df(spark, [(A, 100)] * 21)), src, "1", 1)
    source = Source(src, "parquet", {"recursiveFileLookup": "true"})
    paths = [os.path.join(scratch, name) for name in ("counts", "ckpt", "lookup", "history")]
    stored, checkpoint, lookup, history = paths
    finish(counts.run_request_counts(spark, source, stored, checkpoint, SPEC, lookup, history, None), 300)
    assert kept and all(kept)
    assert [r["ip"] for r in stores.read_history(spark, history).collect()] == [A]


def test_a_later_run_need_not_repeat_earlier_changes(spark, scratch):
    run_deliveries(spark, scratch, [[("a", 1000)], [("a", 1001)]], "update")
    saved = [name for _, _, names in os.walk(scratch) for name in names if name.endswith((".zip", ".changelog"))]
    assert saved and all(name.endswith(".zip") for name in saved)


def test_a_final_window_is_emitted_when_the_watermark_reaches_its_end(spark, scratch):
    """The first delivery moves the watermark to 105, and the second emits what it closes. So
    the late request of the third counts in later windows only; the last closes them."""
    nameless = [(None, 100)] * 21 + [("", None)]
    deliveries = [[(A, 100)] * 21 + nameless + [(B, 106)], [(B, 106)], [(A, 100)], [(B, 300)]]
    _, sink, _ = run_deliveries(spark, scratch, deliveries, "append")
    found = window_rows(spark.read.parquet(sink))
    late = lambda end: int(end > 105)
    ends = range(101, 111)
    assert [r for r in found if r[2]] == [(end - 10, end, A, 21 + late(end)) for end in ends]
    assert [r for r in found if not r[2]] == [(end - 10, end, None, 21) for end in ends]


def test_final_windows_have_one_time_in_their_key(spark, scratch):
    _, _, checkpoint = run_deliveries(spark, scratch, [[(A, 100)]], "append")
    key = spark.read.format("statestore").load(checkpoint).schema["key"].dataType
    assert [f.dataType.simpleString() for f in key] == ["timestamp", "string"]
