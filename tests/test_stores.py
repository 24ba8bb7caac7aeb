"""Result stores: merging small batches, replacing rows, formats of the caller's
choice, and what a reader sees when a merge breaks off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratewatch.operators.events import encode_events
from ratewatch.plans import event_log, request_events
from ratewatch.sources import segments, stores
from ratewatch.sources.segments import live_segments
from ratewatch.streaming.jobs import archive_events
from tests.helpers import events_df, spark_rows


def archived(spark, archive, batches):
    for batch in batches:
        rows = [("a", 10 + batch), ("a", 10 + batch), ("", 86400), (None, None)]
        archive_events(encode_events(events_df(spark, rows)), archive, batch)


def files(spark, archive):
    found = stores.files_per_date(stores.read_archive(spark, archive)).collect()
    return {str(r["event_date"]): (r["records"], r["files"]) for r in found}


def test_merging_keeps_every_event_in_fewer_files(spark, scratch):
    archived(spark, scratch, range(3))
    before, rows = files(spark, scratch), spark_rows(stores.read_archive(spark, scratch))
    stores.merge_archive(spark, scratch)
    assert files(spark, scratch) == {"1970-01-01": (6, 1), "1970-01-02": (3, 1), "None": (3, 1)}
    assert all(before[date][1] >= 3 for date in before)
    assert spark_rows(stores.read_archive(spark, scratch)) == rows

    archived(spark, scratch, [3])  # the stream goes on
    assert files(spark, scratch)["1970-01-02"][0] == 4
    stores.merge_archive(spark, scratch)
    assert files(spark, scratch)["1970-01-01"] == (8, 1)


def test_unfinished_merges_and_batches_are_left_out(spark, scratch):
    archived(spark, scratch, range(3))
    rows = spark_rows(stores.read_archive(spark, scratch))
    stores.merge_archive(spark, scratch)
    base = next(name for name in os.listdir(scratch) if name.startswith("_merged"))
    os.remove(os.path.join(scratch, base, "_SUCCESS"))  # as if the merge had been interrupted
    assert spark_rows(stores.read_archive(spark, scratch)) == rows
    os.remove(os.path.join(scratch, "batch=1", "_SUCCESS"))  # as if batch 1 were being written
    stores.merge_archive(spark, scratch)
    assert [(s.first, s.last) for s in live_segments(spark, scratch)] == [(0, 0), (1, 1), (2, 2)]
    assert spark_rows(stores.read_archive(spark, scratch)) == rows


def entries(spark, batch):
    """One lookup entry for the same IP in every batch, and one that comes once."""
    rows = [("a", batch, batch + 10, 30 + batch, batch + 610), (f"b{batch}", batch, batch + 10, 21, batch + 610)]
    times = [F.timestamp_seconds(c).alias(c) for c in ("window_start", "window_end")]
    schema = "ip string, window_start long, window_end long, count long, expires_at long"
    frame = spark.createDataFrame(rows[: 1 + (batch % 40 == 0)], schema)
    return frame.select("ip", *times, "count", F.timestamp_seconds("expires_at").alias("expires_at")).coalesce(1)


def test_a_lookup_stays_small_while_a_job_writes_it(spark, scratch):
    upkeep = stores.Upkeep(spark, scratch, stores.LOOKUP_SCHEMA, keep=stores.latest_entries)
    for batch in range(100):
        stores.write_batch(entries(spark, batch), scratch, batch)
        upkeep.after(batch)
    held = stores.read_batches(spark, scratch, stores.LOOKUP_SCHEMA)
    assert held.count() < 2 * segments.FEWEST + 3 and len(live_segments(spark, scratch)) < 2 * segments.FEWEST
    assert len(os.listdir(scratch)) < 4 * segments.FEWEST  # replaced folders are gone
    latest = {r["ip"]: r["count"] for r in stores.read_lookup(spark, scratch).collect()}
    assert latest == {"a": 129, "b0": 21, "b40": 21, "b80": 21}
    stores.merge_batches(spark, scratch, stores.LOOKUP_SCHEMA, keep=stores.unexpired(), whole=True)
    assert stores.read_batches(spark, scratch, stores.LOOKUP_SCHEMA).count() == 4
    now = F.timestamp_seconds(F.lit(650))
    stores.merge_batches(spark, scratch, stores.LOOKUP_SCHEMA, keep=stores.unexpired(now), whole=True)
    assert {r["ip"] for r in stores.read_lookup(spark, scratch).collect()} == {"a", "b80"}


def test_small_batches_do_not_rewrite_an_archive(spark, scratch, monkeypatch):
    large = encode_events(events_df(spark, [(f"10.0.{k % 250}.{k}", 86400 * (k % 2)) for k in range(5000)]))
    archive_events(large, scratch, 0)
    rows = stores.read_archive(spark, scratch).count()
    upkeep = stores.Upkeep(spark, scratch, stores.ARCHIVE_SCHEMA, ["event_date"])
    for batch in range(1, 13):
        archived(spark, scratch, [batch])
        upkeep.after(batch)
    live = live_segments(spark, scratch)
    assert (live[0].first, live[0].last) == (0, 0) and any(not s.is_batch for s in live)
    assert len(live) <= 2 + segments.FEWEST and stores.read_archive(spark, scratch).count() == rows + 48
    monkeypatch.setattr(segments, "FULL", segments.folder_size(spark, f"{scratch}/batch=0"))
    stores.merge_archive(spark, scratch)  # the first batch is of full size now
    assert [(s.first, s.last) for s in live_segments(spark, scratch)] == [(0, 0), (1, 12)]
    before = sorted(os.listdir(scratch))
    stores.merge_archive(spark, scratch)
    assert sorted(os.listdir(scratch)) == before and stores.read_archive(spark, scratch).count() == rows + 48


@pytest.mark.parametrize("name", ["parquet", "orc", "json"])
def test_formats_keep_the_rows(spark, scratch, name):
    store = stores.Store(scratch, name, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    marks = spark.createDataFrame([("a", 1), ("", 2)], "ip string, at long").select(
        "ip", F.timestamp_micros("at").alias("marked_at")
    )
    stores.write_batch(marks, store, 0)
    stores.write_batch(marks.where("ip = 'a'"), store, 1)
    assert spark_rows(stores.read_history(spark, store)) == spark_rows(marks)
    stores.merge_batches(spark, store, marks.schema)
    assert spark_rows(stores.read_history(spark, store)) == spark_rows(marks)


def test_chosen_formats_do_not_change_the_results(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plain = event_log.bot_detection_chosen_stores(spark, folder, ("parquet", {}), ("parquet", {}))
    chosen = event_log.bot_detection_chosen_stores(spark, folder)
    assert plain.count() > 0
    assert spark_rows(chosen.drop("marked_at")) == spark_rows(plain.drop("marked_at"))
    held = {(r["store"], r["marked_at"] is None) for r in chosen.collect()}
    assert held == {("lookup", True), ("history", False)}


def test_a_repeated_upsert_changes_nothing(spark, data_root, scratch):
    once = spark_rows(request_events.upsert_history(spark, f"{data_root}/sf0.001", scratch))
    again = spark_rows(request_events.upsert_history(spark, f"{data_root}/sf0.001", scratch))
    assert once[1] and once == again
