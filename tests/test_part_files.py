"""Tables stored as folders of part files, and the detection job across a restart."""

from __future__ import annotations

import pytest

from ratewatch.operators.events import encode_events
from ratewatch.plans import event_log, restart, streams
from ratewatch.sources import stores
from ratewatch.sources.tables import read_table
from tests.helpers import events_df, log_df, spark_rows, window_rows


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory, data_root):
    """The small tables, each as three part files."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in ("event_log", "request_events"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        event_log.read_event_log,
        event_log.read_event_stream,
        event_log.detect_bots_from_log,
        event_log.bot_detection_job,
        event_log.event_archive_job,
        streams.final_detections_append,
        streams.changed_detections_update,
    ],
)
def test_part_files_read_like_one_file(spark, data_root, parted, query):
    whole = spark_rows(query(spark, f"{data_root}/sf0.001"))
    assert whole[1] and spark_rows(query(spark, parted)) == whole


def test_batch_archive_is_split_by_date(spark, scratch):
    from ratewatch.streaming.jobs import archive_events

    archive_events(encode_events(events_df(spark, [("a", 1), ("a", 86400)])), f"{scratch}/archive", 0)
    archive = stores.read_archive(spark, f"{scratch}/archive")
    assert sorted(str(r["event_date"]) for r in archive.collect()) == ["1970-01-01", "1970-01-02"]


def test_active_bots_read_recent_events_only(spark, data_root):
    from ratewatch.plans import request_events

    found = request_events.active_bots_at(spark, f"{data_root}/sf0.001")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "> 1772538590)" in plan and "<= 1772539200)" in plan


def test_window_counts_survive_a_restart(spark, scratch):
    """12 requests before the stop and 12 after it, all within one second: only
    together do they pass the threshold of 20."""
    payloads = [r["value"] for r in encode_events(events_df(spark, [("a", 100)] * 24)).collect()]
    log_df(spark, [bytes(p) for p in payloads]).write.parquet(f"{scratch}/event_log.parquet")
    found = restart.bot_detection_restart(spark, scratch, split_at="2026-03-02T00:00:12+00:00")
    assert window_rows(found) == [(s, s + 10, "a", 24) for s in range(91, 101)]
