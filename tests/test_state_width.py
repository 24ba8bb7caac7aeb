"""A stream that starts with a large delivery spreads its state over more partitions, and
its files over more tasks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql.streaming import DataStreamWriter

from ratewatch.plans import event_log, restart, streams
from ratewatch.sources.storage import scratch_root
from ratewatch.streaming import runs
from tests.helpers import events_df
from tests.test_streaming import as_log

PLANS = [
    event_log.bot_detection_job,
    restart.bot_detection_restart,
    event_log.active_lookup_snapshot_job,
    event_log.bot_detection_chosen_stores,
    streams.bound_lateness,
    streams.all_detections_complete,
]


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_state_partitions_follow_the_delivery(spark, scratch, monkeypatch, plan):
    monkeypatch.setattr(runs, "ROWS_PER_STATE_PARTITION", 2)
    events = events_df(spark, [("a", 1000 + k) for k in range(24)])
    events.write.parquet(os.path.join(scratch, "request_events.parquet"))
    as_log(spark, events).write.parquet(os.path.join(scratch, "event_log.parquet"))
    states = lambda: set(glob.glob(f"{scratch_root(spark).removeprefix('file:')}/ratewatch/*/checkpoint/state/0"))
    before = states()
    plan(spark, scratch).collect()
    (state,) = states() - before
    assert sum(name.isdigit() for name in os.listdir(state)) == 12


@pytest.mark.parametrize(
    "plan", [event_log.bot_detection_chosen_stores, streams.all_detections_complete], ids=lambda plan: plan.__name__
)
def test_tasks_that_read_follow_the_delivery(spark, scratch, monkeypatch, plan):
    monkeypatch.setattr(runs, "ROWS_PER_STATE_PARTITION", 2)
    events = events_df(spark, [("a", 1000 + k) for k in range(24)])
    for table, rows in (("request_events", events), ("event_log", as_log(spark, events))):
        rows.write.option("maxRecordsPerFile", 1).parquet(os.path.join(scratch, f"{table}.parquet"))
    started, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda writer: started.append(start(writer)) or started[-1])
    plan(spark, scratch).collect()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert tracker.getStageInfo(min(stages)).numTasks >= 12
