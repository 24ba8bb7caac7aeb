"""The physical plans have the shape they are meant to have: pruned and
filtered scans, no Python in the path, a bounded number of shuffles."""

from __future__ import annotations

from ratewatch.model import Rule
from ratewatch.operators import detect, history
from ratewatch.plans import event_log, request_events, shared_events
from ratewatch.sources.tables import read_table
from tests.helpers import events_df


def plan_of(df) -> str:
    """The physical plan with metadata (pushed filters, read schema) in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_flagship_reads_two_columns_with_the_range_pushed_down(spark, sf01):
    plan = plan_of(request_events.detect_bots(spark, sf01))
    assert "ReadSchema: struct<ip:string,epochSeconds:bigint>" in plan
    assert "GreaterThanOrEqual(epochSeconds,-62135596800)" in plan
    assert "LessThanOrEqual(epochSeconds,253402300799)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # one shuffle for the pane counts, one for the bucket groups
    assert exchanges(plan) == 2


def test_window_counts_shuffle_once(spark, sf01):
    plan = plan_of(request_events.window_counts(spark, sf01))
    assert exchanges(plan) == 1
    assert "Expand" in plan


def test_scoped_detection_prunes_the_scan(spark, sf01):
    plan = plan_of(request_events.filter_detections(spark, sf01))
    assert "EqualTo(ip,172.16.40.7)" in plan
    assert "GreaterThan(epochSeconds,1772535600)" in plan
    assert "LessThan(epochSeconds,1772539210)" in plan


def test_as_of_is_pushed_to_the_scan(spark, sf01):
    plan = plan_of(request_events.active_bots_at(spark, sf01))
    assert "LessThanOrEqual(epochSeconds,1772539200)" in plan


def test_active_bots_read_recent_events_only(spark, sf01):
    plan = plan_of(request_events.active_bots_at(spark, sf01))
    assert "GreaterThan(epochSeconds,1772538590)" in plan
    plan = plan_of(shared_events.active_bots(spark, sf01))
    assert "GreaterThanOrEqual(ts,2024-01-17T14:00:01)" in plan
    assert "LessThan(ts,2024-01-20T00:00:01)" in plan


def test_timeline_shuffles_once(spark, sf01):
    marks = read_table(spark, sf01, "bot_marks")
    assert exchanges(plan_of(history.history_timeline(marks))) == 1


def test_log_decoding_stays_in_the_jvm(spark, sf01):
    for df in (event_log.detect_bots_from_log(spark, sf01), event_log.decode_quality_report(spark, sf01)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "ReadSchema: struct<value:binary>" in plan


def test_shared_events_read_only_needed_columns(spark, sf01):
    plan = plan_of(shared_events.detections(spark, sf01))
    assert "ReadSchema: struct<ts:timestamp_ntz,user_id:bigint>" in plan


def test_profiles_use_one_scan(spark, sf01):
    plan = plan_of(request_events.detect_bots_by_profile(spark, sf01))
    assert plan.count("FileScan parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_profiles_with_the_same_windows_are_counted_once(spark):
    profiles = {"strict": Rule(10, 1, 5), "mild": Rule(10, 1, 20), "tumbling": Rule(10, 10, 20)}
    plan = plan_of(detect.profile_detections(events_df(spark, [("10.0.0.1", 0)]), profiles))
    assert "explode([strict,tumbling])" in plan


def test_stream_detection_keeps_counts_in_state(spark, sf01):
    import contextlib
    import io

    from ratewatch.sources.tables import stream_table

    stream = detect.detect_bots(stream_table(spark, sf01, "request_events"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        stream.explain()
    plan = out.getvalue()
    assert "StateStoreSave" in plan and "EventTimeWatermark" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
