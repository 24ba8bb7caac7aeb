"""The detection stream over decoded request traffic, in its three output
modes, each run over `request_events` as one delivery and read back from its
sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.model import SPEC, Rule
from ratewatch.operators import detect
from ratewatch.plans.sql import VALID_REQUEST_EVENTS
from ratewatch.sources import stores
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.tables import read_table, stream_table
from ratewatch.streaming.detections import start_detections
from ratewatch.streaming.runs import run_delivery, start

# Windows whose end is at or before the greatest valid event time minus 1 s.
FINAL_DETECTIONS_APPEND_SQL = f"""
WITH ev AS ({VALID_REQUEST_EVENTS})
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM (SELECT ip, e - k AS s FROM ev, range(10) AS r(k)) AS w
GROUP BY s, ip
HAVING count(*) > 20 AND s + 10 <= (SELECT max(e) FROM ev) - 1"""

BOUND_LATENESS_SQL = f"""
WITH ev AS ({VALID_REQUEST_EVENTS})
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM (SELECT ip, e - k AS s FROM ev, range(10) AS r(k)) AS w
GROUP BY s, ip
HAVING s + 10 <= (SELECT max(e) FROM ev) - 1"""


def _run(spark: SparkSession, folder: str, mode: str, rule: Rule, timeout: float | None) -> str:
    run = new_run_dir(spark, f"detections-{mode}")
    sink = join_path(run, "sink")
    events, checkpoint = stream_table(spark, folder, "request_events"), join_path(run, "checkpoint")
    begin = lambda width: start_detections(events, mode, sink, checkpoint, rule, state_partitions=width)
    run_delivery(read_table(spark, folder, "request_events"), begin, timeout)
    return sink


def final_detections_append(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Each violating window emitted once, when the watermark passes its end."""
    return spark.read.schema(stores.DETECTIONS_SCHEMA).parquet(_run(spark, folder, "append", rule, timeout))


def changed_detections_update(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Windows emitted when they pass the threshold and whenever they grow;
    the latest emitted row per window and IP."""
    return stores.read_emitted(spark, _run(spark, folder, "update", rule, timeout))


def all_detections_complete(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Every violating window so far, re-emitted in every batch; the last batch."""
    return stores.read_last_batch(spark, _run(spark, folder, "complete", rule, timeout))


def bound_lateness(spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None) -> DataFrame:
    """Window counts (no threshold) that the watermark has closed: run as a
    stream in append mode, a window is final once the greatest event time minus
    the lateness passes its end, and later events can no longer change it."""
    run = new_run_dir(spark, "bounded")
    sink = join_path(run, "sink")
    events = stream_table(spark, folder, "request_events")
    counts = detect.stream_window_counts(events, rule)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", join_path(run, "checkpoint"))
    )
    begin = lambda width: start(spark, writer, None, width)
    run_delivery(read_table(spark, folder, "request_events"), begin, timeout)
    return spark.read.schema(stores.DETECTIONS_SCHEMA).parquet(sink)
