"""Stopping and resuming streaming jobs over the event log.

For the end-to-end detection job, the event log is split in log order (timestamp, partition, offset) at an
arrival time: the first share is delivered, the job runs and stops, the second
share is delivered and the job resumes on the same checkpoint. The returned
rows are the latest emitted row per (window, ip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.times import ts_lit
from ratewatch.model import DEPLOYED, SPEC, Rule
from ratewatch.plans.sql import DECODED_EVENT_LOG, spec_detections, spec_windows
from ratewatch.sources import stores
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.tables import Source, read_table
from ratewatch.streaming.counts import apply_rule, counted_detections, run_request_counts
from ratewatch.streaming.jobs import Targets, run_bot_detection
from ratewatch.streaming.runs import finish, run_delivery

SPLIT_AT = "2026-03-03T00:00:00+00:00"


def bot_detection_restart(spark: SparkSession, folder: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Deliver the first share, run and stop; deliver the rest and resume."""
    run = new_run_dir(spark, "restart")
    source_dir = join_path(run, "source")
    log = read_table(spark, folder, "event_log")
    cut = ts_lit(split_at)
    targets = Targets(
        lookup=join_path(run, "lookup"),
        history=join_path(run, "history"),
        checkpoint=join_path(run, "checkpoint"),
        detections=join_path(run, "detections"),
    )
    source = Source(source_dir, "parquet", {"recursiveFileLookup": "true"})
    # The state keeps the partitions of the first run.
    begin = lambda width: run_bot_detection(spark, source, targets, SPEC, state_partitions=width)
    log.where(F.col("timestamp") < cut).write.parquet(join_path(source_dir, "first"))
    run_delivery(log, begin)
    log.where(F.col("timestamp") >= cut).write.parquet(join_path(source_dir, "second"))
    run_delivery(log, begin)
    return stores.read_emitted(spark, targets.detections)


REDELIVERY_SAFE_DETECTION_SQL = f"""
WITH ev AS (
  SELECT ip, epochSeconds AS e
  FROM (SELECT DISTINCT topic, "partition", "offset", ip, epochSeconds FROM ({DECODED_EVENT_LOG}) AS log) AS once
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, n AS count
FROM ({spec_detections("ev")}) AS d"""


def redelivery_safe_detection_job(
    spark: SparkSession, folder: str, stop_at: str = "2026-03-03T12:00:00+00:00", rule: Rule = SPEC
) -> DataFrame:
    """Detections by a job that stops once and then gets the whole log again, with all
    records from before the stop: each counts once."""
    run = new_run_dir(spark, "redelivery")
    source_dir = join_path(run, "source")
    log = read_table(spark, folder, "event_log")
    source = Source(source_dir, "parquet", {"recursiveFileLookup": "true"})
    counts, checkpoint = join_path(run, "counts"), join_path(run, "checkpoint")
    for name, share in (("first", log.where(F.col("timestamp") < ts_lit(stop_at))), ("again", log)):
        share.write.parquet(join_path(source_dir, name))
        finish(run_request_counts(spark, source, counts, checkpoint))
    return counted_detections(spark, counts, rule)


RULE_CHANGE_SQL = f"""
WITH ev AS (
  SELECT ip, epochSeconds AS e FROM ({DECODED_EVENT_LOG}) AS log
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799 AND ip IS NOT NULL
)
SELECT ip, to_timestamp(max(s)) AS window_start, to_timestamp(max(s) + 10) AS window_end,
       arg_max(n, s) AS count, to_timestamp(max(s) + 130) AS expires_at
FROM (SELECT ip, s, count(*) AS n FROM ({spec_windows("ev")}) AS w GROUP BY ip, s HAVING count(*) > 10) AS d
GROUP BY ip"""


def rule_change_job(
    spark: SparkSession,
    folder: str,
    switch_at: str = "2026-03-03T12:00:00+00:00",
    old: Rule = SPEC,
    new: Rule = DEPLOYED,
) -> DataFrame:
    """The active-bot lookup of a job that got a new rule while running: it stops, the
    rule is applied to what it has counted so far, and it goes on with the rest."""
    run = new_run_dir(spark, "rule-change")
    source_dir = join_path(run, "source")
    log = read_table(spark, folder, "event_log")
    source = Source(source_dir, "parquet", {"recursiveFileLookup": "true"})
    counts, lookup, history, checkpoint = (
        join_path(run, name) for name in ("counts", "lookup", "history", "checkpoint")
    )
    before = F.col("timestamp") < ts_lit(switch_at)
    for name, share, rule in (("stored", log.where(before), old), ("later", log.where(~before), new)):
        if name == "later":
            apply_rule(spark, counts, lookup, new)
        share.write.parquet(join_path(source_dir, name))
        finish(run_request_counts(spark, source, counts, checkpoint, rule, lookup, history, horizon=None))
    return stores.read_lookup(spark, lookup)
