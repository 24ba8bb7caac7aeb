"""The detection stream in each output mode.

- append (`final_detections`): a window is emitted once, when the watermark
  passes its end, with its final count. State older than the watermark is dropped.
- update (`changed_detections`): a window is emitted when it passes the threshold
  and again in each batch that raises its count. State is dropped as in append.
- complete (`all_detections`): every detection so far, in every batch. No state
  is ever dropped, so memory grows with the stream; use it for bounded replays.

Every run needs its own checkpoint folder; reusing one resumes the stream with
its window counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewatch.model import SPEC, Rule
from ratewatch.operators.detect import (
    detect_bots,
    grouped_detections,
    moved_back,
    single_windows,
    windows_together,
)
from ratewatch.sources.stores import write_batch
from ratewatch.streaming.runs import start, still_open

MODES = ("append", "update", "complete")


def start_detections(
    events: DataFrame,
    mode: str,
    sink: str,
    checkpoint: str,
    rule: Rule = SPEC,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the detection stream over streaming events (ip, epochSeconds, ...).

    Append mode writes a Parquet file sink (exactly once through its commit
    log). Update and complete mode write each micro-batch to its own folder in
    `sink`, so a retried batch replaces its output.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    grouped = mode != "append"
    changed = mode == "update"
    detections = grouped_detections(events, rule, changed) if grouped else detect_bots(events, rule)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = still_open(batch, checkpoint, batch_id, rule) if changed else batch
        write_batch(found, sink, batch_id)

    writer = detections.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if mode == "append":
        writer = writer.format("parquet").option("path", sink)
    else:
        writer = writer.foreachBatch(write)
    return start(events.sparkSession, writer, trigger, state_partitions)


def final_detections(
    events: DataFrame, sink: str, checkpoint: str, rule: Rule = SPEC, trigger: dict | None = None
) -> StreamingQuery:
    """Each violating window once, when the watermark passes its end."""
    return start_detections(events, "append", sink, checkpoint, rule, trigger)


def changed_detections(
    events: DataFrame, sink: str, checkpoint: str, rule: Rule = SPEC, trigger: dict | None = None
) -> StreamingQuery:
    """Violating windows as soon as they pass the threshold, again when they grow."""
    return start_detections(events, "update", sink, checkpoint, rule, trigger)


def all_detections(
    events: DataFrame, sink: str, checkpoint: str, rule: Rule = SPEC, trigger: dict | None = None
) -> StreamingQuery:
    """Every violating window seen so far, in every batch."""
    return start_detections(events, "complete", sink, checkpoint, rule, trigger)


def open_windows(spark: SparkSession, checkpoint: str, rule: Rule = SPEC) -> DataFrame:
    """The window counts that a stopped detection stream would go on with, also those
    below the threshold: window_start, window_end, ip, count. They are read from the
    stream's saved state, which stays as it is."""
    state = spark.read.format("statestore").load(checkpoint)
    # The saved values have no names of their own: first come the counts, then the times.
    each = range(windows_together(rule.window, rule.slide))
    fields = [f"count_{k}: bigint" for k in each] + [f"changed_{k}: timestamp" for k in each]
    values = F.col("value").cast(f"struct<{', '.join(fields)}>").alias("value")
    groups = state.select("key.window", "key.ip", values).select("window", "ip", "value.*")
    windows = single_windows(groups, rule.window, rule.slide).where("count > 0")
    return still_open(moved_back(windows, rule), checkpoint, None, rule)
