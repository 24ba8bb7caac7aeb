"""The long-running jobs: detection feeding the active-bot lookup and the bot
history, each store on its own, and the event archive.

`run_bot_detection` is the end-to-end job: one streaming query reads the log,
decodes and counts, and each micro-batch (persisted once) updates both stores.
A failure in either write fails the query, so neither store falls behind
silently. Restarting with the same checkpoint folder resumes from the last
committed batch, with the open window counts restored from state; a batch that
is retried after a write overwrites its own output, so it leaves no second
lookup entry or history row.

History marks carry the batch's processing time. It is taken in the streaming
plan (`current_timestamp()` is fixed per micro-batch and kept when the batch is
retried), not inside the batch writer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewatch.model import DETECTION_COLUMNS, HISTORY_SCHEMA, SPEC, Rule
from ratewatch.operators.detect import grouped_detections
from ratewatch.operators.events import archive_rows, decode_events
from ratewatch.operators.lookup import latest_per_ip, with_expiry
from ratewatch.sources.event_log import read_event_log
from ratewatch.sources.stores import (
    ARCHIVE_SCHEMA,
    LOOKUP_SCHEMA,
    Store,
    Upkeep,
    distinct_marks,
    drop_batch,
    latest_entries,
    unexpired,
    write_batch,
)
from ratewatch.sources.tables import Source
from ratewatch.streaming.runs import start, still_open


@dataclass(frozen=True)
class Targets:
    """Where the job writes: for each store a path, or a `Store` with a format
    and options of its own. `detections` optionally keeps every emitted
    detection row as well. The job merges the small files of the lookup and the
    history as it runs; without `keep_expired`, merges also drop lookup entries that
    are past their expiry in event time."""

    lookup: str | Store | None
    history: str | Store | None
    checkpoint: str
    detections: str | Store | None = None
    keep_expired: bool = True


def detection_stream(
    spark: SparkSession, source: Source, rule: Rule = SPEC, changed: bool = True
) -> DataFrame:
    """Log records as a stream, decoded and counted: window_start, window_end,
    ip, count, plus marked_at, the micro-batch's processing time. `changed` is as in
    `detect.grouped_detections`."""
    records = read_event_log(spark, source, streaming=True)
    detections = grouped_detections(decode_events(records), rule, changed)
    return detections.withColumn("marked_at", F.current_timestamp())


def lookup_rows(detections: DataFrame, ttl: int) -> DataFrame:
    """One entry per non-null IP among the detections: its latest window, count
    and expires_at = window end + ttl."""
    return with_expiry(latest_per_ip(detections), ttl)


def history_marks(detections: DataFrame) -> DataFrame:
    """One mark (ip, marked_at) per distinct non-null IP among the detections."""
    return detections.where(F.col("ip").isNotNull()).select("ip", "marked_at").dropDuplicates(
        ["ip", "marked_at"]
    )


def store_writer(spark: SparkSession, targets: Targets, rule: Rule):
    """The per-batch writer of `run_bot_detection`: persist the batch's open windows once,
    then write each configured store's folder for this batch and keep the store small."""
    latest = latest_entries if targets.keep_expired else unexpired()
    lookup = targets.lookup and Upkeep(spark, targets.lookup, LOOKUP_SCHEMA, keep=latest)
    history = targets.history and Upkeep(spark, targets.history, HISTORY_SCHEMA, keep=distinct_marks)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = still_open(batch, targets.checkpoint, batch_id, rule)
        batch.persist()
        try:
            if targets.detections:
                write_batch(batch.select(*DETECTION_COLUMNS), targets.detections, batch_id)
            if targets.lookup:
                write_batch(lookup_rows(batch, rule.ttl), targets.lookup, batch_id)
            if targets.history:
                write_batch(history_marks(batch), targets.history, batch_id)
        finally:
            batch.unpersist()
        for store in filter(None, (lookup, history)):
            store.after(batch_id)

    return write


def run_bot_detection(
    spark: SparkSession,
    source: Source,
    targets: Targets,
    rule: Rule = SPEC,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the end-to-end job in update mode.

    Each micro-batch holds the detections whose count changed in it. The lookup
    gets, per IP in the batch, the latest such window with expires_at = window
    end + TTL (an event-time expiry, so IPs are released while traffic flows);
    the history gets one mark per IP in the batch. Set `lookup` or `history` to
    None to keep only one store. `state_partitions` sizes the window state
    (see `streaming.runs.start`).
    """
    stream = detection_stream(spark, source, rule)
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", targets.checkpoint)
        .foreachBatch(store_writer(spark, targets, rule))
    )
    return start(spark, writer, trigger, state_partitions)


def run_snapshot_lookup(
    spark: SparkSession,
    source: Source,
    lookup: str | Store,
    checkpoint: str,
    rule: Rule = SPEC,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The lookup written the simple way: complete mode, every batch writes the
    whole lookup anew (the latest window per IP over all detections so far),
    each entry expiring `ttl` after the batch's processing time. The lookup is
    the newest batch's folder (`stores.read_snapshot_lookup`). The run removes
    its own older snapshots, except the last before it, which may still be read.

    Window state is never dropped in complete mode, and every batch renews every
    entry, so no IP is released while any traffic flows; `run_bot_detection`
    releases them on event time instead.
    """
    stream = detection_stream(spark, source, rule, changed=False)
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.max(F.struct("window_end", "count", "window_start", "marked_at")).alias("_l"))
        )
        rows = latest.select(
            "ip",
            "_l.window_start",
            "_l.window_end",
            "_l.count",
            (F.col("_l.marked_at") + F.make_dt_interval(secs=F.lit(rule.ttl))).alias("expires_at"),
        )
        write_batch(rows, lookup, batch_id)
        written.append(batch_id)
        if len(written) > 2:
            drop_batch(spark, lookup, written.pop(0))

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return start(spark, writer, trigger, state_partitions)


def run_event_archive(
    spark: SparkSession,
    source: Source,
    archive: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Archive every incoming event, invalid ones included, as Parquet
    partitioned by event date (null dates in their own partition). Each batch
    has its own folder, which a retry replaces; small files are merged by date as the
    job runs. `stores.read_archive` reads the archive."""
    rows = archive_rows(read_event_log(spark, source, streaming=True))
    upkeep = Upkeep(spark, archive, ARCHIVE_SCHEMA, ["event_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, archive, batch_id, ["event_date"])
        upkeep.after(batch_id)

    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return start(spark, writer, trigger)


def archive_events(records: DataFrame, archive: str, batch_id: int) -> None:
    """The batch form of the archive: write decoded records as one batch,
    partitioned by event date, without a shuffle (each task writes the dates it
    holds)."""
    write_batch(archive_rows(records), archive, batch_id, ["event_date"])
