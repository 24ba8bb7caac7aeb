"""Requests per address and second, counted once however often the log delivers them.

A log that delivers at least once may send a record again after a failure, and a
producer's retry may land long after the first try. The job recognises a record by its
place in the log (topic, partition, offset), across restarts too. What it keeps is
small: for every address and second with requests, their number. Counts add up, so late
requests count like all others, and no window state has to wait for them.

Any rule can be applied to the stored counts. So new parameters need neither the old
requests nor an empty start: `apply_rule` puts the lookup that the new rule gives in the
place of the old one, and the job goes on with the new rule from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewatch.functions.columns import valid_epoch
from ratewatch.model import HISTORY_SCHEMA, SPEC, Rule
from ratewatch.operators.detect import pane_detections
from ratewatch.operators.events import decode_events
from ratewatch.sources.event_log import read_event_log
from ratewatch.sources.stores import (
    BATCH_COLUMN,
    LOOKUP_SCHEMA,
    Store,
    Upkeep,
    distinct_marks,
    latest_entries,
    read_batches,
    replace_rows,
    write_batch,
)
from ratewatch.sources.tables import Source
from ratewatch.streaming.jobs import history_marks, lookup_rows
from ratewatch.streaming.runs import start

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("epochSeconds", T.LongType()),
        T.StructField("requests", T.LongType()),
    ]
)


def added_up(counts: DataFrame) -> DataFrame:
    """Counts of several batches as one."""
    return counts.groupBy("ip", "epochSeconds").agg(
        F.sum("requests").alias("requests"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )


def run_request_counts(
    spark: SparkSession,
    source: Source,
    counts: str | Store,
    checkpoint: str,
    rule: Rule = SPEC,
    lookup: str | Store | None = None,
    history: str | Store | None = None,
    horizon: str | None = "30 days",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the counts up to date, and by them the active-bot lookup and the bot history
    if these are given.

    A record is recognised if it comes again while the log's newest record is at most
    `horizon` younger; records that first come later than that are dropped. So choose it
    above the log's retention: it bounds the state, one log position for each record.
    With None, every row counts and there is no state."""
    records = read_event_log(spark, source, streaming=True)
    if horizon:
        once = records.withWatermark("timestamp", horizon)
        records = once.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    events = (
        decode_events(records)
        .where(valid_epoch("epochSeconds"))
        .select("ip", "epochSeconds", F.current_timestamp().alias("marked_at"))
    )
    kept = Upkeep(spark, counts, COUNTS_SCHEMA, keep=added_up)
    listed = lookup and Upkeep(spark, lookup, LOOKUP_SCHEMA, keep=latest_entries)
    marked = history and Upkeep(spark, history, HISTORY_SCHEMA, keep=distinct_marks)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.groupBy("ip", "epochSeconds").agg(
            F.count("*").alias("requests"), F.max("marked_at").alias("marked_at")
        )
        found.persist()
        try:
            write_batch(found.drop("marked_at"), counts, batch_id)
            if lookup or history:
                changed = changed_detections(spark, counts, found, rule).persist()
                try:
                    if lookup:
                        write_batch(lookup_rows(changed, rule.ttl), lookup, batch_id)
                    if history:
                        write_batch(history_marks(changed), history, batch_id)
                finally:
                    changed.unpersist()
        finally:
            found.unpersist()
        for store in filter(None, (kept, listed, marked)):
            store.after(batch_id)

    writer = (
        events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    )
    return start(spark, writer, trigger, state_partitions)


def changed_detections(
    spark: SparkSession, counts: str | Store, found: DataFrame, rule: Rule
) -> DataFrame:
    """The detections that new counts may have changed, with the time of their mark:
    windows of the same addresses near the new seconds. Of the stored counts, only those
    in the new ones' range of time are read."""
    first, last, marked_at = found.agg(
        F.min("epochSeconds"), F.max("epochSeconds"), F.unix_micros(F.max("marked_at"))
    ).first()
    stored = read_batches(spark, counts, COUNTS_SCHEMA)
    if first is None:
        stored = stored.where("false")
    else:
        stored = stored.where(F.col("epochSeconds").between(first - rule.window, last + rule.window))
    span = F.floor(F.col("epochSeconds") / rule.window)
    near = found.select("ip", F.explode(F.array(span - 1, span, span + 1)).alias("span")).distinct()
    touched = stored.withColumn("span", span).join(near, ["ip", "span"], "left_semi")
    detections = pane_detections(touched, rule, times="requests")
    return detections.withColumn("marked_at", F.timestamp_micros(F.lit(marked_at)))


def apply_rule(spark: SparkSession, counts: str | Store, lookup: str | Store, rule: Rule) -> None:
    """Put the lookup that a rule gives for all stored counts in the place of what the
    lookup store holds. Readers see the old entries until the new ones are complete. The
    job that writes the store must have stopped; start it again with the same rule."""
    replace_rows(lookup_rows(counted_detections(spark, counts, rule), rule.ttl), lookup)


def counted_detections(spark: SparkSession, counts: str | Store, rule: Rule = SPEC) -> DataFrame:
    """Every window and address above the limit, by the stored counts."""
    return pane_detections(read_batches(spark, counts, COUNTS_SCHEMA), rule, times="requests")
