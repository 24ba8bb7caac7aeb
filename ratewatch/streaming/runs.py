"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratewatch.model import Rule
from ratewatch.operators.detect import seconds_ahead
from ratewatch.sources.storage import join_path

# Run until every record present at the start is processed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of `DataStreamWriter.trigger`,
    e.g. {"availableNow": True} or {"processingTime": "5 seconds"}."""
    return writer.trigger(**(trigger or AVAILABLE_NOW))


# Window state can outgrow the JVM heap: keep it in RocksDB. Counting its rows would
# double the reads of each write.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SAVE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

#: So many rows of a first delivery share a state partition, on average.
ROWS_PER_STATE_PARTITION = 500_000


def state_width(delivery: DataFrame) -> int:
    """The state partitions for a stream that starts with these rows as one delivery:
    the more rows, the more partitions, so that the memory of a task stays the same. At
    least the session's shuffle width."""
    least = int(delivery.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-delivery.count() // ROWS_PER_STATE_PARTITION))


#: Into how many tasks Spark divides the files of a table at least.
READING_TASKS = "spark.sql.files.minPartitionNum"


def run_delivery(
    delivery: DataFrame, begin: Callable[[int], StreamingQuery], timeout_seconds: float | None = None
) -> StreamingQuery:
    """Run a query over these rows as one delivery until it is done. `begin` starts it with
    the given number of state partitions.

    A task that reads the rows counts them in memory before they are sent on. So the more
    rows, the more tasks read them, as with the state. A stream's files are divided by the
    session's settings at the time of each micro-batch, not those it was started with."""
    spark, width = delivery.sparkSession, state_width(delivery)
    least = int(spark.conf.get(READING_TASKS, None) or spark.sparkContext.defaultParallelism)
    with settings(spark, {READING_TASKS: str(max(least, width))}):
        return finish(begin(width), timeout_seconds)


def start(
    spark, writer: DataStreamWriter, trigger: dict | None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its state in RocksDB. `state_partitions` sets its
    shuffle width, by default the session's, which is also the number of its
    state partitions; a query keeps the width it was first started with (it is
    stored in the checkpoint), so size it for the peak (see `state_width`).

    A query that goes on saves only the changes of each micro-batch. One that stops when
    it has read what is there saves its state whole, or each later run would first repeat
    the changes of all runs before it."""
    goes_on = bool(trigger) and not trigger.keys() & {"availableNow", "once"}
    saved = {SAVE_CHANGES: str(goes_on).lower()}
    width = {"spark.sql.shuffle.partitions": str(int(state_partitions))} if state_partitions else {}
    with settings(spark, ROCKSDB_STATE | saved | width):
        return with_trigger(writer, trigger).start()


def still_open(windows: DataFrame, checkpoint: str, batch_id: int | None, rule: Rule) -> DataFrame:
    """The windows that a micro-batch of a detection stream may still change: those that
    end after the watermark of the batch before it, by which Spark tells late rows. The
    checkpoint keeps the watermark of each batch. Without a number, the windows that the
    next run may change."""
    if batch_id == 0:
        return windows
    batches = "offsets" if batch_id is None else f"offsets/{batch_id - 1}"
    text = windows.sparkSession.read.text(join_path(checkpoint, batches))
    watermark = F.max(F.get_json_object("value", "$.batchWatermarkMs").cast("long"))
    passed = text.agg(watermark).first()[0] or 0
    return windows.where(F.unix_millis("window_end") + 1000 * seconds_ahead(rule) > passed)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Session settings for what starts inside the block."""
    old = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a query that processes what is available and stops; re-raise
    its failure. With a timeout, a query still running after it is stopped and
    reported as an error."""
    done = query.awaitTermination(timeout_seconds)
    if not done and query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {failure}")
    return query
