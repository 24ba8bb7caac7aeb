"""The event log: reading it as a batch or a stream, and appending records to it.

With the Kafka connector on the classpath, `Source(topic, "kafka", {...})`
reads and writes the topic itself (from the earliest offset, with no rate
limit). Without it, the log is a Parquet folder with the same record columns,
laid out by log partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.model import LOG_RECORD_SCHEMA
from ratewatch.sources.storage import is_folder
from ratewatch.sources.tables import Source

LOG_COLUMNS = [f.name for f in LOG_RECORD_SCHEMA.fields]
DEFAULT_LOG_PARTITIONS = 6
DEFAULT_TOPIC = "events"


def read_event_log(spark: SparkSession, source: Source, streaming: bool = False) -> DataFrame:
    """Log records key, value, topic, partition, offset, timestamp, from the
    earliest record, every row as stored (null keys and values and repeated
    rows included).

    The schema is declared, never inferred. A stream needs a checkpoint location
    on its sink to resume where it stopped.
    """
    reader = spark.readStream if streaming else spark.read
    if source.format == "kafka":
        options = {"subscribe": source.path, "startingOffsets": "earliest", **source.options}
        if not streaming:
            options.setdefault("endingOffsets", "latest")
        return reader.format("kafka").options(**options).load().select(*LOG_COLUMNS)
    return reader.schema(LOG_RECORD_SCHEMA).format(source.format).options(**source.options).load(source.path)


def log_partition(partitions: int) -> F.Column:
    """The log partition of a record: a hash of its key, so all records of one
    key share a partition. Records without a key are spread by their value."""
    n = F.lit(int(partitions))
    return F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), n)).otherwise(
        F.pmod(F.xxhash64("value"), n)
    ).cast("int")


def publish_events(
    records: DataFrame,
    target: Source,
    partitions: int = DEFAULT_LOG_PARTITIONS,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Append keyed records (key, value and any extra columns) to the log and
    return what was appended, with the log partition of each record.

    A Parquet log is written as one folder per log partition with no shuffle:
    each task writes its rows straight into the partition folders. Offsets follow
    the greatest one stored. They are unique and ascending, with gaps between
    what different tasks wrote. One writer may append at a time.
    """
    if target.format == "kafka":
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("topic", target.path)
            .options(**target.options)
            .save()
        )
        return records
    staged = records.withColumn("partition", log_partition(partitions))
    last = None
    if is_folder(records.sparkSession, target.path):
        last = read_event_log(records.sparkSession, target).agg(F.max("offset")).first()[0]
    out = staged.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        *[c for c in records.columns if c not in ("key", "value")],
    )
    out.write.mode("append").partitionBy("partition").format(target.format).options(
        **target.options
    ).save(target.path)
    return staged
