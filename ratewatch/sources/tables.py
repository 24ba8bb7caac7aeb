"""Readers for the tables the jobs start from, each with a declared schema.

Tables are Parquet files named `<table>.parquet` in one folder. Declaring the
schema keeps types stable across files and lets the scan read only the columns
a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewatch.model import (
    EVENT_SCHEMA,
    HISTORY_SCHEMA,
    LOG_RECORD_SCHEMA,
    LOOKUP_KV_SCHEMA,
    RULE_PROFILE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from ratewatch.sources.storage import is_folder, join_path

# The shared activity table: one row per user event, times as UTC wall clock.
SHARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Decoded requests with the number of the delivery each came in.
DELIVERY_SCHEMA = T.StructType([T.StructField("delivery", T.IntegerType()), *EVENT_SCHEMA.fields])

SCHEMAS = {
    "event_log": LOG_RECORD_SCHEMA,
    "request_events": EVENT_SCHEMA,
    "request_deliveries": DELIVERY_SCHEMA,
    "submissions": SUBMISSION_SCHEMA,
    "bot_marks": HISTORY_SCHEMA,
    "kv_snapshot": LOOKUP_KV_SCHEMA,
    "rule_profiles": RULE_PROFILE_SCHEMA,
    "events": SHARED_EVENTS_SCHEMA,
}


@dataclass(frozen=True)
class Source:
    """A readable dataset: a Spark format, a path (or topic) and reader options."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def table(cls, spark: SparkSession, folder: str, name: str) -> Source:
        """`<name>.parquet` in a folder, for a batch or a stream. It may be a
        folder of part files or a single file; a stream can't watch a file, so
        it watches the parent folder for that name."""
        path = table_path(folder, name)
        if is_folder(spark, path):
            return cls(path)
        return cls(folder, "parquet", {"pathGlobFilter": f"{name}.parquet"})

    @classmethod
    def folder(cls, path: str, **options: str) -> Source:
        return cls(path, "parquet", dict(options))


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the known tables, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    """One of the known tables as a file stream: every file present is one
    delivery, later files are later micro-batches."""
    source = Source.table(spark, folder, name)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**source.options, **options)
        .parquet(source.path)
    )
