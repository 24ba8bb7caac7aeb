"""The result stores: the active-bot lookup, the bot history, the event archive,
and logs of what a stream emitted.

A store kept as files has no keyed upsert, and a micro-batch may run twice after
a failure. So each micro-batch writes its own `batch=<id>` folder, and a retried
batch replaces the folder its earlier attempt wrote instead of adding to it. Keys
are resolved when the store is read.

Many small batches make a store slow to read, and a keyed store would keep every
superseded row. So neighbouring batches are merged (see `segments`), keeping one row
per key. A job that writes a store does so as it runs, with `Upkeep`; `merge_batches`
does it once for a store at rest.

A store without a path is one that its connector finds by the options, such as a
key-value service or a database. Batches are appended to it as they are, and it
resolves the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.model import EVENT_SCHEMA, HISTORY_SCHEMA
from ratewatch.sources.segments import (
    Segment,
    due,
    finished,
    is_complete,
    live_segments,
    merged_name,
    small_runs,
)
from ratewatch.sources.storage import join_path, remove_folder

BATCH_COLUMN = "batch"

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

DETECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


ARCHIVE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])


@dataclass(frozen=True)
class Store:
    """Where results go: a Spark format with its options, handed on unchanged,
    and the folder of a store kept as files."""

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, store: str | Store) -> Store:
        """A plain path is a Parquet store."""
        return cls(store) if isinstance(store, str) else store


def batch_folder(path: str, batch_id: int) -> str:
    return join_path(path, f"{BATCH_COLUMN}={int(batch_id)}")


def write_batch(rows: DataFrame, store: str | Store, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into its own folder, split by the columns
    `by`, replacing any earlier attempt of the same batch; or append them to a
    store without a path."""
    store = Store.of(store)
    writer = rows.write.format(store.format).options(**store.options)
    if store.path is None:
        writer.mode("append").save()
    else:
        writer.mode("overwrite").partitionBy(*by).save(batch_folder(store.path, batch_id))


def next_batch(spark: SparkSession, store: str | Store) -> int:
    """The number after the last batch of a store kept as files; 0 for a new one."""
    return max((s.last for s in live_segments(spark, Store.of(store).path)), default=-1) + 1


def drop_batch(spark: SparkSession, store: str | Store, batch_id: int) -> None:
    """Remove the folder of a batch that the caller itself wrote in this run."""
    path = Store.of(store).path
    if path is not None:
        remove_folder(spark, batch_folder(path, batch_id))


#: What a merge keeps of the rows that it reads, each with its batch number.
Keep = Callable[[DataFrame], DataFrame]


def latest_entries(rows: DataFrame) -> DataFrame:
    """Of lookup entries, per IP the one with the latest window end, then the highest
    count."""
    fields = ["window_end", "count", "window_start", "expires_at", BATCH_COLUMN]
    latest = rows.groupBy("ip").agg(F.max(F.struct(*fields)).alias("_l"))
    return latest.select("ip", "_l.window_start", "_l.window_end", "_l.count", "_l.expires_at", f"_l.{BATCH_COLUMN}")


def unexpired(present: Column | None = None) -> Keep:
    """Latest entries without those that expired by the present, which is by default
    the latest window end among them."""

    def keep(rows: DataFrame) -> DataFrame:
        latest_end = lambda: rows.agg(F.max(F.unix_micros("window_end"))).first()[0]
        now = F.timestamp_micros(F.lit(latest_end())) if present is None else present
        return latest_entries(rows).where(F.col("expires_at") > now)

    return keep


def distinct_marks(rows: DataFrame) -> DataFrame:
    """Each mark once, with the last batch that holds it."""
    return rows.groupBy("ip", "marked_at").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def read_segments(
    spark: SparkSession, store: Store, schema: T.StructType, segments: Sequence[Segment]
) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    reader = lambda: spark.read.schema(with_batch).format(store.format).options(**store.options)
    parts = [reader().load(join_path(store.path, s.name)) for s in segments if not s.is_batch]
    batches = [join_path(store.path, s.name) for s in segments if s.is_batch]
    if batches:
        parts.append(reader().option("basePath", store.path).load(batches))
    parts = parts or [spark.createDataFrame([], with_batch)]
    return reduce(DataFrame.union, (part.select(*with_batch.names) for part in parts))


def read_batches(spark: SparkSession, store: str | Store, schema: T.StructType) -> DataFrame:
    """All rows of a store kept as files, with their batch number; empty if none yet."""
    store = Store.of(store)
    return read_segments(spark, store, schema, live_segments(spark, store.path))


def write_merged(rows: DataFrame, store: Store, first: int, last: int, by: Sequence[str] = ()) -> str:
    """Write the merged rows of some batches in files whose number follows from the
    size of the data; gives the folder's name."""
    name = merged_name(rows.sparkSession, store.path, first, last)
    evenly = rows.hint("rebalance", *map(F.col, by))
    writer = evenly.write.format(store.format).options(**store.options)
    writer.partitionBy(*by).save(join_path(store.path, name))
    return name


def merge_segments(
    spark: SparkSession,
    store: Store,
    schema: T.StructType,
    segments: Sequence[Segment],
    by: Sequence[str] = (),
    keep: Keep | None = None,
) -> str:
    rows = read_segments(spark, store, schema, segments)
    return write_merged(keep(rows) if keep else rows, store, segments[0].first, segments[-1].last, by)


def merge_batches(
    spark: SparkSession,
    store: str | Store,
    schema: T.StructType,
    by: Sequence[str] = (),
    keep: Keep | None = None,
    whole: bool = False,
) -> None:
    """Merge the files of all finished batches, but for segments of full size, which
    stay as they are unless `whole` is set: only then does `keep` see all rows with
    one key together. A batch that is being written, and those after it, stay too. One
    merge may run at a time. Replaced files are left to the store's retention."""
    store = Store.of(store)
    done = finished(spark, store.path, live_segments(spark, store.path))
    for run in [done] if whole and done else small_runs(spark, store.path, done):
        if len(run) > 1 or run[0].is_batch or whole:
            merge_segments(spark, store, schema, run, by, keep)


class Upkeep:
    """Keeps a store small while one job writes it. Call `after` when a batch is
    written. All earlier batches are committed by then, and some may be merged.

    Folders that a merge replaces are removed at the merge after it, so readers that
    found them have time to finish; only folders that this object saw being written are
    removed, none of an earlier run."""

    def __init__(
        self,
        spark: SparkSession,
        store: str | Store,
        schema: T.StructType,
        by: Sequence[str] = (),
        keep: Keep | None = None,
    ):
        self.spark, self.store, self.schema, self.by, self.keep = spark, Store.of(store), schema, by, keep
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def after(self, batch_id: int) -> None:
        path = self.store.path
        if path is None:  # its connector resolves the keys
            return
        self.wrote(batch_id)
        earlier = [s for s in live_segments(self.spark, path) if s.last < batch_id]
        chosen = due(self.spark, path, finished(self.spark, path, earlier))
        if chosen:
            merged = merge_segments(self.spark, self.store, self.schema, chosen, self.by, self.keep)
            self.remove_replaced()
            self.replaced = [s.name for s in chosen if s.name in self.made]
            self.made.add(merged)

    def wrote(self, batch_id: int) -> None:
        self.made.add(f"{BATCH_COLUMN}={int(batch_id)}")

    def settle(self) -> None:
        """Merge all batches of a store that no one writes or reads at the moment, and
        remove what that replaced."""
        merge_batches(self.spark, self.store, self.schema, self.by, self.keep, whole=True)
        live = {s.name for s in live_segments(self.spark, self.store.path)}
        self.replaced = sorted(self.made - live)
        self.remove_replaced()

    def remove_replaced(self) -> None:
        for name in self.replaced:
            remove_folder(self.spark, join_path(self.store.path, name))
            self.made.discard(name)
        self.replaced = []


def replace_rows(rows: DataFrame, store: str | Store) -> None:
    """Put these rows in the place of all that a store holds. They may be
    computed from its present rows. No batch may be under way meanwhile."""
    store = Store.of(store)
    held = live_segments(rows.sparkSession, store.path)
    first, last = (held[0].first, held[-1].last) if held else (-1, -1)
    write_merged(rows.withColumn(BATCH_COLUMN, F.lit(last).cast("long")), store, first, last)


def read_lookup(spark: SparkSession, store: str | Store) -> DataFrame:
    """The lookup as of its last batch: per IP, the entry with the latest window
    end (then the highest count) over all batches."""
    return latest_entries(read_batches(spark, store, LOOKUP_SCHEMA)).drop(BATCH_COLUMN)


def read_snapshot_lookup(spark: SparkSession, store: str | Store) -> DataFrame:
    """A lookup that each batch writes whole: the newest batch's rows."""
    return read_last_batch(spark, store, LOOKUP_SCHEMA)


def read_history(spark: SparkSession, store: str | Store, since_batch: int | None = None) -> DataFrame:
    """History entries, one per (ip, marked_at). With `since_batch`, only the
    marks written by that batch and later."""
    rows = read_batches(spark, store, HISTORY_SCHEMA)
    if since_batch is not None:
        rows = rows.where(F.col(BATCH_COLUMN) >= since_batch)
    return rows.select("ip", "marked_at").dropDuplicates(["ip", "marked_at"])


def import_history(marks: DataFrame, store: str | Store, batch_id: int = -1) -> None:
    """Load existing history rows into a store under a batch number below any
    stream batch, deduplicated."""
    write_batch(marks.select("ip", "marked_at").dropDuplicates(["ip", "marked_at"]), store, batch_id)


def read_emitted(spark: SparkSession, store: str | Store) -> DataFrame:
    """Detections a stream emitted in update mode, resolved to the latest row
    per (window, ip): counts only rise, so the highest count is the last."""
    rows = read_batches(spark, store, DETECTIONS_SCHEMA)
    return rows.groupBy("window_start", "window_end", "ip").agg(F.max("count").alias("count"))


def read_archive(spark: SparkSession, archive: str | Store) -> DataFrame:
    """Every archived event; a filter on event_date reads those dates' files only."""
    return read_batches(spark, archive, ARCHIVE_SCHEMA).select(*ARCHIVE_SCHEMA.names)


def merge_archive(spark: SparkSession, archive: str | Store) -> None:
    """Merge the small files of each event date (see `merge_batches`)."""
    merge_batches(spark, archive, ARCHIVE_SCHEMA, ["event_date"])


def files_per_date(archived: DataFrame) -> DataFrame:
    """(event_date, records, files) of the archive as a reader sees it."""
    per_file = archived.groupBy("event_date", F.input_file_name().alias("file")).count()
    return per_file.groupBy("event_date").agg(
        F.sum("count").alias("records"), F.count("*").alias("files")
    )


def read_last_batch(
    spark: SparkSession, store: str | Store, schema: T.StructType = DETECTIONS_SCHEMA
) -> DataFrame:
    """The rows of the newest finished batch (complete-mode output); earlier
    ones are not read."""
    store = Store.of(store)
    newest_first = reversed([s for s in live_segments(spark, store.path) if s.is_batch])
    last = next((s for s in newest_first if is_complete(spark, join_path(store.path, s.name))), None)
    return read_segments(spark, store, schema, [last] if last else []).select(*schema.names)
