"""The bot history: a time-stamped mark each time an IP is (re)flagged, keyed by
(ip, marked_at), never expiring.

Deduplication always shuffles on the full key (ip, marked_at), and per-IP
aggregates run after it with partial aggregation, so an address with a third of
all marks is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import ceil_to_day


def stamp_detections(detections: DataFrame, clock: Column | None = None) -> DataFrame:
    """Detections to history marks: keep ip, drop window and count, stamp
    `clock` (default: the processing time, one value per run or micro-batch).
    Nothing is deduplicated."""
    stamp = F.current_timestamp() if clock is None else clock
    return detections.select("ip", stamp.alias("marked_at"))


def day_clock(end_col: str = "window_end") -> Column:
    """A deterministic clock for replays: the window end rounded up to the next
    00:00:00 UTC (unchanged when already at midnight)."""
    return F.timestamp_seconds(ceil_to_day(F.unix_seconds(F.col(end_col))))


def upsert_history(marks: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge marks into a stored history so each (ip, marked_at) is held once;
    merging the same marks again changes nothing. Marks with a null IP are not
    stored."""
    merged = marks.select("ip", "marked_at").where(F.col("ip").isNotNull())
    if existing is not None:
        merged = existing.select("ip", "marked_at").unionByName(merged)
    return merged.dropDuplicates(["ip", "marked_at"])


def history_entries(history: DataFrame) -> DataFrame:
    """The store's entries: distinct (ip, marked_at)."""
    return history.select("ip", "marked_at").dropDuplicates(["ip", "marked_at"])


def history_total(history: DataFrame) -> DataFrame:
    """One row: the number of distinct (ip, marked_at) entries (marks, not
    IPs); 0 for an empty store."""
    return history_entries(history).agg(F.count(F.lit(1)).alias("total"))


def history_timeline(history: DataFrame) -> DataFrame:
    """Entries grouped by IP (ascending UTF-8 bytes) in ascending mark time.

    Range partitioning on (ip, marked_at) can split one hot IP over several
    tasks, which hash partitioning on ip could not. It brings equal entries
    together too, so one shuffle serves both the deduplication and the sort.
    """
    ranged = history.repartitionByRange("ip", "marked_at")
    return history_entries(ranged).orderBy("ip", "marked_at")


def history_for_ip(history: DataFrame, ip: str) -> DataFrame:
    """One IP's marks (exact match) in ascending time."""
    one = history.where(F.col("ip") == F.lit(ip)).select("ip", "marked_at")
    return one.dropDuplicates(["marked_at"]).orderBy("marked_at")


def history_counts_per_ip(history: DataFrame) -> DataFrame:
    """Per IP: number of distinct marks, first and last mark."""
    return (
        history_entries(history)
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("marks"),
            F.min("marked_at").alias("first_marked_at"),
            F.max("marked_at").alias("last_marked_at"),
        )
    )


def store_reconciliation(lookup_ips: DataFrame, history_ips: DataFrame) -> DataFrame:
    """IPs present in exactly one of two sets: side is "lookup_only" or
    "history_only".

    A union and one grouping by IP rather than a full outer join: each side is
    reduced on the map side first, so a hot IP costs one row per task.
    """
    tagged = lookup_ips.select("ip", F.lit(1).alias("_l"), F.lit(0).alias("_h")).unionByName(
        history_ips.select("ip", F.lit(0).alias("_l"), F.lit(1).alias("_h"))
    )
    seen = tagged.groupBy("ip").agg(F.max("_l").alias("_l"), F.max("_h").alias("_h"))
    return seen.where(F.col("_l") != F.col("_h")).select(
        "ip", F.when(F.col("_l") == 1, F.lit("lookup_only")).otherwise(F.lit("history_only")).alias("side")
    )
