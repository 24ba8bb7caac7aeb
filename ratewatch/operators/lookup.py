"""The active-bot lookup: one entry per flagged IP, its latest violating window,
and an expiry after which the IP is released.

Expiry runs on event time: an entry expires `ttl` seconds after the end of the
IP's latest violating window, so a replay of the same events gives the same
answer. Aggregations here group by IP; each is preceded by a partial
aggregation on the map side, so a hot address sends one row per map task, not
one per detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.times import TimeLike, ts_lit
from ratewatch.model import BOT_KEY_PREFIX


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(int(n)))


def latest_per_ip(detections: DataFrame) -> DataFrame:
    """Each non-null IP's detection with the greatest window end (then the
    highest count): ip, window_start, window_end, count."""
    latest = (
        detections.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max(F.struct("window_end", "count", "window_start")).alias("_l"))
    )
    return latest.select("ip", "_l.window_start", "_l.window_end", "_l.count")


def with_expiry(entries: DataFrame, ttl: int, end_col: str = "window_end") -> DataFrame:
    """Add expires_at = window end + ttl seconds."""
    return entries.withColumn("expires_at", F.col(end_col) + _seconds(ttl))


def active_bots(detections: DataFrame, ttl: int, as_of: TimeLike) -> DataFrame:
    """IPs still listed at `as_of`: their latest window end plus the TTL is later
    than `as_of`. Returns ip, last_window_end, expires_at.

    Detections must come from events at or before `as_of`
    (see `detect.events_until`), or a later event could list an IP early.
    """
    latest = (
        detections.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max("window_end").alias("last_window_end"))
    )
    listed = with_expiry(latest, ttl, "last_window_end")
    return listed.where(F.col("expires_at") > ts_lit(as_of))


def released_bots(detections: DataFrame, ttl: int, as_of: TimeLike) -> DataFrame:
    """IPs flagged before `as_of` whose quiet period has already passed: the
    latest window end plus the TTL is at or before `as_of`. Returns ip,
    released_at."""
    latest = (
        detections.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max("window_end").alias("_last"))
    )
    released = latest.select("ip", (F.col("_last") + _seconds(ttl)).alias("released_at"))
    return released.where(F.col("released_at") <= ts_lit(as_of))


def flagged_ip_summary(detections: DataFrame) -> DataFrame:
    """Per flagged non-null IP: number of violating windows, first window start,
    last window end and peak count."""
    return (
        detections.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("violating_windows"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_end").alias("last_window_end"),
            F.max("count").alias("max_count"),
        )
    )


def live_keys(lookup: DataFrame, as_of: TimeLike) -> DataFrame:
    """Rows of a key-value dump that a reader at `as_of` sees: written at or
    before it and not yet expired (a null expiry never expires)."""
    t = ts_lit(as_of)
    return lookup.where(
        (F.col("written_at") <= t) & (F.col("expires_at").isNull() | (F.col("expires_at") > t))
    )


def list_active_bots(lookup: DataFrame, as_of: TimeLike, prefix: str = BOT_KEY_PREFIX) -> DataFrame:
    """The IPs the lookup holds live at `as_of`: keys that start with `prefix`
    (exactly, case-sensitively), prefix stripped, the rest unchanged. One row per
    distinct IP."""
    live = live_keys(lookup, as_of).where(F.col("kv_key").startswith(F.lit(prefix)))
    ips = live.select(F.expr(f"substr(kv_key, {len(prefix) + 1})").alias("ip"))
    return ips.distinct()


def lookup_entries(latest: DataFrame, ttl: int, prefix: str = BOT_KEY_PREFIX) -> DataFrame:
    """Latest detections as key-value rows: kv_key = prefix + ip, the window,
    count and expires_at = window end + ttl."""
    return latest.where(F.col("ip").isNotNull()).select(
        F.concat(F.lit(prefix), F.col("ip")).alias("kv_key"),
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        F.col("count"),
        (F.col("window_end") + _seconds(ttl)).alias("expires_at"),
    )


def merge_active_lookup(
    lookup: DataFrame, entries: DataFrame, written_at: Column | None = None
) -> DataFrame:
    """Upsert lookup entries into a key-value dump.

    A key with a new entry takes its window, count and expiry and is stamped with
    `written_at` (default: the run's processing time); every other row, other
    prefixes and expired keys included, is kept unchanged. One row per kv_key.
    One grouping of both tables by key prefers the new row, so each is read once.
    """
    stamp = F.current_timestamp() if written_at is None else written_at
    new = entries.select("kv_key", "window", "count", "expires_at", stamp.alias("written_at"))
    values = F.struct(*[c for c in new.columns if c != "kv_key"]).alias("row")
    both = lookup.select("kv_key", values, F.lit(0).alias("age")).union(
        new.select("kv_key", values, F.lit(1))
    )
    return both.groupBy("kv_key").agg(F.max_by("row", "age").alias("row")).select("kv_key", "row.*")


def purge_expired_lookup(lookup: DataFrame, as_of: TimeLike) -> DataFrame:
    """Drop keys whose expiry is at or before `as_of`, whatever their prefix; a
    null expiry never expires."""
    t = ts_lit(as_of)
    return lookup.where(F.col("expires_at").isNull() | (F.col("expires_at") > t))
