"""Jobs over dumps of the two result stores: the key-value store holding the
active-bot lookup (`kv_snapshot`) and the bot history (`bot_marks`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.times import TimeLike, ts_lit
from ratewatch.model import BOT_KEY_PREFIX
from ratewatch.operators import history, lookup, periods
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.stores import (
    BATCH_COLUMN,
    merge_batches,
    next_batch,
    read_batches,
    replace_rows,
    write_batch,
)
from ratewatch.sources.tables import read_table


def _kv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_snapshot")


def _marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bot_marks")


# Reading at 2026-03-03 23:55:00 UTC.
LIST_ACTIVE_BOTS_SQL = """
SELECT DISTINCT substr(kv_key, 6) AS ip FROM kv_snapshot
WHERE starts_with(kv_key, 'bots:')
  AND written_at <= TIMESTAMPTZ '2026-03-03 23:55:00+00'
  AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-03 23:55:00+00')"""


def list_active_bots(
    spark: SparkSession,
    folder: str,
    as_of: TimeLike = "2026-03-03T23:55:00+00:00",
    prefix: str = BOT_KEY_PREFIX,
) -> DataFrame:
    """The IPs the lookup holds live at `as_of`, key prefix stripped."""
    return lookup.list_active_bots(_kv(spark, folder), as_of, prefix)


PURGE_EXPIRED_LOOKUP_SQL = """
SELECT kv_key, "window", "count", expires_at, written_at FROM kv_snapshot
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-04 00:00:00+00'"""


def purge_expired_lookup(
    spark: SparkSession,
    folder: str,
    as_of: TimeLike = "2026-03-04T00:00:00+00:00",
    store: str | None = None,
) -> DataFrame:
    """Remove keys expired at `as_of` from the lookup dump and write the rest to a
    store, in place of what it held. Without a store, a new one is made."""
    store = store or join_path(new_run_dir(spark, "lookup"), "store")
    purged = lookup.purge_expired_lookup(_kv(spark, folder), as_of)
    replace_rows(purged, store)
    return read_batches(spark, store, purged.schema).drop(BATCH_COLUMN)


HISTORY_TOTAL_SQL = "SELECT count(*) AS total FROM (SELECT DISTINCT ip, marked_at FROM bot_marks) AS h"


def history_total(spark: SparkSession, folder: str) -> DataFrame:
    """The number of entries in the history store."""
    return history.history_total(_marks(spark, folder))


HISTORY_TIMELINE_SQL = """
SELECT DISTINCT ip, marked_at FROM bot_marks ORDER BY ip, marked_at"""


def history_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The history stored grouped by IP in ascending mark time, and read back in
    that order."""
    laid_out = history.history_timeline(_marks(spark, folder))
    target = join_path(new_run_dir(spark, "history"), "timeline")
    laid_out.write.parquet(target)
    return spark.read.schema(laid_out.schema).parquet(target).orderBy("ip", "marked_at")


HISTORY_COUNTS_PER_IP_SQL = """
SELECT ip, count(*) AS marks, min(marked_at) AS first_marked_at, max(marked_at) AS last_marked_at
FROM (SELECT DISTINCT ip, marked_at FROM bot_marks) AS h
GROUP BY ip"""


def history_counts_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Per IP: distinct marks, first and last mark."""
    return history.history_counts_per_ip(_marks(spark, folder))


HISTORY_FOR_IP_SQL = """
SELECT DISTINCT ip, marked_at FROM bot_marks WHERE ip = '172.16.40.7' ORDER BY marked_at"""


def history_for_ip(spark: SparkSession, folder: str, ip: str = "172.16.40.7") -> DataFrame:
    """One IP's marks in ascending time."""
    return history.history_for_ip(_marks(spark, folder), ip)


STORE_RECONCILIATION_SQL = """
WITH l AS (
  SELECT DISTINCT substr(kv_key, 6) AS ip FROM kv_snapshot
  WHERE starts_with(kv_key, 'bots:')
    AND written_at <= TIMESTAMPTZ '2026-03-04 00:00:00+00'
    AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-04 00:00:00+00')
), h AS (
  SELECT DISTINCT ip FROM bot_marks WHERE marked_at <= TIMESTAMPTZ '2026-03-04 00:00:00+00'
)
SELECT coalesce(l.ip, h.ip) AS ip, CASE WHEN h.ip IS NULL THEN 'lookup_only' ELSE 'history_only' END AS side
FROM l FULL OUTER JOIN h ON l.ip = h.ip
WHERE l.ip IS NULL OR h.ip IS NULL"""


def store_reconciliation(
    spark: SparkSession, folder: str, as_of: TimeLike = "2026-03-04T00:00:00+00:00"
) -> DataFrame:
    """IPs live in the lookup but absent from the history, or the reverse."""
    live = lookup.list_active_bots(_kv(spark, folder), as_of)
    marked = _marks(spark, folder).where(F.col("marked_at") <= ts_lit(as_of)).select("ip")
    return history.store_reconciliation(live, marked)


def distinct_bots_by_period(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """How many different bots were marked per hour, per day and over all, by the
    summaries that a store holds once those of the exported history are added to it.
    Without a store, a new one is made."""
    store = store or join_path(new_run_dir(spark, "hourly-bots"), "store")
    marks = read_table(spark, folder, "bot_marks")
    write_batch(periods.hourly_summaries(marks), store, next_batch(spark, store))
    merge_batches(spark, store, periods.SUMMARY_SCHEMA, keep=lambda rows: periods.united(rows, BATCH_COLUMN))
    return periods.distinct_bots(read_batches(spark, store, periods.SUMMARY_SCHEMA))
