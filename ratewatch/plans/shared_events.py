"""The detector run over the shared activity table (`events`: event_id, ts,
user_id, event_type, ...), adapted to IP-keyed events.

Each user id becomes one address in 10.0.0.0/8 and each row one request at its
timestamp, read as UTC wall-clock time. Users there send about two events a
day, so the sparse profile applies: 10-hour windows every hour, more than 3
events, released after two quiet days. Window bounds are returned as BIGINT
epoch seconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.columns import adapted_ip, epoch_of_wallclock
from ratewatch.functions.times import TimeLike, to_epoch_seconds
from ratewatch.model import SPARSE, Rule
from ratewatch.operators import detect, history, lookup
from ratewatch.sources.tables import read_table

DEFAULT_AS_OF = 1705708800  # 2024-01-20 00:00:00 UTC


def wallclock(epoch: int) -> Column:
    """An epoch second as UTC wall-clock time."""
    return F.lit(f"{datetime.fromtimestamp(epoch, timezone.utc):%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")


def adapted_events(
    spark: SparkSession, folder: str, until: int | None = None, last: int | None = None
) -> DataFrame:
    """The shared table as detector input: ip, action, epochSeconds. With
    `until`, only events at or before that second, and with `last` only those of
    the last so many seconds; both are tested on `ts`, so they reach the scan."""
    rows = read_table(spark, folder, "events")
    if until is not None:
        rows = rows.where(F.col("ts") < wallclock(until + 1))
        if last is not None:
            rows = rows.where(F.col("ts") >= wallclock(until - last + 1))
    return rows.select(
        adapted_ip("user_id").alias("ip"),
        F.col("event_type").alias("action"),
        epoch_of_wallclock("ts").alias("epochSeconds"),
    )


def _in_seconds(rows: DataFrame, count_name: str = "event_count") -> DataFrame:
    return rows.select(
        "ip",
        F.unix_seconds("window_start").alias("window_start"),
        F.unix_seconds("window_end").alias("window_end"),
        F.col("count").alias(count_name),
    )


_EVENTS = """
  SELECT '10.' || (user_id // 65536 % 256) || '.' || (user_id // 256 % 256) || '.' || (user_id % 256) AS ip,
         epoch_us(ts) // 1000000 AS e
  FROM events WHERE ts IS NOT NULL"""

_WINDOWS = f"""
  SELECT ip, e, e - (((e % 3600) + 3600) % 3600) - k * 3600 AS window_start
  FROM ({_EVENTS}) AS ev, range(10) AS r(k)"""

WINDOW_COUNTS_SPARSE_SQL = f"""
SELECT ip, window_start, window_start + 36000 AS window_end, count(*) AS event_count
FROM ({_WINDOWS}) AS w
WHERE e < window_start + 36000
GROUP BY ip, window_start"""

DETECTIONS_SPARSE_SQL = WINDOW_COUNTS_SPARSE_SQL + "\nHAVING count(*) > 3"


def window_counts(spark: SparkSession, folder: str, rule: Rule = SPARSE) -> DataFrame:
    """Events per adapted IP in 10-hour windows sliding by 1 hour, no threshold."""
    timed = detect.timed_events(adapted_events(spark, folder))
    return _in_seconds(detect.window_counts(timed, rule.window, rule.slide))


def detections(spark: SparkSession, folder: str, rule: Rule = SPARSE) -> DataFrame:
    """Adapted IPs with more than 3 events in a 10-hour window sliding by 1 hour."""
    return _in_seconds(detect.detect_bots(adapted_events(spark, folder), rule))


TUMBLING_DAILY_SQL = f"""
SELECT ip, window_start, window_start + 86400 AS window_end, count(*) AS event_count
FROM (SELECT ip, e - (((e % 86400) + 86400) % 86400) AS window_start FROM ({_EVENTS}) AS ev) AS w
GROUP BY ip, window_start
HAVING count(*) > 5"""


def tumbling_daily_detections(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    """Adapted IPs with more than `threshold` events in one UTC calendar day."""
    rule = Rule(86400, 86400, threshold, SPARSE.ttl, SPARSE.lateness)
    return _in_seconds(detect.detect_bots(adapted_events(spark, folder), rule))


LATEST_PER_IP_SPARSE_SQL = f"""
SELECT ip, window_start, window_end, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY window_end DESC) AS rn
  FROM ({DETECTIONS_SPARSE_SQL}) AS d WHERE ip IS NOT NULL
) AS ranked WHERE rn = 1"""


def latest_per_ip(spark: SparkSession, folder: str, rule: Rule = SPARSE) -> DataFrame:
    """One lookup entry per adapted IP ever flagged: its latest violating window."""
    latest = lookup.latest_per_ip(detect.detect_bots(adapted_events(spark, folder), rule))
    return _in_seconds(latest)


def _detections_until(
    spark: SparkSession, folder: str, as_of: TimeLike, rule: Rule, last: int | None = None
) -> DataFrame:
    seen = adapted_events(spark, folder, to_epoch_seconds(as_of), last)
    return detect.detect_bots(seen.where(F.col("ip").isNotNull()), rule)


_DETECTIONS_UNTIL_AS_OF = f"""
SELECT ip, window_start, window_start + 36000 AS window_end
FROM ({_WINDOWS}) AS w
WHERE e < window_start + 36000 AND e <= 1705708800 AND ip IS NOT NULL
GROUP BY ip, window_start
HAVING count(*) > 3"""

ACTIVE_BOTS_SPARSE_SQL = f"""
SELECT ip, max(window_end) AS last_window_end, max(window_end) + 172800 AS expires_at
FROM ({_DETECTIONS_UNTIL_AS_OF}) AS d
GROUP BY ip
HAVING max(window_end) + 172800 > 1705708800"""


def active_bots(
    spark: SparkSession, folder: str, as_of: TimeLike = DEFAULT_AS_OF, rule: Rule = SPARSE
) -> DataFrame:
    """Adapted IPs active at `as_of` with a two-day release delay. Older events
    can't matter and are not read."""
    recent = _detections_until(spark, folder, as_of, rule, last=rule.ttl + rule.window)
    listed = lookup.active_bots(recent, rule.ttl, as_of)
    return listed.select(
        "ip",
        F.unix_seconds("last_window_end").alias("last_window_end"),
        F.unix_seconds("expires_at").alias("expires_at"),
    )


RELEASED_BOTS_SPARSE_SQL = f"""
SELECT ip, max(window_end) + 172800 AS released_at
FROM ({_DETECTIONS_UNTIL_AS_OF}) AS d
GROUP BY ip
HAVING max(window_end) + 172800 <= 1705708800"""


def released_bots(
    spark: SparkSession, folder: str, as_of: TimeLike = DEFAULT_AS_OF, rule: Rule = SPARSE
) -> DataFrame:
    """Adapted IPs flagged before `as_of` and already released by two quiet days."""
    released = lookup.released_bots(_detections_until(spark, folder, as_of, rule), rule.ttl, as_of)
    return released.select("ip", F.unix_seconds("released_at").alias("released_at"))


HISTORY_TOTAL_SPARSE_SQL = f"""
SELECT count(*) AS total FROM (
  SELECT DISTINCT ip, (window_end + 86399) // 86400 * 86400 AS marked_at
  FROM ({DETECTIONS_SPARSE_SQL}) AS d WHERE ip IS NOT NULL
) AS marks"""


def history_total(spark: SparkSession, folder: str, rule: Rule = SPARSE) -> DataFrame:
    """History entries the detections would leave, stamped with the day clock."""
    found = detect.detect_bots(adapted_events(spark, folder), rule).where(F.col("ip").isNotNull())
    return history.history_total(history.stamp_detections(found, history.day_clock()))
