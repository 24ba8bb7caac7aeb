"""Jobs over decoded request traffic (the `request_events` table: ip, action,
epochSeconds, one row per request, in arrival order).

Each job is a function of (spark, folder) that reads the table from the folder
and returns a DataFrame; the `*_SQL` constants state the same result in DuckDB
SQL over the table and are used to test the jobs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.times import TimeLike, to_epoch_seconds, ts_lit
from ratewatch.model import DEPLOYED, SPEC, Rule
from ratewatch.operators import audit, detect, episodes, history, lookup, networks
from ratewatch.operators.events import encode_events as encode
from ratewatch.plans.sql import VALID_REQUEST_EVENTS, spec_detections, spec_windows
from ratewatch.sources import stores
from ratewatch.sources.event_log import publish_events as publish
from ratewatch.sources.event_log import read_event_log
from ratewatch.sources.storage import join_path, materialize, new_run_dir
from ratewatch.sources.tables import Source, read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_events")


# ---------------------------------------------------------------- event time

WITH_EVENT_TIME_SQL = """
SELECT ip, action, epochSeconds,
       CASE WHEN epochSeconds BETWEEN -62135596800 AND 253402300799
            THEN to_timestamp(epochSeconds) END AS event_time
FROM request_events"""


def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its event time (null when missing or outside years 1 to 9999)."""
    return detect.with_event_time(_events(spark, folder))


# ------------------------------------------------------------ window counts

WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM ({spec_windows(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS w
GROUP BY s, ip"""


def window_counts(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Requests per IP in every 10-second window sliding by 1 second."""
    timed = detect.timed_events(_events(spark, folder))
    return detect.window_counts(timed, rule.window, rule.slide)


OVER_THRESHOLD_SQL = WINDOW_COUNTS_SQL + "\nHAVING count(*) > 10"


def over_threshold(spark: SparkSession, folder: str, threshold: int = DEPLOYED.threshold) -> DataFrame:
    """Sliding-window counts strictly above a threshold (the deployed 10 by default)."""
    return detect.detect_bots(_events(spark, folder), SPEC.with_threshold(threshold))


THRESHOLD_IMPACT_SQL = f"""
WITH c AS (SELECT ip, count FROM ({WINDOW_COUNTS_SQL}) AS w WHERE ip IS NOT NULL)
SELECT t AS threshold, count(*) FILTER (WHERE count > t) AS flagged_windows,
       count(DISTINCT ip) FILTER (WHERE count > t) AS flagged_ips
FROM (SELECT unnest(generate_series(1, (SELECT max(count) FROM c))) AS t) AS thresholds, c
GROUP BY t"""


def threshold_impact(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """How many windows and IPs each possible threshold would flag, to choose
    the threshold before deploying it."""
    named = _events(spark, folder).where(F.col("ip").isNotNull())
    counts = detect.detect_bots(named, replace(rule, threshold=0))  # all windows with requests
    return detect.threshold_impact(materialize(detect.window_tally(counts), "window-tally"))


# ---------------------------------------------------------------- detection

DETECT_BOTS_SQL = WINDOW_COUNTS_SQL + "\nHAVING count(*) > 20"


def detect_bots(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """The core detection: every IP and 10-second window with more than 20 requests."""
    return detect.detect_bots(_events(spark, folder), rule)


TUMBLING_WINDOW_DETECTIONS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM (SELECT ip, e - (((e % 10) + 10) % 10) AS s FROM ({VALID_REQUEST_EVENTS}) AS ev) AS w
GROUP BY s, ip
HAVING count(*) > 20"""


def tumbling_window_detections(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """Detection with non-overlapping 10-second windows."""
    return detect.detect_bots(_events(spark, folder), Rule(10, 10, threshold, SPEC.ttl, SPEC.lateness))


UNEVEN_SLIDE_DETECTIONS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM (
  SELECT ip, e, e - (((e % 3) + 3) % 3) - 3 * k AS s
  FROM ({VALID_REQUEST_EVENTS}) AS ev, range(4) AS r(k)
) AS w
WHERE s > e - 10
GROUP BY s, ip
HAVING count(*) > 20"""


def uneven_slide_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detection with 10-second windows starting every 3 seconds."""
    return detect.detect_bots(_events(spark, folder), Rule(10, 3, 20, SPEC.ttl, 3))


FILTER_DETECTIONS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, n AS count
FROM ({spec_detections(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS d
WHERE ip = '172.16.40.7' AND s > 1772535600 AND s < 1772539200"""


def filter_detections(
    spark: SparkSession,
    folder: str,
    ip: str = "172.16.40.7",
    start_after: TimeLike = "2026-03-03T11:00:00+00:00",
    start_before: TimeLike = "2026-03-03T12:00:00+00:00",
) -> DataFrame:
    """Detections of one IP whose window starts strictly between two times.

    The scan reads only that IP's events in the time range the selected windows
    can cover (pushed down to Parquet), and the counts stay whole.
    """
    return detect.detect_bots_between(_events(spark, folder), SPEC, ip, start_after, start_before)


DETECT_BOTS_BY_PROFILE_SQL = """
WITH ev AS (
  SELECT ip, epochSeconds AS e FROM request_events
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799
), w AS (
  SELECT p.profile, p.window_seconds AS win, p.threshold, ev.ip,
         unnest(generate_series(
           (ev.e - p.window_seconds) - ((((ev.e - p.window_seconds) % p.slide_seconds) + p.slide_seconds) % p.slide_seconds) + p.slide_seconds,
           ev.e - (((ev.e % p.slide_seconds) + p.slide_seconds) % p.slide_seconds),
           p.slide_seconds)) AS s
  FROM ev, rule_profiles AS p
)
SELECT profile, to_timestamp(s) AS window_start, to_timestamp(s + win) AS window_end, ip, count(*) AS count
FROM w
GROUP BY profile, win, threshold, s, ip
HAVING count(*) > threshold"""


def _profiles(spark: SparkSession, folder: str) -> dict[str, Rule]:
    """The stored rule profiles. They are parameters of the plan, read
    once to build one plan that evaluates all of them."""
    rows = read_table(spark, folder, "rule_profiles").collect()
    return {r["profile"]: Rule.from_row(r) for r in rows}


def detect_bots_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The detection under every stored rule profile, in one pass over the events."""
    return detect.profile_detections(_events(spark, folder), _profiles(spark, folder))


# ------------------------------------------------------------ lookup entries

LATEST_PER_IP_SQL = f"""
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, n AS count
FROM (
  SELECT ip, s, n, row_number() OVER (PARTITION BY ip ORDER BY s DESC) AS rn
  FROM ({spec_detections(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS d
  WHERE ip IS NOT NULL
) AS ranked
WHERE rn = 1"""


def latest_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """One lookup entry per flagged IP: its latest violating window."""
    return lookup.latest_per_ip(detect_bots(spark, folder))


FLAGGED_IP_SUMMARY_SQL = f"""
SELECT ip, count(*) AS violating_windows, to_timestamp(min(s)) AS first_window_start,
       to_timestamp(max(s) + 10) AS last_window_end, max(n) AS max_count
FROM ({spec_detections(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS d
WHERE ip IS NOT NULL
GROUP BY ip"""


def flagged_ip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged IP: violating windows, first start, last end, peak count."""
    return lookup.flagged_ip_summary(detect_bots(spark, folder))


# Detections over events at or before 2026-03-03 12:00:00 UTC (1772539200).
_DETECTIONS_UNTIL_NOON = spec_detections(
    f"({VALID_REQUEST_EVENTS} AND epochSeconds <= 1772539200) AS ev"
)

ACTIVE_BOTS_AT_SQL = f"""
SELECT ip, to_timestamp(max(s) + 10) AS last_window_end, to_timestamp(max(s) + 610) AS expires_at
FROM ({_DETECTIONS_UNTIL_NOON}) AS d
WHERE ip IS NOT NULL
GROUP BY ip
HAVING max(s) + 610 > 1772539200"""


def active_bots_at(
    spark: SparkSession, folder: str, as_of: TimeLike = "2026-03-03T12:00:00+00:00", rule: Rule = SPEC
) -> DataFrame:
    """IPs that are active bots at `as_of`: flagged on the events seen by then
    and not yet released by a quiet period of `rule.ttl` seconds. Only windows
    that end within the quiet period matter, so older events are not read."""
    seen = detect.events_until(_events(spark, folder), as_of, last=rule.ttl + rule.window)
    return lookup.active_bots(detect.detect_bots(seen, rule), rule.ttl, as_of)


RELEASED_BOTS_AT_SQL = f"""
SELECT ip, to_timestamp(max(s) + 610) AS released_at
FROM ({_DETECTIONS_UNTIL_NOON}) AS d
WHERE ip IS NOT NULL
GROUP BY ip
HAVING max(s) + 610 <= 1772539200"""


def released_bots_at(
    spark: SparkSession, folder: str, as_of: TimeLike = "2026-03-03T12:00:00+00:00", rule: Rule = SPEC
) -> DataFrame:
    """IPs flagged before `as_of` that a quiet period has already released."""
    seen = detect.events_until(_events(spark, folder), as_of)
    return lookup.released_bots(detect.detect_bots(seen, rule), rule.ttl, as_of)


ACTIVE_BOTS_BY_PROFILE_SQL = """
WITH ev AS (
  SELECT ip, epochSeconds AS e FROM request_events
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799 AND epochSeconds <= 1772539200
    AND ip IS NOT NULL
), w AS (
  SELECT p.profile, p.window_seconds AS win, p.threshold, p.ttl_seconds AS ttl, ev.ip,
         unnest(generate_series(
           (ev.e - p.window_seconds) - ((((ev.e - p.window_seconds) % p.slide_seconds) + p.slide_seconds) % p.slide_seconds) + p.slide_seconds,
           ev.e - (((ev.e % p.slide_seconds) + p.slide_seconds) % p.slide_seconds),
           p.slide_seconds)) AS s
  FROM ev, rule_profiles AS p
), d AS (
  SELECT profile, win, ttl, ip, s FROM w
  GROUP BY profile, win, threshold, ttl, s, ip
  HAVING count(*) > threshold
)
SELECT profile, ip, to_timestamp(max(s + win + ttl)) AS expires_at
FROM d
GROUP BY profile, ip
HAVING max(s + win + ttl) > 1772539200"""


def active_bots_by_profile(
    spark: SparkSession, folder: str, as_of: TimeLike = "2026-03-03T12:00:00+00:00"
) -> DataFrame:
    """Per stored rule profile, the IPs active at `as_of` under that profile's
    window, threshold and release delay."""
    profiles = _profiles(spark, folder)
    last = max((r.ttl + r.window for r in profiles.values()), default=0)
    seen = detect.events_until(_events(spark, folder), as_of, last=last).where(F.col("ip").isNotNull())
    detections = detect.profile_detections(seen, profiles)
    known = {"": SPEC, **profiles}  # a map needs an entry, also without profiles
    ttl = F.create_map(*[x for name, r in known.items() for x in (F.lit(name), F.lit(r.ttl))])
    latest = detections.groupBy("profile", "ip").agg(F.max("window_end").alias("_last"))
    listed = latest.select(
        "profile",
        "ip",
        (F.col("_last") + F.make_dt_interval(secs=ttl[F.col("profile")])).alias("expires_at"),
    )
    return listed.where(F.col("expires_at") > ts_lit(as_of))


# ---------------------------------------------------------------- episodes

BOT_LISTING_EPISODES_SQL = """
WITH ev AS (
  SELECT ip, epochSeconds AS e FROM request_events
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799 AND ip IS NOT NULL
), w AS (
  SELECT ip, e, e - k AS s FROM ev, range(10) AS r(k)
), ranked AS (
  SELECT ip, s, e, count(*) OVER (PARTITION BY ip, s) AS n,
         row_number() OVER (PARTITION BY ip, s ORDER BY e) AS rn
  FROM w
), intervals AS (
  SELECT ip, s, e AS listed_from, s + 610 AS listed_until FROM ranked WHERE n > 20 AND rn = 21
), marked AS (
  SELECT *, CASE WHEN listed_from <= max(listed_until) OVER (
              PARTITION BY ip ORDER BY listed_from, s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 0 ELSE 1 END AS starts
  FROM intervals
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY listed_from, s ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT ip, to_timestamp(min(listed_from)) AS listed_from, to_timestamp(max(listed_until)) AS released_at,
       count(*) AS windows
FROM numbered
GROUP BY ip, episode"""


def _violations(spark: SparkSession, folder: str, rule: Rule) -> DataFrame:
    """Violating windows with their flag times, written once as a table: the
    steps after it work on this small table, and a lost executor reruns from
    it rather than from the requests."""
    return materialize(episodes.violation_intervals(_events(spark, folder), rule), "violations")


def bot_listing_episodes(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Per IP, each period it was listed as an active bot, from flag time to release."""
    return episodes.episodes_from_intervals(_violations(spark, folder, rule), rule)


ACTIVE_BOT_COUNTS_HOURLY_SQL = """
WITH ev AS (
  SELECT ip, epochSeconds AS e FROM request_events
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799 AND ip IS NOT NULL
), w AS (
  SELECT ip, e, e - k AS s FROM ev, range(10) AS r(k)
), hours AS (
  SELECT h FROM range(1772413200, 1772582400 + 1, 3600) AS t(h)
), active AS (
  SELECT hours.h, w.ip, w.s
  FROM hours JOIN w ON w.s <= hours.h AND w.s + 610 > hours.h AND w.e <= hours.h
  GROUP BY hours.h, w.ip, w.s
  HAVING count(*) > 20
)
SELECT to_timestamp(hours.h) AS hour, count(DISTINCT active.ip) AS active_bots
FROM hours LEFT JOIN active ON active.h = hours.h
GROUP BY hours.h"""


def active_bot_counts_hourly(
    spark: SparkSession,
    folder: str,
    first_hour: TimeLike = "2026-03-02T01:00:00+00:00",
    last_hour: TimeLike = "2026-03-04T00:00:00+00:00",
    rule: Rule = SPEC,
) -> DataFrame:
    """The number of active bots at every hour mark from `first_hour` to
    `last_hour`, zeros included. Only events that can list an IP at one of them
    are read."""
    span = to_epoch_seconds(last_hour) - to_epoch_seconds(first_hour) + rule.ttl + rule.window
    seen = detect.events_until(_events(spark, folder), last_hour, last=span)
    return episodes.active_counts_at_marks(seen, rule, first_hour, last_hour, 3600)


# ----------------------------------------------------------------- history

def stamp_detections(spark: SparkSession, folder: str) -> DataFrame:
    """History marks for every detection, stamped with this run's processing time."""
    return history.stamp_detections(detect_bots(spark, folder))


UPSERT_HISTORY_SQL = f"""
SELECT DISTINCT ip, marked_at FROM (
  SELECT ip, marked_at FROM bot_marks
  UNION ALL
  SELECT ip, to_timestamp((s + 10) + ((((-(s + 10)) % 86400) + 86400) % 86400)) AS marked_at
  FROM ({spec_detections(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS d
  WHERE ip IS NOT NULL
) AS merged"""


def upsert_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge day-clock marks of the detections, and the exported history, into a
    history store, in place of what it held; running it again changes nothing.
    Without a store, a new one is made."""
    store = store or join_path(new_run_dir(spark, "history"), "store")
    marks = history.stamp_detections(detect_bots(spark, folder), history.day_clock())
    existing = read_table(spark, folder, "bot_marks").union(stores.read_history(spark, store))
    stores.replace_rows(history.upsert_history(marks, existing), store)
    return stores.read_history(spark, store)


def merge_active_lookup(
    spark: SparkSession, folder: str, rule: Rule = SPEC, store: str | None = None
) -> DataFrame:
    """Upsert each flagged IP's latest detection into the key-value lookup dump,
    keeping all other keys, and write the merged lookup to a store, in place of
    what it held. Without a store, a new one is made."""
    store = store or join_path(new_run_dir(spark, "lookup"), "store")
    entries = lookup.lookup_entries(latest_per_ip(spark, folder), rule.ttl)
    merged = lookup.merge_active_lookup(read_table(spark, folder, "kv_snapshot"), entries)
    stores.replace_rows(merged, store)
    return stores.read_batches(spark, store, merged.schema).drop(stores.BATCH_COLUMN)


# ------------------------------------------------------------- wire format

def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every request as a keyed log record (IP bytes, JSON bytes)."""
    return encode(_events(spark, folder))


def publish_events(spark: SparkSession, folder: str, partitions: int = 6) -> DataFrame:
    """Append every request to an event log folder as a keyed JSON record, all
    records of one IP in one log partition; returns the appended records."""
    log = join_path(new_run_dir(spark, "event-log"), "events")
    publish(encode(_events(spark, folder)), Source.folder(log), partitions)
    return read_event_log(spark, Source.folder(log)).select("key", "value", "partition")


# ------------------------------------------------------------------ reports

BOT_TRAFFIC_SHARE_HOURLY_SQL = f"""
WITH episodes AS ({BOT_LISTING_EPISODES_SQL}
), ev AS ({VALID_REQUEST_EVENTS}
), hours AS (
  SELECT e - (((e % 3600) + 3600) % 3600) AS h, count(*) AS requests FROM ev GROUP BY 1
), listed AS (
  SELECT ev.e - (((ev.e % 3600) + 3600) % 3600) AS h, count(*) AS listed_requests
  FROM ev JOIN episodes AS ep
    ON ev.ip = ep.ip AND ev.e >= epoch(ep.listed_from) AND ev.e < epoch(ep.released_at)
  GROUP BY 1
)
SELECT to_timestamp(hours.h) AS hour, requests, coalesce(listed_requests, 0) AS listed_requests
FROM hours LEFT JOIN listed ON hours.h = listed.h"""


def bot_traffic_share_hourly(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Per hour of event time, all requests and those sent by IPs listed as
    active bots at that moment: the traffic an immediate block would stop."""
    listed = episodes.episodes_from_intervals(_violations(spark, folder, rule), rule)
    return episodes.listed_traffic(_events(spark, folder), rule, episodes=listed)


SPLIT_BOT_TRAFFIC_SQL = f"""
WITH d AS (
  SELECT ip, s FROM ({spec_detections(f"({VALID_REQUEST_EVENTS}) AS ev")}) AS det
), bot_seconds AS (
  SELECT DISTINCT d.ip, ev.e FROM d JOIN ({VALID_REQUEST_EVENTS}) AS ev
    ON ev.ip = d.ip AND ev.e >= d.s AND ev.e < d.s + 610
)
SELECT r.ip, r.action, r.epochSeconds, b.ip IS NOT NULL AS is_bot
FROM request_events AS r LEFT JOIN bot_seconds AS b ON b.ip = r.ip AND b.e = r.epochSeconds"""


def split_bot_traffic(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Every request, with `is_bot` for those that IPs sent from the start of a
    violating window until their release. They are stored in one table split by
    `is_bot`, so readers that filter on it skip the other part's files."""
    flagged = episodes.flag_bot_traffic(_events(spark, folder), _violations(spark, folder, rule), rule)
    target = join_path(new_run_dir(spark, "traffic"), "requests")
    flagged.write.partitionBy("is_bot").parquet(target)
    return spark.read.schema(flagged.schema).parquet(target)


MISSED_LATE_DETECTIONS_SQL = """
WITH ev AS (
  SELECT delivery, ip, epochSeconds AS e FROM request_deliveries
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799
), marks AS (
  SELECT d.delivery, (SELECT max(e) FROM ev WHERE ev.delivery < d.delivery) - 1 AS watermark
  FROM (SELECT DISTINCT delivery FROM ev) AS d
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS full_count,
       count(*) FILTER (WHERE watermark IS NULL OR s + 10 > watermark) AS stream_count
FROM (SELECT ip, watermark, e - k AS s FROM ev JOIN marks USING (delivery), range(10) AS r(k)) AS w
WHERE ip IS NOT NULL
GROUP BY ip, s
HAVING full_count > 20 AND stream_count <= 20"""


def missed_late_detections(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Bots that the streaming job misses because their requests come too late,
    to choose the lateness it allows (`rule.lateness`)."""
    return audit.missed_detections(read_table(spark, folder, "request_deliveries"), rule)


def rotating_address_bots(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """Bots that stay below the limit per address by using many addresses of one IPv6
    network."""
    return networks.rotating_bots(_events(spark, folder), rule)


TOP_OFFENDING_IPS_SQL = f"""
SELECT * FROM ({FLAGGED_IP_SUMMARY_SQL}) AS s
ORDER BY violating_windows DESC, max_count DESC, ip
LIMIT 10"""


def top_offending_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The `k` flagged IPs with the most violating windows (then the highest
    peak count, then the IP), in that order."""
    summary = lookup.flagged_ip_summary(detect_bots(spark, folder))
    return summary.orderBy(F.desc("violating_windows"), F.desc("max_count"), F.asc("ip")).limit(k)
