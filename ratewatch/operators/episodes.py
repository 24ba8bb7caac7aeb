"""Listing episodes: when an IP entered the active-bot list and when it left.

An IP is flagged by a violating window at the moment the window's
(threshold + 1)-th event arrives, and stays listed until the window's end plus
the TTL. Its listing intervals, merged where they overlap or touch, are its
episodes. An IP is active at t exactly when one of its episodes holds t.

Nothing here gathers all of one IP's rows in one task, so a flooding address
does not become one huge task:

1. Events are counted per (ip, second), with map-side partial counts.
2. Per-second counts are grouped by (ip, tumbling bucket of one window), each
   also copied into the previous bucket, so every window starting in a bucket
   finds its seconds in that group (at most two windows of seconds, a bound
   set by the rule). The flag time is found by walking a window's seconds in
   order.
3. Flag times and interval ends both rise with the window start, so an interval
   starts a new episode exactly when it begins after the end of the IP's
   previous violating window, and that window starts at most window + TTL
   earlier or it cannot matter. Windows are grouped by (ip, time bucket) with
   the tail of the previous bucket copied in, so the look-back never crosses a
   group, and each group is bounded by the bucket length.
4. Episodes are numbered by a running count of starts: within a bucket, plus
   the starts of the IP's earlier buckets (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import floor_to, valid_epoch
from ratewatch.functions.times import TimeLike, to_epoch_seconds
from ratewatch.model import SPEC, Rule
from ratewatch.operators.detect import PaneRule, pane_windows

DAY = 86400


def violation_intervals(events: DataFrame, rule: Rule = SPEC, epoch_col: str = "epochSeconds") -> DataFrame:
    """One row per violating window of a non-null IP: ip, s (window start),
    flag (epoch second of the window's (threshold + 1)-th event), until
    (window end + TTL, when the listing ends) and count; times in epoch seconds.

    Per-second counts are grouped by (ip, tumbling bucket of one window) with
    the next bucket's seconds copied in, as in batch detection; each window's
    flag is found by walking its seconds in order inside the group.
    """
    params = PaneRule(
        pane=F.lit(1).cast("long"),
        window=F.lit(rule.window).cast("long"),
        slide=F.lit(rule.slide).cast("long"),
        threshold=F.lit(rule.threshold).cast("long"),
    )
    valid = events.where(valid_epoch(epoch_col) & F.col("ip").isNotNull()).select(
        "ip", F.col(epoch_col).alias("_e")
    )
    found = pane_windows(valid, ["ip"], params, with_flag=True)
    s = F.unix_seconds("window_start")
    return found.select("ip", s.alias("s"), "flag", (s + (rule.window + rule.ttl)).alias("until"), "count")


def listing_episodes(
    events: DataFrame, rule: Rule = SPEC, bucket_seconds: int = DAY, epoch_col: str = "epochSeconds"
) -> DataFrame:
    """Per IP, each maximal period it was listed: ip, listed_from, released_at
    (end excluded) and windows, the number of violating windows merged in it."""
    return episodes_from_intervals(violation_intervals(events, rule, epoch_col), rule, bucket_seconds)


def episodes_from_intervals(intervals: DataFrame, rule: Rule = SPEC, bucket_seconds: int = DAY) -> DataFrame:
    """Listing episodes from `violation_intervals` output."""
    reach = rule.window + rule.ttl  # farthest look-back that can still merge
    bucket = max(int(bucket_seconds), reach)
    iv = intervals.select("ip", "s", "flag", "until")
    # Each window in its own bucket, and a copy in the next bucket when it is
    # within reach of that bucket's start.
    own = F.floor(F.col("s") / bucket).cast("long")
    placed = iv.select(
        "ip",
        "s",
        "flag",
        "until",
        F.explode(
            F.array(
                F.struct(own.alias("b"), F.lit(True).alias("home")),
                F.struct((own + 1).alias("b"), F.lit(False).alias("home")),
            )
        ).alias("_t"),
    ).select("ip", "s", "flag", "until", "_t.b", "_t.home")
    placed = placed.where(F.col("home") | (F.col("s") >= F.col("b") * bucket - reach))
    by_bucket = Window.partitionBy("ip", "b").orderBy("s")
    marked = placed.withColumn(
        "starts",
        F.when(
            F.lag("until").over(by_bucket).isNull() | (F.col("flag") > F.lag("until").over(by_bucket)), 1
        ).otherwise(0),
    )
    local = marked.where("home").withColumn(
        "local_k", F.sum("starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_bucket = local.groupBy("ip", "b").agg(F.sum("starts").alias("bucket_starts"))
    offsets = per_bucket.select(
        "ip",
        "b",
        F.coalesce(
            F.sum("bucket_starts").over(
                Window.partitionBy("ip").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    numbered = local.join(offsets, ["ip", "b"]).select(
        "ip", "flag", "until", (F.col("offset") + F.col("local_k")).alias("episode")
    )
    return numbered.groupBy("ip", "episode").agg(
        F.timestamp_seconds(F.min("flag")).alias("listed_from"),
        F.timestamp_seconds(F.max("until")).alias("released_at"),
        F.count(F.lit(1)).alias("windows"),
    ).select("ip", "listed_from", "released_at", "windows")


def active_counts_at_marks(
    events: DataFrame,
    rule: Rule,
    first_mark: TimeLike,
    last_mark: TimeLike,
    step_seconds: int = 3600,
    epoch_col: str = "epochSeconds",
) -> DataFrame:
    """The number of distinct active IPs at each mark first, first + step, ...,
    up to last (zeros included): hour, active_bots."""
    intervals = violation_intervals(events, rule, epoch_col)
    return active_counts_from_intervals(intervals, first_mark, last_mark, step_seconds)


def active_counts_from_intervals(
    intervals: DataFrame, first_mark: TimeLike, last_mark: TimeLike, step_seconds: int = 3600
) -> DataFrame:
    """Active counts at marks from `violation_intervals` output.

    Each listing interval [flag, until) is paired with the marks it holds (at
    most (window + TTL) / step + 1 of them), then IPs are counted per mark.
    """
    start, stop = to_epoch_seconds(first_mark), to_epoch_seconds(last_mark)
    n_marks = (stop - start) // step_seconds + 1
    iv = intervals
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((F.col("flag") - start) / step_seconds).cast("long"))
    hi = F.least(
        F.lit(n_marks - 1).cast("long"), F.ceil((F.col("until") - start) / step_seconds).cast("long") - 1
    )
    held = iv.where(lo <= hi).select("ip", F.explode(F.sequence(lo, hi)).alias("i"))
    counts = held.dropDuplicates(["i", "ip"]).groupBy("i").agg(F.count(F.lit(1)).alias("active_bots"))
    spark = intervals.sparkSession
    marks = spark.range(0, n_marks).withColumnRenamed("id", "i")
    return marks.join(counts, "i", "left").select(
        F.timestamp_seconds(F.col("i") * step_seconds + start).alias("hour"),
        F.coalesce(F.col("active_bots"), F.lit(0)).cast("long").alias("active_bots"),
    )


def flag_bot_traffic(events: DataFrame, intervals: DataFrame, rule: Rule = SPEC) -> DataFrame:
    """The events with `is_bot`: whether their time lies between the start of a
    violating window of their IP and its release. That includes the requests that
    led to the flag. `intervals` is the output of `violation_intervals`.

    Overlapping periods are merged and cut into minutes, so that a request finds
    at most a few periods, and a flooding address is spread over its minutes.
    """
    from_start = intervals.withColumn("flag", F.col("s"))
    periods = episodes_from_intervals(from_start, rule).select(
        "ip", F.unix_seconds("listed_from").alias("lo"), F.unix_seconds("released_at").alias("hi")
    )
    minutes = F.sequence(floor_to("lo", 60), floor_to(F.col("hi") - 1, 60), F.lit(60).cast("long"))
    pieces = (
        periods.select("ip", "lo", "hi", F.explode(minutes).alias("minute"))
        .groupBy("ip", "minute")
        .agg(F.collect_list(F.struct("lo", "hi")).alias("periods"))
    )
    columns = [c for c in events.columns if c != "is_bot"]
    e = F.col("epochSeconds")
    inside = F.exists("periods", lambda p: (e >= p["lo"]) & (e < p["hi"]))
    return (
        events.withColumn("minute", F.when(valid_epoch(e), floor_to(e, 60)))
        .join(pieces, ["ip", "minute"], "left")
        .select(*columns, F.coalesce(inside, F.lit(False)).alias("is_bot"))
    )


def listed_traffic(
    events: DataFrame,
    rule: Rule = SPEC,
    step_seconds: int = 3600,
    epoch_col: str = "epochSeconds",
    episodes: DataFrame | None = None,
) -> DataFrame:
    """Per time bucket of event time (hour by default): requests (rows with a
    valid time) and listed_requests, those sent by an IP while it was listed as
    an active bot (an episode holds the request's second).

    Requests are counted per IP and second first. Episodes are cut into the
    buckets they overlap, and the counts join them on (ip, bucket), at most one
    row per second of the bucket: an IP's episodes are disjoint, so a second
    matches at most one. `episodes` may be given when already computed.
    """
    step = int(step_seconds)
    if episodes is None:
        episodes = listing_episodes(events, rule, epoch_col=epoch_col)
    eps = episodes.select(
        "ip", F.unix_seconds("listed_from").alias("lo"), F.unix_seconds("released_at").alias("hi")
    )
    # An episode [lo, hi) overlaps the buckets from floor(lo) to floor(hi - 1).
    pieces = eps.select(
        "ip",
        "lo",
        "hi",
        F.explode(
            F.sequence(floor_to("lo", step), floor_to(F.col("hi") - 1, step), F.lit(step).cast("long"))
        ).alias("bucket"),
    )
    valid = events.where(valid_epoch(epoch_col)).groupBy("ip", F.col(epoch_col).alias("e")).agg(F.count("*").alias("n"))
    valid = valid.withColumn("bucket", floor_to("e", step))
    requests = valid.groupBy("bucket").agg(F.sum("n").alias("requests"))
    listed = (
        valid.where(F.col("ip").isNotNull())
        .join(pieces, ["ip", "bucket"])
        .where((F.col("e") >= F.col("lo")) & (F.col("e") < F.col("hi")))
        .groupBy("bucket")
        .agg(F.sum("n").alias("listed_requests"))
    )
    return requests.join(listed, "bucket", "left").select(
        F.timestamp_seconds("bucket").alias("hour"),
        "requests",
        F.coalesce("listed_requests", F.lit(0)).cast("long").alias("listed_requests"),
    )
