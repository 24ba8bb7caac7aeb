"""Rate-limit detection: event time, sliding-window counts per IP, and the
threshold that turns a count into a detection.

Two plans give the same rows:

- Streams use Spark's time windows, counted with a partial count on the map side and
  kept as state under the watermark. In append mode the watermark closes each window on
  its own, so each has its own row. Otherwise, neighbouring windows share a row (see
  `window_groups`): an event then changes two rows of the state at most, not one for
  every window that covers it.
- Batches use panes (Li et al., "No Pane, No Gain", SIGMOD Record 2005). A pane
  is gcd(window, slide) seconds, so every window is a run of whole panes.
  Events are counted per (ip, pane); each pane count is sent to its tumbling
  bucket of one window length and to the bucket before, so the windows that
  start in a bucket find all their panes in one group of at most
  2 * window / pane entries. A group whose total is at most the threshold cannot
  hold a detection and is dropped before any window is summed. There is no
  window-fold copy of the events, and no group grows with the data: a flooding
  address is spread over its (ip, pane) and (ip, bucket) keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import event_time, floor_to, valid_epoch
from ratewatch.functions.times import TimeLike, to_epoch_micros, to_epoch_seconds, ts_lit
from ratewatch.model import MIN_EPOCH_SECONDS, SPEC, Rule


def with_event_time(
    events: DataFrame, epoch_col: str = "epochSeconds", time_col: str = "event_time"
) -> DataFrame:
    """Add the event time: epoch seconds as a timestamp, null outside years 1 to 9999."""
    return events.withColumn(time_col, event_time(epoch_col))


def timed_events(
    events: DataFrame, epoch_col: str = "epochSeconds", time_col: str = "event_time", key: str = "ip"
) -> DataFrame:
    """(key, event_time) of the events whose time lies in years 1 to 9999; the
    range test is on the epoch column, so it reaches the Parquet scan."""
    valid = events.select(key, epoch_col).where(valid_epoch(epoch_col))
    return with_event_time(valid, epoch_col, time_col).select(key, time_col)


def bound_lateness(timed: DataFrame, lateness: int, time_col: str = "event_time") -> DataFrame:
    """Set the event-time watermark: greatest event time seen minus `lateness`.

    In a stream, a late event then counts only toward windows that end after the
    watermark of the previous micro-batch, and window state older than the
    watermark is dropped. A batch DataFrame is unchanged.
    """
    return timed.withWatermark(time_col, f"{int(lateness)} seconds")


def window_counts(
    timed: DataFrame,
    window: int,
    slide: int,
    time_col: str = "event_time",
    key: str = "ip",
) -> DataFrame:
    """Count rows per key in windows [start, start + window) whose start is a
    multiple of `slide` seconds since the epoch.

    Rows with a null time count nowhere; a null key is its own group; empty
    windows give no row. Returns window_start, window_end, <key>, count.
    """
    if not timed.isStreaming:
        counts = single_windows(window_groups(timed, window, slide, time_col, key), window, slide, key)
        return counts.where("count > 0")
    bucket = F.window(F.col(time_col), f"{int(window)} seconds", f"{int(slide)} seconds")
    # A window's last microsecond tells it from the others and carries the watermark, in a
    # third of the bytes of its two bounds.
    counts = (
        timed.where(F.col(time_col).isNotNull())
        .select(key, bucket.alias("window"))
        .groupBy(F.window_time("window").alias("last"), key)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    end = F.unix_micros("last") + 1
    return counts.select(
        F.timestamp_micros(end - int(window) * 1_000_000).alias("window_start"),
        F.timestamp_micros(end).alias("window_end"),
        key,
        "count",
    )


#: So many neighbouring windows at most share a row while they are counted.
MOST_TOGETHER = 10


def windows_together(window: int, slide: int) -> int:
    return min(-(-window // slide), MOST_TOGETHER)


def window_groups(
    timed: DataFrame,
    window: int,
    slide: int,
    time_col: str = "event_time",
    key: str = "ip",
    changes: bool = False,
) -> DataFrame:
    """Window counts with one row per key and group of neighbouring windows: `window`, the
    group's whole span, <key>, and count_0, count_1 and so on, by window start. With
    `changes`, changed_0 and so on say when the latest of a window's rows was counted."""
    together = windows_together(window, slide)
    span = F.window(
        F.col(time_col), f"{(together - 1) * slide + window} seconds", f"{together * slide} seconds"
    )
    now = [F.current_timestamp().alias("counted_at")] if changes else []
    named = timed.where(F.col(time_col).isNotNull()).select(key, time_col, span.alias("window"), *now)
    age = F.unix_micros(time_col) - F.unix_micros("window.start")
    covered = [
        (age >= k * slide * 1_000_000) & (age < (k * slide + window) * 1_000_000) for k in range(together)
    ]
    counts = [F.count(F.when(c, 1)).alias(f"count_{k}") for k, c in enumerate(covered)]
    if changes:
        counts += [F.max(F.when(c, F.col("counted_at"))).alias(f"changed_{k}") for k, c in enumerate(covered)]
    return named.groupBy("window", key).agg(*counts)


def single_windows(
    groups: DataFrame, window: int, slide: int, key: str = "ip", changes: bool = False
) -> DataFrame:
    """The windows of `window_groups` with a row each, also those without requests:
    window_start, window_end, <key>, count, and `changed` with `changes`."""
    fields = ["count", "changed"] if changes else ["count"]
    after = lambda seconds: F.timestamp_micros(F.unix_micros("window.start") + seconds * 1_000_000)
    rows = [
        F.struct(
            after(k * slide).alias("window_start"),
            after(k * slide + window).alias("window_end"),
            *[F.col(f"{name}_{k}").alias(name) for name in fields],
        )
        for k in range(windows_together(window, slide))
    ]
    return groups.select(key, F.inline(F.array(*rows))).select("window_start", "window_end", key, *fields)


def over_threshold(counts: DataFrame, threshold: int | Column, count_col: str = "count") -> DataFrame:
    """Keep counts strictly above the threshold; a count equal to it is not kept."""
    limit = threshold if isinstance(threshold, Column) else F.lit(int(threshold))
    return counts.where(F.col(count_col) > limit)


def detect_bots(
    events: DataFrame,
    rule: Rule = SPEC,
    epoch_col: str = "epochSeconds",
    key: str = "ip",
) -> DataFrame:
    """Every (window, ip) holding more than `rule.threshold` events.

    Every row counts, repeated rows included; the action is ignored. In a stream
    the watermark trails the greatest event time by `rule.delay` seconds.
    """
    if not events.isStreaming:
        return pane_detections(events, rule, epoch_col, key)
    return over_threshold(stream_window_counts(events, rule, epoch_col, key), rule.threshold)


def seconds_ahead(rule: Rule) -> int:
    """By how much a stream's event times are moved: a whole number of slides."""
    return -(MIN_EPOCH_SECONDS // rule.slide) * rule.slide


def stream_window_counts(
    events: DataFrame, rule: Rule = SPEC, epoch_col: str = "epochSeconds", key: str = "ip"
) -> DataFrame:
    """Window counts of a stream, under a watermark.

    A stream's watermark starts in 1970, so earlier windows would count as late
    at once. Event times are therefore moved past 1970, and the windows moved back.
    """
    counts = window_counts(moved_ahead(events, rule, epoch_col, key), rule.window, rule.slide, key=key)
    return moved_back(counts, rule)


def moved_ahead(events: DataFrame, rule: Rule, epoch_col: str = "epochSeconds", key: str = "ip") -> DataFrame:
    """(key, event_time) of a stream's valid events under the watermark, past 1970."""
    valid = events.where(valid_epoch(epoch_col))
    time = F.timestamp_seconds(F.col(epoch_col) + seconds_ahead(rule))
    return bound_lateness(valid.select(key, time.alias("event_time")), rule.delay)


def moved_back(windows: DataFrame, rule: Rule) -> DataFrame:
    """Windows of moved event times where they belong."""
    back = lambda name: F.timestamp_seconds(F.unix_seconds(name) - seconds_ahead(rule))
    return windows.withColumns({name: back(name) for name in ("window_start", "window_end")})


def grouped_detections(
    events: DataFrame,
    rule: Rule = SPEC,
    changed: bool = True,
    epoch_col: str = "epochSeconds",
    key: str = "ip",
) -> DataFrame:
    """The detections of a stream whose state has a row for each group of windows: in
    update mode those that the micro-batch raised, or without `changed`, for complete
    mode, all so far.

    The watermark closes a group with its last window. Late requests may thus raise
    windows of an open group that are closed themselves; the writer of each batch leaves
    them out (`streaming.runs.still_open`).
    """
    timed = moved_ahead(events, rule, epoch_col, key)
    groups = window_groups(timed, rule.window, rule.slide, key=key, changes=changed)
    most = F.array_max(F.array(*[f"count_{k}" for k in range(windows_together(rule.window, rule.slide))]))
    windows = single_windows(groups.where(most > rule.threshold), rule.window, rule.slide, key, changed)
    found = over_threshold(windows, rule.threshold)
    if changed:
        found = found.where(F.col("changed") >= F.current_timestamp())
    return moved_back(found.select("window_start", "window_end", key, "count"), rule)


def pane_detections(
    events: DataFrame,
    rule: Rule = SPEC,
    epoch_col: str = "epochSeconds",
    key: str = "ip",
    times: str | None = None,
) -> DataFrame:
    """Batch detection through panes; the same rows as the windowed count with
    the threshold applied (see the module notes). `times` is as in `pane_windows`."""
    g = math.gcd(rule.window, rule.slide)
    params = PaneRule(
        pane=F.lit(g).cast("long"),
        window=F.lit(rule.window // g).cast("long"),
        slide=F.lit(rule.slide // g).cast("long"),
        threshold=F.lit(rule.threshold).cast("long"),
    )
    counted = [times] if times else []
    valid = events.where(valid_epoch(epoch_col)).select(key, F.col(epoch_col).alias("_e"), *counted)
    return pane_windows(valid, [key], params, times=times)


class PaneRule:
    """A rule in pane units, as columns: pane length in seconds, and window,
    slide and threshold (window and slide counted in panes)."""

    def __init__(self, pane: Column, window: Column, slide: Column, threshold: Column):
        self.pane, self.window, self.slide, self.threshold = pane, window, slide, threshold


def pane_windows(
    valid: DataFrame, keys: list[str], r: PaneRule, with_flag: bool = False, times: str | None = None
) -> DataFrame:
    """Windows above the threshold from events (keys..., _e), counted per pane
    and summed inside (keys, bucket) groups of at most two windows of panes. With
    `times`, a row stands for as many equal events as that column says.

    With `with_flag` (one-second panes), each window also gets `flag`: the
    second at which its running count first exceeds the threshold, that is
    the time of its (threshold + 1)-th event."""
    e = F.col("_e")
    panes = (
        valid.select(*keys, ((e - F.pmod(e, r.pane)) / r.pane).cast("long").alias("p"), *([times] if times else []))
        .groupBy(*keys, "p")
        .agg((F.sum(times) if times else F.count(F.lit(1))).alias("n"))
    )
    p = F.col("p")
    bucket = ((p - F.pmod(p, r.window)) / r.window).cast("long")
    tagged = panes.select(*keys, "p", "n", F.explode(F.array(bucket, bucket - 1)).alias("b"))
    panes_of_group = F.collect_list(F.struct("p", "n"))
    groups = (
        tagged.groupBy(*keys, "b")
        .agg(F.sum("n").alias("total"), panes_of_group.alias("panes"))
        .where(F.col("total") > r.threshold)
    )
    if with_flag:
        # The flag walks panes in time order: sort each group once.
        groups = groups.withColumn("panes", F.array_sort("panes"))
    first = F.col("b") * r.window
    first = first + F.pmod(-first, r.slide)  # first window start in the bucket
    last = floor_to(F.col("b") * r.window + (r.window - 1), r.slide)  # last one

    def count_from(q: Column) -> Column:
        inside = F.filter("panes", lambda x: (x["p"] >= q) & (x["p"] < q + r.window))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda acc, x: acc + x["n"])

    def count_and_flag(q: Column) -> Column:
        # Walk the window's panes in time order, keeping the running count and
        # the first pane at which it exceeds the threshold.
        inside = F.filter("panes", lambda x: (x["p"] >= q) & (x["p"] < q + r.window))
        start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(None).cast("long").alias("flag"))
        return F.aggregate(
            inside,
            start,
            lambda st, x: F.struct(
                (st["count"] + x["n"]).alias("count"),
                F.coalesce(st["flag"], F.when(st["count"] + x["n"] > r.threshold, x["p"])).alias("flag"),
            ),
        )

    def window_row(q: Column) -> Column:
        if with_flag:
            found = count_and_flag(q)
            return F.struct(q.alias("q"), found["count"].alias("count"), found["flag"].alias("flag"))
        return F.struct(q.alias("q"), count_from(q).alias("count"))

    windows = groups.select(
        *keys, F.explode(F.transform(F.sequence(first, last, r.slide), window_row)).alias("w")
    )
    start = F.col("w.q") * r.pane
    extra = [F.col("w.flag").alias("flag")] if with_flag else []
    return windows.where(F.col("w.count") > r.threshold).select(
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + r.window * r.pane).alias("window_end"),
        *keys,
        F.col("w.count").alias("count"),
        *extra,
    )


def events_until(
    events: DataFrame, as_of: TimeLike, epoch_col: str = "epochSeconds", last: int | None = None
) -> DataFrame:
    """Events with a valid time at or before `as_of`: what a reader at that
    moment could have seen; with `last`, only those of the last so many seconds.
    Pushed down to the scan as a range on epoch seconds."""
    now = to_epoch_seconds(as_of)
    seen = events.where(valid_epoch(epoch_col) & (F.col(epoch_col) <= now))
    return seen if last is None else seen.where(F.col(epoch_col) > now - last)


def filter_detections(
    detections: DataFrame,
    ip: str | None = None,
    start_after: TimeLike | None = None,
    start_before: TimeLike | None = None,
) -> DataFrame:
    """Detections of one IP (exact match) whose window starts strictly between
    two times. An empty result is a valid answer."""
    out = detections
    if ip is not None:
        out = out.where(F.col("ip") == F.lit(ip))
    if start_after is not None:
        out = out.where(F.col("window_start") > ts_lit(start_after))
    if start_before is not None:
        out = out.where(F.col("window_start") < ts_lit(start_before))
    return out


def detect_bots_between(
    events: DataFrame,
    rule: Rule = SPEC,
    ip: str | None = None,
    start_after: TimeLike | None = None,
    start_before: TimeLike | None = None,
    epoch_col: str = "epochSeconds",
) -> DataFrame:
    """`filter_detections` over `detect_bots`, reading only the events that can
    fall into a selected window.

    A window starting in (after, before) holds events in (after, before +
    window), so the scan is cut to that range first; counts stay whole because
    every event of a selected window lies inside it.
    """
    scoped = events
    if ip is not None:
        scoped = scoped.where(F.col("ip") == F.lit(ip))
    if start_after is not None:
        scoped = scoped.where(F.col(epoch_col) > to_epoch_seconds(start_after))
    if start_before is not None:
        upper = -(-to_epoch_micros(start_before) // 1_000_000) + rule.window
        scoped = scoped.where(F.col(epoch_col) < upper)
    return filter_detections(detect_bots(scoped, rule, epoch_col), ip, start_after, start_before)


def profile_detections(
    events: DataFrame,
    profiles: Mapping[str, Rule],
    epoch_col: str = "epochSeconds",
    key: str = "ip",
) -> DataFrame:
    """Detections under several rules at once, tagged by profile name.

    One scan serves every profile. Profiles with the same window and slide have the same
    counts, so they are counted once, for the profile with the lowest threshold: each event
    is paired with the names of such profiles (a literal list, not a join), each profile's
    rule is looked up from a literal map, and the pane plan runs keyed by (profile, ip). The
    windows found are then held against the threshold of every profile that shares them.
    Returns profile, window_start, window_end, <key>, count; no rows without profiles.
    """
    if not profiles:
        events, profiles = events.where("false"), {"": SPEC}
    sharing: dict[tuple[int, int], list[str]] = {}
    for name, r in sorted(profiles.items(), key=lambda item: item[1].threshold):
        sharing.setdefault((r.window, r.slide), []).append(name)

    def lookup(value) -> Column:
        pairs = [x for name, r in profiles.items() for x in (F.lit(name), F.lit(int(value(r))).cast("long"))]
        return F.element_at(F.create_map(*pairs), F.col("profile"))

    def gcd(r: Rule) -> int:
        return math.gcd(r.window, r.slide)

    params = PaneRule(
        pane=lookup(gcd),
        window=lookup(lambda r: r.window // gcd(r)),
        slide=lookup(lambda r: r.slide // gcd(r)),
        threshold=lookup(lambda r: r.threshold),
    )
    counted = F.array(*[F.lit(names[0]) for names in sharing.values()])
    valid = events.where(valid_epoch(epoch_col)).select(
        F.col(key), F.col(epoch_col).alias("_e"), F.explode(counted).alias("profile")
    )
    found = pane_windows(valid, ["profile", key], params)
    names_of = F.create_map(
        *[x for names in sharing.values() for x in (F.lit(names[0]), F.array(*[F.lit(n) for n in names]))]
    )
    out = found.withColumn("profile", F.explode(names_of[F.col("profile")]))
    return over_threshold(out, params.threshold).select("profile", "window_start", "window_end", key, "count")


def window_tally(counts: DataFrame) -> DataFrame:
    """(ip, count, windows): in how many windows an IP has a count."""
    return counts.groupBy("ip", "count").agg(F.count("*").alias("windows"))


def threshold_impact(counts: DataFrame) -> DataFrame:
    """For every whole threshold from 1 to the greatest count: how many (window,
    ip) pairs and how many IPs have a count above it, from a `window_tally`, which is
    read more than once.

    The tally is first summed up to one row per distinct count, so the running
    totals, from the greatest value down, need one small task.
    """
    pairs = counts.groupBy("count").agg(F.sum("windows").alias("pairs"))
    peaks = counts.groupBy("ip").agg(F.max("count").alias("count"))
    ips = peaks.groupBy("count").agg(F.count("*").alias("ips"))
    values = pairs.join(ips, "count", "left")
    up = Window.partitionBy(F.lit(0)).orderBy("count")
    down = Window.partitionBy(F.lit(0)).orderBy(F.col("count").desc())
    # Thresholds from the next smaller count up to just below this one.
    below = F.greatest(F.lag("count", 1, 1).over(up), F.lit(1))
    steps = values.select(
        "count",
        below.alias("first"),
        F.sum("pairs").over(down).alias("flagged_windows"),
        F.coalesce(F.sum("ips").over(down), F.lit(0)).alias("flagged_ips"),
    )
    rows = steps.where("count > first").select(
        F.explode(F.sequence("first", F.col("count") - 1)).alias("threshold"), "flagged_windows", "flagged_ips"
    )
    top = counts.agg(F.max("count").alias("threshold")).where("threshold is not null")
    zero = F.lit(0).cast("long")
    return rows.union(top.select("threshold", zero, zero))
