"""Detection on small hand-built traffic with exact rows, plus boundary cases.
A is a scraper and B a reader; times are epoch seconds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewatch.model import SPEC, Rule
from ratewatch.operators import detect, episodes, lookup
from tests.helpers import events_df, window_rows

A, B = "192.0.2.17", "198.51.100.9"


def reader_rows():
    return [(B, t) for t in range(990, 1100, 3)]


def burst_rows():
    """Five requests a second for twelve seconds, beside a reader."""
    return [(A, t) for t in range(1000, 1012) for _ in range(5)] + reader_rows()


def calming_rows():
    """The same burst, then one request a second."""
    return burst_rows() + [(A, t) for t in range(1012, 1060)]


def expected(rows):
    """The rule by counting: over 20 requests of an address in 10 seconds."""
    found = []
    for start in range(980, 1110):
        for ip in (A, B):
            count = sum(1 for who, t in rows if who == ip and start <= t < start + 10)
            if count > 20:
                found.append((start, start + 10, ip, count))
    return found


@pytest.mark.parametrize("streaming_plan", [False, True])
def test_ordinary_traffic_flags_nobody(spark, streaming_plan):
    ev = events_df(spark, reader_rows() + [(A, t) for t in range(1000, 1050) for _ in range(2)])
    found = window_plan(ev, SPEC) if streaming_plan else detect.detect_bots(ev, SPEC)
    assert found.count() == 0


def window_plan(events, rule):
    """The windowed plan streams use, run on a batch."""
    timed = detect.timed_events(events)
    return detect.over_threshold(detect.window_counts(timed, rule.window, rule.slide), rule.threshold)


@pytest.mark.parametrize("plan", ["panes", "windows"])
def test_burst(spark, plan):
    ev = events_df(spark, burst_rows())
    found = detect.detect_bots(ev, SPEC) if plan == "panes" else window_plan(ev, SPEC)
    assert window_rows(found) == expected(burst_rows())


@pytest.mark.parametrize("plan", ["panes", "windows"])
def test_calming_scraper(spark, plan):
    ev = events_df(spark, calming_rows())
    found = detect.detect_bots(ev, SPEC) if plan == "panes" else window_plan(ev, SPEC)
    rows = window_rows(found)
    assert rows == expected(calming_rows())
    assert (rows[0][0], rows[-1][0]) == (995, 1009)


def test_threshold_is_strict_and_duplicates_count(spark):
    assert detect.detect_bots(events_df(spark, [(A, 100)] * 20), SPEC).count() == 0
    rows = window_rows(detect.detect_bots(events_df(spark, [(A, 100)] * 21), SPEC))
    assert rows == [(s, s + 10, A, 21) for s in range(91, 101)]


def test_windows_are_half_open(spark):
    at_110 = events_df(spark, [(A, 100)] * 20 + [(A, 110)])
    assert detect.detect_bots(at_110, SPEC).count() == 0
    at_109 = events_df(spark, [(A, 100)] * 20 + [(A, 109)])
    assert window_rows(detect.detect_bots(at_109, SPEC)) == [(100, 110, A, 21)]


def test_ip_is_compared_exactly_and_null_is_a_group(spark):
    rows = [(ip, 50) for ip in ("a", "A", " a", "", None) for _ in range(21)]
    found = window_rows(detect.detect_bots(events_df(spark, rows), SPEC))
    assert sorted({r[2] for r in found}, key=str) == sorted(["a", "A", " a", "", None], key=str)
    assert all(r[3] == 21 for r in found) and len(found) == 50


def test_times_out_of_range_count_nowhere(spark):
    bad = [(A, 10**15)] * 30 + [(A, None)] * 30 + [(A, -62135596801)] * 30
    far = [(A, 253402300799)] * 21  # the last representable second counts
    found = window_rows(detect.detect_bots(events_df(spark, bad + far), SPEC))
    assert [r[0] for r in found] == list(range(253402300790, 253402300800))


@pytest.mark.parametrize(
    "rule",
    [Rule(10, 3, 5, 600, 3), Rule(10, 10, 5, 600, 10), Rule(7, 2, 3, 60, 2), Rule(36000, 3600, 3, 172800, 3600)],
)
def test_panes_match_windows(spark, rule):
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(-30, 90000 if rule.window > 100 else 200)) for _ in range(600)]
    ev = events_df(spark, rows)
    assert window_rows(detect.detect_bots(ev, rule)) == window_rows(window_plan(ev, rule))


def test_raising_the_threshold_only_removes_rows(spark):
    ev = events_df(spark, calming_rows())
    low = set(window_rows(detect.detect_bots(ev, SPEC.with_threshold(20))))
    high = set(window_rows(detect.detect_bots(ev, SPEC.with_threshold(27))))
    assert high < low and all(r[3] > 27 for r in high)


def test_input_order_does_not_matter(spark):
    rows = calming_rows()
    forward = window_rows(detect.detect_bots(events_df(spark, rows), SPEC))
    backward = window_rows(detect.detect_bots(events_df(spark, rows[::-1]).repartition(5), SPEC))
    assert forward == backward


def test_filter_detections_keeps_whole_counts(spark):
    ev = events_df(spark, burst_rows())
    got = window_rows(detect.detect_bots_between(ev, SPEC, A, start_after=999, start_before=1003))
    assert got == [(s, s + 10, A, 50) for s in range(1000, 1003)]
    assert detect.detect_bots_between(ev, SPEC, B, 999, 1003).count() == 0


def test_expiry_follows_event_time(spark):
    """Flagged at 1004, still listed at 1028, released at 1029 (TTL 10)."""
    rule = Rule(10, 1, 20, 10, 1)
    ev = events_df(spark, calming_rows())

    def active(t):
        seen = detect.events_until(ev, t)
        return {r["ip"] for r in lookup.active_bots(detect.detect_bots(seen, rule), rule.ttl, t).collect()}

    assert active(1003) == set()
    assert active(1004) == {A}
    assert active(1028) == {A}
    assert active(1029) == set()
    released = lookup.released_bots(detect.detect_bots(detect.events_until(ev, 1029), rule), rule.ttl, 1029)
    assert [r["ip"] for r in released.collect()] == [A]


def test_latest_per_ip_takes_greatest_window(spark):
    ev = events_df(spark, calming_rows() + [(None, 5)] * 25)
    rows = lookup.latest_per_ip(detect.detect_bots(ev, SPEC)).collect()
    assert [(r["ip"], r["count"]) for r in rows] == [(A, 22)]
    assert rows[0]["window_end"].timestamp() == 1019


def test_episodes_agree_with_active_bots(spark):
    """An IP is active at t exactly when one of its episodes holds t."""
    import random

    rule = Rule(10, 1, 4, 15, 1)
    rnd = random.Random(3)
    rows = []
    for ip in ("p", "q", "r"):
        for _ in range(6):
            start = rnd.randint(0, 300)
            rows += [(ip, start + rnd.randint(0, 12)) for _ in range(rnd.randint(3, 9))]
    ev = events_df(spark, rows)
    eps = episodes.listing_episodes(ev, rule, bucket_seconds=40).collect()
    spans = [(r["ip"], r["listed_from"].timestamp(), r["released_at"].timestamp()) for r in eps]
    for t in range(0, 340, 3):
        seen = detect.events_until(ev, t)
        active = {r["ip"] for r in lookup.active_bots(detect.detect_bots(seen, rule), rule.ttl, t).collect()}
        by_episode = {ip for ip, a, b in spans if a <= t < b}
        assert active == by_episode, t
    # episodes of one IP never overlap or touch
    for ip in ("p", "q", "r"):
        mine = sorted((a, b) for i, a, b in spans if i == ip)
        assert all(b1 < a2 for (_, b1), (a2, _) in zip(mine, mine[1:]))


def test_active_counts_at_marks(spark):
    rule = Rule(10, 1, 4, 15, 1)
    rows = [("p", 100)] * 5 + [("q", 130)] * 5
    ev = events_df(spark, rows)
    got = episodes.active_counts_at_marks(ev, rule, 90, 160, 10).orderBy("hour").collect()
    counts = [(int(r["hour"].timestamp()), r["active_bots"]) for r in got]
    # p listed [100, 125), q listed [130, 155)
    assert counts == [(90, 0), (100, 1), (110, 1), (120, 1), (130, 1), (140, 1), (150, 1), (160, 0)]


def test_profile_detections_match_single_rules(spark):
    ev = events_df(spark, calming_rows())
    profiles = {"spec": SPEC, "uneven": Rule(10, 3, 20, 600, 3), "tumbling": Rule(10, 10, 25, 600, 10)}
    both = detect.profile_detections(ev, profiles)
    for name, rule in profiles.items():
        mine = both.where(F.col("profile") == name).drop("profile")
        assert window_rows(mine) == window_rows(detect.detect_bots(ev, rule))


def test_profiles_sharing_windows_keep_their_own_thresholds(spark):
    rows = [("a", 0)] * 3 + [("a", 10)] * 2 + [(None, -5)] * 4 + [("", 7)] * 3 + [("a", None), (None, None)]
    profiles = {
        "high": Rule(10, 5, 3),
        "low": Rule(10, 5, 1),
        "alike": Rule(10, 5, 3, 60),
        "never": Rule(10, 5, 50),
        "longer": Rule(20, 5, 2),
    }
    found = detect.profile_detections(events_df(spark, rows), profiles)
    for name, rule in profiles.items():
        mine = found.where(F.col("profile") == name).drop("profile")
        assert window_rows(mine) == window_rows(detect.detect_bots(events_df(spark, rows), rule)), name
    assert {r["profile"] for r in found.collect()} == {"high", "low", "alike", "longer"}
