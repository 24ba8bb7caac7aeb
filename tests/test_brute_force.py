"""Detection and lookup listing against plain-Python versions of the rules."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewatch.model import LOOKUP_KV_SCHEMA, Rule
from ratewatch.operators import detect, lookup
from tests.helpers import UTC, events_df, window_rows


def brute_detections(rows, rule: Rule):
    counts = collections.Counter()
    for ip, e in rows:
        if e is None or not (-62135596800 <= e <= 253402300799):
            continue
        start = e - (e % rule.slide)
        while start > e - rule.window:
            counts[(start, ip)] += 1
            start -= rule.slide
    return sorted(
        ((s, s + rule.window, ip, n) for (s, ip), n in counts.items() if n > rule.threshold),
        key=lambda t: (t[0], t[1], t[2] is not None, t[2] or "", t[3]),
    )


events = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", " a", "", None]),
        st.one_of(st.none(), st.integers(min_value=-40, max_value=60), st.just(10**15)),
    ),
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events, st.sampled_from([Rule(10, 1, 3, 600, 1), Rule(10, 3, 2, 600, 3), Rule(6, 6, 1, 60, 6), Rule(7, 2, 0, 60, 2)]))
def test_detection_matches_counting_by_hand(spark, rows, rule):
    df = events_df(spark, rows or [("a", None)])
    assert window_rows(detect.detect_bots(df, rule)) == brute_detections(rows, rule)


def test_list_active_bots_matches_prefix_exactly(spark):
    t = dt.datetime(2026, 3, 3, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    # Made-up store keys: live, expired, not yet written, foreign and look-alike prefixes.
    rows = [
        ("bots:1.1.1.1", None, None, t + hour, t - hour),
        ("bots:2.2.2.2", None, None, t - hour, t - 2 * hour),
        ("bots:3.3.3.3", None, None, None, t - hour),
        ("bots:4.4.4.4", None, None, t + hour, t + hour),
        ("bots: 5.5.5.5", None, None, t + hour, t - hour),
        ("bots:", None, None, t + hour, t - hour),
        ("BOTS:6.6.6.6", None, None, t + hour, t - hour),
        ("bots_v1:7.7.7.7", None, None, t + hour, t - hour),
        ("bots", None, None, t + hour, t - hour),
        ("session:abc", None, None, None, t - hour),
        ("bots:8.8.8.8", None, None, t, t - hour),
    ]
    kv = spark.createDataFrame(rows, LOOKUP_KV_SCHEMA)
    got = sorted(r["ip"] for r in lookup.list_active_bots(kv, t).collect())
    assert got == ["", " 5.5.5.5", "1.1.1.1", "3.3.3.3"]


def brute_episodes(rows, rule: Rule):
    """Listing intervals [flag, end + ttl) per violating window, merged when
    they overlap or touch."""
    times = collections.defaultdict(list)
    for ip, e in rows:
        if ip is not None and e is not None:
            times[ip].append(e)
    out = []
    for ip, ts in times.items():
        ts.sort()
        intervals = []
        for s in range(min(ts) - rule.window + 1, max(ts) + 1):
            if s % rule.slide:
                continue
            inside = [t for t in ts if s <= t < s + rule.window]
            if len(inside) > rule.threshold:
                intervals.append((inside[rule.threshold], s + rule.window + rule.ttl))
        intervals.sort()
        merged = []
        for lo, hi in intervals:
            if merged and lo <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], hi), merged[-1][2] + 1)
            else:
                merged.append((lo, hi, 1))
        out += [(ip, lo, hi, n) for lo, hi, n in merged]
    return sorted(out)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(min_value=0, max_value=400)), max_size=150),
    st.sampled_from([Rule(10, 1, 3, 20, 1), Rule(10, 2, 2, 5, 2)]),
)
def test_episodes_match_merging_by_hand(spark, rows, rule):
    from ratewatch.operators import episodes

    df = events_df(spark, rows or [("p", 0)])
    got = sorted(
        (r["ip"], int(r["listed_from"].timestamp()), int(r["released_at"].timestamp()), r["windows"])
        for r in episodes.listing_episodes(df, rule, bucket_seconds=50).collect()
    )
    assert got == brute_episodes(rows or [("p", 0)], rule)
