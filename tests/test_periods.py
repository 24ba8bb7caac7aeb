"""Estimated numbers of different bots against exact ones."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from ratewatch.model import HISTORY_SCHEMA
from ratewatch.plans.stores import distinct_bots_by_period
from tests.helpers import UTC, norm


def exact(marks):
    found = collections.defaultdict(set)
    for ip, at in marks:
        hour = at.replace(minute=0, second=0, microsecond=0)
        for key in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            found[key].add(ip)
    hours = [at for period, at in found if period == "hour"]
    return {(period, norm(at or min(hours))): len(ips) for (period, at), ips in found.items()}


def test_estimates_are_close_and_repeats_change_nothing(spark, scratch):
    start = dt.datetime(2026, 3, 2, 23, 10, tzinfo=UTC)
    marks = [(f"10.{k % 7000}", start + dt.timedelta(seconds=k // 3)) for k in range(20_000)]
    marks += [("", start), (" ", start), ("a", start), ("A", start + dt.timedelta(days=3))]
    spark.createDataFrame(marks, HISTORY_SCHEMA).write.parquet(os.path.join(scratch, "bot_marks.parquet"))
    store = os.path.join(scratch, "store")
    once = distinct_bots_by_period(spark, scratch, store).collect()
    want = exact(marks)
    assert {(r["period"], norm(r["starts_at"])): pytest.approx(r["bots"], rel=0.05) for r in once} == want
    again = distinct_bots_by_period(spark, scratch, store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, once))


def test_no_marks(spark, scratch):
    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(os.path.join(scratch, "bot_marks.parquet"))
    assert distinct_bots_by_period(spark, scratch).count() == 0
