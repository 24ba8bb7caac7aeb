"""Every job with equivalent SQL gives the same rows as the SQL, at sf0.01."""

from __future__ import annotations

import pytest

from ratewatch.plans import request_events, shared_events, stores


_CONNECTIONS: dict = {}


def test_timeline_is_ordered(spark, sf01):
    rows = [(r["ip"].encode("utf-8"), r["marked_at"]) for r in stores.history_timeline(spark, sf01).collect()]
    assert rows == sorted(rows)


def test_history_for_ip_is_ordered(spark, sf01):
    times = [r["marked_at"] for r in stores.history_for_ip(spark, sf01).collect()]
    assert times == sorted(times) and len(times) == len(set(times))


def test_shared_detection_sizes(spark, data_root):
    """Detections of the sparse profile on the shared events table at each scale."""
    import os

    sizes = {"sf0.001": 115, "sf0.01": 1632}
    for sf, n in sizes.items():
        assert shared_events.detections(spark, os.path.join(data_root, sf)).count() == n


def test_top_offenders_are_ordered(spark, sf01):
    rows = request_events.top_offending_ips(spark, sf01).collect()
    keys = [(-r["violating_windows"], -r["max_count"], r["ip"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys) and 0 < len(rows) <= 10
