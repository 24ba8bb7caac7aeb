"""Erasing addresses, against Python's JSON parser on the tables and on made-up
records."""

from __future__ import annotations

import json
import os

import pytest

from ratewatch.operators.erasure import event_names
from ratewatch.plans.erasure import ADDRESSES, erase_addresses_job
from ratewatch.sources.tables import read_table
from tests.helpers import log_df


def same(text):
    return isinstance(text, str) and text.strip(" ").lower() in ADDRESSES


def named(node):
    if isinstance(node, dict):
        return any(map(named, node.values()))
    return any(map(named, node)) if isinstance(node, list) else same(node)


def about(key, value):
    def text(raw):
        try:
            return None if raw is None else bytes(raw).decode()
        except UnicodeDecodeError:
            return None

    def no_constant(name):
        raise ValueError(name)

    try:
        inside = named(json.loads(text(value) or "", parse_constant=no_constant, object_pairs_hook=lambda p: [v for _, v in p]))
    except ValueError:
        inside = False
    return same(text(key)) or inside


PAYLOADS = [
    '{"ip":"172.16.8.21"}',
    '{"ip":"172.16.8.210"}',
    '{"172.16.8.21":1}',
    '{"172.16.8.21" : "x", "a": [1, {"b": " 2001:DB8:ffff::51 "}]}',
    '{"ip":"\\u0031\\u00372.16.8.21"}',
    '{"ip":"a","ip":"172.16.8.21"}',
    '{"note":"say \\"172.16.8.21\\" now"}',
    '{"note":"\\\\","ip":"172.16.8.21"}',
    '"172.16.8.21"',
    '["172.16.8.21"] junk',
    '{"ip":"172.16.8.21"',
    '{"ip":"\\t172.16.8.21"}',
    b'\xff"172.16.8.21"',
    "",
    None,
]


def test_payloads_that_name_an_address(spark):
    rows = log_df(spark, PAYLOADS).select("key", "value", event_names(ADDRESSES).alias("named")).collect()
    assert len(rows) == len(PAYLOADS)
    for r in rows:
        assert r["named"] == about(r["key"], r["value"]), r["value"]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_erased_rows_are_gone_and_others_stay(spark, data_root, scratch, size):
    folder = os.path.join(data_root, size)
    first = {r["store"]: (r["erased"], r["kept"]) for r in erase_addresses_job(spark, folder, target=scratch).collect()}
    log, marks, entries = (read_table(spark, folder, t).collect() for t in ("event_log", "bot_marks", "kv_snapshot"))
    gone = {
        "events": sum(about(r["key"], r["value"]) for r in log),
        "history": sum(same(r["ip"]) for r in marks),
        "lookup": sum(same(r["kv_key"].partition(":")[2]) for r in entries),
    }
    sizes = {"events": len(log), "history": len(marks), "lookup": len(entries)}
    assert first == {store: (gone[store], sizes[store] - gone[store]) for store in gone} and gone["events"]
    again = {r["store"]: (r["erased"], r["kept"]) for r in erase_addresses_job(spark, scratch).collect()}
    assert again == {store: (0, kept) for store, (_, kept) in first.items()}
