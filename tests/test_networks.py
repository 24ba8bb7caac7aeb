"""IPv6 spellings and rotating bots, against Python's own address parser. The traffic
is made up."""

from __future__ import annotations

import collections
import ipaddress
import os
import random

import pytest
from pyspark.sql import functions as F

from ratewatch.operators.networks import ipv6_groups, rotating_bots
from ratewatch.plans.request_events import rotating_address_bots
from ratewatch.sources.tables import read_table
from tests.helpers import events_df, norm


def address(text):
    try:
        found = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return None if found.scope_id else found


def spellings():
    rnd = random.Random(9)
    parts = ["0", "00", "1", "0db8", "DB8", "ffff", "FFFF", "g", "12345", "", "1.2.3.4", "256.1.1.1", "01.2.3.4", " "]
    texts = [rnd.choice([":", "::", ""]) + ":".join(rnd.choices(parts[:7], k=rnd.randint(1, 9))) for _ in range(400)]
    texts += [":".join(rnd.choices(parts, k=rnd.randint(1, 9))) for _ in range(600)]
    texts += ["::", "::1", "1::", ":::", "1::2::3", "1:2:3:4:5:6:7::", "::1:2:3:4:5:6:7", "::ffff:1.2.3.4", "10.0.0.1"]
    texts += ["1:2:3:4:5:6:1.2.3.4", "64:ff9b::1.2.3.4", "fe80::1%eth0", "::1/64", "::1\n", " ::1", "1:2:3:4:5:6:7:8:9"]
    return texts


def test_spellings_of_addresses(spark):
    texts = spellings()
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", F.array_join(ipv6_groups("ip"), ":").alias("g"))
    plain = lambda a: a and ":".join(f"{int.from_bytes(a.packed[k : k + 2]):x}" for k in range(0, 16, 2))
    found = {r["ip"]: r["g"] for r in rows.collect()}
    assert found == {text: plain(address(text)) for text in texts}


def by_hand(events):
    counts = collections.defaultdict(collections.Counter)
    for ip, e in events:
        found = address(ip) if ip else None
        if found and found.ipv4_mapped is None and e is not None and -62135596800 <= e <= 253402300799:
            network = ":".join(f"{int(g, 16):x}" for g in found.exploded.split(":")[:4])
            for start in range(e - 9, e + 1):
                counts[start, network][found] += 1
    return {
        (("ts", start * 10**6), ("ts", (start + 10) * 10**6), network, sum(held.values()), len(held))
        for (start, network), held in counts.items()
        if sum(held.values()) > 20 and max(held.values()) <= 20
    }


def test_bots_that_rotate_addresses(spark):
    rnd = random.Random(10)
    spelled = lambda k: rnd.choice([f"2001:db8:0:1::{k:x}", f"2001:0DB8::1:0:0:0:{k:x}", f"2001:db8:0:1:0:0:0:{k:04X}"])
    events = [(spelled(rnd.randint(1, 12)), 1000 + rnd.randint(0, 30)) for _ in range(90)]
    events += [("2001:db8:0:2::1", 1005)] * 21 + [("2001:db8:0:2::2", 1005)] + [("::ffff:1.2.3.4", 1005)] * 30
    events += [(f"2001:db8:0:3::{k}", -50) for k in range(22)] + [(None, 5), ("10.0.0.1", 5), ("::1", None), ("::1", 10**15)]
    found = {tuple(map(norm, r)) for r in rotating_bots(events_df(spark, events)).collect()}
    assert found == by_hand(events) and {r[2] for r in found} == {"2001:db8:0:1", "2001:db8:0:3"}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_rotating_bots_of_the_table(spark, data_root, size):
    folder = os.path.join(data_root, size)
    events = [tuple(r) for r in read_table(spark, folder, "request_events").select("ip", "epochSeconds").collect()]
    assert {tuple(map(norm, r)) for r in rotating_address_bots(spark, folder).collect()} == by_hand(events)
