"""Bots that spread their requests over many addresses of one IPv6 network.

A provider hands a customer a whole network, the first 64 bits of an address, so a bot
can take a fresh address for every few requests and stay below the limit per address.
Counted per network, it stands out. Addresses have many spellings; all are read as the
same address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import valid_epoch
from ratewatch.model import SPEC, Rule
from ratewatch.operators.detect import pane_detections

OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def ipv6_groups(ip: str | Column) -> Column:
    """The eight groups of an IPv6 address, in lower-case hex without leading zeros, or
    null if the text is no such address: hex groups, one `::` for a run of zeros, and
    perhaps an IPv4 address for the last two groups."""
    text = F.lower(ip)
    dotted = F.regexp_extract(text, rf":({OCTET}(?:\.{OCTET}){{3}})\z", 1)
    octets = F.split(dotted, r"\.")
    pair = lambda k: F.lower(F.hex(F.get(octets, F.lit(k)).cast("int") * 256 + F.get(octets, F.lit(k + 1)).cast("int")))
    in_hex = F.concat(F.substring(text, F.lit(1), F.length(text) - F.length(dotted)), pair(0), F.lit(":"), pair(2))
    text = F.when(dotted == "", text).otherwise(in_hex)
    sides = F.split(text, "::")
    groups = lambda side: F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))
    left, right = groups(F.get(sides, F.lit(0))), groups(F.get(sides, F.lit(1)))
    missing = 8 - F.size(left) - F.size(right)
    whole = F.when(F.size(sides) == 1, left).when(
        (F.size(sides) == 2) & (missing > 0), F.concat(left, F.array_repeat(F.lit("0"), missing), right)
    )
    valid = (F.size(whole) == 8) & F.forall(whole, lambda g: g.rlike(r"\A[0-9a-f]{1,4}\z"))
    return F.when(valid, F.transform(whole, lambda g: F.regexp_replace(g, "^0+(?=.)", "")))


def rotating_bots(events: DataFrame, rule: Rule = SPEC) -> DataFrame:
    """(window_start, window_end, network, count, addresses): windows in which a network
    sends more requests than one address may, though none of its addresses does.

    IPv4 addresses in IPv6 form don't count. Each address is read once per second and
    spelling, after counting; per window, only the networks above the limit are looked at
    address by address."""
    counted = (
        events.where(valid_epoch("epochSeconds") & F.col("ip").contains(":"))
        .groupBy("ip", "epochSeconds")
        .agg(F.count("*").alias("requests"))
        .withColumn("groups", ipv6_groups("ip"))
        .where("groups is not null")
        .where(F.array_join(F.slice("groups", 1, 6), ":") != "0:0:0:0:0:ffff")
        .select(
            F.array_join(F.slice("groups", 1, 4), ":").alias("network"),
            F.array_join("groups", ":").alias("address"),
            "epochSeconds",
            "requests",
        )
    )
    busy = pane_detections(counted, rule, key="network", times="requests").drop("count")
    opened = F.unix_seconds("window_start")
    seconds = F.explode(F.sequence(opened, opened + rule.window - 1)).alias("epochSeconds")
    per_address = (
        busy.select("*", seconds)
        .join(counted, ["network", "epochSeconds"])
        .groupBy("window_start", "window_end", "network", "address")
        .agg(F.sum("requests").alias("requests"))
    )
    return (
        per_address.groupBy("window_start", "window_end", "network")
        .agg(
            F.sum("requests").alias("count"),
            F.count("*").alias("addresses"),
            F.max("requests").alias("most"),
        )
        .where(F.col("most") <= rule.threshold)
        .drop("most")
    )
