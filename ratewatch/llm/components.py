"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.sources.storage import durable


def large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    moved = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (high, low), where root is the
    smallest node that links reach from it; roots themselves are left out.

    Alternating the two star steps shortens all paths at once, so the number of
    rounds grows with the logarithm of the longest path. Each round is kept in
    the shared checkpoint folder. Only a count and a checksum reach the driver.
    """
    links = durable(links.where("high > low").select("high", "low").distinct())
    seen = None
    while True:
        sums = links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if sums == seen or not sums[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen, links = sums, durable(small_star(large_star(links)))
