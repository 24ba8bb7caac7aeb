"""How many different bots there were in any period, from one small summary per hour.

A summary is a HyperLogLog sketch of an hour's addresses: at most some 16 KB, however
many there are, with a standard error of about 1%. Sketches unite without counting an
address twice, so days and longer periods come from the hours, and new marks touch only
their own hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.functions.columns import SECONDS_PER_DAY, floor_to

#: A sketch has 2 to the power of this many registers.
PRECISION = 14

SUMMARY_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("bots", T.BinaryType())])


def start_of(time: str, seconds: int):
    """The start of the UTC hour or day that a time lies in."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), seconds))


def hourly_summaries(marks: DataFrame) -> DataFrame:
    """(hour, bots): a sketch of the addresses marked in each hour."""
    text = F.concat(F.lit("="), "ip")  # a sketch ignores the empty string
    return (
        marks.where("ip is not null")
        .groupBy(start_of("marked_at", 3600).alias("hour"))
        .agg(F.hll_sketch_agg(text, PRECISION).alias("bots"))
    )


def united(summaries: DataFrame, *others: str) -> DataFrame:
    """One summary per hour from several, with the greatest value of other columns."""
    return summaries.groupBy("hour").agg(
        F.hll_union_agg("bots").alias("bots"), *(F.max(c).alias(c) for c in others)
    )


def distinct_bots(summaries: DataFrame) -> DataFrame:
    """(period, starts_at, bots): the estimated number of different bots per hour, per
    UTC day, and over all. Without summaries there are no rows."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("bots")).cast("double").alias("bots")
    counted = lambda period, start: summaries.groupBy(start.alias("starts_at")).agg(estimate).select(
        F.lit(period).alias("period"), "starts_at", "bots"
    )
    overall = summaries.agg(F.min("hour").alias("starts_at"), estimate).where("starts_at is not null")
    return (
        counted("hour", F.col("hour"))
        .union(counted("day", start_of("hour", SECONDS_PER_DAY)))
        .union(overall.select(F.lit("all"), "starts_at", "bots"))
    )
