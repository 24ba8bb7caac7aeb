"""A training mixture whose sources change weight over time.

Every source has a schedule of weights over the training run. The integral of a
schedule is the source's weight in the whole mixture; its running integral says
how much of the source is wanted by when. Inverting that demand gives every
document copy its moment in training, between 0 and 1, and sorting by it gives
the training order.

A null text has no words. Documents without words are never taken. Rows that
are equal in every column share one place in the order of their source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.sources.storage import durable, materialize

#: Weights at evenly spaced moments of training, straight lines between them.
#: Sources take these in turn: one that starts strong (5 on average), one
#: steady (2), one that comes late (1).
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.0, 2.0))

BUCKETS_LOG2 = 12


def n_words(text: Column) -> Column:
    """How many runs without ASCII white space a text has; null has none."""
    trimmed = F.btrim(text, F.lit(" \t\n\u000b\f\r"))
    words = F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(words).cast("long")


def mean_weight(schedule: Sequence[float]) -> float:
    """The integral of a schedule over training."""
    pairs = list(zip(schedule, schedule[1:]))
    return sum((a + b) / 2 for a, b in pairs) / len(pairs)


def segments(schedule: Sequence[float]) -> Column:
    """A schedule's straight pieces: where each begins, in time and in the
    source's demand so far (both as shares), and its weights at both ends."""
    pieces, demand, count = [], 0.0, len(schedule) - 1
    for k, (a, b) in enumerate(zip(schedule, schedule[1:])):
        values = {"time": k / count, "demand": demand, "a": float(a), "b": float(b)}
        pieces.append(F.struct(*(F.lit(v).alias(n) for n, v in values.items())))
        demand += (a + b) / 2 / count / mean_weight(schedule)
    return F.array(*pieces)


def moment(demand: Column, schedule: Sequence[float]) -> Column:
    """When a source's demand reaches the given share: the inverse of the
    running integral. Within a piece that is the root of a quadratic."""
    piece = F.element_at(F.filter(segments(schedule), lambda s: s["demand"] <= demand), -1)
    count = len(schedule) - 1
    area = (demand - piece["demand"]) * mean_weight(schedule) * count
    root = F.sqrt(F.greatest(piece["a"] ** 2 + 2 * (piece["b"] - piece["a"]) * area, F.lit(0.0)))
    inside = F.when(area <= 0, 0.0).otherwise(2 * area / (piece["a"] + root))
    return piece["time"] + F.least(inside, F.lit(1.0)) / count


def mixture(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, most: float = 3.0
) -> DataFrame:
    """Target words per source, from rows (no_source, source, source_size).

    Sources in code point order, the missing one last, take the schedules in
    turn and share the words of all sources by mean weight. No source gives
    more than `most` times its size; what it can't give is shared by weight
    among the others. That is a water level: each gets level * weight or its
    limit. With the sources sorted by the level at which they reach their limit,
    the right level is the highest of those found by filling them one by one.
    The table has one row per source, so a single task orders it.
    """
    everything = Window.partitionBy(F.lit(0))
    in_turn = everything.orderBy("no_source", "source")
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "no_source", "source")
    fuller = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*(F.lit(mean_weight(s)) for s in schedules))
    given = F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    served = F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        sizes.withColumn("schedule", (F.row_number().over(in_turn) - 1) % len(schedules))
        .withColumn("weight", F.get(weights, F.col("schedule")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - given) / (F.sum("weight").over(everything) - served),
        )
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .drop("weight", "limit", "total", "level")
    )


def schedule_documents(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    most: int = 3,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document: its size in words, its source's size and target,
    the words taken from it, the moments in training of its copies, and the
    columns `keep`.

    The documents of a source form a stream in the order of a hash, repeated up
    to `most` times; the part up to the target is taken, and a document on the
    border goes to the side that holds its middle. Running totals need no task
    that sees a whole source: the hash deals each source into 4096 buckets, which
    are summed first and then added up separately.
    """
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("order"), "text")).otherwise(
        F.xxhash64(F.lit("order"), "doc_id")
    )
    sized = durable(
        docs.select(
            "doc_id",
            *keep,
            F.col("source").isNull().alias("no_source"),
            F.coalesce("source", F.lit("")).alias("source"),
            n_words(F.col("text")).alias("size"),
            place.alias("place"),
        ).withColumn("bucket", F.shiftright("place", 64 - BUCKETS_LOG2))
    )
    source = ["no_source", "source"]
    buckets = sized.groupBy(*source, "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy(*source).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    targets = mixture(sized.groupBy(*source).agg(F.sum("size").alias("source_size")), schedules, most)
    within = Window.partitionBy(*source, "bucket").orderBy("place", "doc_id", *keep)
    middle = (
        F.col("offset")
        + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size") / 2
    )
    moments = F.transform(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: k * F.col("source_size") + F.col("middle")),
            lambda at: at < F.col("target"),
        ),
        lambda at: by_schedule(at / F.col("target"), schedules),
    )
    return (
        sized.join(offsets.join(targets, source), [*source, "bucket"])
        .withColumn("middle", middle)
        .withColumn("moments", F.when(F.col("size") > 0, moments).otherwise(F.array().cast("array<double>")))
        .select(
            "doc_id",
            F.when(~F.col("no_source"), F.col("source")).alias("source"),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("moments")).alias("taken"),
            "moments",
            *keep,
        )
    )


def by_schedule(demand: Column, schedules: Sequence[Sequence[float]]) -> Column:
    chosen = F.lit(None).cast("double")
    for k, schedule in enumerate(schedules):
        chosen = F.when(F.col("schedule") == k, moment(demand, schedule)).otherwise(chosen)
    return chosen


def training_order(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """The documents as training reads them: a row for each copy taken, with its
    `moment`, sorted by it across the files of the result."""
    # Written with the documents, the number of a row tells apart those that share
    # a doc_id or have none.
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    plan = schedule_documents(numbered, schedules, keep=["__row"]).where(F.size("moments") > 0)
    copies = plan.select("__row", F.explode("moments").alias("moment"))
    return numbered.drop("moment").join(copies, "__row").drop("__row").orderBy("moment", "doc_id")
