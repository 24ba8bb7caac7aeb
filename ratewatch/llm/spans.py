"""Where patterns occur in texts, as rows, with built-in functions only.

Spark returns what a pattern matches but not where. Splitting a text by the same
pattern gives the pieces between the matches, so a match begins after all pieces
and matches before it: a running sum over rows that carry lengths, not texts.
Positions count code points from zero; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A text next to a match is followed beyond this many other matches.
MOST_BETWEEN = 8


def occurrences(
    docs: DataFrame, patterns: Mapping[str, str | Column], around: int = 0
) -> DataFrame:
    """A row (row, doc_id, kind, start, end, match) for every leftmost,
    non-overlapping match of each pattern, and one without kind for a document
    without matches. `row` tells apart documents that share a doc_id. `before`
    and `after` hold up to `around` characters next to the match, with a space in the
    place of other matches of the pattern, up to MOST_BETWEEN of them."""
    text = F.coalesce("text", F.lit(""))
    columns = {}
    for kind, pattern in patterns.items():
        regex = F.lit(pattern) if isinstance(pattern, str) else pattern
        columns[f"match_{kind}"] = F.regexp_extract_all(text, regex, F.lit(0))
        columns[f"regex_{kind}"] = regex
    matched = docs.select(
        "doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"),
        *(c.alias(n) for n, c in columns.items()),
    )
    pieces = {
        f"piece_{kind}": F.when(
            F.size(f"match_{kind}") > 0, F.split("text", F.col(f"regex_{kind}"), -1)
        )
        for kind in patterns
    }

    def beside(kind: str, nth: Column) -> list[Column]:
        """The text before and after a match. Each piece gives no more than `around`
        characters, from the end next to the match."""
        if not around:
            return []
        first = F.greatest(nth - MOST_BETWEEN, F.lit(0))
        earlier = F.slice(f"piece_{kind}", first + 1, nth + 1 - first)
        later = F.slice(f"piece_{kind}", nth + 2, F.lit(MOST_BETWEEN + 1))
        return [
            F.right(F.array_join(F.transform(earlier, lambda p: F.right(p, F.lit(around))), " "), F.lit(around)).alias("before"),
            F.left(F.array_join(F.transform(later, lambda p: F.left(p, F.lit(around))), " "), F.lit(around)).alias("after"),
        ]

    def entries(kind: str) -> Column:
        zipped = F.arrays_zip(
            F.col(f"match_{kind}").alias("match"), F.col(f"piece_{kind}").alias("piece")
        )
        return F.transform(
            F.filter(F.coalesce(zipped, F.array()), lambda x: x["match"].isNotNull()),
            lambda x, nth: F.struct(
                F.lit(kind).alias("kind"),
                nth.alias("nth"),
                F.length(x["piece"]).alias("gap"),
                F.length(x["match"]).alias("length"),
                x["match"].alias("match"),
                *beside(kind, nth),
            ),
        )

    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (
        matched.withColumns(pieces)
        .select("row", "doc_id", F.inline_outer(F.concat(*(entries(kind) for kind in patterns))))
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .drop("nth", "gap", "length")
    )


def span_text(spans: str | Column, *order: str) -> Column:
    """An array of (kind, start, end, rank) as `kind:start:end,...`, sorted by
    the given fields."""
    labelled = F.transform(
        spans,
        lambda s: F.struct(
            *(s[field].alias(field) for field in order),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("label"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(labelled), lambda s: s["label"]), ",")


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with each of the spans (start, end, put) replaced by its `put`.
    Of spans that overlap, the first covers what they share."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done, span):
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.concat(done["out"], gap, F.when(fresh, span["put"]).otherwise("")).alias("out"),
            F.greatest(done["at"], span["end"]).cast("long").alias("at"),
        )

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["put"])))
    return F.aggregate(
        ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
