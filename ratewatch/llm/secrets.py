"""Credentials in texts: known forms, and strings too random to be words.

Three known forms are always reported: values assigned to names like `token`, cloud
access keys, and long hexadecimal strings. Beside them, every long string is searched
with a sliding window: where the Shannon entropy of the window exceeds the limit for
the string's class of characters, the string is reported from the first such window to
the last, unless the allow-list knows it or a known form covers it. Placeholders
within a string count as one repeated letter. The entropy is kept up to date as a
character enters and another leaves, never computed anew.

All of it runs on built-in functions. A null text is empty, very long texts are
searched whole. Repeated rows and documents that share a doc_id are searched each.
Other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.spans import occurrences

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KNOWN_FORMS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}

WIDTH = 20
#: Long strings, from where they begin.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Bits per character that a window must exceed, by class of characters: the
#: first pattern that fits the whole string decides. With letters of one case, words
#: joined by signs, as in paths, look as random as keys: such a string needs an
#: unbroken stretch of WIDTH letters and digits. Fewer than one in a hundred random
#: strings of that length stay below the limit.
#: Long words come close to random letters in entropy. So letters alone must also look
#: unlike words: capitals in odd places, or six consonants in a row. Of random strings of
#: 24 letters, nine in ten are found with both cases and two in three with one.
CLASSES = {
    r"^[0-9A-F]*[A-F][0-9A-F]*$": 3.0,
    rf"^(?=.*[0-9])[A-Z0-9+/_=-]*(?![0-9]{{{WIDTH}}})[A-Z0-9]{{{WIDTH}}}[A-Z0-9+/_=-]*$": 3.2,
    rf"^(?=.*[0-9])[a-z0-9+/_=-]*(?![0-9]{{{WIDTH}}})[a-z0-9]{{{WIDTH}}}[a-z0-9+/_=-]*$": 3.2,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$": 3.6,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$": 3.8,
    r"^(?=(?:[A-Za-z]*?[a-z][A-Z](?![a-z]{2})){2})[A-Za-z]+$": 3.6,
    r"^(?i:(?=[a-z]*[b-df-hj-np-tv-xz]{6}))(?:[a-z]+|[A-Z]+)$": 3.6,
}

#: Strings that look random but are harmless, such as universally unique identifiers.
ALLOWED = r"^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Parts of placeholders and runs of the alphabet. They add nothing to the entropy of the
#: string around them, which may still hold a secret.
HARMLESS = (
    "example placeholder changeme 01234567 12345678 abcdefgh ijklmnop qrstuvwx".split()
)


def without_harmless(string: Column) -> Column:
    """The string with one repeated letter in the place of each harmless part."""
    for part in HARMLESS:
        string = F.regexp_replace(string, f"(?i){part}", "x" * len(part))
    return string


def random_part(string: str, limit: Column, width: int = WIDTH) -> Column:
    """(first, last): where the first and the last window of `width` characters
    with more than `limit` bits per character end, counted from zero; both null
    if there is none. `string` names an array column of single characters.

    With c(x) the count of x, the entropy of a window is log2(width) minus the
    sum of c * log2(c) over its characters, divided by width. A character that
    leaves or enters changes one term of that sum.
    """
    terms = F.array(*(F.lit(float(c * log2(c) if c else 0)) for c in range(width + 1)))
    chars = F.col(string)

    def step(state, at):
        entering, leaving = F.get(chars, at), F.get(chars, at - width)
        held = F.slice(chars, F.greatest(at - width + 2, F.lit(1)), F.least(at, F.lit(width - 1)))
        count = lambda x: F.size(F.filter(held, lambda y: y == x))
        change = lambda x: F.get(terms, count(x) + 1) - F.get(terms, count(x))
        total = state["sum"] + change(entering) - F.when(at >= width, change(leaving)).otherwise(0.0)
        hot = (at >= width - 1) & (log2(width) - total / width > limit)
        return F.struct(
            total.alias("sum"),
            F.when(hot, F.coalesce(state["first"], at)).otherwise(state["first"]).alias("first"),
            F.when(hot, at).otherwise(state["last"]).alias("last"),
        )

    none = F.lit(None).cast("int")
    start = F.struct(F.lit(0.0).alias("sum"), none.alias("first"), none.alias("last"))
    return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step)


def secret_spans(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """One row per document: doc_id and `spans`, an array of (kind, start, end,
    rank), where rank is the order of the kinds and `entropy` the last."""
    kinds = [*KNOWN_FORMS, "entropy"]
    found = occurrences(docs, KNOWN_FORMS | {"entropy": CANDIDATE})
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        limit = F.when(F.col("match").rlike(pattern), bits).otherwise(limit)
    searched = (F.col("kind") == "entropy") & ~F.col("match").rlike(allowed)
    part = F.when(F.col("limit").isNotNull(), random_part("chars", F.col("limit")))
    found = (
        found.withColumn("limit", F.when(searched, limit))
        .withColumn("chars", F.when(F.col("limit").isNotNull(), F.split(without_harmless(F.col("match")), "")))
        .withColumn("part", part)
        .withColumn("begin", F.col("start"))
        .withColumn(
            "start",
            F.when(F.col("kind") == "entropy", F.col("begin") + F.col("part.first") - WIDTH + 1)
            .otherwise(F.col("begin")),
        )
        .withColumn(
            "end",
            F.when(F.col("kind") == "entropy", F.col("begin") + F.col("part.last") + 1)
            .otherwise(F.col("end")),
        )
        .withColumn(
            "holds",
            F.when(F.col("kind") == "assign", F.length(F.regexp_extract("match", ASSIGNED, 2)) >= 12)
            .when(F.col("kind") == "entropy", F.col("part.first").isNotNull())
            .otherwise(F.col("kind").isNotNull()),
        )
    )
    # A span by entropy goes if a known form that holds overlaps it: one that
    # starts no later and reaches into it, or one that starts inside.
    known = F.col("holds") & (F.col("kind") != "entropy")
    by_start = Window.partitionBy("row").orderBy("start")
    by_start_down = Window.partitionBy("row").orderBy(F.col("start").desc())
    reached = F.max(F.when(known, F.col("end"))).over(by_start)
    follows = F.min(F.when(known, F.col("start"))).over(by_start_down)
    covered = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(
        follows < F.col("end"), F.lit(False)
    )
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    kept = F.col("holds") & ((F.col("kind") != "entropy") | ~F.col("covered"))
    place = (F.col(c).cast("long").alias(c) for c in ("start", "end"))
    span = F.struct("kind", *place, rank.alias("rank"))
    return (
        found.withColumn("covered", covered)
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.when(kept, span)).alias("spans"))
        .drop("row")
    )
