"""How text filters interact, whatever the order in which they run.

A document that fails several filters is removed by the first of them to run. To
judge a chain of filters one wants to know for every order, and every source,
what each filter removes, what it would have removed had another not been first,
and how much good and toxic text goes with it.

No order is run. A document counts only by which filters it fails, its mask. The
step that removes it is a min-plus product: over the filters it fails, the minimum
of their positions in the order. That gives a small table of removal steps, masks
by orders, into which the counts of documents per mask are scattered.

One filter drops repeated texts. Its count needs no join: of all documents with
one text, those with the smallest doc_id pass and all others fail, so one row per
distinct text is enough.

A null text counts as empty, a null source as an empty one. Rows without a doc_id
are judged, but neither are nor have copies. Rows that share a doc_id count each.
Labels may repeat: a document is good, or toxic, if any of its labels says so. Very
long texts are measured whole. Other columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.quality import UPPER
from ratewatch.sources.storage import durable

#: In the order of the bits of a mask.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SIGNS = b"#$%&*|"

MEASURES = ["removed", "good", "toxic"]


def failed(text: bytes) -> int:
    """The mask of the filters that a text fails by itself: A, it has under 50
    words; B, under 65% of its words are distinct; C, over 5% of its characters
    are capitals; D, it has a sign of SIGNS."""
    words = text.split()
    n_chars = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, UPPER))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * capitals > 5 * n_chars) << 2
        | (len(text) != len(text.translate(None, SIGNS))) << 3
    )


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, digest) of every document, without its text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            masks = pa.array(map(failed, texts), pa.int32())
            digests = pa.array([sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], masks, digests], ["doc_id", "part", "mask", "digest"]
            )

    part = F.coalesce("source", F.lit("")).alias("part")
    texts = docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("binary"))
    return texts.mapInArrow(rows, "doc_id long, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, removed, good, toxic): how many documents of each part fail
    exactly the filters of a mask, all of them, the good ones and the toxic ones."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    kind = ["part", "mask", "good", "toxic"]
    alike = durable(
        judged(docs)
        .join(marks, "doc_id", "left")
        .groupBy("doc_id", "digest", *kind)
        .agg(F.count("*").alias("n"))
    )
    # Of each text: the rows of its smallest doc_id.
    first = (
        alike.where("doc_id is not null")
        .groupBy("doc_id", "digest")
        .agg(F.collect_list(F.struct(*kind, "n")).alias("rows"))
        .groupBy("digest")
        .agg(F.min_by("rows", "doc_id").alias("rows"))
        .select(F.inline("rows"))
    )
    alone = alike.where("doc_id is null").select(*kind, "n").union(first)
    repeated = F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask")
    others = ["part", repeated, "good", "toxic"]
    return (
        alone.union(alike.select(*others, "n"))
        .union(alone.select(*others, -F.col("n")))
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("removed"),
            F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )


def removal_steps() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders of the filters; the position of each filter in each order; and
    the step at which each order removes each mask, with one more than there are
    filters for the mask that stays."""
    count = len(FILTERS)
    orders = np.array(list(permutations(range(count))))
    positions = np.argsort(orders, axis=1) + 1
    masks = np.arange(1 << count)[:, None] >> np.arange(count) & 1
    cost = np.where(masks == 1, 0, count + 1)
    steps = np.minimum((cost[:, None, :] + positions[None, :, :]).min(axis=2), count + 1)
    return ["".join(FILTERS[k] for k in order) for order in orders], positions, steps


def audit_part(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The report on one part, from its documents per mask (rows) and measure
    (columns): arrays of orders by steps."""
    names, positions, steps = removal_steps()
    count = len(FILTERS)
    orders = np.arange(len(names))
    gone = np.zeros((len(names), count + 2, counts.shape[1]), np.int64)
    for mask, found in enumerate(counts):
        gone[orders, steps[mask]] += found
    gone = gone[:, 1 : count + 1]
    removed = gone[:, :, 0]
    fails = np.arange(1 << count)[:, None] >> np.arange(count) & 1
    filters = np.argsort(positions, axis=1)  # the filter at each step of each order
    in_all = (fails * counts[:, :1]).sum(axis=0)[filters]
    shapley = np.bincount(filters.ravel(), removed.ravel().astype(float), count)
    return {
        "kept": counts[:, 0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": in_all - removed,
        "unique_fails": counts[1 << filters, 0],
        "good_lost": gone[:, :, 1],
        "toxic_lost": gone[:, :, 2],
        "shapley": shapley.astype(np.int64)[filters],
    }


REPORT = "part string, filter_order string, step int, " + ", ".join(
    f"{name} long"
    for name in ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part (source), order of the filters and step of it: documents
    kept after the step and removed by it; redundant, those that fail its filter
    but were gone before; unique_fails, those that fail no other filter; good_lost
    and toxic_lost, those removed that are labelled so; and shapley, what its
    filter removes summed over all orders."""

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = removal_steps()[0]
        count = len(FILTERS)
        orders = pa.array(np.repeat(names, count))
        step = pa.array(np.tile(np.arange(1, count + 1), len(names)), pa.int32())
        for batch in batches:
            for part, found in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.zeros((1 << count, len(MEASURES)), np.int64)
                for row in found:
                    counts[row["mask"]] = [row[name] for name in MEASURES]
                report = audit_part(counts)
                columns = [pa.array([part] * len(step)), orders, step]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(values.ravel(), pa.int64()) for values in report.values())],
                    ["part", "filter_order", "step", *report],
                )

    per_part = mask_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", *MEASURES)).alias("found")
    )
    return per_part.mapInArrow(reports, REPORT)
