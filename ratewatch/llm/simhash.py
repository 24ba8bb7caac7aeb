"""Near-duplicate documents by SimHash and covering hash tables.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's word shingles. Two documents are linked when their fingerprints differ
in few bits. Links are found through tables that look at some of the bits only.
The bits are chosen by a linear code so that no pair can escape: number the
bits by non-zero vectors of radius + 1 binary digits and let the table of vector
v keep the bits whose vector has an odd overlap with v. Up to `radius` differing
bits span too little to fill the space, so some v overlaps all of them evenly,
and in its table the pair looks equal.

A null text has no shingles and, like an empty one, the fingerprint zero.
Equal fingerprints are handled once, however many documents share them. Very long
texts are read whole, repeated rows give a row each, other columns are ignored, and an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.llm.components import components
from ratewatch.sources.storage import durable

BITS = 64
SEED = 42

#: Fingerprints that may meet in one table entry before it is divided by a
#: second set of tables.
CROWDED = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()  # on bytes: A to Z and ASCII white space only
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    ones, step = np.zeros(BITS, np.int64), 1 << 15
    for begin in range(0, last + 1, step):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[k : k + shingle]), SEED)
                for k in range(begin, min(begin + step, last + 1))
            ),
            np.dtype("<u8"),
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last + 1, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle: int) -> DataFrame:
    """The columns `keep` of every document and its `fingerprint`."""

    def rows(batches):
        for batch in batches:
            values = [fingerprint(t or b"", shingle) for t in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(values, pa.int64())], [*keep, "fingerprint"]
            )

    schema = T.StructType(
        [*docs.select(*keep).schema.fields, T.StructField("fingerprint", T.LongType())]
    )
    texts = F.col("text").cast("binary").alias("__text")
    return docs.select(*keep, texts).mapInArrow(rows, schema)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions, as signed 64-bit numbers, of which at
    least one is clear of any `radius` of the positions."""
    vectors = 2 ** (radius + 1) - 1
    masks = [
        sum(1 << bit for k, bit in enumerate(bits) if ((1 + k % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def chains(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(member, smallest member) of each set of fingerprints that steps of at
    most `radius` bits connect."""
    left, found = np.sort(values), []  # signed, as the links compare them
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            # Of a signed number, numpy counts the bits of the absolute value.
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
            found.extend((int(x), int(root)) for x in left[near])
            reached.extend(left[near])
            left = left[~near]
    return found


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (high, low) that connect the distinct values of `fingerprint` just
    as all pairs within `radius` bits would, without listing all pairs.

    A crowded table entry is divided by covering masks over the bits its own
    table ignores. With radius 3 that leaves 14 open bits, so no group that a
    task receives can exceed 16,384 fingerprints, whatever the data.
    """
    tables = covering_masks(list(range(BITS)), radius)
    finer = [
        [mask | m for m in covering_masks([b for b in range(BITS) if not mask >> b & 1], radius)]
        for mask in tables
    ]
    value = F.col("fingerprint")
    entry = lambda name, mask: F.struct(
        F.lit(name).alias("table"), value.bitwiseAND(F.lit(mask)).alias("key")
    )
    entries = prints.select(
        "fingerprint", F.inline(F.array(*(entry(k, mask) for k, mask in enumerate(tables))))
    )
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    divided = F.lit(None)
    for k, masks in enumerate(finer):
        parts = F.array(*(entry(len(tables) * (k + 1) + j, m) for j, m in enumerate(masks)))
        divided = F.when(F.col("table") == k, parts).otherwise(divided)
    whole = F.array(F.struct("table", "key"))
    groups = (
        entries.join(shared, ["table", "key"])
        .select(
            "fingerprint",
            F.explode(F.when(F.col("members") <= CROWDED, whole).otherwise(divided)).alias("at"),
        )
        .groupBy("at")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def rows(batches):
        for batch in batches:
            pairs = [
                pair
                for members in batch.column(0)
                for pair in chains(members.values.to_numpy(), radius)
            ]
            high, low = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"]
            )

    return groups.mapInArrow(rows, "high long, low long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document; component_id is
    the smallest doc_id that links of at most `radius` bits reach from it."""
    marked = durable(fingerprints(docs, ["doc_id"], shingle))
    prints = durable(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
