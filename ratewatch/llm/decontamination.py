"""Benchmark passages in training documents, found by winnowing.

A benchmark item is given away by any window of 13 consecutive words of it, or
by the whole item if it is shorter. Of every stretch of text as long as a
window, winnowing keeps the smallest hash of its k-word grams. A window that a
document and an item share has the same smallest gram in both, so joining the
kept hashes can't miss it. Each hit is then extended to the windows around it,
which are compared exactly, by digest.

Words are runs of letters, digits and non-ASCII characters, with A to Z in lower
case. A null text has none; very long texts are searched whole. Items without an
item_id taint a document but are not listed; those that share one are listed once.
Repeated documents are judged each. Other columns are ignored. An empty table of
documents gives no rows, an empty benchmark finds nothing.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.sources.storage import durable, sent_if_small

WINDOW = 13

#: For bytes.translate: A to Z in lower case, other ASCII characters that belong
#: to no word as spaces.
WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

#: The sketch of the benchmark's hashes has this many bits (1 MB), whatever the
#: benchmark's size. A fuller sketch lets more through to the exact join.
SKETCH_BITS = 1 << 23

HIT = pa.struct(
    [("gram", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("digest", pa.binary())]
)
HITS = "array<struct<gram:long,start:int,length:int,digest:binary>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS).split()


def gram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` words."""
    marks = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = len(words) - size + 1
    total = np.full(max(count, 0), size, np.uint64)
    for k in range(size if count > 0 else 0):
        total = (total ^ marks[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def winnow(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the grams that are smallest in some stretch of
    `window` words, and how many grams such a stretch has."""
    gram = window // 2 + 1
    grams = window - gram + 1
    hashes = gram_hashes(words, gram)
    if len(hashes) < grams:
        return np.empty(0, np.int64), np.empty(0, np.uint64), grams
    least = np.lib.stride_tricks.sliding_window_view(hashes, grams).min(axis=1)
    kept = np.zeros(len(hashes), bool)
    for k in range(grams):
        kept[k : k + len(least)] |= hashes[k : k + len(least)] == least
    at = np.flatnonzero(kept)
    return at, hashes[at], grams


def hits(words: list[bytes], window: int, sketch: np.ndarray | None) -> list[dict]:
    """The kept grams that the sketch knows (all, without one), each with the
    windows around it. A window is listed with one of its grams."""
    at, hashes, grams = winnow(words, window)
    if sketch is not None:
        slot = hashes % np.uint64(SKETCH_BITS)
        known = sketch[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
        at, hashes = at[known], hashes[known]
    return [
        {"gram": int(gram), "start": start, "length": window, "digest": digest(words, start, window)}
        for place, gram in zip(at.tolist(), hashes.view(np.int64))
        for start in range(max(place - grams + 1, 0), min(place, len(words) - window) + 1)
    ]


def digest(words: list[bytes], start: int, window: int) -> bytes:
    return blake2b(b" ".join(words[start : start + window]), digest_size=16).digest()


def with_hits(table: DataFrame, key: str, windows: list[int] | None, sketch=None) -> DataFrame:
    """(key, n_words, hits) of each row, for the given window lengths; without
    them, for the row's own: WINDOW, or all its words if fewer."""
    shared = table.sparkSession.sparkContext.broadcast(sketch)

    def rows(batches):
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                lengths = windows if windows is not None else [min(WINDOW, len(words))]
                counts.append(len(words))
                found.append([h for n in lengths if n for h in hits(words, n, shared.value)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(HIT))],
                [key, "n_words", "hits"],
            )

    schema = T.StructType([table.schema[key], T.StructField("n_words", T.LongType())])
    return table.select(key, F.col("text").cast("binary")).mapInArrow(
        rows, schema.add("hits", T.ArrayType(T.StructType.fromDDL(HITS[13:-2].replace(":", " "))))
    )


def sketch_of(grams: DataFrame) -> np.ndarray:
    """A bit for each hash modulo SKETCH_BITS, in 64-bit words; the driver
    receives at most that many bits."""
    slot = F.expr(f"((gram % {SKETCH_BITS}) + {SKETCH_BITS}) % {SKETCH_BITS}").cast("long")
    words = (
        grams.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .collect()
    )
    sketch = np.zeros(SKETCH_BITS // 64, np.int64)
    for row in words:
        sketch[row["word"]] = row["bits"]
    return sketch.view(np.uint64)


def window_classes(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(digest, class) for every window, where windows that the same items share are
    of one class, and (class, item_ids) for every class. `items` has a row for each
    item_id and digest. A passage that many items share is one class, however many
    windows it has, so nothing has a row for each pair of a document and an item."""
    sums = [
        F.sum(F.xxhash64("item_id", F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)
    ]
    windows = durable(
        items.groupBy("digest").agg(F.concat_ws(" ", F.count("*").cast("string"), *sums).alias("class"))
    )
    one = windows.groupBy("class").agg(F.min("digest").alias("digest"))
    lists = items.join(one, "digest").groupBy("class").agg(F.collect_list("item_id").alias("item_ids"))
    return windows, lists


def listed_items(shared: DataFrame, lists: DataFrame) -> DataFrame:
    """(row, item_ids) from the classes of windows that each row has. Rows with the
    same classes have the same items, which are put together once for all of them."""
    rows = durable(
        shared.groupBy("row").agg(F.array_join(F.array_sort(F.collect_set("class")), ",").alias("classes"))
    )
    together = F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    found = durable(
        rows.select("classes")
        .distinct()
        .select("classes", F.explode(F.split("classes", ",")).alias("class"))
        .join(lists, "class")
        .groupBy("classes")
        .agg(together.alias("item_ids"))
    )
    return rows.join(sent_if_small(found), "classes").select("row", "item_ids")


def contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a benchmark window),
    the sorted item_ids, and whether at least one word in `share` is hit."""
    items = durable(
        with_hits(benchmark, "item_id", None).select("item_id", F.inline("hits"))
    )
    lengths = [r["length"] for r in items.select("length").distinct().collect()]  # WINDOW at most
    grams = items.select("gram").distinct()
    windows, lists = window_classes(items.select("digest", F.col("item_id").cast("string")).distinct())
    marked = durable(
        with_hits(docs, "doc_id", lengths, sketch_of(grams)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    shared = (
        marked.select("row", F.inline("hits"))
        .join(grams, "gram", "left_semi")
        .select("row", "start", "length", "digest")
        .distinct()
        .join(sent_if_small(windows), "digest")
        .select("row", "start", "length", "class")
    )
    shared = durable(shared)
    so_far = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hit_words = (
        shared.groupBy("row", "start")
        .agg(F.max("length").alias("length"))
        .withColumn("fresh", end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(so_far), F.lit(0))))
        .groupBy("row")
        .agg(F.sum(F.greatest("fresh", F.lit(0))).alias("n_hit"))
    )
    listed = listed_items(shared, lists)
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        marked.drop("hits")
        .join(hit_words.join(listed, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )
