"""Lines that repeat across documents, with an index that can forget.

The index holds two tables. `references` is exact: one row per document and
long line it holds, so that adding documents appends rows, removing documents
deletes theirs, and the number of documents that hold a line is always a count
of rows. `filters` are cuckoo filters, one per shard of the line digests, of the
lines that enough documents hold. They tell cheaply which lines of a document
need a look at the exact counts; most don't. Cuckoo filters forget a line as
easily as they learn it, so both tables follow every change, and removing what
was added restores the index.

A line is compared without white space at its ends and with A to Z in lower
case. A null text is one empty line, very long texts are cleaned whole, and an empty
table gives no rows. Each row is a document: rows that share a
doc_id count one by one, and are kept or lose a line together.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.sources.storage import durable, sent_if_small

REFERENCES = "line binary, doc_id long"
FILTERS = "shard int, filter binary"

#: Filters are sent to every task only up to this many bytes in all. Beyond, lines are
#: sent to the filter of their shard.
MOST_FILTER_BYTES = 64 << 20
#: How many frequent lines a shard has, more or less. The number of shards follows.
SHARD_LINES = 200_000
#: Copies of each filter, so that a line which a third of all documents hold is looked
#: up by several tasks.
COPIES = 8
#: Changes are kept beside the references until there are this many.
MOST_CHANGES = 8


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def digests(lines: list[bytes], shortest: int) -> list[bytes | None]:
    """A 16-byte digest of every line of at least `shortest` code points."""
    keys = [line_key(line) for line in lines]
    return [
        blake2b(k, digest_size=16).digest()
        if len(k) >= shortest and (k.isascii() or len(k.decode("utf-8", "replace")) >= shortest)
        else None
        for k in keys
    ]


class CuckooFilter:
    """A set of 64-bit hashes that may take a few strangers for members, never
    the reverse, and can delete.

    A hash leaves a 16-bit mark in one of two buckets of four slots. Either
    bucket follows from the other and the mark, so marks can move to make room.
    """

    SLOTS, MOVES = 4, 200

    def __init__(self, expected: int):
        buckets = 1 << max(4, int(expected / self.SLOTS / 0.7).bit_length())
        self.table = np.zeros((buckets, self.SLOTS), np.uint16)

    def _places(self, hashes):
        """The mark and both buckets of a hash, or of an array of them."""
        last = len(self.table) - 1
        mark = (hashes >> 48) % 65535 + 1
        return mark, hashes & last, (hashes & last) ^ (mark * 0x5BD1 & last)

    def add(self, value: int) -> bool:
        """False, and no change, if there is no room."""
        mark, here, other = self._places(value)
        moved = []
        for move in range(self.MOVES):
            for bucket in (here, other):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    return True
            slot = move % self.SLOTS
            moved.append((other, slot, int(self.table[other, slot])))
            self.table[other, slot], mark = mark, moved[-1][2]
            here, other = other, other ^ (mark * 0x5BD1 & len(self.table) - 1)
        for bucket, slot, old in reversed(moved):
            self.table[bucket, slot] = old
        return False

    def remove(self, value: int) -> None:
        """Forget a hash that was added."""
        mark, *buckets = self._places(value)
        for bucket in buckets:
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, *buckets = (x.astype(np.int64) for x in self._places(hashes))
        return np.logical_or(*((self.table[b] == mark[:, None]).any(axis=1) for b in buckets))


def hash_of(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little")


def shard_of(digest: bytes, shards: int) -> int:
    return int.from_bytes(digest[8:12], "little") % shards


def shard_column(shards: int) -> Column:
    """The same as shard_of(), from bytes 9 to 12 of the digest, lowest first."""
    byte = lambda k: F.conv(F.hex(F.substring("line", k, 1)), 16, 10).cast("long")
    return (sum((byte(9 + k) * (1 << 8 * k) for k in range(1, 4)), byte(9)) % shards).cast("int")


def line_rows(docs: DataFrame, shortest: int, filters: list[CuckooFilter] | None = None) -> DataFrame:
    """(line, doc_id) for each different long line of each document; given the
    filters of all shards, only for lines that they know."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(filters) if filters is not None else None

    def rows(batches):
        for batch in batches:
            lines, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = set(digests((text or b"").split(b"\n"), shortest)) - {None}
                lines.extend(own)
                owners.extend([doc_id] * len(own))
            known = np.ones(len(lines), bool)
            if shared is not None:
                shards = len(shared.value)
                hashes = np.array([hash_of(d) for d in lines], np.uint64)
                home = np.array([shard_of(d, shards) for d in lines], np.int64)
                for shard in np.unique(home):
                    mine = home == shard
                    known[mine] = shared.value[shard].contains(hashes[mine])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], ["line", "doc_id"]
            ).filter(pa.array(known))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(rows, REFERENCES)


@dataclass(frozen=True)
class LineIndex:
    """An immutable state of the index; adding and removing give the next one. Only
    what a change touches is counted and written: the lines of the documents that come or
    go. The number of shards follows the number of frequent lines.

    To keep a state between runs, write the three tables and read them back.
    """

    references: DataFrame  # line, doc_id
    frequent: DataFrame  # line, n_docs, last_id: lines that enough documents hold
    filters: DataFrame  # shard, filter: cuckoo filters of the frequent lines
    shortest: int = 20
    least_docs: int = 3
    shards: int = 1
    changes: int = -1  # since the references were last written; -1 if there are none

    @classmethod
    def empty(cls, spark: SparkSession, **limits: int) -> LineIndex:
        return cls(
            spark.createDataFrame([], REFERENCES),
            spark.createDataFrame([], "line binary, n_docs long, last_id long"),
            spark.createDataFrame([], FILTERS),
            **limits,
        )

    def add(self, docs: DataFrame) -> LineIndex:
        new = durable(line_rows(docs, self.shortest))
        return self._next(self.references.union(new), new)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """Forget the documents of a table with a column doc_id."""
        gone = durable(doc_ids.select("doc_id").distinct())
        lost = durable(self.references.join(gone, "doc_id", "left_semi").select("line", "doc_id"))
        return self._next(self.references.join(gone, "doc_id", "left_anti").select("line", "doc_id"), lost)

    def _next(self, references: DataFrame, changed: DataFrame) -> LineIndex:
        """The state after some references came or went. Only their lines are counted
        anew, and the references are written again after several changes only."""
        changes = self.changes + 1
        if changes > MOST_CHANGES:
            references, changes = durable(references), 0
        lines = durable(changed.select("line").distinct())
        affected = references if self.changes < 0 else references.join(sent_if_small(lines), "line", "left_semi")
        counted = (
            affected.groupBy("line")
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
            .where(F.col("n_docs") >= self.least_docs)
        )
        frequent = durable(self.frequent.join(lines, "line", "left_anti").unionByName(counted))
        shards = 1 << max(0, frequent.count() // SHARD_LINES).bit_length()
        index = replace(self, references=references, frequent=frequent, changes=changes)
        if shards > self.shards:  # all filters anew, in more shards
            index = replace(index, shards=shards, filters=self.filters.limit(0))
            before = frequent.limit(0)
        else:
            before = self.frequent
        new = F.col("n_docs").isNotNull().cast("int")
        old = F.col("was").isNotNull().cast("int")
        moves = frequent.join(before.select("line", F.col("n_docs").alias("was")), "line", "full").select(
            "line", new.alias("now"), old.alias("before")
        )
        return replace(index, filters=durable(index._follow(moves)))

    def _follow(self, changes: DataFrame) -> DataFrame:
        """The filters after lines became frequent or ceased to be. A filter that
        runs out of room is built anew, larger, from the shard's frequent lines."""

        def update(key, held: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            now = lines["line"][lines["now"] == 1]
            filter_ = pickle.loads(held["filter"].iloc[0]) if len(held) else CuckooFilter(len(now))
            for line in lines["line"][lines["now"] < lines["before"]]:
                filter_.remove(hash_of(line))
            added = lines["line"][lines["now"] > lines["before"]]
            room = len(now)
            while not all(filter_.add(hash_of(line)) for line in added):
                room, added = 2 * room, now
                filter_ = CuckooFilter(room)
            return pd.DataFrame({"shard": [key[0]], "filter": [pickle.dumps(filter_)]})

        sharded = changes.withColumn("shard", shard_column(self.shards))
        return (
            self.filters.groupBy("shard")
            .cogroup(sharded.groupBy("shard"))
            .applyInPandas(update, FILTERS)
        )

    def _small_filters(self) -> list[CuckooFilter] | None:
        """The filters of all shards, if together they are small enough to send."""
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        if size > MOST_FILTER_BYTES:
            return None
        held = {r["shard"]: pickle.loads(r["filter"]) for r in self.filters.collect()}
        return [held.get(shard) or CuckooFilter(0) for shard in range(self.shards)]

    def _known(self, docs: DataFrame) -> DataFrame:
        """(line, doc_id) for the lines of the documents that the filters know."""
        small = self._small_filters()
        if small is not None:
            return line_rows(docs, self.shortest, small)

        # A filter, then the lines to look up in it. A shard without a filter has no
        # frequent lines; what another's filter lets through there is only looked up in vain.
        copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
        place = [shard_column(self.shards).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int").alias("copy")]
        rows = self.filters.select("shard", copies, "filter").unionByName(
            line_rows(docs, self.shortest).select(*place, "line", "doc_id"), allowMissingColumns=True
        )

        def known(batches):
            found = CuckooFilter(0)
            for batch in batches:
                filters, lines = (batch.column(k).to_pylist() for k in (0, 1))
                hashes = np.array([hash_of(line) if line else 0 for line in lines], np.uint64)
                keep = np.zeros(len(lines), bool)
                new = [k for k, held in enumerate(filters) if held is not None]
                for start, end in zip([-1, *new], [*new, len(lines)]):
                    if start >= 0:
                        found = pickle.loads(filters[start])
                    keep[start + 1 : end] = found.contains(hashes[start + 1 : end])
                yield pa.RecordBatch.from_arrays(batch.columns[1:], ["line", "doc_id"]).filter(pa.array(keep))

        return (
            rows.repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("filter").isNull())
            .select("filter", "line", "doc_id")
            .mapInArrow(known, REFERENCES)
        )

    def clean(self, docs: DataFrame, count: bool = True) -> DataFrame:
        """The documents without their frequent lines, except in the document
        with the largest doc_id that holds a line. With `count`, adds `n_lines`, before,
        and `n_dropped`; columns that have these names are then replaced."""
        counts = ["n_lines", "n_dropped"] if count else []
        docs = docs.drop(*counts)
        dropped = (
            self._known(docs)
            .join(self.frequent, "line")
            .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
            .groupBy("doc_id")
            .agg(F.collect_set("line").alias("__dropped"))
        )
        shortest, at = self.shortest, docs.columns.index("text")

        def rows(batches):
            for batch in batches:
                texts, before, lost = [], [], []
                for text, drop in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist()):
                    lines = (text or b"").split(b"\n")
                    kept = lines
                    if drop:
                        drop = set(drop)
                        marks = digests(lines, shortest)
                        kept = [line for line, mark in zip(lines, marks) if mark not in drop]
                    texts.append(b"\n".join(kept).decode("utf-8", "replace"))
                    before.append(len(lines))
                    lost.append(len(lines) - len(kept))
                numbers = [pa.array(before, pa.int64()), pa.array(lost, pa.int64())][: len(counts)]
                columns = [*batch.columns[:-1], *numbers]
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *counts])

        schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in counts)])
        return (
            docs.withColumn("text", F.col("text").cast("binary"))
            .join(dropped, "doc_id", "left")
            .select(*docs.columns, "__dropped")
            .mapInArrow(rows, schema)
        )
