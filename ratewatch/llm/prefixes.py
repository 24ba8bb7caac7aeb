"""The prefix trie of conversations that begin alike.

Chats that branch from another chat are stored as a reference to the turns they
share and their own turns after those. To train on them without reading the same
beginning again and again, one must know which conversations agree for how long.
`prefix_trie` gives a row for every distinct beginning.

No branched conversation is put together for that. Every turn stands for an
affine map modulo a prime, a sequence of turns for the product of its maps. Such
products form a monoid: that of a whole conversation follows from the product of
the shared head and that of its own turns. Beginnings with equal products are one
node. Each row keeps a reference to its last turn, a SHA-256 digest, and to the
beginning before it; all members of a node must agree in both, or the job fails,
so by induction equal nodes hold equal turns.

A conversation's turns are ordered by turn (null first), then role, then text. A
null role or text counts as empty. Repeated rows are turns of their own. Rows
without a conv_id are left out, other columns ignored, and an empty table has no
trie. Texts of any length work: only their digests reach Python. One task reads
the turns of one conversation, as a stream, and keeps none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.sources.storage import durable

PRIME = 2**127 - 1
FACTOR = 0x5DEECE66D1CE4E5B9F4A7C159E3779B5
ROWS_AT_ONCE = 10_000

Product = tuple[int, int]  # the map x -> first * x + second
NOTHING: Product = (1, 0)


def product(left: Product, right: Product) -> Product:
    """The sequence `left` followed by the sequence `right`."""
    return left[0] * right[0] % PRIME, (left[1] * right[0] + right[1]) % PRIME


def of_turn(digest: bytes) -> Product:
    return FACTOR, int.from_bytes(digest[:16], "big") % PRIME


def beginnings(head: list[tuple[bytes, int]], own: Iterator[tuple[bytes, int]]) -> Iterator[tuple]:
    """(depth, prefix, before, turn, n_chars) for every beginning of a
    conversation that has the turns (digest, length) `head`, then `own`. The
    first, of depth 0, has no turn."""
    yield 0, b"", None, None, 0
    depth, before, shared, after = 0, b"", NOTHING, NOTHING
    for digest, n_chars in head:
        shared = product(shared, of_turn(digest))
        prefix = shared[1].to_bytes(16, "big")
        depth += 1
        yield depth, prefix, before, digest, n_chars
        before = prefix
    for digest, n_chars in own:
        after = product(after, of_turn(digest))
        prefix = product(shared, after)[1].to_bytes(16, "big")
        depth += 1
        yield depth, prefix, before, digest, n_chars
        before = prefix


BEGINNINGS = "conv_id long, depth long, prefix binary, before binary, turn binary, n_chars long, ends boolean"


def all_beginnings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The beginnings of conversations whose rows follow one another: first the
    head, with the number of own turns it replaces, then the own turns."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        _, skip, head, _, _ = next(turns)
        own = ((digest, n_chars) for k, (*_, digest, n_chars) in enumerate(turns) if k >= skip)
        last = None
        for row in beginnings([(t["digest"], t["n_chars"]) for t in head], own):
            if last:
                yield conv_id, *last, False
            last = row
        yield conv_id, *last, True


def in_parts(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


def member_beginnings(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """Every beginning of every conversation, in the columns BEGINNINGS."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", role, text)
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    n_chars = F.length("text").cast("long").alias("n_chars")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]

    used = branches.groupBy("base_id").agg(F.max("head").alias("most")).where("most > 0")
    first = (
        turns.join(used, turns["conv_id"] == used["base_id"])
        .withColumn("at", F.row_number().over(Window.partitionBy("base_id").orderBy(*order)))
        .where("at <= most")
        .groupBy("base_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", digest, n_chars))).alias("turns"))
    )
    none = F.array().cast("array<struct<at:int,digest:binary,n_chars:bigint>>")
    heads = (
        turns.select("conv_id")
        .union(branches.select("conv_id"))
        .distinct()
        .join(branches, "conv_id", "left")
        .join(first, "base_id", "left")
        .select(
            "conv_id",
            F.coalesce("head", F.lit(0)).alias("skip"),
            F.coalesce(F.slice("turns", 1, F.coalesce("head", F.lit(0))), none).alias("head"),
        )
    )
    return (
        heads.unionByName(turns, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("head").isNull(), *order)
        .select("conv_id", "skip", "head", digest, n_chars)
        .mapInArrow(lambda batches: streamed(batches, BEGINNINGS, all_beginnings), BEGINNINGS)
    )


def streamed(batches: Iterator[pa.RecordBatch], schema: str, found) -> Iterator[pa.RecordBatch]:
    """Batches of the rows that `found` makes of all rows."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    for part in in_parts(found(rows), ROWS_AT_ONCE):
        columns = [pa.array(column, kinds[kind]) for column, kind in zip(zip(*part), types)]
        yield pa.RecordBatch.from_arrays(columns, names)


def joined_ids(members: DataFrame) -> DataFrame:
    """(depth, prefix, ends_sha256): the SHA-256 of each node's conv_ids in ascending
    order, joined by commas. Sorting the ids and joining them is spread over tasks
    even within a node; only their text then passes through one task, as a stream."""
    node = itemgetter(0, 1)

    def texts(rows):
        for key, ids in groupby(rows, node):
            for part in in_parts(ids, ROWS_AT_ONCE):
                yield *key, part[0][2], ",".join(str(conv_id) for *_, conv_id in part)

    def digests(rows):
        for key, parts in groupby(rows, node):
            digest = sha256(next(parts)[3].encode())
            for *_, text in parts:
                digest.update(b"," + text.encode())
            yield *key, digest.hexdigest()

    parts = "depth long, prefix binary, first long, ids string"
    result = "depth long, prefix binary, ends_sha256 string"
    return (
        members.select("depth", "prefix", "conv_id")
        .repartitionByRange("depth", "prefix", "conv_id")
        .sortWithinPartitions("depth", "prefix", "conv_id")
        .mapInArrow(lambda batches: streamed(batches, parts, texts), parts)
        .repartition("depth", "prefix")
        .sortWithinPartitions("depth", "prefix", "first")
        .mapInArrow(lambda batches: streamed(batches, result, digests), result)
    )


def with_everything_below(paths: DataFrame) -> DataFrame:
    """Adds to `leaves` and `saved` of every row of a tree (conv_id, up, leaves,
    saved) those of all rows below it. Each round doubles the reach, so there are
    as many as the logarithm of the tree's depth."""
    paths = durable(paths)
    while not paths.where("up is not null").isEmpty():
        linked = paths.where("up is not null")
        below = linked.groupBy(F.col("up").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        further = linked.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        paths = durable(
            paths.join(below, "conv_id", "left")
            .join(further, "up", "left")
            .select(
                "conv_id",
                F.col("next").alias("up"),
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            )
        )
    return paths.select("conv_id", "leaves", "saved")


def prefix_trie(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """A row for every distinct beginning of the conversations (conv_id, turn,
    role, text).

    `branches` (conv_id, base_id, head) has at most one row for a conversation. It
    says that its first `head` turns are those of the conversation `base_id` as
    stored (fewer if that has fewer), in the place of as many of its own.

    - conv_id, the smallest conversation that begins so, and depth, the number of
      turns, name the node; parent_conv_id is the conv_id of the node above it.
    - n_convs: how many conversations begin so; n_children: nodes right below.
    - n_leaves: nodes without children, here and below.
    - saved_tokens: characters of turns, here and below, that need no second
      reading since another conversation has them.
    - ends_sha256: of the conversations that end here (see `joined_ids`).

    The nodes whose smallest member is the same conversation lie on one path down,
    so sums over subtrees are taken over the tree of paths, then along each path.
    """
    members = durable(member_beginnings(conversations, branches))
    agree = F.min("turn").eqNullSafe(F.max("turn")) & F.min("before").eqNullSafe(F.max("before"))
    nodes = (
        members.groupBy("depth", "prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_chars").alias("n_chars"),
            F.max("before").alias("before"),
            agree.alias("agree"),
        )
        .withColumn(
            "before",
            F.when(F.col("agree"), F.col("before")).otherwise(
                F.raise_error(F.lit("different turns have one fingerprint")).cast("binary")
            ),
        )
        .join(joined_ids(members.where("ends")), ["depth", "prefix"], "left")
    )
    nodes = durable(nodes)
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("prefix").alias("before"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(above, ["depth", "before"], "left")
    children = (
        nodes.where("parent_conv_id is not null")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    nodes = durable(
        nodes.join(children, ["conv_id", "depth"], "left").select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
    leaf = (F.col("n_children") == 0).cast("long")
    paths = durable(
        nodes.groupBy("conv_id").agg(
            F.min_by("parent_conv_id", "depth").alias("up"),
            (F.min("depth") - 1).alias("depth"),
            F.sum(leaf).alias("leaves"),
            F.sum("saved").alias("saved"),
        )
    )
    hanging = (
        with_everything_below(paths.drop("depth"))
        .join(paths.select("conv_id", "up", "depth"), "conv_id")
        .where("up is not null")
        .groupBy(F.col("up").alias("conv_id"), "depth")
        .agg(F.sum("leaves").alias("side_leaves"), F.sum("saved").alias("side_saved"))
    )
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    both = lambda own, side: F.sum(own + F.coalesce(side, F.lit(0))).over(from_here)
    return nodes.join(hanging, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        both(leaf, "side_leaves").alias("n_leaves"),
        both(F.col("saved"), "side_saved").alias("saved_tokens"),
        "ends_sha256",
    )
