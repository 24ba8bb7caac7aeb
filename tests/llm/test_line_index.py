"""The line index as it grows and shrinks, against counting lines by hand. Texts are
made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ratewatch.llm import lines
from ratewatch.llm.lines import LineIndex

LINES = [f"line number {k} that is long enough" for k in range(60)]


def documents(rnd, ids):
    return [(k, "\n".join(rnd.choices(LINES, k=rnd.randint(1, 12)) + ["short", f"own line of document {k}"])) for k in ids]


def by_hand(held, docs):
    """The documents without lines that three or more hold, but for the last holder."""
    holders = defaultdict(set)
    for k, text in held.items():
        for line in set(text.split("\n")):
            holders[line].add(k)
    gone = lambda k, line: len(line) >= 20 and len(holders[line]) >= 3 and max(holders[line]) != k
    return {k: "\n".join(line for line in text.split("\n") if not gone(k, line)) for k, text in docs.items()}


@pytest.mark.parametrize("sent, shard_lines", [(64 << 20, 200_000), (0, 10)])
def test_index_follows_every_change(spark, monkeypatch, sent, shard_lines):
    monkeypatch.setattr(lines, "MOST_FILTER_BYTES", sent)  # 0: lines go to the filters
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(lines, "MOST_CHANGES", 2)
    rnd = random.Random(5)
    index, held = LineIndex.empty(spark), {}
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for step in range(5):
        if step == 2:
            gone = rnd.sample(sorted(held), 15)
            index = index.remove(spark.createDataFrame([(k,) for k in gone], "doc_id long"))
            held = {k: text for k, text in held.items() if k not in gone}
        else:
            new = documents(rnd, range(100 * step, 100 * step + (25, 3)[step % 2]))
            index = index.add(table(new))
            held |= dict(new)
        cleaned = index.clean(table(list(held.items())), count=False).collect()
        assert {r["doc_id"]: r["text"] for r in cleaned} == by_hand(held, held)
    assert index.shards == (1 if shard_lines > 60 else 8)


def test_columns_named_like_the_counts(spark):
    docs = spark.createDataFrame([(1, "a\nb", 77)], "doc_id long, text string, n_lines long")
    index = LineIndex.empty(spark).add(docs)
    assert index.clean(docs, count=False).first()["n_lines"] == 77
    assert index.clean(docs).first()["n_lines"] == 2
