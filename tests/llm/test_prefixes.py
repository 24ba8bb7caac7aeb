"""The prefix trie against one built by hand. The chats are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ratewatch.llm import prefixes
from ratewatch.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, head string"
BRANCHES = "conv_id long, base_id long, head int"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def by_hand(turns, branches):
    stored = {c: [] for c, *_ in branches} | {c: [] for c, *_ in turns if c is not None}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv_id, _, role, text, *_ in sorted((r for r in turns if r[0] is not None), key=key):
        stored[conv_id].append((role or "", text or ""))
    rebuilt = dict(stored)
    for conv_id, base_id, head in branches:
        rebuilt[conv_id] = stored.get(base_id, [])[:head] + stored[conv_id][head:]
    members = {}
    for conv_id, own in rebuilt.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    parents = [node[:-1] for node in members if node]
    rows = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(rebuilt[c]) == len(node))
        rows.add(
            (
                min(inside),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(inside),
                parents.count(node),
                sum(other not in parents for other in below[node]),
                sum((len(members[o]) - 1) * len(o[-1][1]) for o in below[node] if o),
                sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def chats(rnd):
    text = lambda: rnd.choice(["", None, "a", "é" * 7, "b,c", "long " * 3000])
    turns = [
        (conv_id, rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", None]), text(), "x", "y")
        for conv_id in range(0, 80, 2)
        for _ in range(rnd.randint(1, 7))
    ]
    turns += [(c, k, "user", "same", "", "") for c in range(200, 240) for k in range(c % 5)]
    turns += [(c, k, "user", f"{k >= c - 300 and c}", "", "") for c in range(300, 312) for k in range(13)]
    return turns + turns[:20] + [(None, 1, "user", "x", "", "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_nodes_as_by_hand(spark, seed, monkeypatch):
    monkeypatch.setattr(prefixes, "ROWS_AT_ONCE", 7)
    rnd = random.Random(seed)
    turns = chats(rnd)
    branches = [(c, rnd.choice([0, 2, 10, 200, 999, c]), rnd.randint(0, 6)) for c in range(0, 80, 3)]
    found = prefix_trie(
        spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame(branches, BRANCHES)
    ).collect()
    assert {tuple(r[c] for c in COLUMNS) for r in found} == by_hand(turns, branches)
    assert len({(r["conv_id"], r["depth"]) for r in found}) == len(found)


def test_no_conversations(spark):
    empty = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], BRANCHES))
    assert empty.columns == COLUMNS and empty.count() == 0
