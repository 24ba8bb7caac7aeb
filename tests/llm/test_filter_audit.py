"""The filter audit against running the filters one after another. The texts are
made up."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from ratewatch.llm.filter_audit import filter_interactions

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, mask string, quality string"


def runs(text, copy):
    words = WORD.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": copy,
    }


def documents():
    rnd = np.random.default_rng(3)
    clean = " ".join(f"wörd{k}" for k in range(60))
    texts = [None, "", "A", "|", "a #b", clean, clean + " X" * 40, clean + " $", "same " * 70, "É" * 90]
    texts += [clean + " Xy" * 60 + "&", "w " * 49 + "v", "ABCD " + clean, clean.upper(), clean * 300]
    rows = [
        (int(k), texts[rnd.integers(len(texts))], ("a", "b", "", None, "é")[rnd.integers(5)], "x", "y")
        for k in rnd.permutation(150)
    ]
    return rows + rows[:9] + [(None, "", "a", "x", "y"), (None, clean, None, "x", "y"), (7, "A", "c", "", "")]


def test_every_order_of_the_filters(spark):
    docs = documents()
    labels = [(k, k % 2, int(k % 7 == 0)) for k in range(0, 150, 3)] + [(3, 0, 1), (6, None, None), (None, 1, 1)]
    good = {k for k, q, _ in labels if q == 1 and k is not None}
    toxic = {k for k, _, t in labels if t == 1 and k is not None}
    smallest = {}
    for k, text, *_ in docs:
        if k is not None:
            smallest[text or ""] = min(k, smallest.get(text or "", k))
    judged = [
        (k, source or "", runs(text or "", k is not None and k > smallest[text or ""]))
        for k, text, source, *_ in docs
    ]
    want, shapley = {}, {}
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(k, fails) for k, p, fails in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [k for k, fails in left if fails[name]]
                left = [(k, fails) for k, fails in left if not fails[name]]
                mine = [f for _, p, f in judged if p == part and f[name]]
                alone = sum(sum(f.values()) == 1 for f in mine)
                want[part, order, step] = (
                    *(len(left), len(gone), len(mine) - len(gone), alone),
                    *(sum(k in marked for k in gone) for marked in (good, toxic)),
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    docs = spark.createDataFrame(docs, DOCS).repartition(5)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_interactions(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want and len(found) == len(want)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


@pytest.mark.parametrize("kept", ["documents", "labels", "neither"])
def test_empty_tables(spark, kept):
    docs = spark.createDataFrame([(1, "a", "s", "", "")][: kept == "documents"], DOCS)
    labels = spark.createDataFrame([(1, 1, 1)][: kept == "labels"], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).count() == (600 if kept == "documents" else 0)
