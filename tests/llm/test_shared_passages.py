"""Benchmark items that share a passage, in documents that hold it. Texts are made up."""

from __future__ import annotations

from ratewatch.llm import decontamination
from ratewatch.llm.decontamination import contamination, window_classes


def test_a_passage_of_many_items_is_one_class(spark, monkeypatch):
    template = " ".join(f"word{k}" for k in range(20))
    items = [(k, f"own{k} {template} own{k}") for k in range(40)] + [(None, template), (7, "a b c")]
    docs = [(k, f"doc{k} {template}", "x") for k in range(40)] + [(50, "a b c", "x"), (51, None, "x")]
    docs += [(60, " ".join(f"word{k}" for k in range(9, 20)) + " own3", "x")]
    seen = []

    def kept(rows):
        found = window_classes(rows)
        seen.append((rows.count(), found[1].count()))
        return found

    monkeypatch.setattr(decontamination, "window_classes", kept)
    found = contamination(
        spark.createDataFrame(docs, "doc_id long, text string, item_ids string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    every = sorted(str(k) for k in range(40))
    want = {k: (21, 20, every) for k in range(40)} | {50: (3, 3, ["7"]), 51: (0, 0, []), 60: (12, 0, [])}
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == want
    # 40 items have 8 windows of the template and 2 of their own; item 7 has one more.
    (pairs, classes), = seen
    assert pairs == 40 * 10 + 8 + 1 and classes == 1 + 40
