"""Documents that share a doc_id or have none, in the training order."""

from __future__ import annotations

from ratewatch.llm.mixing import training_order


def test_every_row_is_read_as_planned(spark):
    ids = [None, None, None, 7, 7, 7, 8]
    rows = [(doc, f"text number {k}", "a") for k, doc in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = training_order(docs)
    assert found.columns == ["doc_id", "text", "source", "moment"]
    assert sorted(r["text"] for r in found.collect()) == [text for _, text, _ in rows]
