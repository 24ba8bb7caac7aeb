"""Terms that give personal data away, with several addresses in a row and documents
that share an id. Names, addresses and numbers are made up."""

from __future__ import annotations

from ratewatch.llm.privacy import private_spans


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, kind string").repartition(3)
    return [
        (r["doc_id"], sorted((s["start"], s["end"]) for s in r["spans"] if s["kind"] == "term"))
        for r in private_spans(docs).collect()
    ]


def mentions(between):
    own = lambda k: " ".join(f"w{k}x{n:02}" for n in range(60))
    return [(k, f"{own(k)} agent Zorblax at {between(k)}zed@mail.example.org d{k}d", "", "") for k in range(6)]


def others():
    return [(k, f"x{k}x agent at user{k}@mail.example.com y{k}y", "", "") for k in range(100, 400)]


def test_other_addresses_between_change_nothing(spark):
    for between in (lambda k: "", lambda k: f"q{k}@mail.example.net ", lambda k: f"q{k}@mail.example.net " * 5):
        out = dict(found(spark, mentions(between) + others()))
        assert {k: spans for k, spans in out.items() if spans} == {k: [(366, 373)] for k in range(6)}


def test_documents_that_share_an_id_or_have_none(spark):
    shared = [(7, "Zorblax", "", ""), (7, "So it was Zorblax", "", ""), (7, "Nobody", "", "")]
    nameless = [(None, "Ask Zorblax", "", ""), (None, "Ask nobody", "", ""), (None, None, "", "")]
    out = found(spark, mentions(lambda k: "") + others() + shared + nameless + shared[:1])
    spans = lambda key: sorted(s for k, s in out if k == key)
    assert spans(7) == [[], [(0, 7)], [(0, 7)], [(10, 17)]]
    assert spans(None) == [[], [], [(4, 11)]]
    assert len(out) == 6 + 300 + 7


def test_no_documents(spark):
    assert found(spark, []) == []
