"""Full licence texts in the forms in which projects hand them on."""

from __future__ import annotations

from ratewatch.llm.licenses import BSD_TERMS, FULL_TEXTS, LONG, find_licenses, full_texts, known_licenses


def test_full_texts(spark):
    texts = {name: text for name, text in full_texts() if name in LONG} | FULL_TEXTS
    bullets = "\n".join(BSD_TERMS[:3]).replace("1.", " *").replace("2.", " *") + "\n" + BSD_TERMS[4]
    rows = [(name, text.replace("\n", "\r\n  ")) for name, text in texts.items()]
    rows += [("BSD-2-Clause", f"BSD 2-Clause License\n\nCopyright (c) 2020, Some Body\n\n{bullets}")]
    rows += [("MIT", f"The MIT License\n\nCopyright (c) 2020 Some Body\n\n{FULL_TEXTS['MIT']}")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known_licenses(spark))
    assert len(texts) == 9
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == sorted((n, n) for n, _ in rows)
