"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines long"


@pytest.fixture(scope="module")
def words():
    rnd = random.Random(2)
    vocabulary = ["".join(rnd.choices("abcdeghiklmnorstu", k=rnd.randint(3, 9))) for _ in range(2000)]
    return lambda n: " ".join(rnd.choices(vocabulary, k=n))


def table(spark, texts):
    rows = [(k, t, "en", "ab"[(k or 0) % 2], len(t or ""), 77) for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_drops_junk_only(spark, words):
    good = [(k, f"{words(80)}.\n{words(40)}.") for k in range(60)]
    junk = [(100, "buy now " * 60), (101, "few words"), (102, " ".join("#$%" for _ in range(90))), (103, None)]
    kept = pipeline.good_documents(spark, table(spark, good + junk + good[:1] + [(None, good[3][1])]), "")
    assert kept.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 1 and sorted(k for k in ids if k is not None) == [0, *range(60)]


def test_lines_that_repeat_stay_once(spark, words):
    line = "Subscribe to our weekly letter"
    docs = table(spark, [(k, f"{words(9)}\n{line if k else line.upper()}") for k in range(4)] + [(9, None)])
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r for r in pipeline.distinct_lines(spark, docs, "").collect()}
    assert {k: r["text"] for k, r in after.items()} == {
        **{k: before[k].split("\n")[0] for k in range(3)},
        **{3: before[3], 9: ""},
    }
    assert all(r["n_chars"] == len(r["text"]) and r["n_lines"] == 77 for r in after.values())


def test_one_of_each_group_of_copies_stays(spark, words):
    texts = [words(300) for _ in range(5)]
    docs = [(k, texts[k % 5]) for k in range(20)] + [(30, texts[0] + " more"), (31, words(300))]
    kept = {r["doc_id"] for r in pipeline.one_of_each(spark, table(spark, docs), "").collect()}
    assert kept == {0, 1, 2, 3, 4, 31}


def test_benchmark_text_goes(spark, words, scratch):
    item = words(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = [(1, f"{words(50)} {item}"), (2, words(90)), (3, f"{words(2000)} {item}"), (4, None)]
    kept = {r["doc_id"] for r in pipeline.clean_of_benchmarks(spark, table(spark, docs), scratch).collect()}
    assert kept == {2, 3, 4}


def test_all_stages_in_turn(spark, words, scratch):
    item = words(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [words(120) for _ in range(40)]
    docs = [*enumerate(texts), (50, texts[0]), (51, f"{words(50)} {item}"), (52, "$$ ## " * 50)]
    table(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    read = {r["doc_id"] for r in pipeline.run(spark, scratch).collect()}
    assert read and read <= set(range(40))
