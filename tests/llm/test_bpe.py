"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from ratewatch.llm import bpe
from ratewatch.llm.queries import token_round_trip

SCHEMA = "doc_id long, text string, tokens string, decoded string, source string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rnd = random.Random(4)
    parts = ["a", "aa", "the", "ing", "É", "ß", "ΑΣ", "İ", "'ll", "9", "½", "한", "é", "👩‍👩‍👧", "\x00", "\x85", " "]
    parts += ["<|endoftext|>", "<|startoftext|>", "<|endoftext", "</w>", " ", "\n", "\t\r", "\v", " ", "-", "$"]
    mixed = ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(400)]
    return [None, "", " \n ", "word " * 40000, "ab" * 20000, *mixed, *mixed[:5]]


@pytest.mark.parametrize("at_once, kept", [(4_000_000, 500_000), (50, 20)])
def test_same_tokens_as_the_library(spark, monkeypatch, at_once, kept):
    monkeypatch.setattr(bpe, "TEXT_AT_ONCE", at_once)
    monkeypatch.setattr(bpe, "WORDS_KEPT", kept)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    encoder = bpe.WordEncoder(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    all_texts = [text or "" for text in texts()]
    for start in range(0, len(all_texts), 50):
        some = all_texts[start : start + 50]
        assert encoder.encode(some).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_checksums_of_whole_texts(spark, scratch):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(k, text, "x", "y", "z") for k, text in enumerate(texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    checksum = lambda text: sha256(text.encode()).hexdigest()
    want = set()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.add((doc_id, len(ids), checksum(" ".join(map(str, ids))), checksum(decoded)))
    assert {tuple(r) for r in token_round_trip(spark, scratch).collect()} == want


def test_columns_and_empty_tables(spark):
    two = Tokenizer.from_file(path("word_bpe_49k.json")).encode("two words", add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, "Two words", "old", "old", "s")], SCHEMA)
    coded = bpe.encode_texts(docs, path("word_bpe_49k.json"))
    assert coded.first().asDict() == {"doc_id": 1, "tokens": two, "decoded": "old", "source": "s"}
    back = bpe.decode_tokens(coded, path("word_bpe_49k.json"))
    assert back.first().asDict() == {"doc_id": 1, "decoded": "two</w> words</w>", "source": "s"}
    assert bpe.encode_texts(docs.where("false"), path("word_bpe_49k.json")).count() == 0


def test_merges_must_come_in_order():
    with pytest.raises(ValueError):
        bpe.PairMerger({"a": 0, "b": 1, "ab": 2, "abb": 3}, [("ab", "b"), ("a", "b")])
