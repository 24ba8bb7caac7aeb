"""The operators applied to the tables of a corpus folder, with production
parameters: `documents`, `pages`, `benchmark`. Each function takes (spark,
folder) and returns a row per document or page; what a column means is in the
operator's module."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.bpe import encode_texts
from ratewatch.llm.decontamination import contamination
from ratewatch.llm.filter_audit import filter_interactions
from ratewatch.llm.html_text import extract_text
from ratewatch.llm.licenses import find_licenses, known_licenses
from ratewatch.llm.lines import LineIndex
from ratewatch.llm.mixing import schedule_documents
from ratewatch.llm.privacy import FORMS, private_spans
from ratewatch.llm.quality import judge_quality
from ratewatch.llm.secrets import KNOWN_FORMS, secret_spans
from ratewatch.llm.simhash import near_duplicates
from ratewatch.llm.spans import span_text
from ratewatch.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the weighted rules on every document."""
    judged = judge_quality(table(spark, folder, "documents"), ["doc_id"])
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("good")).alias("kept"),
        "p_good",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a three-schedule curriculum takes of every document, in the order in
    which training first reads them; untaken documents come last."""
    plan = schedule_documents(table(spark, folder, "documents"))
    first = F.get("moments", F.lit(0))
    return plan.orderBy(first.asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "moments"
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to other documents, and a checksum of
    the text that stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cleaned = LineIndex.empty(spark).add(docs).clean(docs)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document gives away, and how much of it they are."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def spans_report(found: DataFrame, forms: list[str], *order: str) -> DataFrame:
    """How many spans of each form a document has, a checksum of their places,
    and all spans as text, sorted by the given fields."""
    formal = F.filter("spans", lambda s: s["kind"].isin(forms))
    count = lambda form: F.size(F.filter("spans", lambda s: s["kind"] == form)).cast("long")
    return found.select(
        "doc_id",
        *(count(form).alias(f"n_{form}") for form in forms),
        F.sha2(span_text(formal, *order), 256).alias("base_sha256"),
        span_text("spans", *order).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, in reading order."""
    found = secret_spans(table(spark, folder, "documents"))
    return spans_report(found, list(KNOWN_FORMS), "start", "rank")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and terms that disclose it, in every document, by kind."""
    found = private_spans(table(spark, folder, "documents"))
    return spans_report(found, list(FORMS), "rank", "start")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, or states in a line."""
    return find_licenses(table(spark, folder, "documents"), known_licenses(spark))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of them."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens every document has, and checksums of them and of the text
    they decode to. The tokenizer is by default word_bpe_49k.json in the folder that
    the environment variable TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
