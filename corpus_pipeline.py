"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept, as a table with the
columns of `documents`, and returns those it keeps; the last returns the rows in
training order. Between stages the documents are written to the shared
checkpoint folder and read back, so a lost executor repeats one stage at most.

Rows without a doc_id can't be matched with a verdict on them and stay. Rows that share
one stay or go together. Null and empty texts have no words and fail the quality rules.
Further columns of the documents are kept; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.decontamination import contamination
from ratewatch.llm.lines import LineIndex
from ratewatch.llm.mixing import training_order
from ratewatch.llm.quality import judge_quality
from ratewatch.llm.simhash import near_duplicates
from ratewatch.sources.storage import materialize
from ratewatch.sources.tables import table_path


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the weighted quality rules, or the plain limits, reject."""
    judged = judge_quality(docs, ["doc_id"])
    return without(docs, judged.where(F.col("base_failed") | ~F.col("good")))


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take long lines that three or more documents hold out of all but one."""
    cleaned = LineIndex.empty(spark).add(docs).clean(docs, count=False)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = near_duplicates(docs, shingle=3, radius=3)
    return without(docs, classes.where("doc_id != component_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return without(docs, contamination(docs, benchmark).where("contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The copies that training reads, in its order."""
    return training_order(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near duplicates", one_of_each),
    ("decontamination", clean_of_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
