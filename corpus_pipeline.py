"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.bpe import encode_documents
from engagekit.llm.decontamination import find_benchmark_items
from engagekit.llm.language import UNDETERMINED, fit_languages, predict_languages
from engagekit.llm.line_templates import drop_recurring_lines
from engagekit.llm.near_duplicates import near_duplicate_groups
from engagekit.settings import materialize

# Texts of this length whose n-grams fit no language this well are taken for noise.
JUDGED_LENGTH = 40
LEAST_LANGUAGE_SCORE = 0.1


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are written in a language; NULL, letterless and random texts go."""
    found = predict_languages(docs, fit_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (
        (F.length("text") < JUDGED_LENGTH) | (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.where(known).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; n_chars follows the text."""
    cleaned = drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    A doc_id that comes several times keeps one row if any of its rows is kept.  Rows without
    a doc_id can't be told apart and stay.
    """
    columns = docs.columns
    ids = materialize(near_duplicate_groups(docs).where("doc_id is not null").groupBy("doc_id")
                      .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "corpus-groups")
    docs = docs.join(ids.where("not kept").select("doc_id"), "doc_id", "left_anti")
    repeated = ids.where("rows > 1").select("doc_id")
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(
            docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return docs.select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of every document, with the digests of numbers and decoded text."""
    return encode_documents(docs, keep_ids=True)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_boilerplate", drop_boilerplate),
    ("keep_one_of_duplicates", keep_one_of_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("encode_corpus", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
