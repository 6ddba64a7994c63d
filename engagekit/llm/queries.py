"""Jobs of (spark, data_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.bpe import encode_documents
from engagekit.llm.decontamination import find_benchmark_items
from engagekit.llm.infilling import fill_in_middle, restored
from engagekit.llm.language import fit_languages, predict_languages
from engagekit.llm.line_templates import drop_recurring_lines
from engagekit.llm.masked_model import fit_masked_model, score_documents
from engagekit.llm.near_duplicates import near_duplicate_groups
from engagekit.llm.packing import pack_sequences, token_pieces
from engagekit.llm.personal_data import find_personal_data, fit_field
from engagekit.llm.sampling import training_fold
from engagekit.llm.toxicity import fit_examples, score_toxicity
from engagekit.llm.vector_search import nearest_vectors
from engagekit.llm.warc import read_archives, write_archives
from engagekit.settings import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate group of every document: five-word shingles, similarity of 0.75 or more."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    learned = training_fold("doc_id")
    model = fit_languages(docs.where(learned))
    return (predict_languages(docs.select("doc_id", (~learned).alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with boilerplate lines taken out."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_dropped")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encode_documents(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and distance."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = training_fold("doc_id")
    labelled = docs.select("doc_id", "text").join(labels.where(learned).select("doc_id", "toxic"), "doc_id")
    return (score_toxicity(docs.select("doc_id", (~learned).alias("held_out"), "text"), fit_examples(labelled))
            .select("doc_id", "held_out", "score", "predicted", "evidence"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked language-model score of every document, with a model of the same documents."""
    docs = _table(spark, data_dir, "documents")
    return score_documents(docs, fit_masked_model(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder, read them back and list the records."""
    folder = new_output_dir(spark, "web-archive")
    manifest = write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder).drop("url", "payload")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    docs = _table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_field(docs))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048, packed as tightly as possible."""
    return pack_sequences(token_pieces(_table(spark, data_dir, "documents")))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document with its middle lines moved to the end, and of the text rebuilt from that."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
