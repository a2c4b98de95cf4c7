"""Runnable corpus jobs: each takes ``(spark, folder)`` and reads whole tables of the folder.

``documents.parquet`` holds doc_id, text, lang, source and n_chars;
``labels.parquet`` holds doc_id, quality and toxic; ``embeddings.parquet`` holds
vec_id, embedding and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmarts.llm import (
    byte_pairs,
    embedding_dedup,
    filter_audit,
    likelihood,
    line_dedup,
    mixing,
    ngram_join,
    passages,
    pieces,
    quality,
    repeats,
    toxicity,
    whitening,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether the rule cascade keeps it."""
    return quality.judge(_documents(spark, folder))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the line runs that an earlier document, or its own start, already has."""
    return line_dedup.dedup_lines(_documents(spark, folder))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near-duplicates of the same label: their number, their component, and the one to keep."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.93)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents that share nine tenths of their three-word windows."""
    return ngram_join.similar_groups(_documents(spark, folder), width=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, to weights 5, 2, 1 in turn."""
    return mixing.mix(_documents(spark, folder)).drop("source", "copies")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    return pieces.encode(_documents(spark, folder), pieces.read_model())


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes in 400-byte strings that start more than once in the corpus, and a hash of the rest."""
    return repeats.remove_repeats(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pseudo-log-likelihood under a network trained on all documents."""
    return likelihood.score(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of three quarters of the documents."""
    documents = _documents(spark, folder)
    field = toxicity.train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(documents, field).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans"
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy passages of 50 words and more that documents share with earlier ones."""
    return passages.shared_passages(_documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per source, in every order, and each one's fair share."""
    return filter_audit.audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates along the 32 directions of largest variance, scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=32)


def byte_pair_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level BPE ids each document has, and hashes of the ids and of the text they decode to."""
    model = byte_pairs.read_model()
    return byte_pairs.decode(byte_pairs.encode(_documents(spark, folder), model), model).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
