"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, documents, folder)`` and returns a DataFrame.  All but the last
return the columns of ``documents``, whatever further ones it has and however they are named; the last
returns the encoded corpus.

Stages match their verdicts to documents by ``doc_id``.  Documents without an id therefore drop in the
first stage that meets them.  Rows that repeat an id share one verdict; the line stage, which changes
texts, and the near-duplicate stage keep one of them.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmarts.llm import line_dedup, mixing, ngram_join, pieces, quality
from bankmarts.session import fresh_folder


def apply_quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, NULL and empty texts among them."""
    kept = quality.judge(documents).where("kept").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)


def delete_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Delete line runs and long lines that occur earlier, and documents that have nothing else.

    ``n_chars`` is counted anew.  A NULL text has no lines and stays.
    """
    shorter = line_dedup.dedup_lines(documents).where("n_deleted < n_lines OR n_lines = 0")
    texts = shorter.select("doc_id", "text").dropDuplicates(["doc_id"]).alias("shorter")
    new = {"text": F.col("shorter.text"), "n_chars": F.length("shorter.text").cast("long")}
    return (
        documents.dropDuplicates(["doc_id"]).alias("old")
        .join(texts, F.col("old.doc_id") == F.col("shorter.doc_id"))
        .select(*(new.get(name, F.col(f"old.`{name}`")).alias(name) for name in documents.columns))
    )


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word windows.

    Documents without a word are in no group and stay.
    """
    groups = ngram_join.similar_groups(documents, width=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return documents.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents until every source has its target share of words.

    A document can come out several times, or not at all; one without a word never does.
    """
    copies = mixing.mix(documents).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"]).alias("mix")
    rows = documents.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id") == F.col("mix.doc_id"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "mix.copies"))
    return rows.select("row", each.alias("copy")).select("row.*")


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode the texts for training."""
    return pieces.encode(documents, pieces.read_model())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder/documents.parquet``; each writes its result, which the next one reads."""
    documents, written = spark.read.parquet(f"{folder}/documents.parquet"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{written}/{name}")
        documents = spark.read.parquet(f"{written}/{name}")
    return documents
