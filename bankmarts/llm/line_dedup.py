"""Deletion of line runs, and of long single lines, that occur earlier in the corpus.

The corpus is read as one sequence of line ids per document, and its suffixes
are sorted into classes by prefix doubling: after each round, suffixes of one
class agree in twice as many lines as before.  A class is a
longest-common-prefix interval of the suffix array; it is named by its first
suffix, in the order of document ids and lines, so the name tells at once
whether a run occurs earlier.  Doubling ends at the shortest run to delete,
because overlapping intervals of that length chain up to the maximal repeated
runs.  Suffixes that nothing else begins like leave after the first round, so
later rounds only hold repeated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.text import BLANKS, words, worded_lines
from bankmarts.session import checkpoint_dir

MIN_LINES = 2
# A line of so many words is a passage by itself.
LONG_LINE = 50


def _classes(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``(doc_id, line, long, first)`` of the suffixes that share ``keys`` with another one, and the first such suffix."""
    place = F.struct("doc_id", "line")
    shared = suffixes.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    return suffixes.join(shared.drop("last"), keys).select("doc_id", "line", "long", "first")


def _longer(classes: DataFrame, step: int) -> DataFrame:
    """Classes of suffixes that agree in ``step`` more lines than those of ``classes``."""
    ahead = classes.select("doc_id", (F.col("line") - step).alias("line"), F.col("first").alias("next"))
    return _classes(classes.withColumnRenamed("first", "start").join(ahead, ["doc_id", "line"]), ["start", "next"])


def repeated_runs(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``(doc_id, line, last)`` of the runs of ``min_lines`` lines, and of the long single lines, that occur earlier.

    Lines are counted from 0 among the lines of ``documents(doc_id, lines)``.
    """
    lines = documents.select("doc_id", F.posexplode("lines").alias("line", "content"))
    # Only lines with enough characters for so many words are split.
    long = F.when(F.length("content") >= 2 * LONG_LINE - 1, F.size(words(F.col("content"))) >= LONG_LINE).otherwise(False)
    # Two 64-bit hashes identify a line.
    keyed = lines.select("doc_id", "line", long.alias("long"), F.xxhash64("content").alias("id"), F.xxhash64(F.lit(1), "content").alias("id2"))
    classes, length = _classes(keyed, ["id", "id2"]).checkpoint(), 1
    earlier = F.col("first") < F.struct("doc_id", "line")
    single = classes.where(F.col("long") & earlier).select("doc_id", "line", F.col("line").alias("last"))
    while length < min_lines:
        step = min(length, min_lines - length)
        classes = _longer(classes, step).checkpoint()
        length += step
    return classes.where(earlier).select("doc_id", "line", (F.col("line") + (min_lines - 1)).alias("last")).union(single)


def dedup_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: its text without the runs that occur earlier, lines held, lines deleted and runs deleted.

    A run has at least ``min_lines`` lines, or is a single line of 50 words or more; a shorter
    single line, such as a heading, stays.  "Earlier" is by id, then by line, so the first copy of a run
    always stays.  Lines without a word belong to no run and stay where they are.  A NULL text stays NULL with
    no lines.  Repeated rows of one id are one document and share their fate.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lined = documents.withColumn("lines", worded_lines(F.col("text")))
    runs = repeated_runs(lined, min_lines).groupBy("doc_id").agg(F.collect_set(F.struct("line", "last")).alias("runs"))
    spans = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["line"], run["last"]))))
    deleted = runs.select("doc_id", spans.alias("deleted"))
    # Lines were numbered without the blank ones between them, which stay.
    every = F.split("text", "\n")
    numbered = F.filter(F.transform(every, lambda line, k: F.when(F.btrim(line, F.lit(BLANKS)) != "", k)), lambda k: k.isNotNull())
    gone = F.transform("deleted", lambda line: F.get(numbered, line))
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
    n_runs = F.size("deleted") - F.size(F.array_intersect("deleted", F.transform("deleted", lambda line: line + 1)))
    return lined.join(deleted, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("deleted").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda k: F.get(every, k)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("deleted"), F.lit(0)).cast("long").alias("n_deleted"),
        F.when(F.col("deleted").isNull(), 0).otherwise(n_runs).cast("long").alias("n_runs"),
    )
