"""Quality rules for documents, run as a short-circuit cascade.

Every document passes through rules that can each reject it.  A rule's cost
and the share of documents it rejects are first measured on a bounded sample;
the rules then run in order of rejections per second, and a document leaves
the cascade at the first rule that rejects it.  The order changes how long the
cascade takes, never which documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.text import SYMBOLS, count_character, count_characters, word_characters, worded_lines, words
from bankmarts.session import checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Rows on which cost and selectivity are measured.
SAMPLE_ROWS = 2000


def base_measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: word, character, symbol, repeated-line and repeated-word counts, and the base verdict.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included.  ``base_failed`` is
    set under 50 words or with more than half of the words repeated.  A text that is
    NULL, empty or blank has zero counts and fails.  Each row is measured by
    itself, so repeated rows give repeated results; other columns are ignored.
    """
    text = F.col("text")
    counted = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).select(
        "doc_id",
        "text",
        words(text).alias("words"),
        count_characters(text, f"[{SYMBOLS}]").alias("n_symbols"),
        worded_lines(text).alias("lines"),
    )
    # Windows are compared by a 64-bit hash within one text.
    windows = counted.withColumn(
        "windows",
        F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)),"
               " (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"),
    )
    # Only texts with a repeated window pay for sorting their windows.
    placed = windows.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.expr("sort_array(transform(windows, (hash, i) -> struct(hash, i)))"),
        ),
    )
    repeated = placed.withColumn(
        "repeated",
        F.expr("sort_array(transform(filter(placed, (w, i) -> w.hash <=> get(placed, i - 1).hash"
               " OR w.hash <=> get(placed, i + 1).hash), w -> w.i))"),
    )
    covered = F.expr(
        "aggregate(repeated, struct(0L AS n, -3 AS last),"
        " (acc, i) -> struct(acc.n + least(3, i - acc.last) AS n, i AS last), acc -> acc.n)"
    )
    measured = repeated.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        word_characters(F.col("words")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed)


def default_rules() -> dict[str, Column]:
    """Conditions on the columns of :func:`base_measures` under which a document is rejected."""
    text = F.col("text")
    return {
        # Markup, tables and noise: over a tenth of the characters are symbols.
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        # More than half of the lines repeat an earlier one.
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        # Shouting: over three characters in ten are capital letters.
        "capitals": 10 * count_characters(text, r"\p{Lu}") > 3 * F.col("word_chars"),
        # An exclamation mark on every other word.
        "exclamations": 2 * count_character(text, "!") > F.col("n_words"),
    }


def cascade_order(rows: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by falling rejections per second, measured on at most ``sample_rows`` rows."""
    checkpoint_dir(rows.sparkSession)
    sample = rows.limit(sample_rows).checkpoint()

    def measure(*conditions: Column) -> tuple[float, list[int]]:
        started = time.perf_counter()
        counts = sample.agg(F.count("*"), *[F.count_if(c) for c in conditions]).first()
        return time.perf_counter() - started, list(counts)[1:]

    measure()
    floor, _ = measure()
    gain = {}
    for name, condition in rules.items():
        seconds, (rejected,) = measure(condition)
        gain[name] = rejected / max(seconds - floor, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def judge(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Measures of :func:`base_measures` per document, and ``kept``: whether no rule rejects it.

    The rules see only documents that pass the base verdict.  A condition that
    is NULL does not reject.  An empty table gives an empty result.
    """
    rules = default_rules() if rules is None else dict(rules)
    raw = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    order = []
    if rules:
        # Collected, so that Spark opens only as many partitions as it needs to find the rows.
        sample = raw.sparkSession.createDataFrame(raw.limit(sample_rows).collect(), raw.schema)
        order = cascade_order(base_measures(sample), rules, sample_rows)
    rejected = F.when(F.col("base_failed"), True)
    for name in order:
        rejected = rejected.when(rules[name], True)
    judged = base_measures(raw).withColumn("kept", ~rejected.otherwise(False)).drop("text", "n_lines")
    # Stored, a few numbers per document: a filter on the result would otherwise be
    # pushed down and measure every text again for each of its words.
    return judged.checkpoint()
