"""How quality filters overlap: what each one removes alone, after the others, and on average.

Removing documents is a cooperative game whose players are the filters.  A coalition of
filters is worth the documents that at least one of them rejects.  The game has a potential,
computed from the smallest coalitions upwards:

    potential(S) = (worth(S) + sum of potential(S without i) over i in S) / size(S)

A filter's Shapley value, its mean share over all orders of applying the filters, is the
potential of all filters less the potential without that filter.  What a filter removes at one
step of one order is the difference between the worths of two coalitions.  So one aggregate
with 32 worths per part of the corpus answers every question about all 120 orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.text import count_characters, words
from bankmarts.session import checkpoint_dir

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
COPY = 1 << FILTERS.index("E")


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: A is 1, B is 2, C is 4, D is 8.

    A: under 200 words.  B: fewer than half of the words differ.  C: more than one character
    in fifty is a capital A-Z.  D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    found = words(text)
    tests = {
        "A": F.size(found) < 200,
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
        "C": 100 * count_characters(text, "[A-Z]") > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return reduce(Column.__add__, (F.when(failed, _bit(name)).otherwise(0) for name, failed in tests.items()))


def document_failures(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` per row: its source, and the bits of all filters that it fails.

    Filter E rejects a text that a document with a smaller id has too.  Texts are compared by
    their SHA-256.  The first id of each text is found with a partial aggregate, and rows look it
    up by text and id together, so the copies of one text never meet in one task.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(F.col("text")).alias("failed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"),
    ).checkpoint()
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return rows.join(first, ["content", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(F.col("first"), 0).otherwise(COPY)).alias("failed")
    )


def _worths(rows: Column) -> Column:
    """For each coalition, the sum of ``rows`` over the groups that one of its filters rejects."""
    rejected = [F.when(F.col("failed").bitwiseAND(s) != 0, rows).otherwise(0) for s in range(ALL + 1)]
    return F.array(*(F.coalesce(F.sum(n), F.lit(0)).cast("long") for n in rejected))


def _with_shapley_totals(parts: DataFrame) -> DataFrame:
    """Add ``shapley``: per filter, what it removes summed over all orders.

    Potentials are kept as whole numbers, ``factorial(size) * potential``, so nothing is rounded.
    """
    coalitions = sorted(range(1, ALL + 1), key=int.bit_count)
    parts = parts.withColumn("potential_0", F.lit(0).cast("long"))
    for size in range(1, len(FILTERS) + 1):
        parts = parts.withColumns({
            f"potential_{s}": reduce(
                Column.__add__,
                (F.col(f"potential_{s ^ _bit(i)}") for i in FILTERS if s & _bit(i)),
                factorial(size - 1) * F.col("removed")[s],
            )
            for s in coalitions if s.bit_count() == size
        })
    total = [F.col(f"potential_{ALL}") - len(FILTERS) * F.col(f"potential_{ALL ^ _bit(i)}") for i in FILTERS]
    return parts.withColumn("shapley", F.array(*total)).drop(*(f"potential_{s}" for s in range(ALL + 1)))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the five filters, per source.

    One row per part (source; NULL is the empty string), order and step, zeros included.
    ``kept`` documents pass all filters so far; ``removed`` go at this step; ``redundant`` ones fail
    this filter but went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are removed ones labelled quality 1 and toxic 1; ``shapley`` is what the filter
    removes over all orders together.

    A NULL text is an empty one.  Repeated rows each count, and rows of one document are no copies
    of each other.  A NULL doc_id is never the first of its text and has no labels.  A document with
    several labels counts as good, or toxic, if one of them says so.  No documents give no rows.
    Other columns of both tables are ignored.
    """
    marks = labels.where("quality = 1 OR toxic = 1").groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"),
    )
    failures = document_failures(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    parts = failures.groupBy("part").agg(
        F.sum("n").alias("documents"),
        _worths(F.col("n")).alias("removed"),
        _worths(F.col("good")).alias("good"),
        _worths(F.col("toxic")).alias("toxic"),
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (
        _with_shapley_totals(parts)
        .withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
        .withColumn("number", F.ascii(F.substring("filter_order", F.col("step"), F.lit(1))) - ord("A"))
        .withColumn("own", F.expr("shiftleft(1, number)"))
        .withColumn("after", F.expr(
            f"aggregate(sequence(1, step), 0, (s, k) -> s | shiftleft(1, ascii(substring(filter_order, k, 1)) - {ord('A')}))"
        ))
        .withColumn("before", F.expr("after ^ own"))
    )
    return steps.selectExpr(
        "part", "filter_order", "step",
        "documents - removed[after] AS kept",
        "removed[after] - removed[before] AS removed",
        "removed[own] - (removed[after] - removed[before]) AS redundant",
        f"removed[{ALL}] - removed[{ALL} ^ own] AS unique_fails",
        "good[after] - good[before] AS good_lost",
        "toxic[after] - toxic[before] AS toxic_lost",
        "shapley[number] AS shapley",
    )
