"""Mixing documents from several sources to target weights.

Each source gets a budget of words.  Budgets follow given weights, but never
exceed ``max_repeats`` times what the source holds; what a source cannot take
is shared among the others by weight.  A source whose budget covers it whole is
taken in complete epochs first; the rest of the budget is filled by weighted
sampling without replacement (Efraimidis and Spirakis): every document draws
an exponential key scaled by its quality weight, and the documents with the
smallest keys are taken until their words fill the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmarts.llm.text import SYMBOLS, count_characters, words
from bankmarts.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def quality_weight(text: Column) -> Column:
    """Sampling weight of a text: 1, less four times its share of symbols, and at least 0.05."""
    symbols = count_characters(text, f"[{SYMBOLS}]")
    return F.greatest(F.lit(0.05), 1 - 4 * symbols / F.greatest(F.length(text), F.lit(1)))


def sized(documents: DataFrame, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Per document: source, size in words, and the exponential key of the weighted draw."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    # 53 random bits from the id, as a number above 0 and below 1.
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
    return documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.size(words(text)).cast("long").alias("size"),
        (-F.ln(uniform) / quality_weight(text)).alias("draw"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: documents, words held, and the target number of words.

    Sources take the weights in turn, ordered by code point with NULL last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    held = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    shares = held.withColumn("share", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "most", F.lit(float(max_repeats)) * F.col("source_size")
    )
    # The sources that fill up first come first; the words per unit of weight
    # that are left for the others peak where no further source fills up.
    by_room = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.sum("most").over(by_room) - F.col("most")
    waiting = F.sum("share").over(everything) - F.sum("share").over(by_room) + F.col("share")
    level = shares.withColumn("level", (F.sum("source_size").over(everything) - filled) / waiting)
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("share"))
    return level.select("source", "n_docs", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its target, the complete epochs, and the largest key that the last, partial epoch takes.

    Keys are summed in two steps, so that a source with most of the rows is
    ranked by many tasks: a source of n documents is cut into about sqrt(n)
    ranges of keys, whose sums are added up before the keys within each.
    """
    targets = source_targets(sizes, weights, max_repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    slot = F.floor((1 - F.exp(-F.col("draw"))) * F.ceil(F.sqrt("n_docs"))).cast("long")
    drawn = sizes.join(
        targets.select(F.col("source").alias("of"), "n_docs", "rest"), F.col("source").eqNullSafe(F.col("of"))
    ).select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
        slot.alias("slot"), "draw", "size", "rest",
    )
    names = ["name", "unnamed", "slot"]
    slots = drawn.groupBy(*names).agg(F.sum("size").alias("slot_size"))
    earlier = F.sum("slot_size").over(Window.partitionBy("name", "unnamed").orderBy("slot")) - F.col("slot_size")
    within = Window.partitionBy(*names).orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("earlier") + F.sum("size").over(within) - F.col("size")
    # A document is taken if at least half of it fits, which ends nearest to the budget.
    cuts = (
        drawn.join(slots.withColumn("earlier", earlier).drop("slot_size"), names)
        .withColumn("before", before)
        .where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("name", "unnamed")
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        targets.withColumn("name", F.coalesce("source", F.lit("")))
        .withColumn("unnamed", F.col("source").isNull())
        .join(cuts, ["name", "unnamed"], "left")
        .select("source", "source_size", "target", "epochs", "last_draw")
    )


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per document: its size, its source's size and target, and how often and with how many words it is taken.

    The draw depends only on the seed and the id, so reruns agree, and repeated
    rows of one id share their fate.  NULL is a source of its own; a NULL or
    empty text has size 0 and adds nothing.  An empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    # Stored once, a few numbers per document: the texts are read a single time.
    sizes = sized(documents, seed, id_column, text_column, source_column).checkpoint()
    plan = mixing_plan(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    copies = F.col("epochs") + F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )
