"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node it knows, until only stars are left: a number of rounds
    logarithmic in the size of the graph.  Minima are taken before rows are
    shuffled, and adaptive execution splits the joins of a node with very many
    links.  Each round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where("a <> b").select(high.alias("high"), low.alias("low")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = (
            edges.join(least, "high")
            .where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least)
            .distinct()
            .checkpoint()
        )
