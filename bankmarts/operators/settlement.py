"""One row per transaction in its final status, from a table of repeated loads and status versions.

A transaction can be loaded more than once, and a pending one again when it settles.  Rows
with the same id and status are copies.  An id with several final statuses is contradictory:
nothing tells which one is right, so none of its rows is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions import codes


def _is_final() -> Column:
    return F.col("stato") != codes.TRANSACTION_PENDING


def contradictory_ids(movimenti: DataFrame) -> DataFrame:
    """Ids whose rows hold more than one final status; reads ids and statuses only."""
    final = F.when(_is_final(), F.col("stato"))
    return (
        movimenti.groupBy("movimento_id")
        .agg(F.min(final).alias("first"), F.max(final).alias("last"))
        .where("first <> last")
        .select("movimento_id")
    )


def settled_transactions(movimenti: DataFrame) -> DataFrame:
    """At most one row per transaction id: the settled one, else the pending one, else one without a status.

    Contradictory ids have no row.  Among copies the smallest row is taken, so neither
    repeated rows nor their order change the result.  Rows are reduced to one per id before
    the only shuffle, so an id loaded very many times costs no more than others.
    """
    others = [name for name in movimenti.columns if name not in ("movimento_id", "stato")]
    rank = F.when(_is_final(), 0).when(F.col("stato").isNotNull(), 1).otherwise(2)
    final = F.when(_is_final(), F.col("stato"))
    return (
        movimenti.groupBy("movimento_id")
        .agg(
            F.min(F.struct(rank.alias("rank"), "stato", *others)).alias("row"),
            F.min(final).alias("first"),
            F.max(final).alias("last"),
        )
        .where("first IS NULL OR first = last")
        .select("movimento_id", *(F.col(f"row.{name}") for name in movimenti.columns if name != "movimento_id"))
    )


def contradictory_transactions(movimenti: DataFrame) -> DataFrame:
    """Every row, repeated and pending ones included, of the ids that :func:`settled_transactions` leaves out."""
    return movimenti.join(contradictory_ids(movimenti), "movimento_id", "left_semi").select(*movimenti.columns)
