"""Payments that stand out from what the same account usually spends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.money import to_cents
from bankmarts.operators.flows import completed

WHOLE = "decimal(38,0)"


def _payments(movimenti: DataFrame) -> DataFrame:
    return (
        completed(movimenti)
        .where("importo < 0 AND conto_id IS NOT NULL AND data_operazione IS NOT NULL")
        .select("movimento_id", "conto_id", "data_operazione", "importo")
    )


def unusual_transactions(
    movimenti: DataFrame, months: int = 12, at_least: int = 10, deviations: int = 3
) -> DataFrame:
    """Payments above the mean of the account's earlier ones by more than ``deviations`` standard deviations.

    The earlier payments are those of the ``months`` before, up to the day before, and there must be ``at_least``
    so many.  A payment loaded repeatedly counts once.

    Payments are first summed per account and day, so an account that carries a large share of all
    payments has no more rows to put in order than there are days.  Only days with a payment
    large enough meet single payments again.  Sums are whole cents, exact while an account's number of
    payments in the period times its largest stays below 10^16 euros.
    """
    cents = (-to_cents(F.col("importo"))).cast(WHOLE)
    daily = _payments(movimenti).distinct().groupBy("conto_id", "data_operazione").agg(
        F.count("*").alias("num"), F.sum(cents).cast(WHOLE).alias("totale"),
        F.sum(cents * cents).cast(WHOLE).alias("quadrati"), F.max(cents).alias("massimo"),
    )
    # Spark takes a frame of months in SQL only.  It ends with the day itself, whose own sums are then taken off.
    period = (
        "OVER (PARTITION BY conto_id ORDER BY data_operazione "
        f"RANGE BETWEEN INTERVAL '{months}' MONTH PRECEDING AND CURRENT ROW)"
    )
    before = daily.select(
        "conto_id", "data_operazione", "massimo",
        *((F.expr(f"sum({name}) {period}") - F.col(name)).cast(kind).alias(name)
          for name, kind in (("num", "bigint"), ("totale", WHOLE), ("quadrati", WHOLE))),
    )
    # Times the number of payments, deviation and distance from the mean are whole numbers.
    spread = F.col("num") * F.col("quadrati") - F.col("totale") * F.col("totale")

    def stands_out(amount: Column) -> Column:
        above = amount * F.col("num") - F.col("totale")
        return (above > 0) & (above * above > F.col("spread") * deviations**2)

    days = before.where(F.col("num") >= at_least).withColumn("spread", spread.cast(WHOLE)).where(stands_out(F.col("massimo")))
    return (
        _payments(movimenti)
        .join(days, ["conto_id", "data_operazione"])
        .where(stands_out(cents))
        .select(
            "movimento_id", "conto_id", "data_operazione", "importo", F.col("num").alias("num_precedenti"),
            ((F.col("totale") / 100).cast("double") / F.col("num")).alias("media"),
            (F.sqrt(F.col("spread").cast("double")) / F.col("num") / 100).alias("deviazione"),
        )
        .distinct()
    )
