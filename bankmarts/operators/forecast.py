"""The next months' transaction flows per customer segment, from the months before.

Segments share the seasons of the year and the bank's growth, and differ in their share of all
transactions and in their mean amounts.  Each part is learned from as many transactions as
there are for it, so small segments get steady estimates too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.dates import DateLike, date_col, month_boundaries, month_number, year_number
from bankmarts.functions.money import sum_cents, to_cents
from bankmarts.operators.flows import account_dimension, completed

YEAR = 12


def expected_totals(totals: dict[int, int], months: int) -> list[float]:
    """All segments' transactions in each of the next ``months``, given those of 0, 1, 2... months ago.

    A month repeats the same month of the year before, times the growth between the last twelve months
    and the same months a year earlier.  Without such months the mean of the last year is expected.
    """
    last_year = [totals[ago] for ago in range(YEAR) if ago in totals]
    if not last_year:
        return [0.0] * months
    repeated = [ago for ago in range(YEAR) if ago in totals and ago + YEAR in totals]
    growth = sum(totals[ago] for ago in repeated) / sum(totals[ago + YEAR] for ago in repeated) if repeated else 1.0
    mean = sum(last_year) / len(last_year)
    return [
        totals[YEAR - ahead] * growth if YEAR - ahead in totals else mean for ahead in range(1, months + 1)
    ]


def monthly_flow_forecast(
    movimenti: DataFrame, conti: DataFrame, clienti: DataFrame, as_of: DateLike, months: int = 3
) -> DataFrame:
    """Expected transactions, inflows and outflows per segment in each of the ``months`` (up to 12) after ``as_of``.

    ``as_of`` is a month end; nothing dated after it is read.  A segment without transactions in the last
    twelve months is expected to have none.
    """
    if not 1 <= months <= YEAR:
        raise ValueError("months must be from 1 to 12")
    cents = to_cents(F.col("importo"))
    zero = F.lit(0).cast("bigint")
    per_account = (
        completed(movimenti)
        .where(F.col("data_operazione") <= date_col(as_of))
        .groupBy("conto_id", month_boundaries(as_of, F.col("data_operazione")).alias("mesi_fa"))
        .agg(
            F.count("*").alias("num"),
            sum_cents(F.when(cents > 0, cents).otherwise(zero)).alias("entrate"),
            sum_cents(F.when(cents < 0, cents).otherwise(zero)).alias("uscite"),
        )
    )
    monthly = (
        per_account.join(account_dimension(conti, clienti), "conto_id")
        .groupBy("segmento", "mesi_fa")
        .agg(*(F.sum(name).cast("double").alias(name) for name in ("num", "entrate", "uscite")))
        .checkpoint()
    )
    # At most two years of months.
    totals = dict(monthly.where(F.col("mesi_fa") < 2 * YEAR).groupBy("mesi_fa").agg(F.sum("num")).collect())
    expected = expected_totals(totals, months)
    past_year = sum(number for ago, number in totals.items() if ago < YEAR) or 1.0

    recent = F.col("mesi_fa") < YEAR
    segments = monthly.groupBy("segmento").agg(
        *(F.coalesce(F.sum(F.when(recent, F.col(name))), F.lit(0.0)).alias(name) for name in ("num", "entrate", "uscite"))
    )
    ahead = F.explode(F.array(*(
        F.struct(F.add_months(date_col(as_of), step).alias("mese"), F.lit(total / past_year).alias("quota"))
        for step, total in enumerate(expected, 1)
    )))
    return segments.withColumn("next", ahead).select(
        year_number(F.col("next.mese")).alias("anno"), month_number(F.col("next.mese")).alias("mese"), "segmento",
        (F.col("num") * F.col("next.quota")).alias("num_movimenti"),
        (F.col("entrate") * F.col("next.quota")).alias("tot_entrate"),
        (F.col("uscite") * F.col("next.quota")).alias("tot_uscite"),
    )
