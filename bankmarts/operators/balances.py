"""Balance snapshots of accounts: checked against transactions, followed day by day, and summed per month and segment.

Transactions are first summed per account and day.  What follows sees at most one row per
account and calendar day, so an account that carries a large share of all transactions is
no larger than others by the time its days are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmarts.functions.dates import DateLike, date_col, month_number, year_number
from bankmarts.functions.money import as_amount, sum_cents, to_cents
from bankmarts.operators.flows import account_dimension, completed


def snapshots(saldi_conti: DataFrame) -> DataFrame:
    """Balances per account and day: repeated rows once, NULL balances left out."""
    return saldi_conti.where("saldo IS NOT NULL").select("conto_id", "data_saldo", "saldo").distinct()


def daily_completed(movimenti: DataFrame) -> DataFrame:
    """Completed transactions per account and day, as ``(conto_id, giorno, num, netto)``.

    A transaction loaded repeatedly counts once; a NULL amount counts as 0.  Rows without an
    account or a date drop.
    """
    once = (
        completed(movimenti)
        .where("conto_id IS NOT NULL AND data_operazione IS NOT NULL")
        .select("movimento_id", "conto_id", "data_operazione", "importo")
        .distinct()
    )
    cents = F.coalesce(to_cents(F.col("importo")), F.lit(0).cast("bigint"))
    return once.groupBy("conto_id", F.col("data_operazione").alias("giorno")).agg(
        F.count(F.lit(1)).alias("num"), sum_cents(cents).alias("netto")
    )


def balance_reconciliation(saldi_conti: DataFrame, movimenti: DataFrame) -> DataFrame:
    """Per account and pair of consecutive snapshots: what its completed transactions leave unexplained.

    A period holds the transactions dated after its first day and up to its last.  Both tables are
    put on one line of days per account, on which every day looks up the next snapshot; no
    range join compares dates with periods.  ``scostamento`` is 0 for a period that balances.
    """
    days = snapshots(saldi_conti).select(
        "conto_id", F.col("data_saldo").alias("giorno"), F.lit(0).cast("bigint").alias("num"),
        as_amount(F.lit(0)).alias("netto"), "saldo",
    ).unionByName(daily_completed(movimenti), allowMissingColumns=True)
    backwards = Window.partitionBy("conto_id").orderBy(F.desc("giorno"))
    snapshot_day = F.when(F.col("saldo").isNotNull(), F.col("giorno"))
    periods = (
        days.withColumn("data_a", F.last(snapshot_day, ignorenulls=True).over(backwards))
        .where("data_a IS NOT NULL")
        .groupBy("conto_id", "data_a")
        .agg(
            F.sum("num").alias("num_movimenti"),
            as_amount(F.sum("netto")).alias("movimenti_netti"),
            F.max("saldo").alias("saldo_finale"),
        )
    )
    forwards = Window.partitionBy("conto_id").orderBy("data_a")
    return (
        periods.withColumns({
            "data_da": F.lag("data_a").over(forwards), "saldo_iniziale": F.lag("saldo_finale").over(forwards),
        })
        .where("data_da IS NOT NULL")
        .select(
            "conto_id", "data_da", "data_a", "saldo_iniziale", "saldo_finale", "num_movimenti", "movimenti_netti",
            as_amount(F.col("saldo_finale") - F.col("saldo_iniziale") - F.col("movimenti_netti")).alias("scostamento"),
        )
    )


def monthly_balance_trend(saldi_conti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Total balance at each month end per customer segment, months without snapshots included.

    An account keeps its latest balance until the next snapshot.  Instead of a row per account and
    month, only the months in which a balance changes are summed per segment, and those sums
    are added up along the calendar.  An account counts from its first balance on.
    """
    month = F.trunc("data_saldo", "month")
    per_account = Window.partitionBy("conto_id").orderBy("mese")
    month_ends = snapshots(saldi_conti).groupBy("conto_id", month.alias("mese")).agg(
        F.max_by("saldo", "data_saldo").alias("saldo")
    )
    before = F.lag("saldo").over(per_account)
    changes = month_ends.select(
        "conto_id", "mese",
        (F.col("saldo") - F.coalesce(before, F.lit(0))).alias("variazione"),
        before.isNull().cast("bigint").alias("nuovi"),
    )
    segments = account_dimension(conti, clienti).select("conto_id", "segmento")
    summed = changes.join(segments, "conto_id").groupBy("segmento", "mese").agg(
        F.sum("variazione").alias("variazione"), F.sum("nuovi").alias("nuovi")
    )

    # Each change lasts until the month before the segment's next one, or until the last month of all snapshots.
    last = saldi_conti.agg(F.trunc(F.max("data_saldo"), "month")).scalar()
    per_segment = Window.partitionBy("segmento").orderBy("mese")
    lasting = summed.select(
        "segmento",
        F.sum("nuovi").over(per_segment).alias("num_conti"),
        as_amount(F.sum("variazione").over(per_segment)).alias("saldo_totale"),
        F.sequence(
            "mese", F.coalesce(F.add_months(F.lead("mese").over(per_segment), -1), last), F.expr("INTERVAL 1 MONTH")
        ).alias("mesi"),
    )
    return lasting.withColumn("mese", F.explode("mesi")).select(
        year_number(F.col("mese")).alias("anno"), month_number(F.col("mese")).alias("mese"),
        "segmento", "num_conti", "saldo_totale",
    )


def overdraft_usage(saldi_conti: DataFrame, conti: DataFrame, movimenti: DataFrame, as_of: DateLike) -> DataFrame:
    """Per account and month with a negative balance: days overdrawn and beyond the limit, lowest balance and their sum.

    A day's balance is the latest snapshot plus the completed transactions since.  It changes only
    on days with either, so each such day stands for all days until the next, and is split
    only where months end.  Days run from an account's first snapshot to ``as_of``.
    """
    last_day = date_col(as_of)
    days = (
        snapshots(saldi_conti).select("conto_id", F.col("data_saldo").alias("giorno"), "saldo")
        .unionByName(daily_completed(movimenti).drop("num"), allowMissingColumns=True)
        .where(F.col("giorno") <= last_day)
        .groupBy("conto_id", "giorno")
        .agg(F.max("saldo").alias("saldo"), as_amount(F.coalesce(F.sum("netto"), F.lit(0))).alias("netto"))
    )
    in_order = Window.partitionBy("conto_id").orderBy("giorno")
    moved = days.withColumn("mosso", F.sum("netto").over(in_order))
    # What has moved up to a snapshot is part of it.
    start = F.last(F.when(F.col("saldo").isNotNull(), F.col("saldo") - F.col("mosso")), ignorenulls=True).over(in_order)
    overdrawn = moved.select(
        "conto_id", F.col("giorno").alias("dal"),
        F.coalesce(F.date_sub(F.lead("giorno").over(in_order), 1), last_day).alias("al"),
        as_amount(start + F.col("mosso")).alias("saldo"),
    ).where("saldo < 0")

    first_of_month = F.explode(F.sequence(F.trunc("dal", "month"), F.trunc("al", "month"), F.expr("INTERVAL 1 MONTH")))
    num_days = F.datediff(F.least("al", F.last_day("mese")), F.greatest("dal", "mese")) + 1
    beyond = F.col("saldo") < -F.coalesce("fido_accordato", F.lit(0))
    return (
        overdrawn.join(conti.select("conto_id", "fido_accordato"), "conto_id")
        .withColumn("mese", first_of_month)
        .withColumn("giorni", num_days.cast("bigint"))
        .groupBy("conto_id", year_number(F.col("mese")).alias("anno"), month_number(F.col("mese")).alias("mese"))
        .agg(
            F.sum("giorni").alias("giorni_scoperto"),
            F.sum(F.when(beyond, F.col("giorni")).otherwise(0)).alias("giorni_oltre_fido"),
            F.min("saldo").alias("saldo_minimo"),
            F.sum(F.col("saldo") * F.col("giorni").cast("decimal(9,0)")).cast("decimal(38,2)").alias("somma_scoperti"),
        )
    )
