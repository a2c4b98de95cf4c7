"""Closed customers and closed complaints over time, from the dated histories beside the package mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import month_number, year_number


def monthly_churn(clienti: DataFrame, variazioni_clienti: DataFrame) -> DataFrame:
    """Closed customers per month of their latest closing and current package.

    Earlier closings were undone.  Customers whose closing was not recorded count under NULL ``anno`` and
    ``mese``, so the months of a package add up to its churned customers in the package mart.
    """
    closings = (
        variazioni_clienti.where(F.col("stato") == codes.CUSTOMER_CLOSED)
        .groupBy("cliente_id")
        .agg(F.max("data_variazione").alias("chiusura"))
    )
    closed = clienti.where(F.col("stato") == codes.CUSTOMER_CLOSED).where("pacchetto_id IS NOT NULL")
    return (
        closed.select("cliente_id", "pacchetto_id")
        .join(closings, "cliente_id", "left")
        .groupBy(
            year_number(F.col("chiusura")).alias("anno"), month_number(F.col("chiusura")).alias("mese"), "pacchetto_id"
        )
        .agg(F.count(F.lit(1)).alias("num_clienti_churned"))
    )


def complaint_resolution_days(reclami: DataFrame, chiusure_reclami: DataFrame, clienti: DataFrame) -> DataFrame:
    """Days from filing to the latest closing of closed complaints, per priority and package.

    ``giorni_p90`` is the smallest number of days that at least nine in ten measured complaints do not
    exceed.  It is exact: complaints are counted per number of days, and the counts are added
    up in order, so a group never has to be gathered or sorted whole.  Repeated complaints each
    count, but travel as one row with a count.
    """
    closings = chiusure_reclami.groupBy("reclamo_id").agg(F.max("data_chiusura").alias("chiusura"))
    days = F.datediff("chiusura", "data_apertura").cast("bigint")
    per_customer = (
        reclami.where(F.col("stato") == codes.COMPLAINT_CLOSED)
        .groupBy("reclamo_id", "cliente_id", "priorita", "data_apertura")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(closings, "reclamo_id", "left")
        .groupBy("cliente_id", "priorita", days.alias("giorni"))
        .agg(F.sum("n").alias("n"))
    )
    packages = clienti.where("pacchetto_id IS NOT NULL").select("cliente_id", "pacchetto_id")
    group = ["priorita", "pacchetto_id"]
    counts = per_customer.join(packages, "cliente_id").groupBy(*group, "giorni").agg(F.sum("n").alias("n"))
    measured = F.when(F.col("giorni").isNotNull(), F.col("n")).otherwise(0)
    so_far = F.sum(measured).over(Window.partitionBy(*group).orderBy("giorni"))
    total = F.sum(measured).over(Window.partitionBy(*group))
    return (
        counts.withColumns({"misurati": measured, "enough": 10 * so_far >= 9 * total})
        .groupBy(*group)
        .agg(
            F.sum("n").alias("num_reclami_chiusi"),
            F.sum("misurati").alias("num_misurati"),
            F.try_divide(F.sum(F.col("giorni") * F.col("n")).cast("double"), F.sum("misurati").cast("double")).alias("giorni_medi"),
            F.min(F.when(F.col("enough"), F.col("giorni"))).alias("giorni_p90"),
            F.max("giorni").alias("giorni_massimi"),
        )
    )
