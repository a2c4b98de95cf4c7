"""Package staging tables and the package performance mart.

Packages are a small catalogue while customers and complaints grow with the
bank, and package choice is skewed: one package can hold a large share of
customers.  Grouping by package therefore relies on map-side partial
aggregation, and complaints are reduced to one row per customer before they
are matched to the customer's package, so a customer who files many
complaints never multiplies rows in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import DateLike, TimestampLike, month_boundaries, timestamp_col
from bankmarts.functions.money import MONEY_SUM
from bankmarts.functions.rules import (
    churn_rate,
    complaints_per_customer,
    exact_mean,
    mean_of_parts,
    performance_tier,
    ratio,
    recurring_revenue,
)


def _subscribers(clienti: DataFrame) -> DataFrame:
    return clienti.filter(F.col("pacchetto_id").isNotNull())


def package_customer_kpis(clienti: DataFrame) -> DataFrame:
    """Per package id held by some customer: customer base, assets, income and score.

    Active means a non-NULL status other than 'CHIUSO'; a NULL status is
    neither active nor churned.  Ids missing from the catalogue are kept.
    """
    stato = F.col("stato")
    return _subscribers(clienti).groupBy("pacchetto_id").agg(
        F.count(F.lit(1)).alias("num_clienti_totali"),
        F.count_if(stato != codes.CUSTOMER_CLOSED).alias("num_clienti_attivi"),
        F.count_if(stato == codes.CUSTOMER_CLOSED).alias("num_clienti_churned"),
        F.sum("aum").alias("aum_totale"),
        exact_mean("aum").alias("aum_medio"),
        F.sum("reddito_annuo").alias("reddito_totale"),
        F.avg("score_credito").alias("score_medio"),
        F.min("data_apertura").alias("data_prima_sottoscrizione"),
        F.max("data_apertura").alias("data_ultima_sottoscrizione"),
    )


def _complaints_per_customer(reclami: DataFrame) -> DataFrame:
    """Additive complaint partials, one row per complaining customer."""
    return reclami.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("priorita").isin(*codes.HIGH_PRIORITIES)).alias("n_critical"),
        F.sum(F.coalesce(F.col("rimborso_importo"), F.lit(0))).alias("refunds"),
        F.sum("soddisfazione").alias("rating_sum"),
        F.count("soddisfazione").alias("n_rating"),
        F.count_if(F.col("esito") == codes.COMPLAINT_ACCEPTED).alias("n_accepted"),
        F.count_if(F.col("stato") == codes.COMPLAINT_CLOSED).alias("n_closed"),
    )


def _package_complaints(clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Subscribers left-joined to their complaint partials: customers without complaints stay."""
    return (
        _subscribers(clienti)
        .select("cliente_id", "pacchetto_id")
        .join(_complaints_per_customer(reclami), "cliente_id", "left")
    )


def package_complaint_kpis(clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Per package id held by some customer: its customers' complaints over all history.

    Satisfaction is averaged over complaints, not customers; the acceptance
    rate is accepted over closed complaints and is NULL without closed ones.
    """
    def zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return (
        _package_complaints(clienti, reclami)
        .groupBy("pacchetto_id")
        .agg(
            zero("n").alias("num_reclami"),
            zero("n_critical").alias("num_reclami_critici"),
            F.coalesce(F.sum("refunds"), F.lit(0)).cast(MONEY_SUM).alias("tot_rimborsi_erogati"),
            mean_of_parts("rating_sum", "n_rating").alias("soddisfazione_media"),
            ratio(F.sum("n_accepted"), F.sum("n_closed")).alias("tasso_accoglimento"),
        )
    )


def package_acceptance(clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Per package id held by some customer: accepted and closed complaints and their ratio."""
    accepted = F.coalesce(F.sum("n_accepted"), F.lit(0))
    closed = F.coalesce(F.sum("n_closed"), F.lit(0))
    return (
        _package_complaints(clienti, reclami)
        .groupBy("pacchetto_id")
        .agg(accepted.alias("num_accettati"), closed.alias("num_chiusi"))
        .withColumn("tasso_accoglimento", ratio("num_accettati", "num_chiusi"))
    )


def package_performance(
    pacchetti: DataFrame,
    customers: DataFrame,
    complaints: DataFrame,
    as_of: DateLike,
    loaded_at: TimestampLike,
) -> DataFrame:
    """One row per catalogue package: market age, customer base, revenue, complaints and tier.

    ``customers`` and ``complaints`` are :func:`package_customer_kpis` and
    :func:`package_complaint_kpis` (or those tables read back).  Counts and
    sums become 0 without a match; ratios and revenue stay NULL.  Revenue
    counts closed customers too.
    """
    m = customers.select(
        "pacchetto_id", "num_clienti_totali", "num_clienti_attivi", "num_clienti_churned",
        "aum_totale", "aum_medio", "score_medio",
    )
    r = complaints.select(
        "pacchetto_id", "num_reclami", "num_reclami_critici", "tot_rimborsi_erogati",
        "soddisfazione_media", "tasso_accoglimento",
    )
    joined = pacchetti.join(m, "pacchetto_id", "left").join(r, "pacchetto_id", "left")

    def zero(name: str, alias: str | None = None, kind: str | None = None) -> Column:
        fill = F.lit(0).cast(kind) if kind else F.lit(0)
        return F.coalesce(F.col(name), fill).alias(alias or name)

    total = F.col("num_clienti_totali")
    return joined.select(
        "pacchetto_id",
        F.col("nome").alias("pacchetto_nome"),
        "segmento", "canone_mensile", "cashback_pct", "data_lancio",
        month_boundaries(as_of, F.col("data_lancio")).alias("mesi_sul_mercato"),
        zero("num_clienti_totali"),
        zero("num_clienti_attivi"),
        zero("num_clienti_churned"),
        churn_rate("num_clienti_churned", total).alias("churn_rate"),
        zero("aum_totale", kind=MONEY_SUM),
        zero("aum_medio", kind="double"),
        zero("score_medio", "score_credito_medio", kind="double"),
        recurring_revenue(total, "canone_mensile").alias("revenue_mensile_stimata"),
        recurring_revenue(total, "canone_mensile", months=12).alias("revenue_annua_stimata"),
        zero("num_reclami"),
        zero("num_reclami_critici"),
        complaints_per_customer("num_reclami", total).alias("reclami_per_cliente"),
        zero("tot_rimborsi_erogati", kind=MONEY_SUM),
        "soddisfazione_media",
        "tasso_accoglimento",
        performance_tier("num_clienti_attivi", "soddisfazione_media").alias("performance_tier"),
        timestamp_col(loaded_at).alias("etl_loaded_at"),
    )


def build_package_performance(
    pacchetti: DataFrame,
    clienti: DataFrame,
    reclami: DataFrame,
    as_of: DateLike,
    loaded_at: TimestampLike,
) -> DataFrame:
    """The package performance mart straight from the raw tables, as one lazy plan."""
    return package_performance(
        pacchetti, package_customer_kpis(clienti), package_complaint_kpis(clienti, reclami), as_of, loaded_at
    )


def package_tiers(pacchetti: DataFrame, clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Each catalogue package's active customers, complaint satisfaction and performance tier."""
    active = _subscribers(clienti).groupBy("pacchetto_id").agg(
        F.count_if(F.col("stato") != codes.CUSTOMER_CLOSED).alias("num_clienti_attivi")
    )
    satisfaction = package_complaint_kpis(clienti, reclami).select("pacchetto_id", "soddisfazione_media")
    return (
        pacchetti.select("pacchetto_id")
        .join(active, "pacchetto_id", "left")
        .join(satisfaction, "pacchetto_id", "left")
        .select(
            "pacchetto_id", "num_clienti_attivi", "soddisfazione_media",
            performance_tier("num_clienti_attivi", "soddisfazione_media").alias("performance_tier"),
        )
    )


def _package_base(pacchetti: DataFrame, clienti: DataFrame) -> DataFrame:
    counts = _subscribers(clienti).groupBy("pacchetto_id").agg(
        F.count(F.lit(1)).alias("num_clienti_totali"),
        F.count_if(F.col("stato") == codes.CUSTOMER_CLOSED).alias("num_clienti_churned"),
    )
    return pacchetti.join(counts, "pacchetto_id", "left")


def package_recurring_revenue(pacchetti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Each catalogue package's monthly and yearly fee revenue from all its customers."""
    total = F.col("num_clienti_totali")
    return _package_base(pacchetti, clienti).select(
        "pacchetto_id", "num_clienti_totali", "canone_mensile",
        recurring_revenue(total, "canone_mensile").alias("revenue_mensile_stimata"),
        recurring_revenue(total, "canone_mensile", months=12).alias("revenue_annua_stimata"),
    )


def package_churn(pacchetti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Each catalogue package's closed customers over all its customers."""
    return _package_base(pacchetti, clienti).select(
        "pacchetto_id", "num_clienti_churned", "num_clienti_totali",
        churn_rate("num_clienti_churned", "num_clienti_totali").alias("churn_rate"),
    )


def package_complaint_rate(pacchetti: DataFrame, clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Each catalogue package's complaints per customer, counting all its customers."""
    complaints = package_complaint_kpis(clienti, reclami).select("pacchetto_id", "num_reclami")
    return (
        _package_base(pacchetti, clienti)
        .join(complaints, "pacchetto_id", "left")
        .select(
            "pacchetto_id", "num_reclami", "num_clienti_totali",
            complaints_per_customer("num_reclami", "num_clienti_totali").alias("reclami_per_cliente"),
        )
    )


def package_segment_fit(pacchetti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Per catalogue package: how many of its customers belong to the segment it targets.

    ``num_clienti_target`` counts customers whose ``segmento`` equals the
    package's ``segmento`` exactly; ``quota_target`` is that over all the
    package's customers, NULL without customers.  Customers are first
    counted per (package, segment), so the catalogue meets a handful of rows
    per package rather than every customer.
    """
    per_segment = _subscribers(clienti).groupBy("pacchetto_id", F.col("segmento").alias("segmento_cliente")).agg(
        F.count(F.lit(1)).alias("n")
    )
    target = pacchetti.select("pacchetto_id", F.col("segmento").alias("segmento_target"))
    counts = (
        per_segment.join(target, "pacchetto_id")
        .groupBy("pacchetto_id")
        .agg(
            F.sum("n").alias("num_clienti_totali"),
            F.sum(F.when(F.col("segmento_cliente") == F.col("segmento_target"), F.col("n")).otherwise(0)).alias(
                "num_clienti_target"
            ),
        )
    )
    return pacchetti.select("pacchetto_id", "segmento").join(counts, "pacchetto_id", "left").select(
        "pacchetto_id",
        "segmento",
        F.coalesce(F.col("num_clienti_totali"), F.lit(0)).alias("num_clienti_totali"),
        F.coalesce(F.col("num_clienti_target"), F.lit(0)).alias("num_clienti_target"),
        ratio("num_clienti_target", "num_clienti_totali").alias("quota_target"),
    )


def package_revenue_by_segment(pacchetti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Estimated monthly fee revenue of each catalogue package split by the customers' segment.

    One row per (package, customer segment as stored, NULL included) with at
    least one customer; closed customers count, as in the package mart.
    ``revenue_mensile_stimata`` is customers times the monthly fee, NULL
    without a fee.  Customers are counted per (package, segment) before they
    meet the catalogue.
    """
    counts = _subscribers(clienti).groupBy("pacchetto_id", "segmento").agg(
        F.count(F.lit(1)).alias("num_clienti")
    )
    fees = pacchetti.select("pacchetto_id", "canone_mensile")
    return counts.join(fees, "pacchetto_id").select(
        "pacchetto_id", "segmento", "num_clienti", "canone_mensile",
        recurring_revenue("num_clienti", "canone_mensile").alias("revenue_mensile_stimata"),
    )
