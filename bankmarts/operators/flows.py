"""Enriched transactions and the monthly flow marts.

The enriched table attaches each completed transaction to its account and to
its customer's current segment, region and package.  Accounts are joined to
customers first, giving an account dimension, so the large transaction table
is shuffled (or broadcast-joined) once instead of twice.

The flow marts group by a month key and one customer attribute and need an
exact count of distinct customers.  Instead of a distinct aggregate over
transaction rows, they aggregate in three additive steps:

1. transactions per (account, month) with map-side partial aggregation, so a
   hot account collapses before the first shuffle;
2. per (month, attribute, customer) after joining the account dimension;
3. per (month, attribute), where each input row is one distinct customer.

Amounts are summed as whole cents (see :mod:`bankmarts.functions.money`) and
means are computed once, at the end, from the exact totals and counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import TimestampLike, month_number, timestamp_col, year_number
from bankmarts.functions.money import as_amount, mean_amount, sum_cents, to_cents

ENRICHED_COLUMNS = (
    "movimento_id", "data_operazione", "tipo_operazione", "categoria", "canale", "importo", "stato",
    "conto_id", "cliente_id", "segmento", "regione", "pacchetto_id",
)

# Count columns of the type mix and the channel mix, with the code each counts.
TYPE_COUNTS = (
    ("num_stipendi", codes.SALARY),
    ("num_pag_carta", codes.CARD_PAYMENT),
    ("num_bonifici_in", codes.TRANSFER_IN),
    ("num_bonifici_out", codes.TRANSFER_OUT),
    ("num_prelievi", codes.WITHDRAWAL),
)
CHANNEL_COUNTS = (
    ("num_ops_app", "APP"),
    ("num_ops_web", "WEB"),
    ("num_ops_pos", "POS"),
    ("num_ops_atm", "ATM"),
    ("num_ops_filiale", "FILIALE"),
)

FLOW_MEASURES = (
    "num_movimenti", "num_clienti_attivi", "tot_entrate", "tot_uscite", "flusso_netto",
    "importo_medio", "valore_assoluto_medio",
    *(name for name, _ in TYPE_COUNTS),
    *(name for name, _ in CHANNEL_COUNTS),
    "pct_digitale",
)
SHORT_FLOW_MEASURES = (
    "num_movimenti", "num_clienti_attivi", "tot_entrate", "tot_uscite", "flusso_netto", "pct_digitale",
)


def completed(movimenti: DataFrame) -> DataFrame:
    """Transactions whose status is exactly 'COMPLETATO'."""
    return movimenti.filter(F.col("stato") == codes.TRANSACTION_COMPLETED)


def account_dimension(conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Accounts whose owner is a known customer, with the owner's current attributes."""
    owners = clienti.select("cliente_id", "segmento", "regione", "pacchetto_id")
    return conti.select("conto_id", "cliente_id").join(owners, "cliente_id")


def enriched_transactions(movimenti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Completed transactions of any date with account and current customer attributes.

    Transactions with a NULL or unknown account, or whose account has no known
    owner, drop.  Repeated rows stay repeated; values pass unchanged.
    """
    return completed(movimenti).join(account_dimension(conti, clienti), "conto_id").select(*ENRICHED_COLUMNS)


def flow_parts() -> list[Column]:
    """Additive partials of the flow measures over transaction rows."""
    cents = to_cents(F.col("importo"))
    kind = F.col("tipo_operazione")
    channel = F.col("canale")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count(cents).alias("n_amount"),
        sum_cents(F.when(cents > 0, cents).otherwise(0)).alias("inflow"),
        sum_cents(F.when(cents < 0, cents).otherwise(0)).alias("outflow"),
        sum_cents(cents).alias("net"),
        sum_cents(F.abs(cents)).alias("abs_sum"),
        *(F.count_if(kind == code).alias(f"p_{name}") for name, code in TYPE_COUNTS),
        *(F.count_if(channel == code).alias(f"p_{name}") for name, code in CHANNEL_COUNTS),
        F.count_if(channel.isin(*codes.DIGITAL_CHANNELS)).alias("n_digital"),
    ]


_PART_NAMES = (
    "n", "n_amount", "inflow", "outflow", "net", "abs_sum",
    *(f"p_{name}" for name, _ in TYPE_COUNTS),
    *(f"p_{name}" for name, _ in CHANNEL_COUNTS),
    "n_digital",
)


def merge_flow_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Additive flow partials summed per ``keys``; the result can be merged again."""
    types = dict(parts.dtypes)
    return parts.groupBy(*keys).agg(*(F.sum(name).cast(types[name]).alias(name) for name in _PART_NAMES))


def _measures(customers: Column) -> list[Column]:
    """Final flow measures as aggregates over partial rows; ``customers`` counts distinct customers."""
    total = F.sum

    def mean(name: str) -> Column:
        return mean_amount(total(name), total("n_amount"))

    return [
        total("n").alias("num_movimenti"),
        customers.alias("num_clienti_attivi"),
        as_amount(total("inflow")).alias("tot_entrate"),
        as_amount(total("outflow")).alias("tot_uscite"),
        as_amount(total("net")).alias("flusso_netto"),
        mean("net").alias("importo_medio"),
        mean("abs_sum").alias("valore_assoluto_medio"),
        *(total(f"p_{name}").alias(name) for name, _ in TYPE_COUNTS),
        *(total(f"p_{name}").alias(name) for name, _ in CHANNEL_COUNTS),
        F.try_divide(total("n_digital").cast("double"), total("n").cast("double")).alias("pct_digitale"),
    ]


def _time_keys(by_year: bool) -> list[Column]:
    date = F.col("data_operazione")
    keys = [month_number(date).alias("mese")]
    return [year_number(date).alias("anno"), *keys] if by_year else keys


def summarise_customer_partials(per_customer: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Step 3: one row per group from rows that are each one distinct customer of a group."""
    return (
        per_customer.groupBy(*keys)
        .agg(*_measures(F.count(F.lit(1))))
        .select(*keys, *measures)
    )


def flows_from_enriched(
    enriched: DataFrame,
    attribute: str = "segmento",
    *,
    by_year: bool = False,
    measures: Sequence[str] = FLOW_MEASURES,
) -> DataFrame:
    """Flow measures per month key and customer ``attribute`` over enriched transaction rows."""
    keys = [*(("anno",) if by_year else ()), "mese", attribute]
    per_customer = (
        enriched.select(*_time_keys(by_year), attribute, "cliente_id", "importo", "tipo_operazione", "canale")
        .groupBy(*keys, "cliente_id")
        .agg(*flow_parts())
    )
    return summarise_customer_partials(per_customer, keys, measures)


def customer_flow_parts(
    movimenti: DataFrame, conti: DataFrame, clienti: DataFrame, attribute: str = "segmento", *, by_year: bool = False
) -> DataFrame:
    """Steps 1 and 2: additive flow partials per month key, customer ``attribute`` and customer."""
    time_keys = ["anno", "mese"] if by_year else ["mese"]
    per_account = (
        completed(movimenti)
        .select("conto_id", *_time_keys(by_year), "importo", "tipo_operazione", "canale")
        .groupBy("conto_id", *time_keys)
        .agg(*flow_parts())
    )
    accounts = account_dimension(conti, clienti).select("conto_id", "cliente_id", attribute)
    return merge_flow_parts(per_account.join(accounts, "conto_id"), *time_keys, attribute, "cliente_id")


def flows_from_raw(
    movimenti: DataFrame,
    conti: DataFrame,
    clienti: DataFrame,
    attribute: str = "segmento",
    *,
    by_year: bool = False,
    measures: Sequence[str] = FLOW_MEASURES,
) -> DataFrame:
    """Flow measures per month key and customer ``attribute`` straight from the raw tables.

    Same result as :func:`flows_from_enriched` over :func:`enriched_transactions`,
    but transactions are aggregated per account and month before any join.
    """
    keys = [*(("anno",) if by_year else ()), "mese", attribute]
    per_customer = customer_flow_parts(movimenti, conti, clienti, attribute, by_year=by_year)
    return summarise_customer_partials(per_customer, keys, measures)


def monthly_segment_flows(enriched: DataFrame, loaded_at: TimestampLike) -> DataFrame:
    """Flows, type mix and channel mix per month number and customer segment.

    ``mese`` is the month number 1-12 with the year ignored, so March 2023 and
    March 2024 fall in one group (see :func:`monthly_flows_by_year` for the
    true time series).  The returned frame is sorted by month and segment.
    """
    return (
        flows_from_enriched(enriched, "segmento")
        .withColumn("etl_loaded_at", timestamp_col(loaded_at))
        .orderBy("mese", "segmento")
    )


def monthly_segment_flows_from_raw(
    movimenti: DataFrame, conti: DataFrame, clienti: DataFrame, loaded_at: TimestampLike
) -> DataFrame:
    """:func:`monthly_segment_flows` over the raw tables, aggregating before the joins."""
    return (
        flows_from_raw(movimenti, conti, clienti, "segmento")
        .withColumn("etl_loaded_at", timestamp_col(loaded_at))
        .orderBy("mese", "segmento")
    )


def monthly_flows_by_year(movimenti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Flows per year, month and segment: the true monthly time series."""
    return flows_from_raw(movimenti, conti, clienti, "segmento", by_year=True)


def monthly_region_flows(movimenti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Flows and digital share per month number and customer region."""
    return flows_from_raw(movimenti, conti, clienti, "regione", measures=SHORT_FLOW_MEASURES)


def monthly_package_flows(movimenti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Flows and digital share per month number and the customer's package id."""
    return flows_from_raw(movimenti, conti, clienti, "pacchetto_id", measures=SHORT_FLOW_MEASURES)


def digital_share_by_segment(movimenti: DataFrame, conti: DataFrame, clienti: DataFrame) -> DataFrame:
    """Share of completed transactions made through app or web, per month number and segment."""
    per_account = (
        completed(movimenti)
        .select("conto_id", month_number(F.col("data_operazione")).alias("mese"), "canale")
        .groupBy("conto_id", "mese")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("canale").isin(*codes.DIGITAL_CHANNELS)).alias("n_digital"),
        )
    )
    accounts = account_dimension(conti, clienti).select("conto_id", "segmento")
    return (
        per_account.join(accounts, "conto_id")
        .groupBy("mese", "segmento")
        .agg(F.sum("n").alias("num_movimenti"), F.sum("n_digital").alias("num_digitali"))
        .withColumn(
            "pct_digitale", F.try_divide(F.col("num_digitali").cast("double"), F.col("num_movimenti").cast("double"))
        )
    )


def approx_monthly_active_customers(
    movimenti: DataFrame, conti: DataFrame, clienti: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Exact transaction counts and a HyperLogLog estimate of distinct customers per month and segment.

    The sketch keeps a fixed-size state per group, so a hot segment costs
    the same memory as a small one, and repeated rows never change it.  With
    2**14 registers an estimate is within a few percent of the exact count, small groups included.
    """
    per_account = (
        completed(movimenti)
        .select("conto_id", month_number(F.col("data_operazione")).alias("mese"))
        .groupBy("conto_id", "mese")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    accounts = account_dimension(conti, clienti).select("conto_id", "cliente_id", "segmento")
    return (
        per_account.join(accounts, "conto_id")
        .groupBy("mese", "segmento")
        .agg(
            F.sum("n").alias("num_movimenti"),
            F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", sketch_bits)), F.lit(1)).cast("bigint").alias(
                "num_clienti_attivi_stima"
            ),
        )
    )
