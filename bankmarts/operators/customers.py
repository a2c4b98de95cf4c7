"""Customer staging tables and the customer 360 mart.

Each function maps DataFrames to a DataFrame and runs no action.  Child
tables are reduced to one row per customer before they meet the customer
table, so the final joins never fan out.

Transactions are the largest input by far, and one account can carry a large
share of them.  Every transaction KPI is therefore first aggregated per
account (``conto_id``) with map-side partial aggregation, and only those
account-level rows are joined to ``conti`` and regrouped per customer.  A hot
account collapses to one row before any shuffle, and the join moves
account-sized rather than transaction-sized data.  The customer mart takes
its transaction KPIs and top spending category from one such pass
(:func:`customer_window_summary`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmarts.functions import codes
from bankmarts.functions.dates import DateLike, TimestampLike, months_back, timestamp_col, year_boundaries
from bankmarts.functions.money import MONEY_SUM, as_amount, mean_amount, sum_cents, to_cents
from bankmarts.functions.rules import complaint_churn_risk, engagement_status, value_tier


def _window_rows(movimenti: DataFrame, as_of: DateLike, months: int) -> DataFrame:
    """Transactions dated on or after ``as_of`` less ``months`` months, with no upper bound.

    Future-dated rows count; NULL dates drop.  The cutoff folds to a constant,
    so the predicate reaches the Parquet scan.
    """
    return movimenti.filter(F.col("data_operazione") >= months_back(as_of, months))


def _owners(conti: DataFrame) -> DataFrame:
    return conti.select("conto_id", "cliente_id")


def account_kpis(conti: DataFrame, as_of: DateLike) -> DataFrame:
    """Per customer found in ``conti``: accounts, active accounts, balances and tenure.

    All statuses count towards balances and tenure; accounts with a NULL owner
    form one row with a NULL ``cliente_id``.
    """
    first_opening = F.min("data_apertura")
    return conti.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("num_conti"),
        F.count_if(F.col("stato") == codes.ACCOUNT_ACTIVE).alias("num_conti_attivi"),
        F.sum("saldo").alias("saldo_totale"),
        F.sum("fido_accordato").alias("fido_totale"),
        first_opening.alias("data_primo_conto"),
        F.max("data_apertura").alias("data_ultimo_conto"),
        year_boundaries(as_of, first_opening).alias("anni_anzianita"),
    )


def _transaction_parts() -> list[Column]:
    """Additive per-account partials of the 12-month transaction KPIs."""
    cents = to_cents(F.col("importo"))
    kind = F.col("tipo_operazione")
    investment = F.col("categoria") == codes.INVESTMENT
    return [
        F.count(F.lit(1)).alias("n"),
        sum_cents(F.when(cents > 0, cents).otherwise(0)).alias("inflow"),
        sum_cents(F.when(cents < 0, cents).otherwise(0)).alias("outflow"),
        sum_cents(cents).alias("net"),
        F.count(cents).alias("n_amount"),
        F.count_if(kind == codes.SALARY).alias("n_salary"),
        sum_cents(F.when(kind == codes.SALARY, cents).otherwise(0)).alias("salary"),
        F.count_if(kind == codes.CARD_PAYMENT).alias("n_card"),
        F.count_if(investment).alias("n_investment"),
        sum_cents(F.when(investment, -cents).otherwise(0)).alias("investment"),
        F.max("data_operazione").alias("last_date"),
    ]


_TRANSACTION_PART_NAMES = (
    "n", "inflow", "outflow", "net", "n_amount", "n_salary", "salary", "n_card", "n_investment", "investment",
)


def _kpi_aggregates() -> list[Column]:
    """Per-customer transaction KPIs as aggregates over additive partials."""
    def total(name: str) -> Column:
        return as_amount(F.sum(name))

    return [
        F.sum("n").alias("num_movimenti_12m"),
        total("inflow").alias("tot_entrate_12m"),
        total("outflow").alias("tot_uscite_12m"),
        total("net").alias("saldo_netto_12m"),
        mean_amount(F.sum("net"), F.sum("n_amount")).alias("importo_medio"),
        F.sum("n_salary").alias("num_stipendi"),
        total("salary").alias("tot_stipendi"),
        F.sum("n_card").alias("num_pag_carta"),
        F.sum("n_investment").alias("num_investimenti"),
        total("investment").alias("tot_investimenti"),
        F.max("last_date").alias("data_ultimo_movimento"),
    ]


def merge_transaction_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Additive transaction partials summed per ``keys``; the result can be merged again."""
    types = dict(parts.dtypes)
    return parts.groupBy(*keys).agg(
        *(F.sum(name).cast(types[name]).alias(name) for name in _TRANSACTION_PART_NAMES),
        F.max("last_date").alias("last_date"),
    )


def _account_parts(movimenti: DataFrame, as_of: DateLike, months: int) -> DataFrame:
    return _window_rows(movimenti, as_of, months).groupBy("conto_id").agg(*_transaction_parts())


def customer_transaction_parts(
    movimenti: DataFrame, conti: DataFrame, as_of: DateLike, months: int = 12
) -> DataFrame:
    """Per customer: additive partials of the trailing-window KPIs, for tables that grow batch by batch."""
    parts = _account_parts(movimenti, as_of, months).join(_owners(conti), "conto_id")
    return merge_transaction_parts(parts, "cliente_id")


def kpis_from_customer_parts(parts: DataFrame) -> DataFrame:
    """The KPIs of :func:`transaction_kpis` from any number of partial rows per customer."""
    return parts.groupBy("cliente_id").agg(*_kpi_aggregates())


def transaction_kpis(movimenti: DataFrame, conti: DataFrame, as_of: DateLike, months: int = 12) -> DataFrame:
    """Per customer: trailing-window cash flow of transactions of any status.

    Transactions reach their customer through the account; NULL or unknown
    accounts drop.  Outflows stay negative; ``tot_investimenti`` is minus the
    sum of investment amounts, so an investment inflow lowers it.
    """
    return kpis_from_customer_parts(_account_parts(movimenti, as_of, months).join(_owners(conti), "conto_id"))


def window_activity(movimenti: DataFrame, as_of: DateLike, months: int = 12) -> DataFrame:
    """Per (account, category): trailing-window partials of the transaction KPIs and of completed spending.

    The customer mart needs both the KPIs (all statuses) and the top spending
    category (completed outflows); :func:`customer_window_summary` derives
    both from this one aggregate, so the transaction table is read once.
    """
    cents = to_cents(F.col("importo"))
    spend = (F.col("stato") == codes.TRANSACTION_COMPLETED) & (cents < 0)
    return (
        _window_rows(movimenti, as_of, months)
        .groupBy("conto_id", "categoria")
        .agg(
            *_transaction_parts(),
            sum_cents(F.when(spend, -cents)).alias("spent"),
            F.count_if(spend).alias("n_spent"),
        )
    )


TRANSACTION_KPI_NAMES = (
    "num_movimenti_12m", "tot_entrate_12m", "tot_uscite_12m", "saldo_netto_12m", "importo_medio",
    "num_stipendi", "tot_stipendi", "num_pag_carta", "num_investimenti", "tot_investimenti",
    "data_ultimo_movimento",
)


def customer_window_summary(movimenti: DataFrame, conti: DataFrame, as_of: DateLike, months: int = 12) -> DataFrame:
    """Per customer with transactions in the window: the 12-month KPIs and the top spending category, in one pass.

    The transaction table is read once: :func:`window_activity` per (account,
    category), summed per (customer, category), then per customer.  The top
    category is the smallest (minus spend, category is NULL, category)
    triple among categories with completed outflows, which is the ranking of
    :func:`top_spend_category` without a window.  ``categoria_top`` and
    ``tot_speso`` are NULL for a customer without such outflows.  Every step
    is partially aggregated before its shuffle.
    """
    per_category = (
        window_activity(movimenti, as_of, months)
        .join(_owners(conti), "conto_id")
        .groupBy("cliente_id", "categoria")
        .agg(
            *(F.sum(name).alias(name) for name in _TRANSACTION_PART_NAMES),
            F.max("last_date").alias("last_date"),
            F.sum("spent").alias("spent"),
            F.sum("n_spent").alias("n_spent"),
        )
    )
    ranking = F.struct(
        (-F.col("spent")).alias("neg_spent"),
        F.col("categoria").isNull().alias("null_category"),
        F.col("categoria").alias("categoria"),
    )
    return (
        per_category.groupBy("cliente_id")
        .agg(*_kpi_aggregates(), F.min(F.when(F.col("n_spent") > 0, ranking)).alias("top"))
        .select(
            "cliente_id", *TRANSACTION_KPI_NAMES,
            F.col("top.categoria").alias("categoria_top"),
            as_amount(-F.col("top.neg_spent")).alias("tot_speso"),
        )
    )


def transaction_kpis_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`transaction_kpis` from :func:`customer_window_summary`."""
    return summary.select("cliente_id", *TRANSACTION_KPI_NAMES)


def top_spend_category_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`top_spend_category` from :func:`customer_window_summary`."""
    return summary.filter(F.col("tot_speso").isNotNull()).select("cliente_id", "categoria_top", "tot_speso")


def complaint_kpis(reclami: DataFrame) -> DataFrame:
    """Per customer found in ``reclami``: complaint counts, refunds and satisfaction, all history.

    Outcomes count whatever the status; ratings outside 1-5 are kept.
    """
    stato = F.col("stato")
    esito = F.col("esito")
    return reclami.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("num_reclami_totali"),
        F.count_if(stato == codes.COMPLAINT_OPEN).alias("num_reclami_aperti"),
        F.count_if(stato == codes.COMPLAINT_IN_PROGRESS).alias("num_reclami_in_lavorazione"),
        F.count_if(stato == codes.COMPLAINT_CLOSED).alias("num_reclami_chiusi"),
        F.count_if(F.col("priorita").isin(*codes.HIGH_PRIORITIES)).alias("num_reclami_priorita_alta"),
        F.count_if(esito == codes.COMPLAINT_ACCEPTED).alias("num_accolti"),
        F.count_if(esito == codes.COMPLAINT_REJECTED).alias("num_rifiutati"),
        F.sum(F.coalesce(F.col("rimborso_importo"), F.lit(0))).alias("tot_rimborsi"),
        F.avg("soddisfazione").alias("soddisfazione_media"),
        F.max("data_apertura").alias("data_ultimo_reclamo"),
    )


def _spend_from_parts(parts: DataFrame, conti: DataFrame) -> DataFrame:
    """Per (customer, category) spending from per-(account, category) partials ``spent`` and ``n``."""
    return (
        parts.join(_owners(conti), "conto_id")
        .groupBy("cliente_id", "categoria")
        .agg(
            as_amount(F.sum("spent")).alias("tot_speso"),
            F.sum("n").alias("num_movimenti"),
        )
    )


def _top_category(spend: DataFrame) -> DataFrame:
    order = Window.partitionBy("cliente_id").orderBy(F.desc("tot_speso"), F.asc_nulls_last("categoria"))
    return (
        spend.withColumn("rn", F.row_number().over(order))
        .filter(F.col("rn") == 1)
        .select("cliente_id", F.col("categoria").alias("categoria_top"), "tot_speso")
    )


def customer_category_spend(
    movimenti: DataFrame, conti: DataFrame, as_of: DateLike, months: int = 12
) -> DataFrame:
    """Per customer and category: completed outflows in the trailing window.

    ``tot_speso`` is positive; a NULL category is a category of its own.
    Status and sign filters reach the scan, before the per-account aggregate.
    """
    return _spend_from_parts(_spend_per_account(movimenti, as_of, months), conti)


def _spend_per_account(movimenti: DataFrame, as_of: DateLike, months: int) -> DataFrame:
    spending = _window_rows(movimenti, as_of, months).filter(
        (F.col("stato") == codes.TRANSACTION_COMPLETED) & (F.col("importo") < 0)
    )
    return spending.groupBy("conto_id", "categoria").agg(
        sum_cents(-to_cents(F.col("importo"))).alias("spent"),
        F.count(F.lit(1)).alias("n"),
    )


def top_spend_category(movimenti: DataFrame, conti: DataFrame, as_of: DateLike, months: int = 12) -> DataFrame:
    """Per customer with completed outflows in the window: the category with the largest spend.

    Ties go to the smallest category name, with a NULL category last, so the
    result is deterministic.  Totals per (customer, category) are partially
    aggregated before their shuffle, so even a customer owning a large share
    of all accounts reaches the ranking as one row per category.
    """
    return _top_category(_spend_from_parts(_spend_per_account(movimenti, as_of, months), conti))


def customer_360(
    clienti: DataFrame,
    pacchetti: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    top_category: DataFrame | None,
    as_of: DateLike,
    loaded_at: TimestampLike,
) -> DataFrame:
    """One row per ``clienti`` row with package, KPIs and three classifications.

    ``accounts``, ``transactions``, ``complaints`` and ``top_category`` are the
    outputs of :func:`account_kpis`, :func:`transaction_kpis`,
    :func:`complaint_kpis` and :func:`top_spend_category` (or those tables read
    back).  With ``top_category=None``, ``transactions`` must carry
    ``categoria_top`` itself, as :func:`customer_window_summary` does, and one
    join brings both.  Account and transaction KPIs stay NULL without a match;
    complaint counts and refunds become 0.  All joins are on one key and every
    right side has one row per key, so the row count is that of ``clienti``.
    """
    package = pacchetti.select(
        "pacchetto_id", F.col("nome").alias("pacchetto_nome"), "canone_mensile"
    )
    acc = accounts.select(
        "cliente_id", "num_conti", "num_conti_attivi", "saldo_totale", "fido_totale", "anni_anzianita"
    )
    tx = transactions.select(
        "cliente_id", "num_movimenti_12m", "tot_entrate_12m", "tot_uscite_12m", "saldo_netto_12m",
        "num_stipendi", "tot_stipendi", "num_pag_carta", "num_investimenti", "tot_investimenti",
        "data_ultimo_movimento",
        *([F.col("categoria_top").alias("categoria_spesa_top")] if top_category is None else []),
    )
    comp = complaints.select(
        "cliente_id", "num_reclami_totali", "num_reclami_aperti", "num_reclami_priorita_alta",
        "tot_rimborsi", "soddisfazione_media",
    )
    joined = (
        clienti.withColumnRenamed("stato", "stato_cliente")
        .join(package, "pacchetto_id", "left")
        .join(acc, "cliente_id", "left")
        .join(tx, "cliente_id", "left")
        .join(comp, "cliente_id", "left")
    )
    if top_category is not None:
        top = top_category.select("cliente_id", F.col("categoria_top").alias("categoria_spesa_top"))
        joined = joined.join(top, "cliente_id", "left")

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    return joined.select(
        "cliente_id", "nome", "cognome", "data_nascita",
        year_boundaries(as_of, F.col("data_nascita")).alias("eta"),
        "genere", "citta", "regione", "email", "stato_cliente", "segmento", "pacchetto_id",
        "pacchetto_nome", "canone_mensile", "data_apertura", "aum", "reddito_annuo", "score_credito",
        "num_conti", "num_conti_attivi", "saldo_totale", "fido_totale", "anni_anzianita",
        "num_movimenti_12m", "tot_entrate_12m", "tot_uscite_12m", "saldo_netto_12m", "num_stipendi",
        "tot_stipendi", "num_pag_carta", "num_investimenti", "tot_investimenti", "data_ultimo_movimento",
        "categoria_spesa_top",
        zero("num_reclami_totali"), zero("num_reclami_aperti"), zero("num_reclami_priorita_alta"),
        F.coalesce(F.col("tot_rimborsi"), F.lit(0).cast(MONEY_SUM)).alias("tot_rimborsi"),
        "soddisfazione_media",
        value_tier("aum").alias("value_tier"),
        complaint_churn_risk("num_reclami_priorita_alta", "num_reclami_totali").alias("churn_risk_reclami"),
        engagement_status("data_ultimo_movimento", "num_movimenti_12m", as_of).alias("engagement_status"),
        timestamp_col(loaded_at).alias("etl_loaded_at"),
    )


def build_customer_360(
    clienti: DataFrame,
    conti: DataFrame,
    movimenti: DataFrame,
    reclami: DataFrame,
    pacchetti: DataFrame,
    as_of: DateLike,
    loaded_at: TimestampLike,
) -> DataFrame:
    """The customer 360 mart straight from the raw tables, as one lazy plan.

    The transaction KPIs and the top category come from one pass over the
    transaction window (:func:`customer_window_summary`), joined once, so the
    plan scans the transaction table once.
    """
    return customer_360(
        clienti,
        pacchetti,
        account_kpis(conti, as_of),
        customer_window_summary(movimenti, conti, as_of),
        complaint_kpis(reclami),
        None,
        as_of,
        loaded_at,
    )


def customer_value_tiers(clienti: DataFrame) -> DataFrame:
    """Each customer's assets and value tier."""
    return clienti.select("cliente_id", "aum", value_tier("aum").alias("value_tier"))


def _complaint_counts(reclami: DataFrame) -> DataFrame:
    return reclami.groupBy("cliente_id").agg(
        F.count_if(F.col("priorita").isin(*codes.HIGH_PRIORITIES)).alias("n_high"),
        F.count(F.lit(1)).alias("n_complaints"),
    )


def _risk_columns() -> list[Column]:
    hp = F.coalesce(F.col("n_high"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("n_complaints"), F.lit(0)).cast("bigint")
    return [
        hp.alias("num_reclami_priorita_alta"),
        total.alias("num_reclami_totali"),
        complaint_churn_risk(hp, total).alias("churn_risk_reclami"),
    ]


def _recent_activity(conti: DataFrame, movimenti: DataFrame, as_of: DateLike, months: int) -> DataFrame:
    per_account = _window_rows(movimenti, as_of, months).groupBy("conto_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("data_operazione").alias("last_date")
    )
    return (
        per_account.join(_owners(conti), "conto_id")
        .groupBy("cliente_id")
        .agg(F.max("last_date").alias("data_ultimo_movimento"), F.sum("n").alias("num_movimenti_12m"))
    )


def _engagement_columns(as_of: DateLike) -> list[Column]:
    return [
        "data_ultimo_movimento",
        "num_movimenti_12m",
        engagement_status("data_ultimo_movimento", "num_movimenti_12m", as_of).alias("engagement_status"),
    ]


def customer_churn_risk(clienti: DataFrame, reclami: DataFrame) -> DataFrame:
    """Each customer's complaint counts (0 without complaints) and churn risk."""
    return (
        clienti.select("cliente_id")
        .join(_complaint_counts(reclami), "cliente_id", "left")
        .select("cliente_id", *_risk_columns())
    )


def customer_engagement(
    clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, as_of: DateLike, months: int = 12
) -> DataFrame:
    """Each customer's last transaction in the window, its 12-month count and engagement status."""
    return (
        clienti.select("cliente_id")
        .join(_recent_activity(conti, movimenti, as_of, months), "cliente_id", "left")
        .select("cliente_id", *_engagement_columns(as_of))
    )


def customer_classes(
    clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, reclami: DataFrame, as_of: DateLike
) -> DataFrame:
    """Each customer's identity, assets and its three classes, without the other 360 KPIs.

    The same values as in :func:`customer_360` for these columns, from a
    lighter plan: two per-customer aggregates left-joined to the customers,
    no account KPIs, no spending categories.  Feeds the customer reports
    (top customers, class matrix).
    """
    return (
        clienti.join(_recent_activity(conti, movimenti, as_of, 12), "cliente_id", "left")
        .join(_complaint_counts(reclami), "cliente_id", "left")
        .select(
            "cliente_id", "nome", "cognome", "segmento", F.col("stato").alias("stato_cliente"), "aum",
            value_tier("aum").alias("value_tier"),
            *_engagement_columns(as_of),
            *_risk_columns(),
        )
    )


def leading_customers(clienti: DataFrame, k: int = 10) -> DataFrame:
    """The rows of ``clienti`` that :func:`top_customers` will return, found from the assets alone."""
    return clienti.orderBy(F.desc_nulls_last("aum"), F.asc("cliente_id")).limit(k)


def _asset_rank() -> Column:
    """1 plus the number of customers of the same segment with strictly larger assets, NULL being the smallest."""
    return F.rank().over(Window.partitionBy("segmento").orderBy(F.desc_nulls_last("aum"))).cast("bigint")


def leading_customers_per_segment(clienti: DataFrame, k: int = 10) -> DataFrame:
    """The rows of ``clienti`` that :func:`top_customers_per_segment` will return, found from the assets alone."""
    return clienti.withColumn("posizione", _asset_rank()).filter(F.col("posizione") <= k).select(*clienti.columns)


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest assets, NULL assets last, in descending order.

    Sort plus limit plans as a per-partition top-k followed by one merge of
    at most ``k`` rows per partition; ties at the boundary go to the smaller id.
    """
    return customers.orderBy(F.desc_nulls_last("aum"), F.asc("cliente_id")).limit(k).select(
        "cliente_id", "nome", "cognome", "segmento", "value_tier", "aum",
        "engagement_status", "churn_risk_reclami", "num_reclami_totali",
    )


def top_customers_per_segment(customers: DataFrame, k: int = 10) -> DataFrame:
    """Per segment, every customer ranked ``k`` or better by assets, with rank ties kept.

    ``posizione`` is 1 plus the number of customers of the segment with strictly
    larger assets; NULL assets rank after every value.  The filter on a rank
    lets Catalyst add a per-partition group limit before the shuffle, so a
    large segment sends only its local leaders to the task that ranks it.
    """
    return (
        customers.select("segmento", "cliente_id", "aum", "value_tier", "engagement_status")
        .withColumn("posizione", _asset_rank())
        .filter(F.col("posizione") <= k)
        .select("segmento", "cliente_id", "posizione", "aum", "value_tier", "engagement_status")
    )


def customer_class_matrix(customers: DataFrame) -> DataFrame:
    """Customer counts and assets per (value tier, churn risk, engagement) combination present."""
    return customers.groupBy("value_tier", "churn_risk_reclami", "engagement_status").agg(
        F.count(F.lit(1)).alias("num_clienti"),
        F.sum("aum").alias("aum_totale"),
        F.count_if(F.col("stato_cliente") == codes.CUSTOMER_CLOSED).alias("num_clienti_chiusi"),
    )


# Value tiers, engagement states and churn risks that make a customer a retention target.
VALUABLE_TIERS = ("HIGH_VALUE", "MID_VALUE")
QUIET_ENGAGEMENT = ("DORMANT", "INATTIVO")
RISKY_COMPLAINTS = ("HIGH", "MEDIUM")


def valuable_customers_at_risk(customers: DataFrame) -> DataFrame:
    """Retention list: customers worth keeping who have gone quiet or complain.

    ``customers`` is :func:`customer_classes` or :func:`customer_360`.  A row
    is kept when the value tier is HIGH_VALUE or MID_VALUE, the customer is
    not closed (status other than 'CHIUSO', NULL included), and either the
    engagement is DORMANT or INATTIVO or the complaint churn risk is HIGH or
    MEDIUM.  A plain filter: no shuffle beyond what the input needs.
    """
    valuable = F.col("value_tier").isin(*VALUABLE_TIERS)
    not_closed = F.coalesce(F.col("stato_cliente") != codes.CUSTOMER_CLOSED, F.lit(True))
    at_risk = F.col("engagement_status").isin(*QUIET_ENGAGEMENT) | F.col("churn_risk_reclami").isin(
        *RISKY_COMPLAINTS
    )
    return customers.filter(valuable & not_closed & at_risk).select(
        "cliente_id", "segmento", "aum", "value_tier", "engagement_status", "churn_risk_reclami",
        "num_reclami_totali", "data_ultimo_movimento",
    )


def closed_customers_with_activity(
    clienti: DataFrame, conti: DataFrame, movimenti: DataFrame, as_of: DateLike, months: int = 12
) -> DataFrame:
    """Customers whose status is exactly 'CHIUSO' but whose accounts still had transactions in the window.

    A closed customer should not move money; each row carries the customer's
    window count, net flow and last date (transactions of any status, as in
    :func:`transaction_kpis`).  Only customers with such transactions appear.
    """
    closed = clienti.filter(F.col("stato") == codes.CUSTOMER_CLOSED).select(
        "cliente_id", "segmento", F.col("data_apertura").alias("data_apertura_cliente")
    )
    activity = transaction_kpis(movimenti, conti, as_of, months).select(
        "cliente_id", "num_movimenti_12m", "saldo_netto_12m", "data_ultimo_movimento"
    )
    return closed.join(activity, "cliente_id")
