"""Runnable jobs: each reads the raw tables from a folder and returns one result.

Every job takes ``(spark, raw_dir)``, where ``raw_dir`` holds one Parquet file
per raw table (``clienti.parquet``, ``conti.parquet``, ...), and returns a lazy
DataFrame; nothing is collected.  Jobs that must store tables (refreshes,
quarantine, streams) write into a new folder inside the session's shared
checkpoint folder and return what they wrote, read back.

The reporting date and load stamp are fixed per session so that results are
reproducible: the settings ``spark.bankmarts.asOf`` (a date) and
``spark.bankmarts.loadedAt`` (a timestamp), or else :data:`DEFAULT_AS_OF` and
:data:`DEFAULT_LOADED_AT`.  The refresh functions of
:mod:`bankmarts.plans.refresh` instead default to today and now, as a nightly
run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankmarts.functions.dates import DateLike
from bankmarts.operators import balances, churn_model, closings, clusters, customers, flows, forecast, packages, payments, quality
from bankmarts.operators import registrations
from bankmarts.plans import cleaning, quarantine, refresh, settlement
from bankmarts.session import checkpoint_dir, fresh_folder
from bankmarts.streaming import marts
from bankmarts.sources.raw import RawTables, read_raw_table, read_raw_tables, read_table, write_table

AS_OF_SETTING = "spark.bankmarts.asOf"
LOADED_AT_SETTING = "spark.bankmarts.loadedAt"
# Reporting date and load stamp used when the session names none: the
# reporting date of the current data load, whose trailing 12-month window
# (from 2024-01-15) lies inside the loaded transactions, and that night's load.
DEFAULT_AS_OF = dt.date(2025, 1, 15)
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 16, 2, 0, 0)
# Predictions are made as of an earlier date, so that they can be held against what followed.
PREDICTED_AS_OF = dt.date(2024, 6, 30)
FORECAST_AS_OF = dt.date(2024, 9, 30)
# The day of the latest balance snapshots.
BALANCES_AS_OF = dt.date(2024, 12, 31)


def run_as_of(spark: SparkSession) -> dt.date:
    """The session's reporting date."""
    value = spark.conf.get(AS_OF_SETTING, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


def run_loaded_at(spark: SparkSession) -> dt.datetime:
    """The session's load stamp."""
    value = spark.conf.get(LOADED_AT_SETTING, None)
    return dt.datetime.fromisoformat(value) if value else DEFAULT_LOADED_AT


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return read_raw_tables(spark, raw_dir)


def _tables(raw: RawTables, *names: str) -> dict[str, DataFrame]:
    return {name: getattr(raw, name) for name in names}


# Customer staging tables and mart.


def account_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: accounts, active accounts, balance, overdraft, opening dates and tenure."""
    raw = _raw(spark, raw_dir)
    return customers.account_kpis(raw.conti, run_as_of(spark))


def transaction_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: trailing 12-month transaction count and cash flow."""
    raw = _raw(spark, raw_dir)
    return customers.transaction_kpis(raw.movimenti, raw.conti, run_as_of(spark))


def complaint_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: complaint counts, refunds and satisfaction over all history."""
    return customers.complaint_kpis(_raw(spark, raw_dir).reclami)


def top_spend_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: the category with the largest completed outflow in 12 months."""
    raw = _raw(spark, raw_dir)
    return customers.top_spend_category(raw.movimenti, raw.conti, run_as_of(spark))


def customer_category_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer and category: completed outflow total and count in 12 months."""
    raw = _raw(spark, raw_dir)
    return customers.customer_category_spend(raw.movimenti, raw.conti, run_as_of(spark))


def _customer_360(spark: SparkSession, raw: RawTables) -> DataFrame:
    return customers.build_customer_360(
        raw.clienti, raw.conti, raw.movimenti, raw.reclami, raw.pacchetti, run_as_of(spark), run_loaded_at(spark)
    )


def customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per customer with KPIs, value tier, churn risk and engagement."""
    return _customer_360(spark, _raw(spark, raw_dir))


def value_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's value tier from assets under management."""
    return customers.customer_value_tiers(_raw(spark, raw_dir).clienti)


def complaint_churn_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's churn risk from complaints."""
    raw = _raw(spark, raw_dir)
    return customers.customer_churn_risk(raw.clienti, raw.reclami)


def engagement_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's transaction engagement on the reporting date."""
    raw = _raw(spark, raw_dir)
    return customers.customer_engagement(raw.clienti, raw.conti, raw.movimenti, run_as_of(spark))


def _customer_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return customers.customer_classes(raw.clienti, raw.conti, raw.movimenti, raw.reclami, run_as_of(spark))


def _classes_of(leaders: DataFrame, raw: RawTables, as_of: DateLike) -> DataFrame:
    """The customer classes of a few customers, from their own accounts' transactions only.

    Their accounts are written and read back, so that Spark knows how many
    there are when it decides whether to broadcast them to the transactions.
    """
    spark = leaders.sparkSession
    folder = fresh_folder(spark, "leaders")
    write_table(leaders, folder, "clienti")
    leaders = read_table(spark, folder, "clienti")
    write_table(raw.conti.join(leaders, "cliente_id", "left_semi"), folder, "conti")
    conti = read_table(spark, folder, "conti")
    movimenti = raw.movimenti.join(conti, "conto_id", "left_semi")
    reclami = raw.reclami.join(leaders, "cliente_id", "left_semi")
    return customers.customer_classes(leaders, conti, movimenti, reclami, as_of)


def top_customers_per_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten customers with the largest assets in each segment, ties kept."""
    raw = _raw(spark, raw_dir)
    leaders = customers.leading_customers_per_segment(raw.clienti)
    return customers.top_customers_per_segment(_classes_of(leaders, raw, run_as_of(spark)))


def customer_class_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and assets per combination of the three customer classes."""
    return customers.customer_class_matrix(_customer_classes(spark, raw_dir))


def top_customers_by_aum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten customers with the largest assets."""
    raw = _raw(spark, raw_dir)
    return customers.top_customers(_classes_of(customers.leading_customers(raw.clienti), raw, run_as_of(spark)))


def valuable_customers_at_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """High- and mid-value open customers who have gone quiet or complain."""
    return customers.valuable_customers_at_risk(_customer_classes(spark, raw_dir))


def closed_customers_with_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closed customers whose accounts still moved money in the 12-month window."""
    raw = _raw(spark, raw_dir)
    return customers.closed_customers_with_activity(raw.clienti, raw.conti, raw.movimenti, run_as_of(spark))


# Transactions and monthly flows.


def enriched_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed transactions with account and current customer attributes."""
    raw = _raw(spark, raw_dir)
    return flows.enriched_transactions(raw.movimenti, raw.conti, raw.clienti)


def monthly_segment_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flows, type mix and channel mix per month number and segment."""
    raw = _raw(spark, raw_dir)
    return flows.monthly_segment_flows_from_raw(raw.movimenti, raw.conti, raw.clienti, run_loaded_at(spark))


def digital_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of app and web transactions per month number and segment."""
    raw = _raw(spark, raw_dir)
    return flows.digital_share_by_segment(raw.movimenti, raw.conti, raw.clienti)


def monthly_flows_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flows per year, month and segment."""
    raw = _raw(spark, raw_dir)
    return flows.monthly_flows_by_year(raw.movimenti, raw.conti, raw.clienti)


def monthly_region_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flows and digital share per month number and region."""
    raw = _raw(spark, raw_dir)
    return flows.monthly_region_flows(raw.movimenti, raw.conti, raw.clienti)


def monthly_package_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flows and digital share per month number and package."""
    raw = _raw(spark, raw_dir)
    return flows.monthly_package_flows(raw.movimenti, raw.conti, raw.clienti)


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct transacting customers per month number and segment."""
    raw = _raw(spark, raw_dir)
    return flows.approx_monthly_active_customers(raw.movimenti, raw.conti, raw.clienti)


# Packages.


def package_customer_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per package: customer base, assets, income and score."""
    return packages.package_customer_kpis(_raw(spark, raw_dir).clienti)


def package_complaint_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per package: complaints of its customers, refunds, satisfaction and acceptance."""
    raw = _raw(spark, raw_dir)
    return packages.package_complaint_kpis(raw.clienti, raw.reclami)


def package_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per catalogue package with churn, revenue, complaint rates and tier."""
    raw = _raw(spark, raw_dir)
    return packages.build_package_performance(
        raw.pacchetti, raw.clienti, raw.reclami, run_as_of(spark), run_loaded_at(spark)
    )


def performance_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's performance tier."""
    raw = _raw(spark, raw_dir)
    return packages.package_tiers(raw.pacchetti, raw.clienti, raw.reclami)


def recurring_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's estimated monthly and yearly fee revenue."""
    raw = _raw(spark, raw_dir)
    return packages.package_recurring_revenue(raw.pacchetti, raw.clienti)


def churn_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's share of closed customers."""
    raw = _raw(spark, raw_dir)
    return packages.package_churn(raw.pacchetti, raw.clienti)


def complaints_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's complaints per customer."""
    raw = _raw(spark, raw_dir)
    return packages.package_complaint_rate(raw.pacchetti, raw.clienti, raw.reclami)


def package_segment_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's customers in its target segment."""
    raw = _raw(spark, raw_dir)
    return packages.package_segment_fit(raw.pacchetti, raw.clienti)


def package_revenue_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each catalogue package's estimated monthly fee revenue by customer segment."""
    raw = _raw(spark, raw_dir)
    return packages.package_revenue_by_segment(raw.pacchetti, raw.clienti)


def acceptance_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per package with customers: accepted over closed complaints."""
    raw = _raw(spark, raw_dir)
    return packages.package_acceptance(raw.clienti, raw.reclami)


# Histories of statuses, complaints and balances.


def settled_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write one row per transaction in its final status, and contradictory ones apart; return the first table."""
    return settlement.settle_transactions(_raw(spark, raw_dir).movimenti, fresh_folder(spark, "settlement"))


def balance_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the amount that transactions leave unexplained between balance snapshots; return the table."""
    saldi = read_raw_table(spark, raw_dir, "saldi_conti")
    return settlement.reconcile_balances(saldi, _raw(spark, raw_dir).movimenti, fresh_folder(spark, "reconciliation"))


def monthly_balance_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total account balance at each month end per customer segment."""
    raw = _raw(spark, raw_dir)
    return balances.monthly_balance_trend(read_raw_table(spark, raw_dir, "saldi_conti"), raw.conti, raw.clienti)


def monthly_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers closed per calendar month and package."""
    return closings.monthly_churn(_raw(spark, raw_dir).clienti, read_raw_table(spark, raw_dir, "variazioni_clienti"))


def complaint_resolution_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from filing to closing of closed complaints, per priority and package."""
    raw = _raw(spark, raw_dir)
    return closings.complaint_resolution_days(raw.reclami, read_raw_table(spark, raw_dir, "chiusure_reclami"), raw.clienti)


def churn_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How likely each customer that was open on 30 June 2024 was to close within six months."""
    raw, variazioni = _raw(spark, raw_dir), read_raw_table(spark, raw_dir, "variazioni_clienti")
    checkpoint_dir(spark)
    return churn_model.churn_prediction(
        raw.clienti, variazioni, raw.conti, raw.movimenti, raw.reclami, PREDICTED_AS_OF
    )


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write customers with one spelling per code and city, and discarded values apart; return the first table."""
    return cleaning.clean_customers(_raw(spark, raw_dir).clienti, fresh_folder(spark, "cleaning"))


def linked_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of customer records that share an email address, or a name and birth date."""
    return registrations.linked_customers(_raw(spark, raw_dir).clienti)


def customer_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five groups of customers that are alike in assets and transactions."""
    raw = _raw(spark, raw_dir)
    checkpoint_dir(spark)
    return clusters.customer_clusters(raw.clienti, raw.conti, raw.movimenti, run_as_of(spark))


def monthly_flow_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transactions, inflows and outflows expected per segment from October to December 2024."""
    raw = _raw(spark, raw_dir)
    checkpoint_dir(spark)
    return forecast.monthly_flow_forecast(raw.movimenti, raw.conti, raw.clienti, FORECAST_AS_OF)


def overdraft_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days overdrawn, days beyond the limit and overdrawn sums per account and month."""
    raw = _raw(spark, raw_dir)
    return balances.overdraft_usage(read_raw_table(spark, raw_dir, "saldi_conti"), raw.conti, raw.movimenti, BALANCES_AS_OF)


def unusual_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments far above what the same account spent per transaction in the 12 months before."""
    return payments.unusual_transactions(_raw(spark, raw_dir).movimenti)


# Refreshes.


def refresh_customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the customer staging tables and mart in a new folder; return the mart."""
    target = fresh_folder(spark, "customer-refresh")
    return refresh.refresh_customers(_raw(spark, raw_dir), target, run_as_of(spark), run_loaded_at(spark))


def refresh_package_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the package staging tables and mart in a new folder; return the mart."""
    target = fresh_folder(spark, "package-refresh")
    return refresh.refresh_packages(_raw(spark, raw_dir), target, run_as_of(spark), run_loaded_at(spark))


def refresh_monthly_segment_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the enriched transaction table and monthly mart in a new folder; return the mart."""
    target = fresh_folder(spark, "monthly-refresh")
    return refresh.refresh_monthly(_raw(spark, raw_dir), target, run_loaded_at(spark))


def refresh_all_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the three refreshes in a new folder; return each written table's row count."""
    target = fresh_folder(spark, "nightly-refresh")
    return refresh.refresh_all(_raw(spark, raw_dir), target, run_as_of(spark), run_loaded_at(spark))


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the customer refresh in a new folder; return the row count of its five tables."""
    target = fresh_folder(spark, "customer-refresh")
    refresh.refresh_customers(_raw(spark, raw_dir), target, run_as_of(spark), run_loaded_at(spark))
    return refresh.layer_row_counts(refresh.stored_tables(spark, target, refresh.CUSTOMER_TABLES))


# Raw-layer checks.


def raw_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, keys and repeated rows of each raw table."""
    raw = _raw(spark, raw_dir)
    return quality.raw_table_profile(_tables(raw, "clienti", "conti", "movimenti", "reclami", "pacchetti"))


def referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling references between the raw tables."""
    raw = _raw(spark, raw_dir)
    return quality.referential_integrity(_tables(raw, "clienti", "conti", "movimenti", "reclami", "pacchetti"))


def orphan_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the transactions without a known account to a quarantine table; return it."""
    raw = _raw(spark, raw_dir)
    target = fresh_folder(spark, "quarantine")
    return quarantine.quarantine_orphan_transactions(raw.movimenti, raw.conti, target)


def customers_without_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers that own no account."""
    raw = _raw(spark, raw_dir)
    return quality.customers_without_accounts(raw.clienti, raw.conti)


def duplicate_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transaction ids stored in more than one row."""
    return quality.duplicate_transactions(_raw(spark, raw_dir).movimenti)


def code_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored values of the coded columns, their counts and whether the marts know them."""
    raw = _raw(spark, raw_dir)
    return quality.code_value_profile(_tables(raw, "clienti", "conti", "movimenti", "reclami"))


# Streams: each reads the transaction file of ``raw_dir`` as a stream, runs
# until every available file is processed, and returns the stored result.

TRANSACTION_FILES = "movimenti*.parquet"


def streaming_enriched_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append arriving completed transactions, enriched, to a table; return the table."""
    raw = _raw(spark, raw_dir)
    folders = marts.StreamFolders(fresh_folder(spark, "enriched-stream"))
    stream = marts.read_transaction_stream(spark, raw_dir, TRANSACTION_FILES)
    marts.await_all([marts.stream_enriched_transactions(stream, raw.conti, raw.clienti, folders)])
    return marts.read_enriched_output(spark, folders)


def streaming_transaction_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert per-customer 12-month KPIs as transactions arrive; return the table."""
    raw = _raw(spark, raw_dir)
    folders = marts.StreamFolders(fresh_folder(spark, "kpi-stream"))
    stream = marts.read_transaction_stream(spark, raw_dir, TRANSACTION_FILES)
    marts.await_all([marts.stream_transaction_kpis(stream, raw.conti, run_as_of(spark), folders)])
    return marts.read_transaction_kpis(spark, folders)


def streaming_monthly_segment_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the monthly segment flow mart current as transactions arrive; return the mart."""
    raw = _raw(spark, raw_dir)
    folders = marts.StreamFolders(fresh_folder(spark, "flow-stream"))
    stream = marts.read_transaction_stream(spark, raw_dir, TRANSACTION_FILES)
    marts.await_all([marts.stream_monthly_segment_flows(stream, raw.conti, raw.clienti, folders)])
    return marts.read_monthly_segment_flows(spark, folders)
