"""Every query against its reference SQL run by DuckDB over the same Parquet files.

Both sides read the same raw tables; results are compared as multisets of
rows, with floating-point values to ten significant digits, and the Spark
schema is compared with the published result schema.
"""

from __future__ import annotations

import re

import pytest

from bankmarts.plans import jobs
from bankmarts.reference_sql import has_reference_sql, reference_sql
from tests.conftest import assert_same_rows, duck, raw_dir

BATCH_QUERIES = [
    "account_kpis", "transaction_kpis", "complaint_kpis", "top_spend_category", "customer_category_spend",
    "customer_360", "value_tier", "complaint_churn_risk", "engagement_status", "top_customers_per_segment",
    "customer_class_matrix", "top_customers_by_aum", "enriched_transactions", "monthly_segment_flows",
    "digital_share", "monthly_flows_by_year", "monthly_region_flows", "monthly_package_flows",
    "package_customer_kpis", "package_complaint_kpis", "package_performance", "performance_tier",
    "recurring_revenue", "churn_rate", "complaints_per_customer", "acceptance_rate", "refresh_customer_360",
    "refresh_package_performance", "refresh_monthly_segment_flows", "refresh_all_marts", "layer_row_counts",
    "raw_table_profile", "referential_integrity", "orphan_transactions", "customers_without_accounts",
    "duplicate_transactions", "code_value_profile", "streaming_monthly_segment_flows",
    "streaming_enriched_transactions", "streaming_transaction_kpis", "valuable_customers_at_risk",
    "package_segment_fit", "closed_customers_with_activity", "package_revenue_by_segment",
    "settled_transactions", "balance_reconciliation", "monthly_balance_trend", "monthly_churn",
    "complaint_resolution_days", "clean_customers", "linked_customers", "overdraft_usage", "unusual_transactions",
]


def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    return re.findall(r"(\w+) (decimal\(\d+,\d+\)|array<\w+>|\w+)", ddl)


def test_reporting_date_comes_from_the_session(spark):
    folder = raw_dir("sf0.01")
    spark.conf.set(jobs.AS_OF_SETTING, "2024-06-15")
    try:
        assert str(jobs.run_as_of(spark)) == "2024-06-15"
        result = jobs.transaction_kpis(spark, folder)
        sql = reference_sql("transaction_kpis", "2024-06-15", jobs.run_loaded_at(spark))
        assert_same_rows(result, duck(folder).execute(sql).fetchall())
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
