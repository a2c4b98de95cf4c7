"""Physical plans keep to the built-in, pushed-down, pre-aggregated shape; results obey their laws."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from bankmarts.operators import customers, flows, quality
from bankmarts.plans import jobs
from bankmarts.sources.raw import read_raw_tables
from tests.conftest import assert_same_rows, raw_dir

LAZY_JOBS = [
    "account_kpis", "transaction_kpis", "complaint_kpis", "top_spend_category", "customer_category_spend",
    "customer_360", "value_tier", "complaint_churn_risk", "engagement_status", "top_customers_per_segment",
    "customer_class_matrix", "top_customers_by_aum", "enriched_transactions", "monthly_segment_flows",
    "digital_share", "monthly_flows_by_year", "monthly_region_flows", "monthly_package_flows",
    "approx_monthly_active_customers", "package_customer_kpis", "package_complaint_kpis", "package_performance",
    "performance_tier", "recurring_revenue", "churn_rate", "complaints_per_customer", "acceptance_rate",
    "raw_table_profile", "referential_integrity", "customers_without_accounts", "duplicate_transactions",
    "code_value_profile",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_use_no_python_and_no_cartesian_product(spark, name):
    text = plan_text(getattr(jobs, name)(spark, raw_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_window_filter_and_columns_reach_the_transaction_scan(spark):
    text = plan_text(jobs.transaction_kpis(spark, raw_dir("sf0.01")))
    scan = text[text.index("movimenti.parquet"):]
    assert "GreaterThanOrEqual(data_operazione,2024-01-15)" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "movimento_id" not in read_schema and "canale" not in read_schema


def test_transactions_are_aggregated_per_account_before_the_join(spark):
    text = plan_text(jobs.transaction_kpis(spark, raw_dir("sf0.01")))
    physical = text[: text.index("\n\n")]
    join_at = min(physical.index(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin")
                  if j in physical)
    assert physical.count("HashAggregate") == 4
    # The two aggregates keyed by account sit below the join in the printed tree.
    assert physical.rfind("HashAggregate") > join_at


@pytest.mark.parametrize("name", ["duplicate_transactions", "raw_table_profile"])
def test_rows_are_dealt_out_by_key_before_they_are_counted(spark, name):
    """Counting whole rows where they are read would hold a file's rows in one task's memory."""
    text = plan_text(getattr(jobs, name)(spark, raw_dir("sf0.01")))
    physical = text[: text.index("\n\n")]
    # The tree is printed from the result down to the scan.
    assert physical.rfind("Exchange") > physical.rfind("HashAggregate") > 0


def test_category_law_largest_spend_is_the_top_category(spark):
    raw = read_raw_tables(spark, raw_dir("sf0.01"))
    spend = customers.customer_category_spend(raw.movimenti, raw.conti, "2025-01-15")
    best = spend.groupBy("cliente_id").agg(F.max("tot_speso").alias("tot_speso"))
    top = customers.top_spend_category(raw.movimenti, raw.conti, "2025-01-15").select("cliente_id", "tot_speso")
    assert_same_rows(best, [tuple(r) for r in top.collect()])


def test_yearly_series_adds_up_to_month_numbers(spark):
    raw = read_raw_tables(spark, raw_dir("odd"))
    by_year = flows.monthly_flows_by_year(raw.movimenti, raw.conti, raw.clienti)
    summed = by_year.groupBy("mese", "segmento").agg(
        F.sum("num_movimenti"), F.sum("tot_entrate"), F.sum("tot_uscite")
    )
    monthly = flows.flows_from_raw(raw.movimenti, raw.conti, raw.clienti).select(
        "mese", "segmento", "num_movimenti", "tot_entrate", "tot_uscite"
    )
    assert_same_rows(summed, [tuple(r) for r in monthly.collect()])


def test_flows_from_raw_equal_flows_from_enriched_rows(spark):
    raw = read_raw_tables(spark, raw_dir("odd"))
    enriched = flows.enriched_transactions(raw.movimenti, raw.conti, raw.clienti)
    for attribute in ("segmento", "regione", "pacchetto_id"):
        direct = flows.flows_from_raw(raw.movimenti, raw.conti, raw.clienti, attribute)
        assert_same_rows(direct, [tuple(r) for r in flows.flows_from_enriched(enriched, attribute).collect()])


def test_orphans_and_joined_rows_make_up_the_transactions(spark):
    raw = read_raw_tables(spark, raw_dir("odd"))
    orphans = quality.orphan_transactions(raw.movimenti, raw.conti).count()
    joined = raw.movimenti.join(raw.conti.select("conto_id"), "conto_id").count()
    assert orphans + joined == raw.movimenti.count()


def test_customer_360_has_one_row_per_customer_and_classes_add_up(spark):
    folder = raw_dir("odd")
    mart = jobs.customer_360(spark, folder)
    n_clienti = read_raw_tables(spark, folder).clienti.count()
    assert mart.count() == n_clienti == mart.select("cliente_id").distinct().count()
    matrix = jobs.customer_class_matrix(spark, folder)
    assert matrix.agg(F.sum("num_clienti")).first()[0] == n_clienti
    bad = mart.filter(
        F.coalesce(F.col("tot_entrate_12m"), F.lit(0)) + F.coalesce(F.col("tot_uscite_12m"), F.lit(0))
        != F.coalesce(F.col("saldo_netto_12m"), F.lit(0))
    )
    assert bad.count() == 0


def test_repartitioned_input_gives_the_same_result(spark):
    raw = read_raw_tables(spark, raw_dir("sf0.01"))
    base = customers.transaction_kpis(raw.movimenti, raw.conti, "2025-01-15")
    shuffled = customers.transaction_kpis(raw.movimenti.repartition(13), raw.conti.repartition(5), "2025-01-15")
    assert_same_rows(shuffled, [tuple(r) for r in base.collect()], digits=15)


@pytest.mark.parametrize("data", ["sf0.1", "odd"])
def test_distinct_customer_estimate_is_within_five_percent(spark, data):
    raw = read_raw_tables(spark, raw_dir(data))
    estimate = flows.approx_monthly_active_customers(raw.movimenti, raw.conti, raw.clienti)
    exact = flows.flows_from_raw(raw.movimenti, raw.conti, raw.clienti).select(
        F.col("mese").alias("m"), F.col("segmento").alias("s"), F.col("num_movimenti").alias("exact_n"),
        "num_clienti_attivi",
    )
    same_group = estimate["mese"].eqNullSafe(exact["m"]) & estimate["segmento"].eqNullSafe(exact["s"])
    joined = estimate.join(exact, same_group, "full_outer")
    assert joined.filter(F.col("exact_n").isNull() | F.col("num_movimenti").isNull()).count() == 0
    assert joined.filter(F.col("num_movimenti") != F.col("exact_n")).count() == 0
    off = joined.filter(
        (F.abs(F.col("num_clienti_attivi_stima") - F.col("num_clienti_attivi")) > 0.05 * F.col("num_clienti_attivi"))
        | (F.col("num_clienti_attivi_stima") < 1)
    )
    assert off.count() == 0


def test_hot_account_join_is_split_by_adaptive_execution(spark):
    """The account holding a tenth of all transactions gets its join partition split at run time.

    Splitting works on map outputs, so the single-file input is first spread
    over several scan tasks, as a large table would be.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        raw = read_raw_tables(spark, raw_dir("sf0.1"))
        enriched = flows.enriched_transactions(raw.movimenti.repartition(16), raw.conti, raw.clienti)
        enriched.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(enriched)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_summary_and_flows_do_not_depend_on_partitioning(spark):
    raw = read_raw_tables(spark, raw_dir("odd"))
    moved = raw.movimenti.repartition(11, "movimento_id")
    accounts = raw.conti.repartition(3)
    base = customers.customer_window_summary(raw.movimenti, raw.conti, "2025-01-15")
    again = customers.customer_window_summary(moved, accounts, "2025-01-15")
    assert_same_rows(again, [tuple(r) for r in base.collect()], digits=15)
    flows_base = flows.flows_from_raw(raw.movimenti, raw.conti, raw.clienti)
    flows_again = flows.flows_from_raw(moved, accounts, raw.clienti.repartition(5))
    assert_same_rows(flows_again, [tuple(r) for r in flows_base.collect()], digits=15)


def test_small_groups_keep_the_five_percent_bound(spark):
    """Thousands of months-and-segments of 1 to 30 customers, and one large group."""
    small = spark.range(1, 3001).selectExpr("id AS g", "explode(sequence(1, 1 + id % 30)) AS k").selectExpr("g", "g * 1000 + k AS cliente_id")
    ids = small.union(spark.range(200_000).selectExpr("0L", "id + 10000000"))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", 14))
    off = ids.groupBy("g").agg(sketch.alias("estimate"), F.count("*").alias("n")).where("abs(estimate - n) > 0.05 * n")
    assert off.count() == 0
