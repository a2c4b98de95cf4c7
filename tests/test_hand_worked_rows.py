"""Each transform on the hand-built bank, against rows worked out on paper."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bankmarts.operators import customers, flows, packages
from bankmarts.plans import refresh
from tests.conftest import assert_same_rows
from tests.fixture_tables import AS_OF, LOADED_AT, build

D = Decimal


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def bank(spark):
    return build(spark)


def test_account_kpis(bank):
    result = customers.account_kpis(bank.conti, AS_OF)
    assert_same_rows(result, [
        (1, 2, 1, D("1200"), D("500"), day("2020-12-31"), day("2022-01-01"), 4),
        (2, 1, 0, D("-50"), D("0"), day("2021-02-10"), day("2021-02-10"), 3),
        (3, 1, 1, D("0"), None, day("2023-12-31"), day("2023-12-31"), 1),
    ])


def test_transaction_kpis_count_any_status_and_future_rows(bank):
    result = customers.transaction_kpis(bank.movimenti, bank.conti, AS_OF)
    assert_same_rows(result, [
        (1, 4, D("2000"), D("-700"), D("1300"), 325.0, 1, D("2000"), 1, 1, D("100"), day("2024-07-01")),
        (2, 1, D("300"), D("0"), D("300"), 300.0, 0, D("0"), 0, 1, D("-300"), day("2023-12-14")),
    ])


def test_complaint_kpis(bank):
    result = customers.complaint_kpis(bank.reclami)
    assert_same_rows(result, [
        (1, 2, 1, 0, 1, 2, 2, 0, D("25"), 4.0, day("2024-02-10")),
        (2, 1, 0, 1, 0, 0, 0, 0, D("0"), 2.0, day("2020-05-05")),
    ])


def test_top_spend_category_breaks_ties_by_name(bank):
    result = customers.top_spend_category(bank.movimenti, bank.conti, AS_OF)
    assert_same_rows(result, [(1, "GROCERY", D("100"))])


def test_category_spend_holds_the_tie(bank):
    result = customers.customer_category_spend(bank.movimenti, bank.conti, AS_OF)
    assert_same_rows(result, [(1, "GROCERY", D("100"), 1), (1, "INVESTMENT", D("100"), 1)])


def test_customer_360_selected_columns(bank):
    result = customers.build_customer_360(
        bank.clienti, bank.conti, bank.movimenti, bank.reclami, bank.pacchetti, AS_OF, LOADED_AT
    )
    cols = [
        "cliente_id", "eta", "num_conti", "num_movimenti_12m", "categoria_spesa_top", "num_reclami_totali",
        "value_tier", "churn_risk_reclami", "engagement_status",
    ]
    assert_same_rows(result, [
        (1, 34, 2, 4, "GROCERY", 2, "HIGH_VALUE", "HIGH", "POCO_ATTIVO"),
        (2, 44, 1, 1, None, 1, "MID_VALUE", "LOW", "INATTIVO"),
        (3, 24, 1, None, None, 0, "MASS_AFFLUENT", "NONE", "DORMANT"),
        (4, None, None, None, None, 0, "MASS", "NONE", "DORMANT"),
    ], columns=cols)
    stamps = {r[0] for r in result.select("etl_loaded_at").distinct().collect()}
    assert stamps == {LOADED_AT}
    assert result.count() == bank.clienti.count()


def test_top_customers_puts_null_assets_last(bank):
    mart = customers.build_customer_360(
        bank.clienti, bank.conti, bank.movimenti, bank.reclami, bank.pacchetti, AS_OF, LOADED_AT
    )
    assert [r.cliente_id for r in customers.top_customers(mart).collect()] == [1, 2, 3, 4]


def test_package_customer_kpis(bank):
    result = packages.package_customer_kpis(bank.clienti)
    assert_same_rows(result, [
        (1, 2, 1, 1, D("600000"), 300000.0, D("70000"), 650.0, day("2020-01-10"), day("2021-02-10")),
        (2, 1, 0, 0, D("10000"), 10000.0, D("20000"), None, day("2022-03-10"), day("2022-03-10")),
    ])


def test_package_complaint_kpis(bank):
    result = packages.package_complaint_kpis(bank.clienti, bank.reclami)
    assert_same_rows(result, [(1, 3, 2, D("25"), 3.0, 2.0), (2, 0, 0, D("0"), None, None)])


def test_package_performance_selected_columns(bank):
    result = packages.build_package_performance(bank.pacchetti, bank.clienti, bank.reclami, AS_OF, LOADED_AT)
    cols = [
        "pacchetto_id", "mesi_sul_mercato", "num_clienti_totali", "churn_rate", "score_credito_medio",
        "revenue_mensile_stimata", "revenue_annua_stimata", "reclami_per_cliente", "tasso_accoglimento",
        "performance_tier",
    ]
    assert_same_rows(result, [
        (1, 1, 2, 0.5, 650.0, D("10"), D("120"), 1.5, 2.0, "UNDERPERFORMING"),
        (2, 18, 1, 0.0, 0.0, D("20"), D("240"), 0.0, None, "UNDERPERFORMING"),
        (3, 0, 0, None, 0.0, None, None, None, None, "UNDERPERFORMING"),
    ], columns=cols)


def test_enriched_transactions_keep_completed_rows_with_known_owner(bank):
    result = flows.enriched_transactions(bank.movimenti, bank.conti, bank.clienti)
    assert sorted(r.movimento_id for r in result.collect()) == [1, 2, 3, 5, 6, 7]


def test_monthly_segment_flows_merge_years(bank):
    enriched = flows.enriched_transactions(bank.movimenti, bank.conti, bank.clienti)
    result = flows.monthly_segment_flows(enriched, LOADED_AT)
    cols = [
        "mese", "segmento", "num_movimenti", "num_clienti_attivi", "tot_entrate", "tot_uscite", "flusso_netto",
        "importo_medio", "valore_assoluto_medio", "pct_digitale",
    ]
    assert_same_rows(result, [
        (3, "RETAIL", 3, 2, D("2000"), D("-140"), D("1860"), 620.0, 2140 / 3, 2 / 3),
        (6, "PRIVATE", 1, 1, D("0"), D("-60"), D("-60"), -60.0, 60.0, 0.0),
        (6, "RETAIL", 1, 1, D("0"), D("-100"), D("-100"), -100.0, 100.0, 1.0),
        (12, "RETAIL", 1, 1, D("300"), D("0"), D("300"), 300.0, 300.0, 0.0),
    ], columns=cols)
    assert [(r.mese, r.segmento) for r in result.collect()] == [
        (3, "RETAIL"), (6, "PRIVATE"), (6, "RETAIL"), (12, "RETAIL")
    ]
    from_raw = flows.monthly_segment_flows_from_raw(bank.movimenti, bank.conti, bank.clienti, LOADED_AT)
    assert_same_rows(from_raw, [tuple(r) for r in result.collect()])


def test_layer_row_counts_after_refresh(bank, scratch):
    refresh.refresh_customers(bank, scratch, AS_OF, LOADED_AT)
    counts = refresh.layer_row_counts(refresh.stored_tables(bank.clienti.sparkSession, scratch,
                                                            refresh.CUSTOMER_TABLES))
    assert_same_rows(counts, [
        ("stg_cliente_conti", 3), ("stg_cliente_movimenti", 2), ("stg_cliente_reclami", 2),
        ("stg_cliente_categoria_spesa", 1), ("dm_cliente_360", 4),
    ], columns=["tbl", "num_righe"])
