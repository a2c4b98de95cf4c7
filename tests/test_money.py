"""Totals of the largest amounts a transaction can hold.  Every row is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bankmarts.operators import customers, flows
from bankmarts.sources.schemas import MOVIMENTI

AS_OF = dt.date(2025, 1, 15)
LARGEST = Decimal("9999999999999999.99")


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture()
def tables(spark):
    amounts = [LARGEST] * 12 + [-LARGEST] * 11 + [Decimal("-0.01"), None]
    rows = [
        (n, 10, dt.date(2024, 6, 1), "STIPENDIO", "INVESTMENT", "APP", amount, "COMPLETATO")
        for n, amount in enumerate(amounts)
    ]
    conti = spark.createDataFrame([(10, 1)], "conto_id bigint, cliente_id bigint")
    clienti = spark.createDataFrame(
        [(1, "RETAIL", "Lazio", 7)], "cliente_id bigint, segmento string, regione string, pacchetto_id bigint"
    )
    return spark.createDataFrame(rows, MOVIMENTI), conti, clienti


def test_customer_totals_are_exact(ansi, tables):
    movimenti, conti, _ = tables
    parts = customers.customer_transaction_parts(movimenti, conti, AS_OF)
    stored = customers.kpis_from_customer_parts(customers.merge_transaction_parts(parts, "cliente_id"))
    for kpis in (customers.transaction_kpis(movimenti, conti, AS_OF), stored):
        row = kpis.first()
        assert row.tot_entrate_12m == 12 * LARGEST
        assert row.tot_uscite_12m == -11 * LARGEST - Decimal("0.01")
        assert row.saldo_netto_12m == LARGEST - Decimal("0.01")


def test_category_and_flow_totals_are_exact(ansi, tables):
    movimenti, conti, clienti = tables
    spend = customers.customer_window_summary(movimenti, conti, AS_OF).first()
    assert spend.tot_speso == 11 * LARGEST + Decimal("0.01")
    flow = flows.flows_from_raw(movimenti, conti, clienti).first()
    assert flow.tot_entrate == 12 * LARGEST
    assert flow.flusso_netto == LARGEST - Decimal("0.01")
