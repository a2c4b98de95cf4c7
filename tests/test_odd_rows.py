"""Dirty rows: codes in other case or padded, repeated rows, NULL owners, accounts, dates and categories.

Every row here is made up for the test.  Reporting date 2025-01-15, so the
12-month window starts on 2024-01-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bankmarts.operators import customers, flows, packages, quality
from bankmarts.sources.schemas import CLIENTI, CONTI, MOVIMENTI, PACCHETTI, RECLAMI
from tests.conftest import assert_same_rows

AS_OF = dt.date(2025, 1, 15)
D = Decimal


def day(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def odd(spark):
    clienti = spark.createDataFrame(
        [
            (1, "A", "B", None, "M", None, None, None, "ATTIVO", "RETAIL", 7, day("2020-01-01"), D("10.00"), None, 600),
            (2, "C", "D", None, "F", None, None, None, "chiuso", "RETAIL ", 7, day("2021-01-01"), None, None, None),
            (3, "E", "F", None, "X", None, None, None, None, None, 7, day("2022-01-01"), D("5.00"), None, 700),
            (4, "G", "H", None, None, None, None, None, "CHIUSO", "retail", 8, None, None, None, None),
        ],
        CLIENTI,
    )
    conti = spark.createDataFrame(
        [
            (10, 1, "ATTIVO", D("100.00"), None, day("2019-05-05")),
            (11, 1, "attivo", D("50.00"), None, day("2024-12-31")),
            (12, None, "ATTIVO ", D("7.00"), D("1.00"), None),
            (13, 3, None, None, None, day("2023-12-31")),
        ],
        CONTI,
    )
    movimenti = spark.createDataFrame(
        [
            (1, 10, day("2024-02-01"), "PAGAMENTO_CARTA", "GROCERY", "APP", D("-20.00"), "COMPLETATO"),
            (1, 10, day("2024-02-01"), "PAGAMENTO_CARTA", "GROCERY", "APP", D("-20.00"), "COMPLETATO"),
            (2, 10, day("2024-03-01"), "PAGAMENTO_CARTA", None, "app", D("-50.00"), "completato"),
            (3, 11, day("2024-03-02"), "PRELIEVO", None, None, D("-30.00"), "COMPLETATO"),
            (3, 11, day("2024-03-02"), "PRELIEVO", None, None, D("-30.00"), "IN_ATTESA"),
            (4, None, day("2024-03-03"), "BONIFICO_IN", "SALARY", "WEB", D("99.00"), "COMPLETATO"),
            (5, 12, None, "BONIFICO_IN", "SALARY", "WEB", D("5.00"), "COMPLETATO"),
            (6, 12, day("2024-06-01"), "BONIFICO_IN", "SALARY", "WEB", None, "COMPLETATO"),
            (7, 77, day("2024-06-01"), "PRELIEVO", "CASH", "ATM", D("-1.00"), "COMPLETATO"),
            (8, 13, day("2023-01-01"), "PRELIEVO", "CASH", "ATM", D("-9.00"), "COMPLETATO"),
        ],
        MOVIMENTI,
    )
    reclami = spark.createDataFrame(
        [
            (1, 1, "CHIUSO", "alta", "ACCETTATO", None, 10, day("2015-01-01")),
            (1, 1, "CHIUSO", "alta", "ACCETTATO", None, 10, day("2015-01-01")),
            (2, None, "APERTO", "URGENTE", None, D("3.00"), None, day("2024-01-01")),
        ],
        RECLAMI,
    )
    pacchetti = spark.createDataFrame(
        [(7, "Seven", "RETAIL", D("2.50"), D("0.00"), day("2020-01-01")),
         (9, "Nine", "RETAIL", None, D("0.00"), None)],
        PACCHETTI,
    )
    return clienti, conti, movimenti, reclami, pacchetti


def test_account_kpis_keep_null_owner_and_exact_status(odd):
    _, conti, *_ = odd
    assert_same_rows(customers.account_kpis(conti, AS_OF), [
        (1, 2, 1, D("150.00"), None, day("2019-05-05"), day("2024-12-31"), 6),
        (None, 1, 0, D("7.00"), D("1.00"), None, None, None),
        (3, 1, 0, None, None, day("2023-12-31"), day("2023-12-31"), 2),
    ])


def test_transaction_kpis_count_repeats_and_every_status(odd):
    _, conti, movimenti, *_ = odd
    result = customers.transaction_kpis(movimenti, conti, AS_OF)
    assert_same_rows(result, [
        # account 10: two repeated -20 rows and one 'completato' -50; account 11: two -30 versions.
        (1, 5, D("0.00"), D("-150.00"), D("-150.00"), -30.0, 0, D("0.00"), 3, 0, D("0.00"), day("2024-03-02")),
        # account 12 (NULL owner): the NULL-date row drops, the NULL amount counts as a row.
        (None, 1, D("0.00"), D("0.00"), None, None, 0, D("0.00"), 0, 0, D("0.00"), day("2024-06-01")),
    ])


def test_top_category_lets_null_category_win(odd):
    _, conti, movimenti, *_ = odd
    result = customers.top_spend_category(movimenti, conti, AS_OF)
    # Completed outflows of customer 1: GROCERY 40 (repeated row counted twice), NULL 30.
    assert_same_rows(result, [(1, "GROCERY", D("40.00"))])
    spend = customers.customer_category_spend(movimenti, conti, AS_OF)
    assert_same_rows(spend, [(1, "GROCERY", D("40.00"), 2), (1, None, D("30.00"), 1)])


def test_enriched_rows_need_exact_status_and_known_owner(odd):
    clienti, conti, movimenti, *_ = odd
    result = flows.enriched_transactions(movimenti, conti, clienti)
    assert sorted(r.movimento_id for r in result.collect()) == [1, 1, 3, 8]


def test_flows_group_padded_segment_apart(odd):
    clienti, conti, movimenti, *_ = odd
    result = flows.flows_from_raw(movimenti, conti, clienti, "segmento").select(
        "mese", "segmento", "num_movimenti", "num_clienti_attivi", "pct_digitale"
    )
    assert_same_rows(result, [(2, "RETAIL", 2, 1, 1.0), (3, "RETAIL", 1, 1, 0.0), (1, None, 1, 1, 0.0)])


def test_package_status_codes_match_exactly(odd):
    clienti, *_ = odd
    result = packages.package_customer_kpis(clienti).select(
        "pacchetto_id", "num_clienti_totali", "num_clienti_attivi", "num_clienti_churned"
    )
    # 'chiuso' is not closed, so it counts as active; NULL status is neither.
    assert_same_rows(result, [(7, 3, 2, 0), (8, 1, 0, 1)])


def test_package_complaints_count_repeats_and_skip_other_case(odd):
    clienti, _, _, reclami, _ = odd
    result = packages.package_complaint_kpis(clienti, reclami)
    # Customer 1 has the repeated complaint twice; 'alta' is not a high priority.
    assert_same_rows(result, [(7, 2, 0, D("0.00"), 10.0, 1.0), (8, 0, 0, D("0.00"), None, None)])


def test_orphans_include_null_and_unknown_accounts(odd):
    _, conti, movimenti, *_ = odd
    result = quality.orphan_transactions(movimenti, conti)
    assert sorted(r.movimento_id for r in result.collect()) == [4, 7]


def test_duplicates_tell_repeats_from_versions(odd):
    _, _, movimenti, *_ = odd
    result = quality.duplicate_transactions(movimenti)
    assert_same_rows(result, [(1, 2, 1, ("COMPLETATO",)), (3, 2, 2, ("COMPLETATO", "IN_ATTESA"))])


def test_package_segment_fit_matches_exact_segment(odd):
    clienti, _, _, _, pacchetti = odd
    result = packages.package_segment_fit(pacchetti, clienti)
    assert_same_rows(result, [(7, "RETAIL", 3, 1, 1 / 3), (9, "RETAIL", 0, 0, None)])
