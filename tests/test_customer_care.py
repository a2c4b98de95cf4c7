"""Cleaning, linking and grouping customers, overdrafts, unusual payments and the flow forecast.

All hand-built rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmarts.operators import balances, clusters, flows, forecast, payments, registrations
from bankmarts.plans.cleaning import DISCARDED, clean_customers
from bankmarts.plans.jobs import DEFAULT_AS_OF, FORECAST_AS_OF
from bankmarts.sources.raw import read_raw_tables, read_table
from bankmarts.sources.schemas import CLIENTI, CONTI, HISTORY_SCHEMAS, MOVIMENTI
from tests.conftest import raw_dir
from tests.test_histories import balance, found, frame, moved

ACCENT = "̀"  # a separate grave accent


def test_customers_are_cleaned_and_discarded_values_kept(spark, scratch):
    clienti = frame(
        spark, CLIENTI,
        {"cliente_id": 1, "stato": " chiuso\t", "citta": "Forli" + ACCENT, "email": " Anna@Posta.IT ", "nome": "D'  Amico"},
        {"cliente_id": 2, "stato": "boh", "citta": "FORLÌ", "email": "a@b@c.it", "score_credito": 0},
        {"cliente_id": 3, "stato": "  ", "citta": "forlì", "email": "a@.it", "data_nascita": date(1900, 1, 1)},
        {"cliente_id": 4, "citta": "Forlì ", "email": "a b@c.it", "score_credito": 300},
        {"cliente_id": 5, "citta": "ROMA", "email": "  "}, {"cliente_id": 6, "citta": "Roma"}, {"cliente_id": 7},
    )
    clean = clean_customers(clienti, scratch)
    assert clean.columns == clienti.columns
    assert found(clean.select("cliente_id", "stato", "citta", "email", "nome", "data_nascita", "score_credito")) == {
        (1, "CHIUSO", "Forlì", "anna@posta.it", "D' Amico", None, None),
        (2, "BOH", "Forlì", None, None, None, None), (3, None, "Forlì", None, None, None, None),
        (4, None, "Forlì", None, None, None, 300), (5, None, "ROMA", None, None, None, None),
        (6, None, "ROMA", None, None, None, None), (7, None, None, None, None, None, None),
    }
    assert found(read_table(spark, scratch, DISCARDED)) == {
        (2, "email", "a@b@c.it"), (2, "score_credito", "0"), (3, "email", "a@.it"), (3, "data_nascita", "1900-01-01"),
        (4, "email", "a b@c.it"), (5, "email", "  "),
    }


def test_cleaning_twice_changes_nothing(spark, scratch):
    clean = clean_customers(read_raw_tables(spark, raw_dir("odd")).clienti, f"{scratch}/once")
    again = clean_customers(clean, f"{scratch}/twice")
    assert clean.exceptAll(again).isEmpty() and again.exceptAll(clean).isEmpty()
    assert read_table(spark, f"{scratch}/twice", DISCARDED).isEmpty()


def test_records_are_linked_through_others(spark):
    born = date(1980, 5, 1)

    def person(number, email=None, name=None, surname="Rossi", born=born):
        return {"cliente_id": number, "email": email, "nome": name, "cognome": surname, "data_nascita": born}

    chain = [person(100 + k, f"x{k // 2}@y.it", f"N{(k + 1) // 2}") for k in range(40)]  # each linked only to its neighbours
    clienti = frame(
        spark, CLIENTI, *chain,
        person(9, "A@B.it", "Nicolo" + ACCENT), person(5, " a@b.IT", "Ugo"), person(7, None, "NICOLÒ ", " rossi"),
        person(8, None, "Nicolo"), person(1, " ", "Ada", born=date(1900, 1, 1)), person(2, " ", "Ada", born=date(1900, 1, 1)),
        person(3, None, None), person(4, None, None),
    )
    groups = {row[0]: row[1:] for row in registrations.linked_customers(clienti).collect()}
    assert {groups.pop(row["cliente_id"]) for row in chain} == {(100, 40)}
    assert groups == {n: (5, 3) for n in (5, 7, 9)} | {n: (n, 1) for n in (1, 2, 3, 4, 8)}
    assert registrations.linked_customers(clienti.limit(0)).isEmpty()


def test_overdrafts_last_until_the_balance_changes(spark):
    saldi = frame(
        spark, HISTORY_SCHEMAS["saldi_conti"],
        balance(1, "2024-01-10", "-5.00"), balance(1, "2024-01-10", "-5.00"), balance(1, "2024-03-02", "10.00"),
        balance(1, "2024-02-15", None), balance(1, "2024-04-30", "-99.00"), balance(2, "2024-01-01", "-1.00"),
        balance(3, "2024-03-31", "-1.00"),
    )
    movimenti = frame(
        spark, MOVIMENTI,
        moved(1, "COMPLETATO", day="2024-01-10", amount="-50"),  # part of that day's snapshot
        moved(2, "COMPLETATO", day="2024-01-30", amount="-20"), moved(2, "COMPLETATO", day="2024-01-30", amount="-20"),
        moved(3, "IN_ATTESA", day="2024-01-30", amount="-20"), moved(4, "COMPLETATO", day="2024-02-02", amount="25"),
        moved(5, "COMPLETATO", day="2024-03-31", amount="-10.01"), moved(6, "COMPLETATO", 3, "2024-01-01", "-7"),
    )
    conti = frame(spark, CONTI, {"conto_id": 1, "fido_accordato": Decimal(5)}, {"conto_id": 3}, {"conto_id": 4})
    d = Decimal
    assert found(balances.overdraft_usage(saldi, conti, movimenti, "2024-03-31")) == {
        (1, 2024, 1, 22, 2, d(-25), d(-150)),  # 20 days at -5, two at -25
        (1, 2024, 2, 1, 1, d(-25), d(-25)), (1, 2024, 3, 1, 0, d("-0.01"), d("-0.01")),
        (3, 2024, 3, 1, 1, d(-1), d(-1)),
    }


def test_payments_stand_out_from_the_year_before(spark):
    first = date(2023, 2, 28)
    usual = [moved(k, "COMPLETATO", 1, str(first + timedelta(days=k)), "-10") for k in range(10)]
    usual += [moved(50 + k, "COMPLETATO", 2, str(first), "-10" if k % 2 else "-20") for k in range(10)]
    movimenti = frame(
        spark, MOVIMENTI, *usual, usual[0],
        moved(20, "COMPLETATO", 1, "2023-03-09", "-99"),  # only nine payments before
        moved(21, "COMPLETATO", 1, "2024-02-28", "-260"), moved(21, "COMPLETATO", 1, "2024-02-28", "-260"),
        moved(22, "COMPLETATO", 1, "2024-02-28", "10000"), moved(23, "IN_ATTESA", 1, "2024-02-28", "-10000"),
        # Mean 15, deviation 5: exactly 30 is within three deviations.  The month end counts as the same day.
        moved(30, "COMPLETATO", 2, "2024-02-29", "-30.01"), moved(31, "COMPLETATO", 2, "2024-02-29", "-30"),
        moved(32, "COMPLETATO", 2, "2024-03-01", "-10000"),
        *(moved(70 + k, "COMPLETATO", 3, "2024-01-01", "-10") for k in range(10)),
        moved(80, "COMPLETATO", 3, "2024-01-02", "-10"), moved(81, "COMPLETATO", 3, "2024-01-02", "-10.01"),
    )
    result = payments.unusual_transactions(movimenti).select("movimento_id", "num_precedenti", "media", "deviazione")
    assert found(result.where("conto_id > 1")) == {(30, 10, 15.0, 5.0), (81, 10, 10.0, 0.0)}
    assert found(result.where("conto_id = 1").select("movimento_id", "num_precedenti")) == {(21, 11)}


def test_expected_totals_repeat_the_year_before_with_growth():
    flat = {ago: 100 for ago in range(12)} | {ago: 50 for ago in range(12, 24)}
    assert forecast.expected_totals(flat | {9: 300, 21: 150}, 3) == [200, 200, 600]
    assert forecast.expected_totals({0: 10, 1: 20}, 2) == [15, 15]
    assert forecast.expected_totals({20: 10}, 1) == [0]


def test_forecast_is_near_what_followed_and_reads_no_later_rows(spark):
    raw = read_raw_tables(spark, raw_dir("sf0.1"))
    keys, sums = ["anno", "mese", "segmento"], ["num_movimenti", "tot_entrate", "tot_uscite"]
    expected = forecast.monthly_flow_forecast(raw.movimenti, raw.conti, raw.clienti, FORECAST_AS_OF).toPandas()
    truth = flows.monthly_flows_by_year(raw.movimenti, raw.conti, raw.clienti).select(*keys, *sums).toPandas()
    assert not expected[sums].isna().any().any() and not expected.duplicated(keys).any()
    both = expected.fillna({"segmento": ""}).merge(
        truth.fillna({"segmento": ""}), on=keys, how="left", suffixes=("", "_true")
    )
    for name, bound in zip(sums, (0.10, 0.15, 0.15)):
        true = both[f"{name}_true"].astype(float).fillna(0.0)
        assert (both[name] - true).abs().sum() <= bound * true.abs().sum()

    known = raw.movimenti.where(F.col("data_operazione") <= FORECAST_AS_OF)
    earlier = forecast.monthly_flow_forecast(known, raw.conti, raw.clienti, FORECAST_AS_OF).toPandas()
    order = expected.sort_values(keys)[sums].to_numpy(), earlier.sort_values(keys)[sums].to_numpy()
    assert order[0] == pytest.approx(order[1], rel=1e-9)


def test_clusters_are_compact_and_hold_every_customer(spark):
    raw = read_raw_tables(spark, raw_dir("sf0.01"))
    found_clusters = clusters.customer_clusters(raw.clienti, raw.conti, raw.movimenti, DEFAULT_AS_OF)
    sizes = dict(found_clusters.groupBy("cluster").count().collect())
    assert set(sizes) == {1, 2, 3, 4, 5} and sum(sizes.values()) == raw.clienti.count()
    # Assets alone are already closer together within clusters than among all customers.
    assets = found_clusters.join(raw.clienti, "cliente_id").select("cluster", F.log1p(F.greatest(F.coalesce("aum", F.lit(0)), F.lit(0))).alias("x"))
    within = assets.groupBy("cluster").agg((F.var_pop("x") * F.count("*")).alias("s")).agg(F.sum("s")).first()[0]
    assert within < 0.6 * assets.agg(F.var_pop("x") * F.count("*")).first()[0]
    assert clusters.customer_clusters(raw.clienti.limit(0), raw.conti, raw.movimenti, DEFAULT_AS_OF).isEmpty()
    alike = clusters.customer_clusters(raw.clienti.limit(1), raw.conti, raw.movimenti, DEFAULT_AS_OF)
    assert alike.count() == 1
