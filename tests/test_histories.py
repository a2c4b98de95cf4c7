"""Settled transactions, reconciled balances and closings on hand-built rows, worked out on paper.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from bankmarts.operators import balances, closings, packages, settlement
from bankmarts.plans.settlement import CONTRADICTORY, UNBALANCED, reconcile_balances, settle_transactions
from bankmarts.sources.raw import read_table
from bankmarts.sources.schemas import CLIENTI, CONTI, HISTORY_SCHEMAS, MOVIMENTI, RECLAMI


def frame(spark, schema, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def moved(number, status, account=1, day="2024-01-10", amount="1.00"):
    return {
        "movimento_id": number, "stato": status, "conto_id": account, "importo": amount and Decimal(amount),
        "data_operazione": day and date.fromisoformat(day),
    }


def balance(account, day, amount):
    return {"conto_id": account, "data_saldo": date.fromisoformat(day), "saldo": amount and Decimal(amount)}


def found(df):
    return {tuple(row) for row in df.collect()}


MOVEMENTS = [
    moved(1, "COMPLETATO"), moved(1, "COMPLETATO"), moved(1, "IN_ATTESA"),
    moved(2, "IN_ATTESA"), moved(2, None), moved(3, None), moved(3, None),
    moved(4, "COMPLETATO"), moved(4, "ANNULLATO"), moved(4, "ANNULLATO"), moved(4, None),
    moved(5, "completato"), moved(5, "COMPLETATO"), moved(6, "RIFIUTATO"),
]


def test_each_transaction_is_settled_or_contradictory(spark, scratch):
    movimenti = frame(spark, MOVIMENTI, *MOVEMENTS)
    settled = settle_transactions(movimenti, scratch)
    assert settled.columns == MOVIMENTI.names
    assert found(settled.select("movimento_id", "stato")) == {(1, "COMPLETATO"), (2, "IN_ATTESA"), (3, None), (6, "RIFIUTATO")}
    assert settled.count() == 4
    contradictory = [row["stato"] for row in read_table(spark, scratch, CONTRADICTORY).orderBy("movimento_id").collect()]
    assert sorted(map(str, contradictory[:4])) == ["ANNULLATO", "ANNULLATO", "COMPLETATO", "None"]
    assert sorted(contradictory[4:]) == ["COMPLETATO", "completato"]


def test_repeats_and_order_do_not_change_settled_rows(spark):
    movimenti = frame(spark, MOVIMENTI, *MOVEMENTS, *reversed(MOVEMENTS)).repartition(7)
    assert found(settlement.settled_transactions(movimenti)) == found(settlement.settled_transactions(frame(spark, MOVIMENTI, *MOVEMENTS)))


def test_balances_are_reconciled_between_snapshots(spark, scratch):
    saldi = frame(
        spark, HISTORY_SCHEMAS["saldi_conti"],
        balance(1, "2024-01-31", "100.00"), balance(1, "2024-02-29", "70.00"), balance(1, "2024-02-29", "70.00"),
        balance(1, "2024-03-31", None), balance(1, "2024-04-30", "75.00"), balance(2, "2024-01-31", "5.00"),
        balance(3, "2024-01-31", "0.00"), balance(3, "2024-02-10", "0.00"),
    )
    movimenti = frame(
        spark, MOVIMENTI,
        moved(1, "COMPLETATO", day="2024-01-31", amount="999"),  # on the first day: before the period
        moved(2, "COMPLETATO", day="2024-02-01", amount="-40"), moved(2, "COMPLETATO", day="2024-02-01", amount="-40"),
        moved(2, "IN_ATTESA", day="2024-02-01", amount="-40"), moved(3, "COMPLETATO", day="2024-02-29", amount="10"),
        moved(4, "COMPLETATO", day="2024-03-01", amount="2"), moved(5, "COMPLETATO", day="2024-04-01", amount=None),
        moved(6, "COMPLETATO", day="2024-05-01", amount="7"), moved(7, "COMPLETATO", day=None), moved(8, "COMPLETATO", None),
    )
    periods = reconcile_balances(saldi, movimenti, scratch)
    day, d = date, Decimal
    assert found(periods) == {
        (1, day(2024, 1, 31), day(2024, 2, 29), d(100), d(70), 2, d(-30), d(0)),
        (1, day(2024, 2, 29), day(2024, 4, 30), d(70), d(75), 2, d(2), d(3)),
        (3, day(2024, 1, 31), day(2024, 2, 10), d(0), d(0), 0, d(0), d(0)),
    }
    assert found(read_table(spark, scratch, UNBALANCED).select("conto_id", "scostamento")) == {(1, d(3))}


def test_balances_last_until_the_next_snapshot(spark):
    saldi = frame(
        spark, HISTORY_SCHEMAS["saldi_conti"],
        balance(1, "2023-11-30", "10.00"), balance(1, "2024-01-15", "30.00"), balance(1, "2024-01-31", "20.00"),
        balance(2, "2023-12-31", "-5.00"), balance(2, "2024-02-29", None), balance(3, "2024-01-31", "1.00"),
        balance(9, "2023-10-31", "1.00"),  # an unknown account, which still opens and closes the calendar
        balance(9, "2024-03-31", None),
    )
    conti = frame(spark, CONTI, *({"conto_id": k, "cliente_id": c} for k, c in ((1, 1), (2, 1), (3, 2), (4, 1))))
    clienti = frame(spark, CLIENTI, {"cliente_id": 1, "segmento": "RETAIL"}, {"cliente_id": 2})
    d = Decimal
    assert found(balances.monthly_balance_trend(saldi, conti, clienti)) == {
        (2023, 11, "RETAIL", 1, d(10)), (2023, 12, "RETAIL", 2, d(5)), (2024, 1, "RETAIL", 2, d(15)),
        (2024, 2, "RETAIL", 2, d(15)), (2024, 3, "RETAIL", 2, d(15)),
        (2024, 1, None, 1, d(1)), (2024, 2, None, 1, d(1)), (2024, 3, None, 1, d(1)),
    }


def test_customers_close_in_the_month_of_their_latest_closing(spark):
    clienti = frame(
        spark, CLIENTI,
        *({"cliente_id": k, "stato": s, "pacchetto_id": p} for k, s, p in (
            (1, "CHIUSO", 7), (2, "CHIUSO", 7), (3, "CHIUSO", 8), (4, "CHIUSO", None), (5, "ATTIVO", 7), (6, "chiuso", 7),
        )),
    )
    variazioni = frame(
        spark, HISTORY_SCHEMAS["variazioni_clienti"],
        *({"cliente_id": k, "stato": s, "data_variazione": date.fromisoformat(t)} for k, s, t in (
            (1, "CHIUSO", "2023-05-01"), (1, "ATTIVO", "2023-06-01"), (1, "CHIUSO", "2024-02-10"), (1, "CHIUSO", "2024-02-10"),
            (2, "CHIUSO", "2024-02-29"), (3, "chiuso", "2024-02-01"), (5, "CHIUSO", "2024-01-01"),
        )),
    )
    churn = closings.monthly_churn(clienti, variazioni)
    assert found(churn) == {(2024, 2, 7, 2), (None, None, 8, 1)}
    totals = packages.package_customer_kpis(clienti).where("num_clienti_churned > 0").select("pacchetto_id", "num_clienti_churned")
    assert found(churn.groupBy("pacchetto_id").sum("num_clienti_churned")) == found(totals)


def test_complaint_days_with_ties_negative_days_and_reopened_complaints(spark):
    clienti = frame(spark, CLIENTI, {"cliente_id": 1, "pacchetto_id": 7}, {"cliente_id": 2, "pacchetto_id": 7}, {"cliente_id": 3})
    # Days per complaint: nine values of 1 and 2, and one of 30; then a reopened, a negative and an unmeasured one.
    days = [1, 1, 1, 1, 2, 2, 2, 2, 2, 30]
    filed = date(2024, 1, 1)
    reclami = [{"reclamo_id": k, "cliente_id": 1 + k % 2, "priorita": "ALTA"} for k in range(len(days))]
    reclami += [{"reclamo_id": 20, "cliente_id": 1}, {"reclamo_id": 20, "cliente_id": 1}, {"reclamo_id": 21, "cliente_id": 2}]
    reclami += [{"reclamo_id": 22, "cliente_id": 1, "priorita": "alta"}, {"reclamo_id": 23, "cliente_id": 3, "priorita": "ALTA"}]
    closed = [{"reclamo_id": k, "data_chiusura": date.fromordinal(filed.toordinal() + n)} for k, n in enumerate(days)]
    closed += [{"reclamo_id": 20, "data_chiusura": date(2024, 1, 3)}, {"reclamo_id": 20, "data_chiusura": date(2024, 1, 11)}]
    closed += [{"reclamo_id": 21, "data_chiusura": date(2023, 12, 31)}, {"reclamo_id": 23, "data_chiusura": filed}]
    result = closings.complaint_resolution_days(
        frame(spark, RECLAMI, *(row | {"stato": "CHIUSO", "data_apertura": filed} for row in reclami),
              {"reclamo_id": 1, "cliente_id": 1, "priorita": "ALTA", "stato": "APERTO", "data_apertura": filed}),
        frame(spark, HISTORY_SCHEMAS["chiusure_reclami"], *closed), clienti,
    )
    assert found(result) == {
        ("ALTA", 7, 10, 10, 4.4, 2, 30), (None, 7, 3, 3, 19 / 3, 10, 10), ("alta", 7, 1, 0, None, None, None),
    }
