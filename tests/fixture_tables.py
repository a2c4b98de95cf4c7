"""A tiny bank built by hand, whose results were worked out on paper.

All names, amounts and dates below are made up for the tests.  The rows
probe the edge cases: a tie between categories, a transaction exactly on the
12-month cutoff and one a day before it, a future-dated pending transaction,
an unknown account, NULL status, segment, channel and assets, and a package
without customers.  The reporting date is 2024-06-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from bankmarts.sources.raw import RawTables
from bankmarts.sources.schemas import CLIENTI, CONTI, MOVIMENTI, PACCHETTI, RECLAMI

AS_OF = dt.date(2024, 6, 15)
LOADED_AT = dt.datetime(2024, 6, 16, 3, 0, 0)


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def m(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def build(spark: SparkSession) -> RawTables:
    pacchetti = [
        (1, "Base", "RETAIL", m(5), m(0.5), d("2024-05-31")),
        (2, "Plus", "PRIVATE", m(20), m(1), d("2022-12-31")),
        (3, "Empty", "RETAIL", m(9), m(0), d("2024-06-01")),
    ]
    clienti = [
        (1, "Anna", "Rossi", d("1990-12-31"), "F", "Roma", "Lazio", "a@x.test", "ATTIVO", "RETAIL", 1,
         d("2020-01-10"), m(500000), m(40000), 700),
        (2, "Bruno", "Verdi", d("1980-01-01"), "M", "Milano", "Lombardia", "b@x.test", "CHIUSO", "RETAIL", 1,
         d("2021-02-10"), m(100000), m(30000), 600),
        (3, "Carla", "Bianchi", d("2000-06-16"), "F", "Napoli", "Campania", "c@x.test", None, "PRIVATE", 2,
         d("2022-03-10"), m(10000), m(20000), None),
        (4, "Dario", "Neri", None, "M", "Torino", "Piemonte", None, "ATTIVO", None, None,
         d("2023-04-10"), None, None, 500),
    ]
    conti = [
        (10, 1, "ATTIVO", m(1000), m(500), d("2020-12-31")),
        (11, 1, "CHIUSO", m(200), None, d("2022-01-01")),
        (20, 2, "BLOCCATO", m(-50), m(0), d("2021-02-10")),
        (30, 3, "ATTIVO", m(0), None, d("2023-12-31")),
    ]
    movimenti = [
        (1, 10, d("2024-03-01"), "ACCREDITO_STIPENDIO", "SALARY", "WEB", m(2000), "COMPLETATO"),
        (2, 10, d("2024-03-05"), "PAGAMENTO_CARTA", "GROCERY", "POS", m(-100), "COMPLETATO"),
        (3, 11, d("2023-06-15"), "BONIFICO_OUT", "INVESTMENT", "APP", m(-100), "COMPLETATO"),
        (4, 10, d("2024-07-01"), "PRELIEVO", "CASH", "ATM", m(-500), "ANNULLATO"),
        (5, 20, d("2023-12-14"), "BONIFICO_IN", "INVESTMENT", "FILIALE", m(300), "COMPLETATO"),
        (6, 20, d("2023-03-10"), "PAGAMENTO_CARTA", "GROCERY", "APP", m(-40), "COMPLETATO"),
        (7, 30, d("2023-06-14"), "PRELIEVO", None, None, m(-60), "COMPLETATO"),
        (8, 99, d("2024-03-02"), "PRELIEVO", "CASH", "ATM", m(-10), "COMPLETATO"),
    ]
    reclami = [
        (1, 1, "CHIUSO", "ALTA", "ACCETTATO", m(25), 4, d("2024-01-10")),
        (2, 1, "APERTO", "URGENTE", "ACCETTATO", None, None, d("2024-02-10")),
        (3, 2, "IN_LAVORAZIONE", "BASSA", None, None, 2, d("2020-05-05")),
    ]
    return RawTables(
        clienti=spark.createDataFrame(clienti, CLIENTI),
        conti=spark.createDataFrame(conti, CONTI),
        movimenti=spark.createDataFrame(movimenti, MOVIMENTI),
        reclami=spark.createDataFrame(reclami, RECLAMI),
        pacchetti=spark.createDataFrame(pacchetti, PACCHETTI),
    )
