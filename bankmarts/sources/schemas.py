"""Declared schemas of the five raw tables and of the dated histories beside them.

The jobs read every raw table with these types instead of trusting what a
file happens to carry, so that a file written with other physical types
(dictionary-encoded strings, 32-bit ids) still yields the same plan and the
same result types.  Every column is nullable: nothing in the raw layer is
enforced.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLIENTI = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("cognome", T.StringType()),
        T.StructField("data_nascita", T.DateType()),
        T.StructField("genere", T.StringType()),
        T.StructField("citta", T.StringType()),
        T.StructField("regione", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("stato", T.StringType()),
        T.StructField("segmento", T.StringType()),
        T.StructField("pacchetto_id", T.LongType()),
        T.StructField("data_apertura", T.DateType()),
        T.StructField("aum", MONEY),
        T.StructField("reddito_annuo", MONEY),
        T.StructField("score_credito", T.IntegerType()),
    ]
)

CONTI = T.StructType(
    [
        T.StructField("conto_id", T.LongType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("stato", T.StringType()),
        T.StructField("saldo", MONEY),
        T.StructField("fido_accordato", MONEY),
        T.StructField("data_apertura", T.DateType()),
    ]
)

MOVIMENTI = T.StructType(
    [
        T.StructField("movimento_id", T.LongType()),
        T.StructField("conto_id", T.LongType()),
        T.StructField("data_operazione", T.DateType()),
        T.StructField("tipo_operazione", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("canale", T.StringType()),
        T.StructField("importo", MONEY),
        T.StructField("stato", T.StringType()),
    ]
)

RECLAMI = T.StructType(
    [
        T.StructField("reclamo_id", T.LongType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("stato", T.StringType()),
        T.StructField("priorita", T.StringType()),
        T.StructField("esito", T.StringType()),
        T.StructField("rimborso_importo", MONEY),
        T.StructField("soddisfazione", T.IntegerType()),
        T.StructField("data_apertura", T.DateType()),
    ]
)

PACCHETTI = T.StructType(
    [
        T.StructField("pacchetto_id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("segmento", T.StringType()),
        T.StructField("canone_mensile", MONEY),
        T.StructField("cashback_pct", T.DecimalType(5, 2)),
        T.StructField("data_lancio", T.DateType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "clienti": CLIENTI,
    "conti": CONTI,
    "movimenti": MOVIMENTI,
    "reclami": RECLAMI,
    "pacchetti": PACCHETTI,
}

# Dated histories: changes of a customer's status, closings of a complaint, balance snapshots of an account.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "variazioni_clienti": T.StructType(
        [
            T.StructField("cliente_id", T.LongType()),
            T.StructField("data_variazione", T.DateType()),
            T.StructField("stato", T.StringType()),
        ]
    ),
    "chiusure_reclami": T.StructType(
        [T.StructField("reclamo_id", T.LongType()), T.StructField("data_chiusura", T.DateType())]
    ),
    "saldi_conti": T.StructType(
        [
            T.StructField("conto_id", T.LongType()),
            T.StructField("data_saldo", T.DateType()),
            T.StructField("saldo", MONEY),
        ]
    ),
}

# The key column of each raw table is its first column.
RAW_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}
