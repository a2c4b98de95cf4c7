"""Checks of the raw layer: keys, references, orphans, repeated rows and code values.

The marts trust keys and codes they cannot enforce.  These operators measure
how far the raw tables depart from that trust, each with one pass over the
large tables: references are checked on key counts reduced per value, and
rows are dealt out by key before equal ones are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.codes import RECOGNISED_CODES
from bankmarts.sources.schemas import RAW_KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_copies(table: DataFrame, key: str) -> DataFrame:
    """Each distinct row (NULLs equal) with its number of ``copies``.

    Most rows are unlike any other, so counting them where they are read would hold whole files in memory.
    Dealt out by key first, no task holds more than its share of the distinct rows.
    """
    return table.repartition(key).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))


def key_profile(table: DataFrame, name: str, key: str) -> DataFrame:
    """One-row profile of ``table``: rows, distinct, NULL and repeated keys, repeated rows.

    Equal rows are counted first; the per-key step then sees only distinct rows.
    """
    per_key = _row_copies(table, key).groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_righe"),
        F.count_if(has_key).alias("num_chiavi"),
        F.coalesce(F.sum(F.when(~has_key, F.col("rows"))), F.lit(0)).cast("bigint").alias("num_chiavi_null"),
        F.coalesce(F.sum(F.when(has_key & (F.col("rows") > 1), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("num_righe_chiave_ripetuta"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("num_righe_doppie"),
    ).select(F.lit(name).alias("tabella"), "*")


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and repeated-row profile of each raw table, keyed by its first column."""
    return _union_all([key_profile(df, name, RAW_KEYS[name]) for name, df in tables.items()])


# Each reference between raw tables: (name, referring table, column, referenced table, key).
REFERENCES = (
    ("conti.cliente_id->clienti", "conti", "cliente_id", "clienti", "cliente_id"),
    ("movimenti.conto_id->conti", "movimenti", "conto_id", "conti", "conto_id"),
    ("reclami.cliente_id->clienti", "reclami", "cliente_id", "clienti", "cliente_id"),
    ("clienti.pacchetto_id->pacchetti", "clienti", "pacchetto_id", "pacchetti", "pacchetto_id"),
)


def reference_check(referring: DataFrame, column: str, referenced: DataFrame, key: str, name: str) -> DataFrame:
    """One-row count of NULL and dangling references from ``referring.column`` to ``referenced.key``.

    Referring rows are first counted per value (partial aggregation shrinks a
    large fact table to its distinct values), then anti-joined to the keys.
    """
    per_value = referring.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("rows"))
    keys = referenced.select(F.col(key).alias("ref")).filter(F.col("ref").isNotNull())
    known = per_value.join(keys.distinct().withColumn("known", F.lit(True)), "ref", "left")
    is_null = F.col("ref").isNull()
    dangling = ~is_null & F.col("known").isNull()
    return known.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_righe"),
        F.coalesce(F.sum(F.when(is_null, F.col("rows"))), F.lit(0)).cast("bigint").alias("num_null"),
        F.coalesce(F.sum(F.when(dangling, F.col("rows"))), F.lit(0)).cast("bigint").alias("num_orfane"),
        F.count_if(dangling).alias("num_valori_orfani"),
    ).select(F.lit(name).alias("relazione"), "*")


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and dangling reference counts for each reference between the raw tables."""
    return _union_all(
        [
            reference_check(tables[src], col, tables[dst], key, name)
            for name, src, col, dst, key in REFERENCES
        ]
    )


def unknown_account_ids(movimenti: DataFrame, conti: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids of transactions that match no account.

    Only the id column of the transactions is read and reduced to distinct
    values (with partial aggregation) before it meets the accounts.
    """
    ids = movimenti.select("conto_id").filter(F.col("conto_id").isNotNull()).distinct()
    return ids.join(conti.select("conto_id"), "conto_id", "left_anti")


def orphan_transactions(
    movimenti: DataFrame, conti: DataFrame, unknown_ids: DataFrame | None = None
) -> DataFrame:
    """Transactions whose account is NULL or unknown, any status and date, unchanged.

    Rows are found by matching the (usually few) unknown account ids, so the
    transaction table itself need not be shuffled when those ids are small
    enough to broadcast; pass ``unknown_ids`` (from :func:`unknown_account_ids`,
    broadcast or not) to choose.
    """
    ids = unknown_account_ids(movimenti, conti) if unknown_ids is None else unknown_ids
    flagged = movimenti.join(ids.select("conto_id", F.lit(True).alias("_unknown")), "conto_id", "left")
    return flagged.filter(F.col("conto_id").isNull() | F.col("_unknown")).select(*movimenti.columns)


def customers_without_accounts(clienti: DataFrame, conti: DataFrame) -> DataFrame:
    """Customers that own no account; accounts with a NULL owner match nobody.

    Owners are reduced to distinct ids (partial aggregation) before the anti
    join, so a customer with many accounts sends one row, not many.
    """
    owners = conti.select("cliente_id").filter(F.col("cliente_id").isNotNull()).distinct()
    return clienti.join(owners, "cliente_id", "left_anti").select(
        "cliente_id", "stato", "segmento", "data_apertura"
    )


def duplicate_transactions(movimenti: DataFrame) -> DataFrame:
    """Transaction ids stored in more than one row, with their distinct versions and statuses.

    ``num_versioni`` counts distinct rows (NULLs equal), so 1 means the id was
    loaded twice; more means later versions, such as a new status.
    """
    return (
        _row_copies(movimenti, "movimento_id").groupBy("movimento_id")
        .agg(
            F.sum("copies").alias("num_righe"),
            F.count(F.lit(1)).alias("num_versioni"),
            F.array_sort(F.collect_set("stato")).alias("stati"),
        )
        .filter(F.col("num_righe") > 1)
    )


def code_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Each stored value of the coded raw columns, its row count and whether the marts test it.

    Every table is scanned once: its coded columns are unpivoted into
    (column, value) pairs and counted with partial aggregation.
    """
    frames = []
    for table in dict.fromkeys(t for t, _ in RECOGNISED_CODES):
        columns = [c for t, c in RECOGNISED_CODES if t == table]
        pairs = F.explode(
            F.array(*(F.struct(F.lit(c).alias("colonna"), F.col(c).cast("string").alias("valore")) for c in columns))
        )
        counted = (
            tables[table]
            .select(pairs.alias("p"))
            .select("p.colonna", "p.valore")
            .groupBy("colonna", "valore")
            .agg(F.count(F.lit(1)).alias("num_righe"))
        )
        recognised = F.lit(False)
        for (t, c), values in RECOGNISED_CODES.items():
            if t == table and values:
                recognised = F.when((F.col("colonna") == c) & F.col("valore").isin(*values), True).otherwise(
                    recognised
                )
        frames.append(
            counted.select(
                F.lit(table).alias("tabella"),
                "colonna",
                "valore",
                "num_righe",
                F.coalesce(recognised, F.lit(False)).alias("riconosciuto"),
            )
        )
    return _union_all(frames)
