"""Quarantine of transactions that every account join silently drops."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankmarts.operators.quality import orphan_transactions, unknown_account_ids
from bankmarts.session import fresh_folder
from bankmarts.sources.raw import read_table, write_table

def quarantine_orphan_transactions(
    movimenti: DataFrame, conti: DataFrame, target: str, table: str = "movimenti_orfani"
) -> DataFrame:
    """Write every transaction with a NULL or unknown account to ``target/table``; return it read back.

    The unknown ids are computed once, written to the shared checkpoint folder and read back, so
    that Spark knows their size when it decides whether to send them to every task or to shuffle
    the transactions.
    """
    spark, folder = movimenti.sparkSession, fresh_folder(movimenti.sparkSession, "unknown-accounts")
    write_table(unknown_account_ids(movimenti, conti), folder, "conti")
    write_table(orphan_transactions(movimenti, conti, read_table(spark, folder, "conti")), target, table)
    return read_table(spark, target, table)
