"""The job that stores clean customers, and apart from them what was discarded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankmarts.operators import cleaning
from bankmarts.sources.raw import Target, read_table, write_table

CLEAN, DISCARDED = "clienti_puliti", "valori_scartati"


def clean_customers(clienti: DataFrame, target: Target) -> DataFrame:
    """Write the clean customer table, and each discarded value with its customer and column for correction.

    Returns the first, read back.
    """
    write_table(cleaning.clean_customers(clienti), target, CLEAN)
    write_table(cleaning.discarded_values(clienti), target, DISCARDED)
    return read_table(clienti.sparkSession, target, CLEAN)
