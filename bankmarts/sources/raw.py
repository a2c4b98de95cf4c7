"""Readers of the raw layer and the overwrite sink of the staging and mart layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmarts.sources.schemas import HISTORY_SCHEMAS, RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a local path or a URI)."""
    return f"{folder.rstrip('/')}/{name}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of raw table ``name`` with their declared types."""
    schema = RAW_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read raw table or history ``name`` from ``raw_dir/name.parquet`` with its declared schema.

    Supplying the schema skips inference; the scan still prunes columns and
    takes pushed-down filters.
    """
    path = table_path(raw_dir, f"{name}.parquet")
    return spark.read.schema((RAW_SCHEMAS | HISTORY_SCHEMAS)[name]).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of the bank, as lazy DataFrames."""

    clienti: DataFrame
    conti: DataFrame
    movimenti: DataFrame
    reclami: DataFrame
    pacchetti: DataFrame


def read_raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    """Read all five raw tables from Parquet files in ``raw_dir``."""
    return RawTables(**{name: read_raw_table(spark, raw_dir, name) for name in RAW_TABLES})


def read_catalog_tables(spark: SparkSession, database: str) -> RawTables:
    """Read all five raw tables from catalog tables ``database.<name>``, conformed to their types."""
    return RawTables(**{name: conform(spark.table(f"{database}.{name}"), name) for name in RAW_TABLES})


class CatalogTables:
    """A catalog database used as the target of refreshes instead of a folder.

    Tables are replaced with ``saveAsTable`` in overwrite mode; with a
    transactional table format configured in the catalog the replacement is
    atomic.  Pass an instance wherever a refresh takes ``target``.
    """

    def __init__(self, database: str, table_format: str | None = None):
        self.database = database
        self.table_format = table_format

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"


Target = str | CatalogTables


def write_table(df: DataFrame, folder: Target, name: str) -> str:
    """Replace table ``name`` in ``folder`` (or a catalog database) with the rows of ``df``; return its location.

    An overwrite removes the old files before the job writes, so a failed
    write leaves the table missing or partial until the next run rewrites it;
    rerunning always converges to the full table.
    """
    if isinstance(folder, CatalogTables):
        writer = df.write.mode("overwrite")
        if folder.table_format:
            writer = writer.format(folder.table_format)
        writer.saveAsTable(folder.qualified(name))
        return folder.qualified(name)
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, folder: Target, name: str) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if isinstance(folder, CatalogTables):
        return spark.table(folder.qualified(name))
    return spark.read.parquet(table_path(folder, name))
