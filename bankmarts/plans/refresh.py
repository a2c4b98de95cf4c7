"""Refresh jobs: rebuild the staging tables and marts from the raw tables.

Each refresh resolves its reporting date and load stamp once, writes every
staging table with an overwrite, and builds its mart from the staging tables
read back.  Reading back cuts the lineage at a stored table in shared
storage: if executors are lost while the mart is built, Spark recomputes from
the staging files, not from the raw transactions.  Every write replaces the
whole table, so rerunning after a stop at any point converges to the tables
of an uninterrupted run, and a smaller input leaves no stale rows.  Tables
that do not depend on each other are written by concurrent jobs.  A target
is a folder (Parquet) or a :class:`~bankmarts.sources.raw.CatalogTables`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.functions.dates import resolve_as_of, resolve_loaded_at
from bankmarts.operators.customers import (
    account_kpis,
    complaint_kpis,
    customer_360,
    customer_window_summary,
    top_spend_category_from_summary,
    transaction_kpis_from_summary,
)
from bankmarts.operators.flows import enriched_transactions, monthly_segment_flows
from bankmarts.operators.packages import package_complaint_kpis, package_customer_kpis, package_performance
from bankmarts.session import checkpoint_dir
from bankmarts.sources.raw import RawTables, Target, read_table, write_table

CUSTOMER_TABLES = (
    "stg_cliente_conti",
    "stg_cliente_movimenti",
    "stg_cliente_reclami",
    "stg_cliente_categoria_spesa",
    "dm_cliente_360",
)
PACKAGE_TABLES = ("stg_pacchetto_clienti", "stg_pacchetto_reclami", "dm_pacchetto_performance")
MONTHLY_TABLES = ("stg_movimenti_arricchiti", "dm_movimenti_mensili_segmento")
ALL_TABLES = CUSTOMER_TABLES + PACKAGE_TABLES + MONTHLY_TABLES


def run_concurrently(*tasks: Callable[[], object]) -> list[object]:
    """Run independent Spark jobs from driver threads at once; return their results in order.

    Each task submits its own jobs; the scheduler interleaves their stages, so
    small staging writes fill cores that a single job would leave idle.  The
    first failure is raised after every task has finished.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
    return [future.result() for future in futures]


def refresh_customers(
    raw: RawTables,
    target: Target,
    as_of: dt.date | str | None = None,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild the four customer staging tables and ``dm_cliente_360`` in ``target``.

    ``as_of`` defaults to today and ``loaded_at`` to now, each fixed once for
    the whole run.  Returns the mart read back.
    """
    as_of = resolve_as_of(as_of)
    loaded_at = resolve_loaded_at(loaded_at)
    spark = raw.clienti.sparkSession
    checkpoint_dir(spark)

    def transaction_tables() -> None:
        # One pass over the transaction window feeds both transaction staging
        # tables; the checkpoint stores the per-customer summary in shared
        # storage and cuts the lineage there.
        summary = customer_window_summary(raw.movimenti, raw.conti, as_of).checkpoint()
        run_concurrently(
            lambda: write_table(transaction_kpis_from_summary(summary), target, "stg_cliente_movimenti"),
            lambda: write_table(top_spend_category_from_summary(summary), target, "stg_cliente_categoria_spesa"),
        )

    run_concurrently(
        lambda: write_table(account_kpis(raw.conti, as_of), target, "stg_cliente_conti"),
        lambda: write_table(complaint_kpis(raw.reclami), target, "stg_cliente_reclami"),
        transaction_tables,
    )
    mart = customer_360(
        raw.clienti,
        raw.pacchetti,
        read_table(spark, target, "stg_cliente_conti"),
        read_table(spark, target, "stg_cliente_movimenti"),
        read_table(spark, target, "stg_cliente_reclami"),
        read_table(spark, target, "stg_cliente_categoria_spesa"),
        as_of,
        loaded_at,
    )
    write_table(mart, target, "dm_cliente_360")
    return read_table(spark, target, "dm_cliente_360")


def refresh_packages(
    raw: RawTables,
    target: Target,
    as_of: dt.date | str | None = None,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild the two package staging tables and ``dm_pacchetto_performance`` in ``target``.

    Accounts and transactions are not read.  Returns the mart read back.
    """
    as_of = resolve_as_of(as_of)
    loaded_at = resolve_loaded_at(loaded_at)
    spark = raw.clienti.sparkSession
    run_concurrently(
        lambda: write_table(package_customer_kpis(raw.clienti), target, "stg_pacchetto_clienti"),
        lambda: write_table(package_complaint_kpis(raw.clienti, raw.reclami), target, "stg_pacchetto_reclami"),
    )
    mart = package_performance(
        raw.pacchetti,
        read_table(spark, target, "stg_pacchetto_clienti"),
        read_table(spark, target, "stg_pacchetto_reclami"),
        as_of,
        loaded_at,
    )
    write_table(mart, target, "dm_pacchetto_performance")
    return read_table(spark, target, "dm_pacchetto_performance")


def refresh_monthly(raw: RawTables, target: Target, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Rebuild ``stg_movimenti_arricchiti`` and ``dm_movimenti_mensili_segmento`` in ``target``.

    The mart is aggregated from the enriched table as written.  Stored tables
    carry no row order.  Returns the mart read back.
    """
    loaded_at = resolve_loaded_at(loaded_at)
    spark = raw.clienti.sparkSession
    write_table(enriched_transactions(raw.movimenti, raw.conti, raw.clienti), target, "stg_movimenti_arricchiti")
    mart = monthly_segment_flows(read_table(spark, target, "stg_movimenti_arricchiti"), loaded_at)
    write_table(mart, target, "dm_movimenti_mensili_segmento")
    return read_table(spark, target, "dm_movimenti_mensili_segmento")


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table, 0 for an empty one."""
    counts = [df.agg(F.count(F.lit(1)).alias("num_righe")).select(F.lit(name).alias("tbl"), "num_righe")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def stored_tables(spark, target: Target, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The tables ``names`` written in ``target``, read back."""
    return {name: read_table(spark, target, name) for name in names}


def refresh_all(
    raw: RawTables,
    target: Target,
    as_of: dt.date | str | None = None,
    loaded_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Nightly run: the three refreshes with one reporting date and one load stamp.

    Returns the row count of each of the ten written tables.
    """
    as_of = resolve_as_of(as_of)
    loaded_at = resolve_loaded_at(loaded_at)
    run_concurrently(
        lambda: refresh_customers(raw, target, as_of, loaded_at),
        lambda: refresh_packages(raw, target, as_of, loaded_at),
        lambda: refresh_monthly(raw, target, loaded_at),
    )
    return layer_row_counts(stored_tables(raw.clienti.sparkSession, target, ALL_TABLES))
