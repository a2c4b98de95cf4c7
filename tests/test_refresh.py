"""Refresh jobs: repeatable, complete after a stop, and free of stale rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bankmarts.operators.customers import account_kpis, complaint_kpis
from bankmarts.plans import refresh
from bankmarts.sources.raw import CatalogTables, RawTables, read_table, write_table
from tests.conftest import assert_same_rows
from tests.fixture_tables import AS_OF, LOADED_AT, build


def snapshot(spark, folder, names):
    return {name: [tuple(r) for r in read_table(spark, folder, name).collect()] for name in names}


def test_refresh_twice_gives_identical_tables(spark, scratch):
    bank = build(spark)
    refresh.refresh_all(bank, scratch, AS_OF, LOADED_AT).collect()
    first = snapshot(spark, scratch, refresh.ALL_TABLES)
    refresh.refresh_all(bank, scratch, AS_OF, LOADED_AT).collect()
    second = snapshot(spark, scratch, refresh.ALL_TABLES)
    for name in refresh.ALL_TABLES:
        assert sorted(map(repr, first[name])) == sorted(map(repr, second[name])), name


def test_rerun_after_a_stop_completes_the_same_tables(spark, scratch):
    bank = build(spark)
    clean = f"{scratch}/clean"
    refresh.refresh_customers(bank, clean, AS_OF, LOADED_AT)
    stopped = f"{scratch}/stopped"
    # A run that stopped after its first two staging tables.
    write_table(account_kpis(bank.conti, AS_OF), stopped, "stg_cliente_conti")
    write_table(complaint_kpis(bank.reclami).limit(1), stopped, "stg_cliente_reclami")
    refresh.refresh_customers(bank, stopped, AS_OF, LOADED_AT)
    for name in refresh.CUSTOMER_TABLES:
        assert_same_rows(read_table(spark, stopped, name), [tuple(r) for r in read_table(spark, clean, name).collect()])


def test_smaller_input_leaves_no_stale_rows(spark, scratch):
    bank = build(spark)
    refresh.refresh_customers(bank, scratch, AS_OF, LOADED_AT)
    fewer = RawTables(
        clienti=bank.clienti.filter(F.col("cliente_id") <= 2),
        conti=bank.conti.filter(F.col("cliente_id") <= 2),
        movimenti=bank.movimenti,
        reclami=bank.reclami.filter(F.col("cliente_id") == 1),
        pacchetti=bank.pacchetti,
    )
    mart = refresh.refresh_customers(fewer, scratch, AS_OF, LOADED_AT)
    assert sorted(r.cliente_id for r in mart.collect()) == [1, 2]
    assert read_table(spark, scratch, "stg_cliente_reclami").count() == 1
    assert read_table(spark, scratch, "stg_cliente_conti").count() == 2


def test_nightly_run_shares_one_load_stamp_and_counts_every_table(spark, scratch):
    bank = build(spark)
    counts = {r.tbl: r.num_righe for r in refresh.refresh_all(bank, scratch, AS_OF, LOADED_AT).collect()}
    assert counts == {
        "stg_cliente_conti": 3, "stg_cliente_movimenti": 2, "stg_cliente_reclami": 2,
        "stg_cliente_categoria_spesa": 1, "dm_cliente_360": 4, "stg_pacchetto_clienti": 2,
        "stg_pacchetto_reclami": 2, "dm_pacchetto_performance": 3, "stg_movimenti_arricchiti": 6,
        "dm_movimenti_mensili_segmento": 4,
    }
    stamps = set()
    for mart in ("dm_cliente_360", "dm_pacchetto_performance", "dm_movimenti_mensili_segmento"):
        stamps |= {r[0] for r in read_table(spark, scratch, mart).select("etl_loaded_at").distinct().collect()}
    assert stamps == {LOADED_AT}


def test_empty_tables_count_zero(spark, scratch):
    bank = build(spark)
    empty = RawTables(
        clienti=bank.clienti.limit(0), conti=bank.conti.limit(0), movimenti=bank.movimenti.limit(0),
        reclami=bank.reclami.limit(0), pacchetti=bank.pacchetti.limit(0),
    )
    counts = {r.tbl: r.num_righe for r in refresh.refresh_all(empty, scratch, AS_OF, LOADED_AT).collect()}
    assert set(counts) == set(refresh.ALL_TABLES)
    assert set(counts.values()) == {0}


def test_refresh_into_catalog_tables_matches_folders(spark, scratch):
    bank = build(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS bank_marts_test")
    catalog = CatalogTables("bank_marts_test")
    from_catalog = refresh.refresh_packages(bank, catalog, AS_OF, LOADED_AT)
    from_folder = refresh.refresh_packages(bank, scratch, AS_OF, LOADED_AT)
    assert_same_rows(from_catalog, [tuple(r) for r in from_folder.collect()])
    assert spark.table("bank_marts_test.stg_pacchetto_clienti").count() == 2


def test_nightly_command_writes_all_tables(spark, scratch, capsys):
    from bankmarts.plans import nightly
    from tests.conftest import raw_dir

    nightly.main(["--raw", raw_dir("sf0.001"), "--target", scratch, "--as-of", "2025-01-15",
                  "--loaded-at", "2025-01-16 02:00:00"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == set(refresh.ALL_TABLES)
    assert int(printed["dm_cliente_360"]) == read_table(spark, scratch, "dm_cliente_360").count() == 150


def test_catalog_raw_tables_read_like_parquet_files(spark):
    from bankmarts.operators.customers import transaction_kpis
    from bankmarts.sources.raw import RAW_TABLES, read_catalog_tables, read_raw_tables
    from tests.conftest import raw_dir

    files = read_raw_tables(spark, raw_dir("sf0.001"))
    spark.sql("CREATE DATABASE IF NOT EXISTS bank_raw_test")
    for name in RAW_TABLES:
        getattr(files, name).write.mode("overwrite").saveAsTable(f"bank_raw_test.{name}")
    catalog = read_catalog_tables(spark, "bank_raw_test")
    expected = [tuple(r) for r in transaction_kpis(files.movimenti, files.conti, "2025-01-15").collect()]
    assert_same_rows(transaction_kpis(catalog.movimenti, catalog.conti, "2025-01-15"), expected)


def test_concurrent_jobs_keep_order_and_raise_after_all_finish():
    import threading

    import pytest

    from bankmarts.plans.refresh import run_concurrently

    finished = threading.Event()

    def slow():
        finished.wait(5)
        return "slow"

    assert run_concurrently(lambda: 1, lambda: 2) == [1, 2]

    def failing():
        finished.set()
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        run_concurrently(slow, failing)
    assert finished.is_set()


def test_customer_staging_tables_equal_the_standalone_transforms(spark, scratch):
    from bankmarts.operators import customers
    from bankmarts.sources.raw import read_raw_tables
    from tests.conftest import raw_dir

    raw = read_raw_tables(spark, raw_dir("odd"))
    refresh.refresh_customers(raw, scratch, "2025-01-15", "2025-01-16 02:00:00")
    expected = {
        "stg_cliente_conti": customers.account_kpis(raw.conti, "2025-01-15"),
        "stg_cliente_movimenti": customers.transaction_kpis(raw.movimenti, raw.conti, "2025-01-15"),
        "stg_cliente_reclami": customers.complaint_kpis(raw.reclami),
        "stg_cliente_categoria_spesa": customers.top_spend_category(raw.movimenti, raw.conti, "2025-01-15"),
    }
    for name, frame in expected.items():
        stored = read_table(spark, scratch, name)
        assert stored.columns == frame.columns, name
        assert_same_rows(stored, [tuple(r) for r in frame.collect()])
