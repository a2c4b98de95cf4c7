"""Streams over transaction files that arrive in several batches, with a stop, a restart and a replay.

The landing folder is filled in two steps with slices of the sf0.01
transactions in shuffled order; the final tables must equal the batch
queries over the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmarts.operators import customers, flows
from bankmarts.sources.raw import read_raw_tables
from bankmarts.streaming import marts, partials
from tests.conftest import assert_same_rows, raw_dir
from tests.test_plans_and_laws import plan_text

AS_OF = "2025-01-15"
PARTS = 4


def land(folder: Path, source: str, parts: range) -> None:
    """Write slices ``parts`` of the transaction file, in a fixed shuffled order, into ``folder``."""
    table = pq.read_table(f"{source}/movimenti.parquet")
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    size = -(-table.num_rows // PARTS)
    for part in parts:
        pq.write_table(table.slice(part * size, size), folder / f"movimenti-{part:04d}.parquet")


def drop_last_commit(folders: marts.StreamFolders) -> None:
    """Forget that the last batch was committed, as if the run died just before the commit."""
    for commits in Path(folders.checkpoint).glob("**/commits"):
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        os.remove(last)
        checksum = commits / f".{last.name}.crc"
        if checksum.exists():
            os.remove(checksum)


@pytest.fixture()
def landing(scratch):
    folder = Path(scratch) / "landing"
    folder.mkdir()
    return folder


def run(start, *args):
    marts.await_all([start(*args, trigger={"availableNow": True})])


def test_streamed_kpis_survive_restart_and_replay(spark, scratch, landing):
    source = raw_dir("sf0.01")
    raw = read_raw_tables(spark, source)
    folders = marts.StreamFolders(f"{scratch}/kpis")

    def start(**kw):
        stream = marts.read_transaction_stream(spark, str(landing), "movimenti-*.parquet", max_files_per_trigger=1)
        return marts.stream_transaction_kpis(stream, raw.conti, AS_OF, folders, **kw)

    land(landing, source, range(0, 2))
    run(start)
    assert marts.compact_transaction_kpis(spark, folders) == 1
    land(landing, source, range(2, PARTS))
    run(start)
    drop_last_commit(folders)
    run(start)
    expected = [tuple(r) for r in customers.transaction_kpis(raw.movimenti, raw.conti, AS_OF).collect()]
    assert_same_rows(marts.read_transaction_kpis(spark, folders), expected)
    assert marts.compact_transaction_kpis(spark, folders) == 3
    assert_same_rows(marts.read_transaction_kpis(spark, folders), expected)


def test_streamed_monthly_flows_survive_restart_and_replay(spark, scratch, landing):
    source = raw_dir("sf0.01")
    raw = read_raw_tables(spark, source)
    folders = marts.StreamFolders(f"{scratch}/flows")

    def start(**kw):
        stream = marts.read_transaction_stream(spark, str(landing), "movimenti-*.parquet", max_files_per_trigger=1)
        return marts.stream_monthly_segment_flows(stream, raw.conti, raw.clienti, folders, compact_every=2, **kw)

    land(landing, source, range(0, 1))
    run(start)
    land(landing, source, range(1, PARTS))
    run(start)
    drop_last_commit(folders)
    run(start)
    expected = flows.flows_from_raw(raw.movimenti, raw.conti, raw.clienti, "segmento")
    assert_same_rows(marts.read_monthly_segment_flows(spark, folders), [tuple(r) for r in expected.collect()])


def test_streamed_enriched_rows_are_appended_exactly_once(spark, scratch, landing):
    source = raw_dir("sf0.01")
    raw = read_raw_tables(spark, source)
    folders = marts.StreamFolders(f"{scratch}/enriched")

    def start(**kw):
        stream = marts.read_transaction_stream(spark, str(landing), "movimenti-*.parquet", max_files_per_trigger=1)
        return marts.stream_enriched_transactions(stream, raw.conti, raw.clienti, folders, **kw)

    land(landing, source, range(0, 2))
    run(start)
    land(landing, source, range(2, PARTS))
    run(start)
    drop_last_commit(folders)
    run(start)
    expected = flows.enriched_transactions(raw.movimenti, raw.conti, raw.clienti)
    assert_same_rows(marts.read_enriched_output(spark, folders).select(*flows.ENRICHED_COLUMNS),
                     [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("layout", ["one file", "part files", "sub-folders"])
def test_streams_read_every_row_of_a_table_stored_as_a_folder(spark, scratch, layout):
    """A century-old file date must not matter either; the rows are those of the batch table."""
    source = raw_dir("sf0.001")
    raw, table = read_raw_tables(spark, source), f"{scratch}/movimenti.parquet"
    if layout == "sub-folders":
        for part in range(2):
            raw.movimenti.where(F.col("movimento_id") % 2 == part).write.parquet(f"{table}/load={part}")
    else:
        raw.movimenti.repartition(1 if layout == "one file" else 4).write.parquet(table)
    for file in Path(table).rglob("*.parquet"):
        if "part-00001" in file.name:
            os.utime(file, (10**9, 10**9))
    folders = marts.StreamFolders(f"{scratch}/enriched")

    def start(**kw):
        stream = marts.read_transaction_stream(spark, scratch, "movimenti*.parquet", max_files_per_trigger=1)
        return marts.stream_enriched_transactions(stream, raw.conti, raw.clienti, folders, **kw)

    run(start)
    expected = flows.enriched_transactions(raw.movimenti, raw.conti, raw.clienti)
    assert_same_rows(marts.read_enriched_output(spark, folders), [tuple(r) for r in expected.collect()])


def test_unreadable_partials_raise(spark, scratch):
    Path(scratch, "log", "batch_id=0").mkdir(parents=True)
    Path(scratch, "log", "batch_id=0", "part-0.parquet").write_text("made up for this test: not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        partials.read_log(spark, f"{scratch}/log", StructType()).collect()


def test_streamed_transactions_are_not_sorted_for_their_accounts(spark, scratch, landing, monkeypatch):
    """Sorting would hold a join partition's transactions in memory; a hash table holds only its accounts."""
    source = raw_dir("sf0.01")
    raw = read_raw_tables(spark, source)
    land(landing, source, range(0, 1))
    plans = []

    def keep_plan(rows, folder, batch_id):
        rows.collect()
        plans.append(plan_text(rows))

    monkeypatch.setattr(marts, "write_batch", keep_plan)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stream = marts.read_transaction_stream(spark, str(landing), "movimenti-*.parquet")
        run(marts.stream_enriched_transactions, stream, raw.conti, raw.clienti, marts.StreamFolders(f"{scratch}/plans"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    final = plans[0][: plans[0].index("Initial Plan")]
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
    assert spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold") != marts.HASHED_ACCOUNTS
