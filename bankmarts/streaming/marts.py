"""Streaming variants of the transaction marts.

Transactions arrive as files appended to a landing folder and are read with
their declared schema; accounts and customers are static tables, joined to
each micro-batch.  Progress lives in a checkpoint folder in shared storage,
so a stopped stream restarts where it left off:

* each micro-batch is an ordinary batch query, in which adaptive execution plans joins by
  measured sizes and splits a hot account;
* enriched transactions are written per batch to a folder of its own that a replayed
  batch overwrites, so every row is appended exactly once;
* the 12-month KPIs and the monthly segment flows are kept as additive partials per
  customer (and month): a batch is summed per account before its first shuffle, adds
  one row per customer it changes, and costs nothing for the history before it (see
  :mod:`bankmarts.streaming.partials`).

Late, out-of-order and future-dated transactions all count: sums do not depend on order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bankmarts.functions.dates import DateLike
from bankmarts.operators import customers, flows
from bankmarts.sources.raw import read_table, write_table
from bankmarts.sources.schemas import CLIENTI, CONTI, MOVIMENTI
from bankmarts.streaming.partials import compact, read_log, read_partials, write_batch

# A century: by default Spark skips files a week older than the newest one it has read.
MAX_FILE_AGE = "36500d"

# Up to this size, the accounts of one join partition are looked up in a hash table, so transactions are not sorted.
HASHED_ACCOUNTS = "64MB"

# Columns of the enriched transaction table, with their types.
ENRICHED_SCHEMA = StructType(
    [
        *MOVIMENTI.fields[:8],
        StructField("cliente_id", LongType()),
        StructField("segmento", StringType()),
        StructField("regione", StringType()),
        StructField("pacchetto_id", LongType()),
    ]
)


def read_transaction_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Transactions appended to ``folder`` as Parquet files, read as a stream with the declared schema.

    ``pattern`` keeps only the matching entries of the folder (for instance
    ``movimenti*.parquet``), be they files or folders of
    part files at any depth (columns are read from the files, not from folder names);
    ``max_files_per_trigger`` bounds each micro-batch.  Files count however old
    they are, so the stream's checkpoint remembers the name of every file it has read.
    """
    reader = spark.readStream.schema(MOVIMENTI).option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{pattern}" if pattern else folder)


@dataclass(frozen=True)
class StreamFolders:
    """Where one stream keeps its output and its progress."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/data"

    @property
    def dimension(self) -> str:
        return f"{self.root}/_dimension"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; if one fails, stop the others before raising."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A static table as it was when the stream started, read back so that Spark knows its size."""
    write_table(df, folder, name)
    return read_table(df.sparkSession, folder, name)


def stream_enriched_transactions(
    stream: DataFrame,
    conti: DataFrame,
    clienti: DataFrame,
    folders: StreamFolders,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each arriving completed transaction, with account and customer attributes, to ``folders.output``.

    Each batch writes its own ``batch_id=N`` folder with an
    overwrite, so a replayed batch replaces its rows instead of adding them.
    """
    accounts = _stored(flows.account_dimension(conti, clienti), folders.dimension, "accounts")

    def append(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own: the caller's settings stay as they are.
        batch.sparkSession.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASHED_ACCOUNTS)
        enriched = flows.completed(batch).join(accounts, "conto_id").select(*flows.ENRICHED_COLUMNS)
        write_batch(enriched, folders.output, batch_id)

    writer = stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(append)
    return _start(writer, trigger)


def read_enriched_output(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The enriched rows of every committed batch."""
    return read_log(spark, folders.output, ENRICHED_SCHEMA).select(*flows.ENRICHED_COLUMNS)


def _due(batch_id: int, every: int | None) -> bool:
    return bool(every) and batch_id > 0 and batch_id % every == 0


def _empty(spark: SparkSession, *schemas: StructType) -> list[DataFrame]:
    return [spark.createDataFrame([], schema) for schema in schemas]


def _kpi_schema(spark: SparkSession) -> StructType:
    """Columns of the stored KPI partials."""
    return customers.customer_transaction_parts(*_empty(spark, MOVIMENTI, CONTI), "2000-01-01").schema


def stream_transaction_kpis(
    stream: DataFrame,
    conti: DataFrame,
    as_of: DateLike,
    folders: StreamFolders,
    trigger: dict | None = None,
    months: int = 12,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep per-customer trailing-window KPIs current; each batch adds to the customers it changes.

    Rows outside the window are filtered first, so they never create or change a customer row.
    With ``compact_every`` the stored partials are compacted after every that many batches.
    """
    owners = _stored(conti.select("conto_id", "cliente_id"), folders.dimension, "owners")
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(customers.customer_transaction_parts(batch, owners, as_of, months), folders.output, batch_id)
        if _due(batch_id, compact_every):
            compact_transaction_kpis(spark, folders)

    return _start(stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(add), trigger)


def read_transaction_kpis(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The per-customer KPI table as of the last stored batch."""
    return customers.kpis_from_customer_parts(read_partials(spark, folders.output, _kpi_schema(spark)))


def compact_transaction_kpis(spark: SparkSession, folders: StreamFolders) -> int | None:
    """Snapshot the per-customer sums so later reads skip the batches before."""
    return compact(
        spark, folders.output, _kpi_schema(spark), lambda rows: customers.merge_transaction_parts(rows, "cliente_id")
    )


_FLOW_KEYS = ("mese", "segmento", "cliente_id")


def _flow_schema(spark: SparkSession) -> StructType:
    """Columns of the stored flow partials."""
    return flows.customer_flow_parts(*_empty(spark, MOVIMENTI, CONTI, CLIENTI)).schema


def stream_monthly_segment_flows(
    stream: DataFrame,
    conti: DataFrame,
    clienti: DataFrame,
    folders: StreamFolders,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the monthly segment flow mart current while transactions arrive.

    Each batch adds one row per month, segment and customer it changes.  These rows give the sums and the
    exact number of distinct customers together.  With ``compact_every`` they are compacted after
    every that many batches.
    """
    spark = stream.sparkSession
    conti = _stored(conti.select("conto_id", "cliente_id"), folders.dimension, "conti")
    clienti = _stored(clienti, folders.dimension, "clienti")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(flows.customer_flow_parts(batch, conti, clienti), folders.output, batch_id)
        if _due(batch_id, compact_every):
            compact_monthly_segment_flows(spark, folders)

    return _start(stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(add), trigger)


def compact_monthly_segment_flows(spark: SparkSession, folders: StreamFolders) -> int | None:
    """Snapshot the sums per month, segment and customer so later reads skip the batches before."""
    return compact(spark, folders.output, _flow_schema(spark), lambda rows: flows.merge_flow_parts(rows, *_FLOW_KEYS))


def read_monthly_segment_flows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The monthly segment flow mart as of the last stored batch."""
    parts = flows.merge_flow_parts(read_partials(spark, folders.output, _flow_schema(spark)), *_FLOW_KEYS)
    return flows.summarise_customer_partials(parts, _FLOW_KEYS[:2], flows.FLOW_MEASURES)
