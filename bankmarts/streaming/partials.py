"""A table of sums that grows by one folder of additive partials per micro-batch.

Each batch writes what it adds to its own folder ``batch_id=N`` with an overwrite, so a batch
that is replayed after a failure replaces its rows instead of adding them twice.  A key's
value is the sum of its rows.  A batch costs its own size, not that of the table, and since
one folder holds all measures of a batch, a reader never sees half of one.

Reads would grow with the number of batches, so :func:`compact` stores the sums up to a batch
as a snapshot; later reads start from the newest complete snapshot.  A snapshot counts as
complete once its marker row is written, so a compaction that dies half way is ignored.
Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch_id"
# Folders starting with '_' are skipped when the log itself is listed.
SNAPSHOTS = "_snapshots"
SNAPSHOTS_DONE = "_snapshots_done"


def _path(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows of one micro-batch, replacing any earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(_path(folder, f"{BATCH}={batch_id}"))


def _raise_unless_missing(error: AnalysisException) -> None:
    """Only a folder that nothing has been written to yet counts as an empty log."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def read_log(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every stored batch, with its ``batch_id``; empty with ``schema`` before the first batch."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        _raise_unless_missing(error)
        return spark.createDataFrame([], StructType([*schema.fields, StructField(BATCH, IntegerType())]))


def _newest_snapshot(spark: SparkSession, folder: str) -> int | None:
    try:
        markers = spark.read.parquet(_path(folder, SNAPSHOTS_DONE))
    except AnalysisException as error:
        _raise_unless_missing(error)
        return None
    return markers.agg(F.max("upto")).first()[0]


def read_partials(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest complete snapshot plus every batch after it, each row with the last batch it covers."""
    log = read_log(spark, folder, schema).select(*schema.fieldNames(), BATCH)
    upto = _newest_snapshot(spark, folder)
    if upto is None:
        return log
    snapshot = spark.read.parquet(_path(folder, SNAPSHOTS, f"upto={upto}"))
    tagged = snapshot.select(*schema.fieldNames(), F.lit(upto).cast("int").alias(BATCH))
    return log.filter(F.col(BATCH) > upto).unionByName(tagged)


def compact(
    spark: SparkSession, folder: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Store the merged rows of all batches so far as a snapshot; return its last batch.

    Safe while the stream keeps writing: reads still add every later batch.
    """
    rows = read_partials(spark, folder, schema)
    upto = rows.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    merge(rows.filter(F.col(BATCH) <= upto)).write.mode("overwrite").parquet(_path(folder, SNAPSHOTS, f"upto={upto}"))
    marker = spark.createDataFrame([(int(upto),)], "upto int")
    marker.write.mode("append").parquet(_path(folder, SNAPSHOTS_DONE))
    return int(upto)
