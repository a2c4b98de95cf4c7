"""Whitening of embeddings: rotate and scale them so that their covariance is the identity.

The covariance matrix is never formed, because squaring the data loses half of its digits.
Every task reduces its centred rows, block by block, to the triangular factor R of their QR
decomposition.  Factors are stacked and reduced again, sixteen at a time, until one is left.
Its right singular vectors are the principal directions of all rows, and its squared singular
values their variances (see :mod:`bankmarts.llm.singular`).

Entries are rounded down to steps of 1/64 and moved to positive whole numbers first, so that
sums and distances from the mean are exact and the same whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.singular import right_singular_vectors
from bankmarts.session import checkpoint_dir

STEPS, OFFSET = 64, 1_000_000
# Vectors with larger entries have no exact sums in 64 bits and are dropped.
LARGEST = 2.0**30
BLOCK_ROWS = 4096
MERGED = 16

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that are whole and finite, and their entries as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        found = entries[starts[rows][:, None] + np.arange(length)]
        good = (np.abs(found) < LARGEST).all(1)
        yield rows[good], np.floor(STEPS * found[good]).astype(np.int64) + OFFSET


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries of the vectors of one length, a bounded number at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            for rows, entries in _by_length(part.column(1)):
                if entries.shape[1] == length and len(rows):
                    yield part.column(0).take(pa.array(rows)), entries


def _exact_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the most frequent length, and the sum of their entries per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for rows, entries in _by_length(batch.column(1)):
                n, total = totals.get(entries.shape[1], (0, 0))
                totals[entries.shape[1]] = n + len(rows), total + entries.sum(0)
        for length, (n, total) in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"length": [length] * length, "place": range(length), "n": [n] * length, "total": total}
            )

    sums = vectors.mapInArrow(add, "length long, place long, n long, total long").groupBy("length", "place").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    ).where("n > 0").checkpoint()
    most = sums.where("place = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    rows = sums.where(F.col("length") == most["length"]).orderBy("place").collect()
    return most["n"], np.array([row["total"] for row in rows])


def _triangular(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of some rows."""
    factor, size = np.linalg.qr(rows, mode="r"), rows.shape[1]
    return np.vstack([factor, np.zeros((size - len(factor), size))]) if len(factor) < size else factor


def _factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    size = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for _, entries in _blocks(batches, size):
            factor = _triangular(np.vstack([factor, (n * entries - sums) / n]))
        if len(factor):
            yield pa.RecordBatch.from_pydict({"block": [TaskContext.get().partitionId()], "factor": [factor.tobytes()]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        stacked = np.frombuffer(b"".join(frame["factor"])).reshape(-1, size)
        return pd.DataFrame({"block": [frame["block"].iloc[0] // MERGED], "factor": [_triangular(stacked).tobytes()]})

    schema = "block long, factor binary"
    factors = vectors.mapInArrow(reduce_rows, schema).checkpoint()
    while factors.agg(F.max("block")).first()[0]:
        factors = factors.groupBy(F.expr(f"block div {MERGED}")).applyInPandas(merge, schema).checkpoint()
    return np.frombuffer(factors.first()["factor"]).reshape(size, size)


def _identity_error(vectors: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> float:
    """How far the covariance of the whitened vectors, summed over all of them, is from the identity."""
    count = directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count))
        for _, entries in _blocks(batches, len(sums)):
            white = ((n * entries - sums) / n) @ directions
            total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((count + 1) * count)
    for cell, value in cells.collect():
        total[cell] = value
    products_sum, mean = total.reshape(-1, count)[:-1] / n, total.reshape(-1, count)[-1] / n
    return float(np.abs(products_sum - np.outer(mean, mean) - np.eye(count)).max())


def whiten(
    vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector's whitened coordinates along the ``components`` directions of largest variance.

    One row per vector and component, numbered from 1.  ``n`` is the number of vectors and
    ``deviation`` the exact sum over dimensions of (n * entry - total) squared, NULL where that
    exceeds 64 bits.  ``explained`` is the component's share of the variance.
    ``identity_error`` is the largest error of the whitened covariance.

    Vectors that are NULL, empty, or hold a NULL, non-finite or huge entry are left out, as are those
    of another length than most.  Directions without variance give no component, so equal
    vectors, or a single one, give no rows; nor does an empty table.  Repeated rows and NULL ids are rows like others.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("embedding"))
    n, sums = _exact_sums(vectors)
    variances, directions = right_singular_vectors(_factor(vectors, n, sums)) if n else (np.zeros(0), np.zeros((0, 0)))
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], RESULT)
    explained = (variances / variances.sum())[:components]
    directions = (directions / np.sqrt(variances / n))[:, :components]
    error = _identity_error(vectors, n, sums, directions)
    count = directions.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, entries in _blocks(batches, len(sums)):
            apart = n * entries - sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.where(fits, (apart * apart).sum(1), 0), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(ids)), count))
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(each),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids)),
                "n": np.full(len(each), n),
                "deviation": deviation.take(each),
                "whitened": ((apart / n) @ directions).ravel(),
                "explained": np.tile(explained, len(ids)),
                "identity_error": np.full(len(each), error),
            })

    return vectors.mapInArrow(project, RESULT)
