"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points, the pivots, in
order.  Close vectors see nearly the same pivots first, so candidates are read
from inverted lists and must share at least two pivots; then the exact cosine decides.
The denser the vectors lie, the fewer pivots are used, until a sample of true links shares enough of them.

A large group of almost equal vectors would fill one list with pairs.  Vectors
with the same description that lie within half the allowed angle of their
leader are all linked with each other, whatever their number.  They enter the lists as
one cluster, and only clusters on the verge of the allowed angle are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.operators.components import connected_components
from bankmarts.session import checkpoint_dir

# Pivots grow with the root of the number of vectors, up to a table of a few MB on every executor.
PIVOTS_PER_ROOT = 4
MAX_PIVOTS = 8192
# For vectors that point everywhere; those that lean one way have closer pivots.
MAX_PIVOT_COSINE = 0.8
NEAREST = 8
# Vectors with a linked one each, which show whether the pivots serve, and the share of these links to find.
PROBES = 1024
MIN_RECALL = 0.99


def _normalised(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, size, unit)`` of the vectors that can link: no NULL or non-finite component, not all zero."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = [], []
            for row, values in enumerate(batch.column(2).to_pylist()):
                vector = np.array([math.nan if x is None else x for x in values], np.float64)
                top = np.abs(vector).max() if len(vector) else 0.0
                if np.isfinite(top) and top > 0:
                    vector = vector / top
                    kept.append(row)
                    units.append(vector / np.linalg.norm(vector))
            sizes = pa.array([len(u) for u in units], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["vec_id", "label"]).take(pa.array(kept, pa.int64())).columns, sizes, pa.array(units, pa.list_(pa.float64()))],
                ["vec_id", "label", "size", "unit"],
            )

    usable = vectors.where("label IS NOT NULL AND vector IS NOT NULL")
    label = vectors.schema["label"].dataType.simpleString()
    return usable.mapInArrow(scale, f"vec_id long, label {label}, size int, unit array<double>")


def _matrix(units: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns, shorter ones filled up with zeros."""
    rows = np.zeros((len(units), width))
    for row, unit in enumerate(units):
        rows[row, : len(unit)] = unit[:width]
    return rows


def _partners(vectors: DataFrame, ids: np.ndarray, sizes: np.ndarray, probes: np.ndarray, min_cosine: float) -> dict[int, np.ndarray]:
    """For each probe, by its row: one of the vectors of the whole table that it links with, drawn by hash.

    Linked vectors are rare in a large table, so a sample of vectors alone would hold none of them.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((ids, sizes, probes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_sizes, points = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, PROBES):
                batch = whole.slice(start, PROBES)
                units = _matrix([u.values.to_numpy() for u in batch["unit"]], points.shape[1])
                linked = (points @ units.T >= min_cosine) & (own_sizes[:, None] == batch["size"].to_numpy())
                linked &= own[:, None] != batch["vec_id"].to_numpy()
                draws = batch["draw"].to_numpy()
                first = np.where(linked, draws, np.iinfo(np.int64).max).argmin(1)
                probe = np.flatnonzero(linked.any(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(probe, pa.int64()), pa.array(draws[first[probe]]), batch["unit"].take(pa.array(first[probe]))],
                    ["probe", "draw", "unit"],
                )

    found = vectors.select("vec_id", "size", "unit", F.xxhash64("vec_id").alias("draw")).mapInArrow(
        search, "probe long, draw long, unit array<double>"
    )
    return {r.probe: np.array(r.unit) for r in found.groupBy("probe").agg(F.min_by("unit", "draw").alias("unit")).collect()}


def _recall(pivots: np.ndarray, left: np.ndarray, right: np.ndarray) -> float:
    """The share of the links between rows of ``left`` and ``right`` whose ends have two of their nearest pivots in common."""
    if not len(left):
        return 1.0

    def near(ends: np.ndarray) -> np.ndarray:
        nearest = np.argpartition(-(ends @ pivots.T), min(NEAREST, len(pivots)) - 1, axis=1)[:, :NEAREST]
        seen = np.zeros((len(ends), len(pivots)), bool)
        np.put_along_axis(seen, nearest, True, axis=1)
        return seen

    return float(((near(left) & near(right)).sum(1) >= 2).mean())


def _pivots(vectors: DataFrame, min_cosine: float) -> np.ndarray:
    """The pivots: the vectors whose ids hash lowest, without those close to an earlier one, which would tell nothing new.

    Close is meant relative to how close the vectors lie in general.
    """
    count = min(MAX_PIVOTS, max(NEAREST, math.ceil(PIVOTS_PER_ROOT * math.sqrt(vectors.count()))))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count + PROBES).select("vec_id", "size", "unit").collect()
    sample = _matrix([np.array(r.unit) for r in chosen], max((r.size for r in chosen), default=0))
    pivots, probes = sample[:count], sample[count:]
    some = pivots[:PROBES]
    usual = max(0.0, float(np.quantile((some @ some.T)[np.triu_indices(len(some), 1)], 0.25))) if len(some) > 1 else 0.0
    most = 1 - (1 - MAX_PIVOT_COSINE) * (1 - usual)
    apart: list[int] = []
    for row in range(len(pivots)):
        if not apart or (pivots[apart] @ pivots[row]).max() < most:
            apart.append(row)
    if len(apart) < NEAREST:
        apart += [row for row in range(len(pivots)) if row not in apart][: NEAREST - len(apart)]
    pivots = pivots[apart]
    ids, sizes = (np.array([getattr(r, name) for r in chosen[count:]], np.int64) for name in ("vec_id", "size"))
    partners = _partners(vectors, ids, sizes, probes, min_cosine) if len(probes) else {}
    left = probes[list(partners)]
    right = _matrix(list(partners.values()), sample.shape[1])
    while len(pivots) > NEAREST and _recall(pivots, left, right) < MIN_RECALL:
        pivots = pivots[: max(NEAREST, len(pivots) // 2)]
    return pivots


def _described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with ``nearest``: the numbers of their nearest pivots, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        for batch in batches:
            orders = []
            for unit in batch.column("unit"):
                unit = unit.values.to_numpy()[: points.shape[1]]
                near = points[:, : len(unit)] @ unit
                top = np.argpartition(-near, min(NEAREST, len(near)) - 1)[:NEAREST]
                orders.append(top[np.argsort(-near[top], kind="stable")].astype(np.int32))
            yield batch.append_column("nearest", pa.array(orders, pa.list_(pa.int32())))

    return vectors.mapInArrow(describe, f"{_ddl(vectors)}, nearest array<int>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _with_angle(pairs: DataFrame) -> DataFrame:
    """The pairs with the angle between ``u`` and ``v`` and their cosine, without the vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dots = [float(u.values.to_numpy() @ v.values.to_numpy()) for u, v in zip(batch["u"], batch["v"], strict=True)]
            cosine = np.clip(np.array(dots, np.float64), -1, 1)
            out = batch.drop_columns(["u", "v"])
            yield out.append_column("cosine", pa.array(cosine)).append_column("angle", pa.array(np.arccos(cosine)))

    return pairs.mapInArrow(measure, f"{_ddl(pairs.drop('u', 'v'))}, cosine double, angle double")


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Per vector: how many others it is linked with, its component, and whether it is the one to keep.

    Vectors are linked when their labels are equal and their cosine is at
    least ``min_cosine``.  Vectors with a NULL label, of length zero, or NULL or
    non-finite anywhere link with nothing, nor do vectors of different sizes.  ``component_id`` is the
    smallest id reachable by links.  Ids are expected to be unique; repeated rows count as
    further vectors.  An empty table gives an empty result.
    """
    checkpoint_dir(vectors.sparkSession)
    limit, margin = math.acos(min_cosine), 1e-9
    vectors = vectors.select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    units = _normalised(vectors).checkpoint()
    described = _described(units, _pivots(units, min_cosine)).checkpoint()

    # A cluster holds the vectors of one description within half the angle of its leader.
    alike = ["label", "size", "nearest"]
    leaders = described.groupBy(*alike).agg(F.min(F.struct("vec_id", "unit")).alias("leader"))
    placed = _with_angle(
        described.join(leaders, alike).select("vec_id", F.col("leader.vec_id").alias("leader"), F.col("unit").alias("u"), F.col("leader.unit").alias("v"))
    )
    close = F.col("angle") <= limit / 2 - margin
    members = placed.select(
        "vec_id", F.when(close, F.col("leader")).otherwise(F.col("vec_id")).alias("cluster"),
        F.when(close & (F.col("vec_id") != F.col("leader")), F.col("angle")).otherwise(0.0).alias("angle"),
    ).checkpoint()
    clusters = members.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).join(
        described.withColumnRenamed("vec_id", "cluster").dropDuplicates(["cluster"]), "cluster"
    ).checkpoint()

    # Inverted lists by pairs of pivots.
    pairs_of_pivots = F.expr("filter(flatten(transform(nearest, p -> transform(nearest, q -> struct(p, q)))), x -> x.p < x.q)")
    lists = clusters.select("cluster", "label", "size", F.explode(pairs_of_pivots).alias("pivots"))
    other = lists.withColumnRenamed("cluster", "other")
    candidates = lists.join(other, ["label", "size", "pivots"]).where("cluster < other").select("cluster", "other").distinct()
    left = clusters.select("cluster", "n", "radius", F.col("unit").alias("u"))
    right = clusters.select(F.col("cluster").alias("other"), F.col("n").alias("other_n"), F.col("radius").alias("other_radius"), F.col("unit").alias("v"))
    near = _with_angle(candidates.join(left, "cluster").join(right, "other"))
    near = near.withColumn("reach", F.col("radius") + F.col("other_radius")).where(F.col("angle") - F.col("reach") <= limit + margin).checkpoint()
    single = F.col("reach") == 0
    whole = near.where(F.when(single, F.col("cosine") >= min_cosine).otherwise(F.col("angle") + F.col("reach") <= limit - margin))
    verge = near.where(~single & (F.col("angle") + F.col("reach") > limit - margin))

    own = members.select("vec_id", "cluster").join(units.select("vec_id", "unit"), "vec_id")
    mixed = _with_angle(
        verge.select("cluster", "other")
        .join(own.toDF("a", "cluster", "u"), "cluster")
        .join(own.toDF("b", "other", "v"), "other")
        .select("a", "b", "u", "v")
    ).where(F.col("cosine") >= min_cosine).select("a", "b").checkpoint()

    counts = (
        whole.select("cluster", F.col("other_n").alias("n"))
        .union(whole.select("other", "n"))
        .union(clusters.select("cluster", F.col("n") - 1))
        .groupBy("cluster").agg(F.sum("n").alias("n"))
        .join(members.select("vec_id", "cluster"), "cluster").select("vec_id", "n")
        .union(mixed.select("a", F.lit(1).cast("long"))).union(mixed.select("b", F.lit(1).cast("long")))
        .groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    )
    links = members.select("vec_id", "cluster").union(whole.select("cluster", "other")).union(mixed).toDF("a", "b")
    found = connected_components(links).toDF("vec_id", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
