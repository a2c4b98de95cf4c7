"""Whitening against a dense eigenvalue decomposition and exact Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bankmarts.llm import singular, whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _reference(vectors: list[list[float]]):
    entries = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(entries), [sum(column) for column in zip(*entries, strict=True)]
    deviation = [sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in entries]
    centred = np.array([[(n * x - s) / n for x, s in zip(row, sums, strict=True)] for row in entries])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)
    return deviation, centred @ directions[:, order], values[order]


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 12)) * np.linspace(0.2, 3, 12) + 0.3).tolist()
    odd = [None, [], [None, *good[0][1:]], [math.nan] * 12, [math.inf, *good[0][1:]], [1.0, 2.0], [1e20] * 12]
    rows = [(i, v, "x") for i, v in enumerate(good + good[:1])] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(40)
    got = whitening.whiten(frame, components=8).toPandas()
    deviation, projected, values = _reference(good + good[:1])
    assert len(got) == 301 * 8 and set(got["n"]) == {301}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = projected[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs(np.sum(table * expected, 0)), 301)
    assert got.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index().tolist() == deviation
    shares = got.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[:8] / values.sum())
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whiten(frame).count() == 0


def test_direction_without_variance_is_left_out(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [a, a, 7.0, b], "x") for i, (a, b) in enumerate(rng.standard_normal((50, 2)).tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert sorted(got["component"].unique()) == [1, 2] and got["identity_error"][0] < 1e-9


RANDOM = np.random.default_rng(7)


@pytest.mark.parametrize("matrix", [
    RANDOM.standard_normal((40, 40)),
    np.linalg.qr(RANDOM.standard_normal((90, 20)) * 10.0 ** np.linspace(0, -8, 20))[1],
    np.linalg.qr(np.repeat(RANDOM.standard_normal((30, 3)), 3, axis=1))[1],
    np.diag([3.0, 2.0, 2.0, 1.0, 0.0]),
    np.eye(6), np.ones((5, 5)), np.zeros((3, 3)), np.array([[2.0]]),
], ids=["random", "graded", "repeated columns", "diagonal", "identity", "ones", "zero", "single"])
def test_singular_values_and_vectors(matrix):
    values, vectors = singular.right_singular_vectors(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == np.linalg.matrix_rank(matrix)
    assert np.allclose(values, expected[: len(values)], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * expected.max())
