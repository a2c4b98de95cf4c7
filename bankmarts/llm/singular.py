"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal.  The differential quotient-difference
algorithm with shifts (dqds) then finds the squares of the singular values without ever
subtracting large numbers, so small ones keep their digits.  Each vector comes from a twisted
factorisation: the tridiagonal matrix less its eigenvalue is factored from the top and from the
bottom, and the two halves are joined where their meeting pivot is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues closer than this, relative to their size, share a subspace; its vectors are found together.
CLOSE = 1e-8


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right reflections ``v`` with ``matrix = u @ bidiagonal @ v.T``."""
    work, size = np.array(matrix, float), matrix.shape[1]
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0 or len(x) == 1:
            return None
        v = x / norm
        v[0] += np.copysign(1.0, v[0])
        return v / np.linalg.norm(v)

    for k in range(size):
        if (v := reflector(work[k:, k])) is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < size - 1 and (v := reflector(work[k, k + 1:])) is not None:
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the factors of the swapped product less ``shift``, and the remainders on the way."""
    new_q, new_e, rest, d = [], [], [], q[0] - shift
    for k, link in enumerate(e):
        rest.append(d)
        pivot = d + link
        ratio = q[k + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(link * ratio)
        d = d * ratio - shift if pivot else q[k + 1] - shift
    return [*new_q, d], new_e, [*rest, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    The shift of each step is a lower bound on the smallest value left (Newton's step for the
    characteristic polynomial), so no remainder turns negative but by rounding.
    """
    found, blocks = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while True:
            small = [k for k, link in enumerate(e) if link <= EPS * EPS * (moved + q[k]) or link <= EPS * min(q[k], q[k + 1]) * EPS]
            if small or len(q) == 1:
                break
            if e[-1] <= EPS * (moved + q[-1]) * 0.25 and q[-1] <= EPS * q[-2]:
                small = [len(e) - 1]
                break
            q, e, rest = _transform(q, e, 0.0)
            least = min(rest)
            shift = 0.0 if least <= 0 else (1 - 4 * EPS * len(q)) / sum(1 / x for x in rest)
            if shift > EPS * moved:
                next_q, next_e, rest = _transform(q, e, shift)
                if min(rest) >= 0:
                    q, e, moved = next_q, next_e, moved + shift
        if len(q) == 1:
            found.append(moved + max(q[0], 0.0))
            continue
        start = 0
        for k in [*small, len(e)]:
            blocks.append((q[start: k + 1], e[start:k], moved))
            start = k + 1
    return np.sort(np.array(found))[::-1]


def _twisted_vector(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """A vector of the product with pivots ``d`` and links ``low``, and how far ``value`` was off."""
    size, tiny = len(d), np.finfo(float).tiny / EPS
    s, p = np.empty(size), np.empty(size)
    down, up = np.empty(size), np.empty(size)
    s[0] = -value
    for k in range(size - 1):
        pivot = s[k] + d[k] or tiny
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(size - 2, -1, -1):
        pivot = d[k] * low[k] ** 2 + p[k + 1] or tiny
        up[k] = low[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    meeting = s + p + value
    twist = int(np.argmin(np.abs(np.where(np.isfinite(meeting), meeting, np.inf))))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -up[k] * vector[k]
    norm = vector @ vector
    return vector / np.sqrt(norm), float(meeting[twist] / norm)


def _subspace(product: np.ndarray, value: float, count: int) -> np.ndarray:
    """An orthonormal basis for ``count`` values that are as good as equal, by inverse iteration."""
    size = len(product)
    shifted = product - (value + 64 * EPS * np.abs(product).max()) * np.eye(size)
    basis = np.random.default_rng(0).standard_normal((size, count))
    for _ in range(4):
        basis = np.linalg.qr(np.linalg.solve(shifted, basis))[0]
    return basis


def right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and their right vectors as columns.

    Values that rounding alone can produce are left out: a matrix of rank r has r of them.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    values, size = squared_singular_values(diagonal, upper), len(diagonal)
    values = values[values > 10 * (size * EPS) ** 2 * values.max(initial=0.0)]
    product = np.diag(diagonal**2) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    product[range(1, size), range(1, size)] += upper**2
    largest = np.abs(diagonal).max(initial=0.0)
    whole = bool(np.all(np.abs(diagonal[:-1]) > EPS * largest) and np.all(np.abs(upper) > EPS * largest))
    vectors, start = np.zeros((size, len(values))), 0
    while start < len(values):
        end = start + 1
        while end < len(values) and values[end - 1] - values[end] <= CLOSE * values[end - 1]:
            end += 1
        if end == start + 1 and whole:
            vectors[:, start] = _refined_vector(diagonal**2, upper / diagonal[:-1], values[start])
        else:
            vectors[:, start:end] = _subspace(product, values[start:end].mean(), end - start)
        start = end
    return values, right @ vectors


def _refined_vector(d: np.ndarray, low: np.ndarray, value: float) -> np.ndarray:
    """The vector of one value, which is corrected while that still moves it."""
    for _ in range(3):
        vector, off = _twisted_vector(d, low, value)
        if not 2 * EPS * value < abs(off) < CLOSE * value:
            break
        value += off
    return vector
