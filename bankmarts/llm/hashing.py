"""Hashes of many texts at once, computed with numpy on the UTF-8 bytes of an Arrow column.

A polynomial hash modulo 2**64 is summed once along the bytes; the hash of any
stretch of them is then one subtraction and one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
# Bytes hashed together; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


_POWERS: dict[int, np.ndarray] = {}


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the base, or of its inverse."""
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full(max(CHUNK_BYTES + 1, count), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes: first row, their bytes, and where each starts (and the last ends).

    A NULL text has no bytes.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    edges = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, raw[edges[first]: edges[last]], edges[first: last + 1] - edges[first]
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences, scaled, are the hashes of stretches."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal bytes give equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def find_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the number of the first word of each text (and one past the last)."""
    inside = ~_BLANK[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    joints = edges[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    begin[joints] = inside[joints]
    end[joints - 1] = inside[joints - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, edges)


def word_hashes(data: np.ndarray, edges: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, in order, and the number of the first word of each text (and one past the last).

    With ``lower``, the letters A-Z count as a-z.
    """
    starts, ends, first = find_words(data, edges)
    return stretch_hashes(prefix_hashes(_LOWER[data] if lower else data), starts, ends), first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive words, from the words' hashes."""
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(BASE) + words[k: k + count])
    return total
