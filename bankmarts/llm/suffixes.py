"""Suffix arrays by induced sorting, with every step done on whole numpy arrays."""

from __future__ import annotations

import numpy as np

from bankmarts.llm.hashing import prefix_hashes, stretch_hashes

# Bytes, and the end of the text.
LETTERS = 257


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the last one is)."""
    step = np.sign(np.diff(text))
    places = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(places[::-1])[::-1]
    return np.append(np.append(step, 1)[following] > 0, True)


def _spread(order: np.ndarray, text: np.ndarray, found: np.ndarray, heads: np.ndarray, way: int) -> None:
    """Put suffixes into their letters' buckets, in the order given, from the heads on."""
    letters = text[found]
    by_letter = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=len(heads))
    rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[heads[letters[by_letter]] + way * rank] = found[by_letter]
    heads += way * counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes sorted, from the leftmost smaller ones in ``seeds``, which are sorted already."""
    sizes = np.bincount(text, minlength=LETTERS)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    order = np.full(len(text), -1)
    seeds_of = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, LETTERS)))
    letters = np.flatnonzero(sizes)

    heads = starts.copy()
    for letter in letters:
        # Larger suffixes of this letter can bring in others of the same letter.
        done = starts[letter]
        while done < heads[letter]:
            part, done = order[done: heads[letter]], heads[letter]
            before = part[part > 0] - 1
            _spread(order, text, before[~smaller[before]], heads, 1)
        before = seeds_of[letter]
        before = before[before > 0] - 1
        _spread(order, text, before, heads, 1)

    order[0] = len(text) - 1
    larger_stops, heads = heads, stops - 1
    for letter in letters[::-1]:
        done = stops[letter] - 1
        while done > heads[letter]:
            part, done = order[heads[letter] + 1: done + 1][::-1], heads[letter]
            before = part[part > 0] - 1
            _spread(order, text, before[smaller[before]], heads, -1)
        part = order[starts[letter]: larger_stops[letter]][::-1]
        before = part[part > 0] - 1
        _spread(order, text, before[smaller[before]], heads, -1)
    return order


def _ranked(names: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of names in order, by doubling the length that is compared."""
    names, length = np.unique(names, return_inverse=True)[1], 1
    while True:
        later = np.zeros(len(names), np.int64)
        later[: len(names) - length] = names[length:] + 1
        pairs = names * (len(names) + 2) + later
        order = np.argsort(pairs, kind="stable")
        names = np.empty(len(names), np.int64)
        names[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
        length *= 2
        if length >= len(names) or names.max() == len(names) - 1:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of bytes in order; the last byte must be 0.  It ends the text, and the empty rest comes first.

    The leftmost smaller suffixes are sorted first, by their substrings up to
    the next one; where these repeat, the sequence of their names is sorted in turn.
    All other suffixes follow from them.
    """
    hashes = prefix_hashes(text)
    text = text.astype(np.int16) + 1
    text[-1] = 0
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
        order = _induce(text, smaller, by_letter)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        substrings = order[is_leftmost[order]]
        ends = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, substrings)]
        content = stretch_hashes(hashes, substrings, ends)
        names = np.empty(len(text), np.int64)
        names[substrings] = np.cumsum(np.append(True, content[1:] != content[:-1]))
        leftmost = leftmost[_ranked(names[leftmost])]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per suffix, in text order: the suffix before it in sorted order (-1: none), and the length both share.

    One suffix shares at most one byte less than the suffix before it in the text
    does.  Only where the preceding bytes differ is a length measured; the others follow.
    """
    previous = np.empty(len(text), np.int64)
    previous[order] = np.append(-1, order[:-1])
    places = np.arange(len(text))
    follows = (places > 0) & (previous > 0)
    follows[follows] = text[places[follows] - 1] == text[previous[follows] - 1]
    measured = np.flatnonzero(~follows & (previous >= 0))
    other, sums = previous[measured], prefix_hashes(text)
    room = len(text) - np.maximum(measured, other)
    shared, highest = np.zeros(len(measured), np.int64), np.full(len(measured), 3)

    def agree(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        here, there = measured[rows], other[rows]
        return stretch_hashes(sums, here, here + length) == stretch_hashes(sums, there, there + length)

    # The highest power of two that is shared, then the lower ones.
    rows, bit = np.flatnonzero(room >= 16), 4
    while len(rows := rows[agree(rows, np.full(len(rows), 1 << bit))]):
        highest[rows], bit = bit, bit + 1
        rows = rows[room[rows] >= 1 << bit]
    for bit in range(bit, -1, -1):
        rows = np.flatnonzero((highest >= bit) & (shared + (1 << bit) <= room))
        rows = rows[agree(rows, shared[rows] + (1 << bit))]
        shared[rows] += 1 << bit
    reach = np.zeros(len(text), np.int64)
    reach[measured] = measured + shared
    last = np.maximum.accumulate(np.where(follows, 0, places))
    return previous, np.maximum(reach[last] - places, 0)
