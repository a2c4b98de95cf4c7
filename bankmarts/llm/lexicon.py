"""A word list with an output per word, as a minimal automaton that lives in one flat array.

Words that begin alike share their first states, and words that end alike share their last.
Every arc carries a number, and the numbers along a word's path add up to the word's place
in the sorted list, which leads to its output: a short list of ids.  The array can be stored as a
file and mapped into memory by every process of a machine, which then share one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# State 0 is where every lookup of an unknown word ends.
NOWHERE = 0

State = tuple[bool, tuple[tuple[int, int], ...]]


def _minimal_states(words: Sequence[bytes]) -> tuple[list[State], int]:
    """The states of the smallest automaton for sorted, different words, and its first state.

    The last word's path stays open; what a new word doesn't share with it is closed, and equal
    closed states become one.
    """
    known: dict[State, int] = {(False, ()): NOWHERE}
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        for at in range(len(path) - 1, depth, -1):
            final, arcs = path.pop()
            path[-1][1].append((last[at - 1], known.setdefault((final, tuple(arcs)), len(known))))

    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    close(0)
    first = known.setdefault((path[0][0], tuple(path[0][1])), len(known))
    return list(known), first


def compile_words(words: Sequence[bytes], outputs: Sequence[Sequence[int]]) -> np.ndarray:
    """The automaton of sorted, different, non-empty words and their outputs, as one array of 32-bit numbers.

    Arcs lie in one table, at their state's base plus their byte; the bases are chosen so that arcs of
    different states interleave without touching.
    """
    states, first = _minimal_states(words)
    below = np.zeros(len(states), np.int64)
    for k, (final, arcs) in enumerate(states):  # a state is numbered after those it leads to
        below[k] = final + sum(below[target] for _, target in arcs)
    base = np.zeros(len(states), np.int32)
    used, arcs_of, size, slot = bytearray(1024), {}, 0, 0
    for k in sorted(range(len(states)), key=lambda k: -len(states[k][1])):
        final, arcs = states[k]
        if not arcs:
            break
        # States of the same size go on from the last one's place; smaller ones fill the gaps from the start.
        slot, size = slot if size == len(arcs) else 0, len(arcs)
        slot = used.find(0, max(slot, arcs[0][0]))
        while any(used[slot - arcs[0][0] + byte] for byte, _ in arcs):
            slot = used.find(0, slot + 1)
        base[k], passed = slot - arcs[0][0], int(final)
        for byte, target in arcs:
            used[base[k] + byte] = 1
            arcs_of[base[k] + byte] = (k, target, passed)
            passed += below[target]
        used.extend(bytes(max(0, int(base[k]) + 1024 - len(used))))
    table = np.zeros((3, len(used)), np.int32)
    table[0] = -1
    table[:, list(arcs_of)] = np.array(list(arcs_of.values()), np.int32).reshape(-1, 3).T
    ends = np.cumsum([0, *map(len, outputs)])
    return np.concatenate([
        [len(states), first, len(used), len(words)], base, [final for final, _ in states], table.ravel(), ends,
        [x for output in outputs for x in output],
    ]).astype(np.int32)


class Lexicon:
    """Lookups in an array made by :func:`compile_words`."""

    def __init__(self, array: np.ndarray):
        states, self.first, slots, words = map(int, array[:4])
        cuts = np.cumsum([4, states, states, slots, slots, slots, words + 1])
        self.base, self.final, self.owner, self.target, self.passed, self.ends, self.outputs = (
            array[a:b] for a, b in zip(cuts, [*cuts[1:], len(array)], strict=True)
        )

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The place in the word list of each stretch of ``data``, or -1; all stretches move on together."""
        state, place = np.full(len(starts), self.first, np.int32), np.zeros(len(starts), np.int32)
        moving, at = np.flatnonzero(lengths > 0), 0
        while len(moving):
            now = state[moving]
            slot = self.base[now] + data[starts[moving] + at]
            owned = self.owner[slot] == now
            state[moving] = np.where(owned, self.target[slot], NOWHERE)
            place[moving] += self.passed[slot]
            at += 1
            moving = moving[owned & (lengths[moving] > at)]
        return np.where(self.final[state] == 1, place, -1)
