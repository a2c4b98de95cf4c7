"""Toxicity scores from a linear-chain conditional random field over the words of a text.

The field tags every word as toxic or not.  Its word weights belong to hashed
beginnings of words, so it also recognises inflected forms it never saw; its
transition weights join neighbouring words to spans.  A chain ends with its
sentence.  The squares of the forward-backward marginals are added up, and a
logistic curve turns the sum into the score of the document.

Training rows carry a label for the whole document only.  Their words are
labelled first: a word of a toxic document is toxic if one of its beginnings
occurs in several toxic documents and is hardly known to the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.hashing import _LOWER, find_words, prefix_hashes, stretch_hashes, text_chunks

# Most labelled documents of either kind that the model is fitted on.
TRAINING_ROWS = 2000
# Bytes of a word's beginning that carry a weight, and the whole word.
BEGINNINGS = (4, 5, 6, 7, 1 << 30)
CELLS = 1 << 20
THRESHOLD = 0.3


class Field(NamedTuple):
    """Weights of the field: per cell, for every word, between labels (from, to), and the logistic curve."""

    cells: np.ndarray
    bias: float
    moves: np.ndarray
    curve: tuple[float, float]


class Words(NamedTuple):
    """The words of several texts: bytes they span, cells of their beginnings, first word of each text and sentence."""

    starts: np.ndarray
    ends: np.ndarray
    cells: np.ndarray
    texts: np.ndarray
    sentences: np.ndarray


def read_words(data: np.ndarray, edges: np.ndarray) -> Words:
    starts, ends, first = find_words(data, edges)
    stops = np.zeros(256, bool)
    stops[list(b".!?")] = True
    last = stops[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    opening = np.zeros(len(starts) + 1, bool)
    opening[1:] = last
    opening[first] = True
    opening[-1] = True
    marks = np.zeros(256, bool)
    marks[list(b".,;:!?")] = True
    trimmed = np.where(marks[data[ends - 1]] & (ends - starts > 1), ends - 1, ends) if len(ends) else ends
    sums = prefix_hashes(_LOWER[data])
    cells = [
        ((stretch_hashes(sums, starts, np.minimum(starts + size, trimmed)) + np.uint64(k)) >> np.uint64(44)).astype(np.int32)
        for k, size in enumerate(BEGINNINGS)
    ]
    return Words(starts, ends, np.array(cells), first, np.flatnonzero(opening))


def marginals(odds: np.ndarray, sentences: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: the marginal probability of the toxic label, and the forward and backward shares behind it.

    ``odds`` weigh label 1 against label 0 for each word, ``moves[i, j]`` a step
    from i to j.  All sentences advance together, longest first.
    """
    lengths = np.diff(sentences)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = sentences[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    forward, backward = np.zeros(len(odds)), np.full(len(odds), 0.5)
    share = np.full(len(begin), 0.5)
    for step, count in enumerate(running):
        at, before = begin[:count] + step, share[:count]
        one = odds[at] * ((before * moves[1, 1] + (1 - before) * moves[0, 1]) if step else 1.0)
        none = (before * moves[1, 0] + (1 - before) * moves[0, 0]) if step else 1.0
        forward[at] = share[:count] = one / (one + none)
    for step in range(len(running) - 2, -1, -1):
        at = begin[: running[step + 1]] + step
        one, none = backward[at + 1] * odds[at + 1], 1 - backward[at + 1]
        toxic, clean = moves[1, 1] * one + moves[1, 0] * none, moves[0, 1] * one + moves[0, 0] * none
        backward[at] = toxic / (toxic + clean)
    both = forward * backward
    return both / (both + (1 - forward) * (1 - backward)), forward, backward


def word_odds(field: Field, words: Words) -> np.ndarray:
    return np.exp(np.clip(field.bias + sum(field.cells[c] for c in words.cells), -30, 30)) if len(words.starts) else np.zeros(0)


def evidence(field: Field, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The marginals of all words, and the sum of their squares per text: many doubtful words make no toxic one."""
    toxic, _, _ = marginals(word_odds(field, words), words.sentences, field.moves)
    total = np.concatenate([[0.0], np.cumsum(toxic**2)])
    return toxic, total[words.texts[1:]] - total[words.texts[:-1]]


def _sentences(texts: Iterable[Words], toxic: np.ndarray) -> list[tuple[np.ndarray, bool]]:
    """The different sentences of single texts, as cells, each with the label of the first text that has it."""
    found: dict[bytes, tuple[np.ndarray, bool]] = {}
    for words, label in zip(texts, toxic, strict=True):
        for start, end in zip(words.sentences[:-1], words.sentences[1:], strict=True):
            found.setdefault(words.cells[-1, start:end].tobytes(), (words.cells[:, start:end], bool(label)))
    return list(found.values())


def _word_labels(sentences: list[tuple[np.ndarray, bool]]) -> list[np.ndarray]:
    """Which words of each sentence are toxic, judged by how many sentences of either kind share their beginnings.

    Counting each sentence once keeps the words of often copied texts from standing out.
    """
    seen, known = np.zeros((2, CELLS)), np.ones(2)
    for cells, toxic in sentences:
        seen[int(toxic), np.unique(cells)] += 1
        known[int(toxic)] += 1
    # So many sentences of toxic texts and no other share a beginning by chance less than once in a million.
    enough = np.log(1e-6) / np.log(known[1] / known.sum())
    marked = (seen[1] >= enough) & (seen[1] / known[1] > 20 * seen[0] / known[0])
    return [marked[cells].any(0) & toxic for cells, toxic in sentences]


def _expected_moves(forward: np.ndarray, backward: np.ndarray, odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each step between labels is expected, summed over all pairs of neighbouring words."""
    before, after = (1 - forward, forward), (1 - backward, backward * odds)
    total = sum(moves[i, j] * before[i] * after[j] for i in (0, 1) for j in (0, 1))
    return np.array([[moves[i, j] * (before[i] / total) @ after[j] for j in (0, 1)] for i in (0, 1)])


def fit_field(texts: pa.Array, toxic: np.ndarray, rounds: int = 60) -> Field:
    """Fit the field to documents and their labels by gradient ascent on the likelihood of the word labels."""
    def single() -> Iterator[Words]:
        return (read_words(data, edges) for _, data, edges in text_chunks(texts, limit=0))

    known = _sentences(single(), toxic)
    cells, target = [sentence for sentence, _ in known], _word_labels(known)
    sentences = np.concatenate([[0], np.cumsum([len(label) for label in target])]).astype(np.int64)
    size = int(sentences[-1])
    field = Field(np.zeros(CELLS), -4.0, np.ones((2, 2)), (0.0, 1.0))
    if size:
        all_cells, goal, edges = np.concatenate(cells, 1), np.concatenate(target).astype(float), sentences
        del known, cells, target
        inner = np.ones(size, bool)
        inner[edges[:-1]] = False
        inner = np.flatnonzero(inner)
        observed = np.bincount((2 * goal[inner - 1] + goal[inner]).astype(int), minlength=4).reshape(2, 2)
        weights, bias, moves = np.zeros(CELLS), -4.0, np.zeros((2, 2))
        squares, bias_square, move_squares = np.full(CELLS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
        for _ in range(rounds):
            odds = np.exp(np.clip(bias + sum(weights[c] for c in all_cells), -30, 30))
            likely, forward, backward = marginals(odds, edges, np.exp(moves))
            error = goal - likely
            slope = sum(np.bincount(c, error, CELLS) for c in all_cells) - 0.1 * weights
            move_slope = observed - _expected_moves(forward[inner - 1], backward[inner], odds[inner], np.exp(moves)) - 0.1 * moves
            squares += slope**2
            bias_square += error.sum() ** 2
            move_squares += move_slope**2
            weights += 0.5 * slope / np.sqrt(squares)
            bias += 0.5 * error.sum() / np.sqrt(bias_square)
            moves += 0.2 * move_slope / np.sqrt(move_squares)
        field = Field(weights, float(bias), np.exp(moves), (0.0, 1.0))
    amounts = np.array([evidence(field, words)[1][0] for words in single()])
    return field._replace(curve=_fit_curve(np.log(amounts + 0.01), toxic))


def _fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve from ``values`` to ``labels``, by Newton's method with a weak prior."""
    inputs, curve = np.stack([np.ones(len(values)), values], 1), np.array([0.0, 1.0])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (labels - likely) - 0.1 * (curve - [0.0, 1.0])
        curve = curve + np.linalg.solve((inputs.T * (likely * (1 - likely))) @ inputs + 0.1 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Field:
    """Fit the field on at most ``max_rows`` toxic and ``max_rows`` other labelled documents that are not held out.

    The rows whose ids hash lowest are taken, with their whole texts.  Rows
    without a label are skipped; without any row the field scores everything alike.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    draw = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("toxic = 1").orderBy(*draw).limit(max_rows).union(known.where("toxic <> 1").orderBy(*draw).limit(max_rows))
    rows = documents.join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") == 1).cast("int").alias("toxic")).dropDuplicates(["text"])
    table = rows.toArrow().combine_chunks()
    if not table.num_rows:
        return Field(np.zeros(CELLS), -4.0, np.ones((2, 2)), (-3.0, 1.0))
    return fit_field(table["text"].combine_chunks(), table["toxic"].to_numpy())


def _spans(words: Words, toxic: np.ndarray, row: int, characters: np.ndarray, start: int) -> list[list[int]]:
    """Stretches of toxic words of one text, as offsets of their first character and past their last."""
    first, last = words.texts[row], words.texts[row + 1]
    found = np.flatnonzero(toxic[first:last] >= 0.5) + first
    groups = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else []
    origin = characters[start]
    return [[int(characters[words.starts[g[0]]] - origin), int(characters[words.ends[g[-1]]] - origin)] for g in groups]


def score(documents: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its score from 0 to 1, the verdict at 0.3, and the character offsets of its toxic spans.

    A NULL, empty or blank text gets the score of a text without toxic words.
    Every row is scored by itself, from its text alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(field))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Field(*shared.value)
        for batch in batches:
            scores, spans = [], []
            for _, data, edges in text_chunks(batch.column(1)):
                words = read_words(data, edges)
                toxic, amounts = evidence(model, words)
                offset, slope = model.curve
                scores.append(1 / (1 + np.exp(-(offset + slope * np.log(amounts + 0.01)))))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                hit = np.zeros(len(amounts), bool)
                hit[np.searchsorted(words.texts, np.flatnonzero(toxic >= 0.5), "right") - 1] = True
                spans += [_spans(words, toxic, row, characters, edges[row]) if hit[row] else [] for row in range(len(hit))]
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values), pa.array((values >= THRESHOLD).astype(np.int32)),
                 pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "score", "predicted", "spans"],
            )

    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        tag, "doc_id long, score double, predicted int, spans array<array<int>>"
    )
