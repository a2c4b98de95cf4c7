"""Language-model scores by masked pseudo-likelihood.

A small network sees two words to either side of a masked word and predicts
it; a document's score is the sum of the log-probabilities of all its words.
The network is trained here, on the corpus itself, in numpy: every task starts
a round with the shared weights, improves them on its own part of the corpus,
and the results are averaged, weighted by the words seen, in a tree of partial sums.

The most frequent words have tokens of their own; all others share tokens by
their first letters.  A token is predicted in two steps, first its group of 32,
then its place in the group.  A word that shares its token has a third factor, its own share of
the token's occurrences.  These counts are a distributed table of all different words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.hashing import _LOWER, find_words, prefix_hashes, stretch_hashes, text_chunks
from bankmarts.session import checkpoint_dir

SIDE = 32
TOKENS = SIDE * SIDE
FREQUENT = TOKENS // 2
HIDDEN = 16
AROUND = (-2, -1, 1, 2)
# The rounds take turns at masking: each word is masked in one of them, and serves as context in all.
ROUNDS = 2
BATCH = 4096

SHAPES = [(len(AROUND), TOKENS + 1, HIDDEN), (HIDDEN,), (HIDDEN, SIDE), (SIDE,), (SIDE, HIDDEN), (HIDDEN, SIDE), (SIDE,)]


def word_keys(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its hash, and the token it has unless it is frequent; and the first word of each text."""
    starts, ends, first = find_words(data, edges)
    sums = prefix_hashes(_LOWER[data])
    whole, opening = stretch_hashes(sums, starts, ends), stretch_hashes(sums, starts, np.minimum(starts + 3, ends))
    return whole.view(np.int64), FREQUENT + (opening >> np.uint64(48)).astype(np.int64) % (TOKENS - FREQUENT), first


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, token, n)``: how often each word occurs in all documents, and its shared token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, edges in text_chunks(batch.column(0)):
                words, tokens, _ = word_keys(data, edges)
                found, place, counts = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(tokens[place]), pa.array(counts)], ["word", "token", "n"])

    counted = documents.select("text").mapInArrow(count, "word long, token long, n long")
    return counted.groupBy("word").agg(F.min("token").alias("token"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> np.ndarray:
    """The words with tokens of their own, in the order of these tokens."""
    return np.array([r.word for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()], np.int64)


def shares(counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(word, share)``: the log-probability of each word that shares its token, given the token."""
    others = counts.where(~F.col("word").isin(frequent.tolist()))
    totals = others.groupBy("token").agg(F.sum("n").alias("total"))
    return others.join(F.broadcast(totals), "token").select("word", F.log(F.col("n") / F.col("total")).alias("share"))


def masked_words(data: np.ndarray, edges: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The token of each word, the tokens around it (``TOKENS`` beyond the text), the first word of each text, and the words."""
    words, ids, first = word_keys(data, edges)
    order = np.argsort(frequent)
    nearest = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(frequent) - 1)]
    ids = np.where(frequent[nearest] == words, nearest, ids)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    context = np.full((len(ids), len(AROUND)), TOKENS)
    for column, step in enumerate(AROUND):
        near, far = (slice(step, None), slice(None, -step)) if step > 0 else (slice(None, step), slice(-step, None))
        same = text[near] == text[far]
        context[far, column] = np.where(same, ids[near], TOKENS)
    return ids, context, first, words


def unpacked(weights: np.ndarray) -> list[np.ndarray]:
    """The layers that a flat vector of weights holds, as views."""
    ends = np.cumsum([math.prod(s) for s in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), SHAPES, strict=True)]


def initial_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.1, sum(math.prod(s) for s in SHAPES)).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def log_probabilities(layers: list[np.ndarray], ids: np.ndarray, context: np.ndarray, slopes: list[np.ndarray] | None = None) -> np.ndarray:
    """The log-probability of each masked word; with ``slopes``, those receive the mean gradient."""
    words, shift, to_group, group_bias, groups, to_place, place_bias = layers
    group, place, rows = ids // SIDE, ids % SIDE, np.arange(len(ids))
    hidden = np.tanh(sum(words[k][context[:, k]] for k in range(len(AROUND))) + shift)
    informed = hidden + groups[group]
    by_group, by_place = _log_softmax(hidden @ to_group + group_bias), _log_softmax(informed @ to_place + place_bias)
    if slopes is not None:
        count = np.float32(len(ids))
        wrong_group, wrong_place = -np.exp(by_group) / count, -np.exp(by_place) / count
        wrong_group[rows, group] += 1 / count
        wrong_place[rows, place] += 1 / count
        back = wrong_place @ to_place.T
        member = np.zeros((len(ids), SIDE), np.float32)
        member[rows, group] = 1
        inner = (wrong_group @ to_group.T + back) * (1 - hidden**2)
        for slope, value in zip(slopes[1:], (inner.sum(0), hidden.T @ wrong_group, wrong_group.sum(0), member.T @ back, informed.T @ wrong_place, wrong_place.sum(0)), strict=True):
            slope[...] = value
        slopes[0][...] = 0
        for k in range(len(AROUND)):
            order = np.argsort(context[:, k], kind="stable")
            near = context[order, k]
            heads = np.flatnonzero(np.diff(near, prepend=-1))
            slopes[0][k, near[heads]] = np.add.reduceat(inner[order], heads)
    return by_group[rows, group] + by_place[rows, place]


def train(documents: DataFrame, frequent: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Train the network to predict every word of all documents; the weights come as one flat vector."""
    weights, context = initial_weights(), documents.sparkSession.sparkContext
    for turn in range(rounds):
        shared = context.broadcast((weights, frequent))

        def improve(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            own, table = shared.value[0].copy(), shared.value[1]
            slope, squares, seen = np.zeros_like(own), np.full_like(own, 1e-8), 0
            waiting: list[tuple[np.ndarray, np.ndarray]] = []

            def learn() -> None:
                nonlocal seen
                ids, around = (np.concatenate(part) for part in zip(*waiting, strict=True))
                waiting.clear()
                for start in range(0, len(ids), BATCH):
                    log_probabilities(unpacked(own), ids[start: start + BATCH], around[start: start + BATCH], unpacked(slope))
                    np.add(squares, slope * slope, out=squares)
                    np.add(own, 0.1 / (turn + 1) * slope / np.sqrt(squares), out=own)
                seen += len(ids)

            for batch in batches:
                for _, data, edges in text_chunks(batch.column(0)):
                    ids, around, _, _ = masked_words(data, edges, table)
                    waiting.append((ids[turn::rounds], around[turn::rounds]))
                    if sum(len(w[0]) for w in waiting) >= BATCH:
                        learn()
            if any(len(w[0]) for w in waiting):
                learn()
            if seen:
                yield _sum_row(own.astype(np.float64) * seen, seen)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0.0, 0
            for batch in batches:
                for values, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    total, seen = total + np.frombuffer(values, np.float32).astype(np.float64) * count, seen + count
            if seen:
                yield _sum_row(total, seen)

        schema = "weights binary, seen long"
        parts = documents.select("text").mapInArrow(improve, schema)
        branches = max(1, math.isqrt(documents.rdd.getNumPartitions()))
        sums = parts.repartition(branches).mapInArrow(add, schema)
        total, seen = np.zeros(len(weights)), 0
        for row in sums.toLocalIterator():
            total, seen = total + np.frombuffer(row.weights, np.float32).astype(np.float64) * row.seen, seen + row.seen
        if seen:
            weights = (total / seen).astype(np.float32)
    return weights


def _sum_row(total: np.ndarray, seen: int) -> pa.RecordBatch:
    """Weights, as the mean over the words they were trained on, and the number of these words."""
    return pa.RecordBatch.from_arrays([pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def score(documents: DataFrame, rounds: int = ROUNDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its words, the sum of their conditional log-probabilities, and the mean.

    The model is trained on the same documents first.  A NULL, empty or blank text has no
    words, a sum of 0 and no mean.  Each row is scored by itself.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    counts = count_words(documents).checkpoint()
    frequent = frequent_words(counts)
    shared = documents.sparkSession.sparkContext.broadcast((train(documents, frequent, rounds), frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layers, table = unpacked(shared.value[0]), shared.value[1]
        for batch in batches:
            sizes, sums, others = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
            ends = [np.zeros(1, np.int64)]
            for _, data, edges in text_chunks(batch.column(1)):
                ids, around, first, words = masked_words(data, edges, table)
                found = [log_probabilities(layers, ids[k: k + BATCH], around[k: k + BATCH]) for k in range(0, len(ids), BATCH)]
                total = np.concatenate([[0.0], np.cumsum(np.concatenate(found), dtype=np.float64)]) if found else np.zeros(1)
                sizes.append(np.diff(first))
                sums.append(np.diff(total[first]))
                places = np.flatnonzero(ids >= FREQUENT)
                ends.append(ends[-1][-1] + np.searchsorted(places, first[1:]))
                others.append(words[places])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(others)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums)), lists], ["doc_id", "n_words", "by_token", "others"]
            )

    scored = documents.mapInArrow(run, "doc_id long, n_words long, by_token double, others array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # No word here is among the most frequent, so none has more than a small part of the rows.
    within = (
        scored.select("row", F.explode("others").alias("word")).join(shares(counts, frequent), "word")
        .groupBy("row").agg(F.sum("share").alias("within"))
    )
    total = F.col("by_token") + F.coalesce("within", F.lit(0.0))
    return scored.join(within, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )
