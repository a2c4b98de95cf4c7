"""Removal of every byte that lies in a long string found more than once in a corpus.

A suffix array of the whole corpus would show all repeated strings of ``length`` bytes
side by side.  It is built in shards that need no data from each other:

* A string belongs to its anchor, the short stretch inside it with the smallest
  hash.  Equal strings have equal anchors.  Consecutive strings of one anchor
  form a run, which is stored as a few numbers.
* Anchors found once are dropped, and with them nearly all text.
* Runs with the same content are one; if there are two or more, all their strings are repeated.
* A shard gathers the different runs of its anchors, sorts their suffixes by induced
  sorting, and reads further repeated strings off the lengths that neighbours share.
* An anchor with more different runs than a shard holds is split: its strings are
  compared one by one, by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.hashing import prefix_hashes, stretch_hashes, text_chunks
from bankmarts.llm.suffixes import common_prefixes, suffix_array
from bankmarts.session import checkpoint_dir

LENGTH = 400
# Bytes that a suffix array is built over at once; an anchor with longer runs in all has none.
SHARD_BYTES = 1 << 22


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first byte in the text, strings, hash of the anchor, hash of the content."""
    anchor, nothing = length // 2, np.zeros(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, nothing, nothing
    sums = prefix_hashes(data)
    grams = stretch_hashes(sums, np.arange(len(data) - anchor + 1), np.arange(anchor, len(data) + 1))
    # The hash's upper bits, then the place, so that the first of equal stretches counts.
    bits = np.uint64(int(len(grams)).bit_length())
    chosen = _lowest((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), length - anchor + 1)
    place = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[: len(place)]
    inside = np.arange(len(place)) + length <= edges[text + 1]
    opens = inside.copy()
    opens[1:] &= (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(opens)
    counts = np.add.reduceat(inside.astype(np.int64), starts) if len(starts) else nothing
    content = stretch_hashes(sums, starts, starts + counts + length - 1)
    return text[starts], starts - edges[text[starts]], counts, grams[place[starts]].view(np.int64), content.view(np.int64)


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in text_chunks(batch.column(1)):
                text, *columns = anchored_runs(data, edges, length)
                ids = batch.column(0).take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "start", "n", "anchor", "content"])

    return documents.mapInArrow(find, "doc_id long, start long, n long, anchor long, content long")


def repeated_strings(runs: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each run's text: the ranges (first, last) of its strings that occur elsewhere in these texts."""
    joined = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8)
    order = suffix_array(joined)
    previous, shared = common_prefixes(joined, order)
    starts = np.cumsum([0, *[len(r) + 1 for r in runs]])
    owner = np.repeat(np.arange(len(runs)), np.diff(starts))
    whole = np.arange(len(joined)) + length < starts[owner + 1]
    found = np.zeros(len(joined), bool)
    match = np.flatnonzero((shared >= length) & whole)
    found[match] = True
    found[previous[match]] = True
    edges = np.flatnonzero(np.diff((found & whole).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    ranges: list[list[tuple[int, int]]] = [[] for _ in runs]
    for first, stop in edges.tolist():
        run = owner[first]
        ranges[run].append((int(first - starts[run]), int(stop - 1 - starts[run])))
    return ranges


def _shared_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of different runs, from ``(anchor, content, n, bytes)``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, int, int, bytes]] = []
        size = 0

        def found() -> pa.RecordBatch:
            rows = [
                (*run[:3], first, last)
                for run, ranges in zip(shard, repeated_strings([r[3] for r in shard], length), strict=True)
                for first, last in ranges
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "n", "first", "last"])

        for batch in batches:
            for run in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size > SHARD_BYTES and run[0] != shard[-1][0]:
                    yield found()
                    shard.clear()
                    size = 0
                shard.append(run)
                size += len(run[3])
        if shard:
            yield found()

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor long, content long, n long, first long, last long"
    )


def _ranges_by_string(texts: DataFrame, length: int) -> DataFrame:
    """The same as ``_shared_ranges``, without gathering the runs of an anchor in one place."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in text_chunks(batch.column(3)):
                sizes = np.diff(edges)
                starts = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(edges[1:], sizes))
                run = np.repeat(np.arange(len(sizes)), sizes)[starts]
                hashes = stretch_hashes(prefix_hashes(data), starts, starts + length)
                keys = batch.select(["anchor", "content", "n"]).take(pa.array(run + first))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(starts - edges[run]), pa.array(hashes.view(np.int64))], ["anchor", "content", "n", "place", "string"]
                )

    strings = texts.mapInArrow(split, "anchor long, content long, n long, place long, string long").checkpoint()
    repeated = strings.groupBy("anchor", "string").agg(F.count("*").alias("copies")).where("copies > 1")
    places = strings.join(repeated, ["anchor", "string"]).groupBy("anchor", "content", "n").agg(F.sort_array(F.collect_list("place")).alias("places"))
    firsts = F.array_except("places", F.transform("places", lambda p: p + 1))
    lasts = F.array_except("places", F.transform("places", lambda p: p - 1))
    ranges = places.select("anchor", "content", "n", F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("range"))
    return ranges.select("anchor", "content", "n", "range.first", "range.last")


def _run_texts(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of one place of each run."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "n", "start")).alias("runs"))
    rows = documents.join(wanted, "doc_id").select(F.col("text").cast("binary").alias("bytes"), F.explode("runs").alias("run"))
    part = F.substring("bytes", F.col("run.start").cast("int") + 1, F.col("run.n").cast("int") + length - 1)
    return rows.select("run.anchor", "run.content", "run.n", part.alias("bytes"))


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = False
) -> DataFrame:
    """Per document: bytes, bytes removed, runs removed, and the hash of what is left.

    A byte is removed if a string of ``length`` bytes around it also starts
    anywhere else, be it in the same text.  Strings are judged on the texts as given and never
    cross documents.  With ``keep_text``, the column ``kept`` holds the remaining bytes.  A NULL
    text has no bytes.  Ids are expected to be unique.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    runs = _runs(documents, length).checkpoint()
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1").select("anchor")
    runs = runs.join(anchors, "anchor").checkpoint()
    key = ["anchor", "content", "n"]
    contents = runs.groupBy(*key).agg(F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"), F.first("start").alias("start")).checkpoint()
    varied = (
        contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum(F.col("n") + (length - 1)).alias("size"))
        .where("contents > 1").select("anchor", (F.col("size") > SHARD_BYTES).alias("crowded")).checkpoint()
    )
    texts = _run_texts(documents, contents.join(varied.where("NOT crowded"), "anchor"), length)
    shared = _shared_ranges(texts, length)
    crowded = varied.where("crowded")
    if not crowded.isEmpty():
        shared = shared.union(_ranges_by_string(_run_texts(documents, contents.join(crowded, "anchor"), length), length))
    copied = contents.where("copies > 1").select(*key, F.lit(0).cast("long").alias("first"), (F.col("n") - 1).alias("last"))
    ranges = shared.join(copied, key, "left_anti").union(copied)
    removed = (
        runs.join(ranges, key)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data, kept, end, count = text.as_buffer().to_pybytes() if text.is_valid else b"", [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["begin"]):
                    if span["begin"] > end or not count:
                        kept.append(data[end: span["begin"]])
                        count += 1
                    end = max(end, span["end"])
                left = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(left), count, hashlib.sha256(left).hexdigest(), left if keep_text else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = documents.join(removed, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result if keep_text else result.drop("kept")
