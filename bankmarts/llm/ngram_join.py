"""Jaccard join of documents on their word n-grams, as a sparse matrix product.

Take the matrix with a row per document and a column per n-gram.  The overlap
of two documents is the product of their rows.  It is never formed whole:

* Documents with the same set of n-grams share one row.
* With the columns ordered from rare to common, two documents that are similar
  enough must meet in the first few columns of both; only those enter the join,
  and a position too far down or a size too different rules a pair out.
* The columns are cut into blocks, more of them for larger sets, so that a block holds only a few
  n-grams of a document.  The counts of two documents in each block bound their overlap, which
  discards nearly all pairs that are not similar before any set is compared.
* What is left is counted exactly.

A column shared by very many documents would pair them all.  Its documents are
first compared with one leader, the one with the fewest rare n-grams.  Those
linked to it are connected, so only the others still have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmarts.llm.hashing import mixed, shingle_hashes, text_chunks, word_hashes
from bankmarts.operators.components import connected_components
from bankmarts.session import checkpoint_dir, fresh_folder

# The fewest blocks of a document, as a power of two, and how many n-grams a block holds at least on average beyond them.
FEWEST_BLOCKS, IN_BLOCK = 6, 2
# The documents that hold an n-gram are counted in this many hashed cells, 4 bytes each; the
# counts only order the columns, and any order gives the same links.
CELLS = 1 << 22
# Counts that a task reports are whole steps or more.
STEP = 32


def document_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text under ``width`` words is one n-gram."""
    for _, data, edges in text_chunks(texts):
        words, first = word_hashes(data, edges, lower=True)
        shingles = shingle_hashes(words, width)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start >= width:
                yield np.unique(shingles[start: end - width + 1])
            else:
                yield shingle_hashes(words[start:end], end - start)[: end > start]


def _common_cells(documents: DataFrame, width: int) -> np.ndarray:
    """About how many documents hold the n-grams of each cell: at most CELLS numbers on the driver.

    A task counts all of its documents.  It reports a count under one step as a whole step, but only as
    often as makes up for that, so sums over many tasks are right on average and n-grams that are rare in
    every task but common in all are known as common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int32)
        for batch in batches:
            for held in document_sets(batch.column(0), width):
                counts[(held % np.uint64(CELLS)).astype(np.int64)] += 1
        cells = np.flatnonzero(counts)
        chance = mixed(cells.astype(np.uint64) + np.uint64(CELLS * (1 + TaskContext.get().partitionId()))) % np.uint64(STEP)
        cells = cells[counts[cells] > chance.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.maximum(counts[cells], STEP).astype(np.int64))], ["cell", "n"])

    found = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    common = np.zeros(CELLS, np.int32)
    common[table["cell"].to_numpy()] = np.minimum(table["n"].to_numpy(), 2**31 - 1)
    return common


def block_counts(held: np.ndarray) -> np.ndarray:
    """How many n-grams of a set lie in each of its blocks; neighbouring blocks add up to those of a smaller set."""
    bits = max(FEWEST_BLOCKS, (len(held) // IN_BLOCK).bit_length() - 1)
    return np.bincount((held >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2")


def most_shared(left: np.ndarray, right: np.ndarray) -> int:
    """The largest overlap that two sets can have by their block counts."""
    blocks = min(len(left), len(right))
    return int(np.minimum(left.reshape(blocks, -1).sum(1), right.reshape(blocks, -1).sum(1)).sum())


def _rows(documents: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set size, set fingerprint, first columns, and counts per block."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, columns, blocks = [], [], [], []
            for held in document_sets(batch.column(1), width):
                size = len(held)
                weight = shared.value[(held % np.uint64(CELLS)).astype(np.int64)]
                order = np.argsort(weight, kind="stable") if weight.any() else slice(None)
                sizes.append(size)
                columns.append(held[order][: size + (-percent * size // 100) + 1 if size else 0].view(np.int64))
                prints.append(np.array([mixed(held).sum(), mixed(~held).sum()], np.uint64).tobytes())
                blocks.append(block_counts(held).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(columns, pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                ["doc_id", "n_shingles", "print", "columns", "blocks"],
            )

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, print binary, columns array<long>, blocks binary")


def _within_blocks(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The different pairs whose counts per block allow enough overlap."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = []
            for a, b in zip(batch["a_blocks"], batch["b_blocks"], strict=True):
                left, right = (np.frombuffer(x.as_py(), "<u2").astype(np.int64) for x in (a, b))
                most = most_shared(left, right)
                enough.append(100 * most >= percent * (int(left.sum()) + int(right.sum()) - most))
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    blocks = rows.select("doc_id", "blocks")
    counted = pairs.distinct().join(blocks.toDF("a", "a_blocks"), "a").join(blocks.toDF("b", "b_blocks"), "b")
    return counted.mapInArrow(keep, "a long, b long").distinct()


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, by their exact overlap."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [x.view(np.int64) for x in document_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.list_(pa.int64()))], ["id", "held"])

    # Written and read back, so that Spark knows how few ids there are before it decides to shuffle the texts.
    spark, table = documents.sparkSession, fresh_folder(documents.sparkSession, "compared-ids")
    pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().write.parquet(table)
    held = documents.join(spark.read.parquet(table), "doc_id", "left_semi").mapInArrow(sets, "id long, held array<long>").checkpoint()
    overlap = F.size(F.array_intersect("a_held", "b_held"))
    union = F.size("a_held") + F.size("b_held") - overlap
    return (
        pairs.join(held.toDF("a", "a_held"), "a")
        .join(held.toDF("b", "b_held"), "b")
        .where(100 * overlap >= percent * union)
        .select("a", "b")
    )


def similar_groups(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document: the size of its n-gram set and its component of similar documents.

    Two documents are linked when their sets of ``width``-word windows (A-Z as
    a-z) have a Jaccard similarity of at least ``percent`` / 100.  A shorter text
    counts as one window; a NULL or wordless text has none and links with nothing.
    ``component_id`` is the smallest id reachable by links.  Repeated rows give repeated results;
    an empty table gives an empty result.  Windows are compared by 64-bit hashes.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = _rows(documents, width, percent, _common_cells(documents, width)).checkpoint()
    worded = rows.where("n_shingles > 0")
    same = worded.groupBy("n_shingles", "print").agg(F.min("doc_id").alias("rep"))
    twins = worded.join(same, ["n_shingles", "print"]).where("doc_id <> rep").select("doc_id", "rep")

    entries = worded.join(same.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", F.posexplode("columns").alias("place", "column")
    )
    repeated = entries.groupBy("column").agg(F.count("*").alias("n")).where("n > 1").select("column")
    entries = entries.join(repeated, "column").checkpoint()
    leaders = entries.groupBy("column").agg(F.min(F.struct("place", "doc_id", "n_shingles")).alias("leader"))
    entries = entries.join(leaders, "column")

    def possible(a: str, b: str) -> F.Column:
        """Whether two entries of a column leave room for enough overlap after it."""
        sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
        most = F.least(*[F.col(f"{x}.n_shingles") - F.col(f"{x}.place") for x in (a, b)])
        return (100 + percent) * most >= percent * sizes

    def links(df: DataFrame, a: str, b: str) -> DataFrame:
        """The links between the entries of a column in ``a`` and ``b``."""
        ids = [F.col(f"{x}.doc_id") for x in (a, b)]
        pairs = df.where(ids[0] != ids[1]).where(possible(a, b)).select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
        return _links(_within_blocks(pairs, rows, percent).checkpoint(), documents, width, percent).checkpoint()

    own = F.struct("place", "doc_id", "n_shingles").alias("own")
    groups = connected_components(links(entries.select(own, "leader"), "own", "leader"))

    # Documents outside their leader's component meet every other component of the column.
    named = (
        entries.join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .join(groups.toDF("leader_id", "leader_group"), F.col("leader.doc_id") == F.col("leader_id"), "left")
        .select("column", own, F.coalesce("group", "doc_id").alias("group"),
                F.coalesce("leader_group", "leader.doc_id").alias("leader_group"))
    )
    outside = named.where("group <> leader_group").select("column", F.col("own").alias("other"), F.col("group").alias("other_group"))
    across = named.join(outside, "column").where("group <> other_group").where("group = leader_group OR own.doc_id < other.doc_id")

    found = connected_components(groups.toDF("a", "b").union(links(across, "own", "other")).union(twins))
    return rows.select("doc_id", "n_shingles").join(found.toDF("doc_id", "component_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
