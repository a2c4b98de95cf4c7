"""Byte-level BPE encoding of whole corpora, and decoding back to the same text.

Most of a text consists of few different words.  The words that make up at least a millionth
of the corpus are counted over all documents, encoded once, and compiled into an automaton
(see :mod:`bankmarts.llm.lexicon`) that each executor keeps as one mapped file.  The words of a
batch run through it together.  A word that it doesn't know is merged pair by pair.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmarts.llm.hashing import text_chunks
from bankmarts.llm.lexicon import Lexicon, compile_words
from bankmarts.session import checkpoint_dir, fresh_folder

MODEL_FILE = "byte_bpe_50k.json"
# English endings; then letters, digits or other signs with at most one blank before them; then blanks.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word is frequent if it is at least one in so many; there can't be more frequent words than that.
FREQUENT = 1_000_000
LONGEST = 64
# Different words held by a task at a time.
HELD = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else the next one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(0x100 + others.index(b)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary: its merges, its special tokens and the bytes of each id."""

    def __init__(self, model: dict):
        vocabulary, letters = model["model"]["vocab"], byte_letters()
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["model"]["merges"])
        joined = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(joined)}
        self.joined = [ab for _, _, ab in joined]
        self.bytes = np.array([vocabulary[letter] for letter in letters], np.int64)
        self.size = len(vocabulary)
        keys = np.array([a * self.size + b for a, b, _ in joined], np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], -1)
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        of_letter = {letter: b for b, letter in enumerate(letters)}
        self.tokens = {i: bytes(map(of_letter.__getitem__, token)) for token, i in vocabulary.items()}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        self.word = regex.compile(WORD)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded one by one; special tokens are pieces of their own."""
        if not self.special or not self.cut.search(text):
            return self.word.findall(text)
        parts = self.cut.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.word.findall(part))]

    def merge(self, word: str) -> list[int]:
        """The ids of one word of any length: the pair that was learned first is joined first, from the left.

        A queue of pairs and links between neighbours keep the cost nearly in proportion to the word.
        """
        if word in self.special:
            return [self.special[word]]
        ids: list[int | None] = self.bytes[list(word.encode())].tolist()
        ranks, end = self.ranks, len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(ranks[pair], k) for k, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in ranks]
        heapify(queue)
        while queue:
            rank, k = heappop(queue)
            other = after[k]
            if ids[k] is None or other == end or ranks.get((ids[k], ids[other])) != rank:
                continue
            ids[k], ids[other], after[k] = self.joined[rank], None, after[other]
            if after[k] < end:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < end and (ids[a], ids[b]) in ranks:
                    heappush(queue, (ranks[ids[a], ids[b]], a))
        return [i for i in ids if i is not None]

    def _pair_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """When each pair was learned; one past the last merge for pairs that never were."""
        keys = first * self.size + second
        place = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[place] == keys, np.append(self.order, 0)[place], len(self.order))

    def merge_many(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short words, and how many each has; in every round, each word joins its first-learned pair."""
        never, joined = len(self.order), np.array(self.joined)
        word, ids = np.repeat(np.arange(len(lengths)), lengths), self.bytes[letters]

        def ranks_at(at: np.ndarray) -> np.ndarray:
            following = np.minimum(at + 1, len(ids) - 1)
            inside = (following > at) & (word[at] == word[following])
            return np.where(inside, self._pair_ranks(ids[at], ids[following]), never)

        ranks = ranks_at(np.arange(len(ids)))
        done = []
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            count, least = np.diff(np.append(first, len(ids))), np.minimum.reduceat(ranks, first)
            going = np.repeat(least < never, count)
            done.append((word[~going], ids[~going]))
            word, ids, ranks = word[going], ids[going], ranks[going]
            join = np.flatnonzero(ranks == np.repeat(least, count)[going])
            # In a run of one letter the pairs overlap; every second one is joined.
            run = np.flatnonzero(np.append(True, join[1:] != join[:-1] + 1))[: len(join)]
            join = join[(np.arange(len(join)) - np.repeat(run, np.diff(np.append(run, len(join))))) % 2 == 0]
            ids[join] = joined[ranks[join]]
            stay = np.ones(len(ids), bool)
            stay[join + 1] = False
            word, ids, ranks = word[stay], ids[stay], ranks[stay]
            join -= np.arange(len(join))
            changed = np.concatenate([join, join[join > 0] - 1])
            ranks[changed] = ranks_at(changed)
        word = np.concatenate([w for w, _ in done]) if done else word
        ids = np.concatenate([i for _, i in done]) if done else ids
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(lengths))


def read_model(path: str | None = None) -> BytePairs:
    """A vocabulary file of the tokenizers library; by default the one in the folder ``TOKENIZER_DIR``."""
    return BytePairs(json.loads(Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_text(encoding="utf-8")))


def _frequent_words(documents: DataFrame, model: BytePairs) -> DataFrame:
    """``(word, ids)`` of the frequent words of all texts."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(model.words(text.as_py() or ""))
                if len(counts) > HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(map(model.merge, batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    checkpoint_dir(documents.sparkSession)
    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = counted.checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where(F.col("n") * FREQUENT >= total).where(F.octet_length("word") <= LONGEST)
    return frequent.select("word").mapInArrow(encode_words, "word string, ids array<int>")


def _share_file(spark: SparkSession, content: bytes) -> str:
    """Store a file in the shared folder and have every executor fetch it; return the name that tasks know it by.

    Executors that start later, in place of lost ones, fetch it too.
    """
    path = fresh_folder(spark, "lexicon")
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    stream.write(content)
    stream.close()
    context.addFile(path)
    return path.rpartition("/")[2]


def compile_lexicon(documents: DataFrame, model: BytePairs) -> str:
    """Compile the frequent words of the documents and give the file to all executors; return its name."""
    found = _frequent_words(documents.select("text"), model).toArrow().to_pydict()
    entries = dict(zip(found["word"], found["ids"], strict=True)) | {token: [i] for token, i in model.special.items()}
    entries = sorted((word.encode(), ids) for word, ids in entries.items())
    array = compile_words([word for word, _ in entries], [ids for _, ids in entries])
    return _share_file(documents.sparkSession, array.tobytes())


class Encoder:
    """Encodes many texts at once, with a lexicon for frequent words."""

    def __init__(self, model: BytePairs, lexicon: Lexicon):
        self.model, self.lexicon = model, lexicon

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, given their bytes and where each starts, and where each one's ids start."""
        raw = data.tobytes()
        words, counts = [], [0]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            words += self.model.words(raw[a:b].decode())
            counts.append(len(words))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        if len(letters) < len(data):
            ends = np.append(letters, len(data))[ends]
        starts = np.append(0, ends)[:-1]
        place = self.lexicon.find(data, starts, ends - starts)

        # Other words are merged, short ones together.  Their ids are appended to those of the
        # lexicon; then each word's are picked from there.
        first, last = self.lexicon.ends[place].astype(np.int64), self.lexicon.ends[place + 1].astype(np.int64)
        ids, lengths = [self.lexicon.outputs], ends - starts
        for k in np.flatnonzero((place < 0) & (lengths > LONGEST)).tolist():
            own = self.model.merge(words[k])
            first[k] = sum(map(len, ids))
            last[k] = first[k] + len(own)
            ids.append(np.array(own, np.int32))
        short = np.flatnonzero((place < 0) & (lengths <= LONGEST))
        until = np.cumsum(lengths[short])
        letters = np.repeat(starts[short] - until + lengths[short], lengths[short]) + np.arange(until[-1] if len(until) else 0)
        own, count = self.model.merge_many(data[letters], lengths[short])
        last[short] = sum(map(len, ids)) + np.cumsum(count)
        first[short] = last[short] - count
        ids = np.concatenate([*ids, own])
        until = np.append(0, np.cumsum(last - first))
        return ids[np.repeat(first - until[:-1], last - first) + np.arange(until[-1])], until[counts]


def encode(
    documents: DataFrame,
    model: BytePairs,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, ids)``: each whole text's ids, as 32-bit little-endian numbers in one binary value.

    The ids are those of the tokenizers library without added tokens; a special token's name in a
    text becomes that token.  A NULL text is an empty one, without ids.  Every row
    is encoded, repeated ones and those with a NULL id too; other columns are ignored; no documents give no rows.
    Texts are encoded a megabyte at a time, a longer one by itself.
    """
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    name = compile_lexicon(documents, model)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r")))
        for batch in batches:
            for first, data, edges in text_chunks(batch.column(1)):
                ids, starts = encoder.encode(data, edges)
                packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(packed)), pa.array(packed, pa.binary())], ["doc_id", "ids"]
                )

    return documents.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, model: BytePairs) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each row's ids stand for.

    Ids outside the vocabulary are skipped, bytes that are no UTF-8 become U+FFFD, and NULL ids give an empty text.
    """
    longest = max(model.tokens, default=-1) + 1
    tokens = pa.array([model.tokens.get(i, b"") for i in range(longest + 1)], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for packed in batch.column(1):
                ids = np.minimum(np.frombuffer(packed.as_py() or b"", "<u4"), longest)
                _, _, joined = tokens.take(pa.array(ids)).buffers()
                texts.append(joined.to_pybytes().decode("utf-8", "replace") if len(ids) else "")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
