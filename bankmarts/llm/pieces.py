"""SentencePiece encoding of whole corpora, and decoding back to the same text.

A byte-pair vocabulary defines one right segmentation: the only one in which
every two neighbouring pieces would also come out if they were encoded alone.
With weight 0 for such neighbours and minus infinity for all others, it is the
best path through the lattice of pieces, so a text can be cut into chunks:

* Between words the lattice has a single state, because no piece spans a blank
  after a letter.  Words are chunks of their own, and each different one of
  them is encoded once.
* A giant word is cut at fixed places.  Each chunk yields a transfer matrix from
  the pieces that may cross its start to those that may cross its end; the max-plus
  product of the matrices fixes the crossing pieces, and every chunk is then
  traced back by itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Longest word, in characters, that is encoded in one piece of work.
CHUNK = 4096
# Different words remembered by a task.
REMEMBERED = 600_000

# A piece of a giant word: where it starts and ends.
Crossing = tuple[int, int]


class Lattice:
    """The pieces of a vocabulary and which of them may follow each other."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.known: dict[tuple[str, str], bool] = {}

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.scores

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are joined first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
            best = int(np.argmax(joined))
            if joined[best] == -np.inf:
                break
            parts[best: best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, left: str, right: str) -> bool:
        if (left, right) not in self.known:
            self.known[left, right] = self.merged(left + right) == [left, right]
        return self.known[left, right]

    def crossings(self, word: str, cut: int) -> list[Crossing]:
        """The pieces that start before ``cut`` and end at or after it."""
        return [
            (start, end)
            for start in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(word), start + self.longest) + 1)
            if self.is_piece(word[start:end])
        ]

    def reached(self, word: str, entry: Crossing, stop: int) -> dict[int, int]:
        """Start of the last piece, by its end, of every path from ``entry`` up to the pieces that cross ``stop``."""
        last = {entry[1]: entry[0]}
        for end in range(entry[1] + 1, min(len(word), stop + self.longest) + 1):
            for start in range(max(entry[1], end - self.longest), min(end, stop)):
                if start in last and self.is_piece(word[start:end]) and self.follows(word[last[start]: start], word[start:end]):
                    last[end] = start
                    break
        return last


Matrix = dict[Crossing, set[Crossing]]


def transfer(lattice: Lattice, word: str, begin: int, stop: int) -> Matrix:
    """From each piece that may cross ``begin``, the pieces that cross ``stop`` on a path of weight 0."""
    entries = lattice.crossings(word, begin) if begin else [(0, 0)]
    matrix = {}
    for entry in entries:
        if entry[1] >= stop:
            matrix[entry] = {entry}
        else:
            last = lattice.reached(word, entry, stop) if begin else _opening(lattice, word, stop)
            matrix[entry] = {(start, end) for end, start in last.items() if start < stop <= end}
    return matrix


def _opening(lattice: Lattice, word: str, stop: int) -> dict[int, int]:
    """Like :meth:`Lattice.reached`, from the start of the word, where any piece may come first."""
    last: dict[int, int] = {}
    for end in range(1, min(len(word), stop + lattice.longest) + 1):
        for start in range(max(0, end - lattice.longest), min(end, stop)):
            fits = start == 0 or (start in last and lattice.follows(word[last[start]: start], word[start:end]))
            if fits and lattice.is_piece(word[start:end]) and (start or lattice.merged(word[:end]) == [word[:end]]):
                last[end] = start
                break
    return last


def product(left: Matrix, right: Matrix) -> Matrix:
    """The max-plus product: paths through both chunks.  It is associative."""
    return {entry: set().union(*[right.get(middle, set()) for middle in middles]) for entry, middles in left.items()}


def split_giant(lattice: Lattice, word: str, chunk: int = CHUNK) -> list[str]:
    """The pieces of one giant word."""
    cuts = [*range(0, len(word), chunk), len(word)]
    matrices = [transfer(lattice, word, begin, stop) for begin, stop in pairwise(cuts)]
    # Products of the chunks up to the end tell which crossing pieces lead there.
    goal = [matrices[-1]]
    for matrix in reversed(matrices[:-1]):
        goal.insert(0, product(matrix, goal[0]))
    crossing, pieces = (0, 0), []
    for k, (begin, stop) in enumerate(pairwise(cuts)):
        ahead = goal[k + 1] if k + 1 < len(goal) else None
        done = crossing
        crossing = next(c for c in matrices[k][done] if (c[1] == len(word) if ahead is None else ahead.get(c)))
        if crossing == done:
            continue
        last = lattice.reached(word, done, stop) if begin else _opening(lattice, word, stop)
        start, end, found = *crossing, []
        while end > done[1]:
            found.append(word[start:end])
            end = start
            start = last.get(end, 0)
        pieces += reversed(found)
    return pieces


class Encoder:
    """Encodes texts to piece ids and back, remembering the words it has met."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in ids]
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special, strict=True)]
        for value, piece in enumerate(self.bytes):
            self.texts[piece] = bytes([value])
        plain = [i for i in ids if not special[i] and not self.model.is_byte(i)]
        self.ids = {names[i]: i for i in plain}
        self.lattice = Lattice({names[i]: self.model.get_score(i) for i in plain})
        self.blank = array("i", [self.ids[SPACE]] if SPACE in self.ids else self._literal(" ")).tobytes()
        self.words = {"": self.blank}

    def _literal(self, text: str) -> list[int]:
        return [self.bytes[b] for b in text.encode()]

    def _giant(self, word: str) -> list[int]:
        pieces = split_giant(self.lattice, SPACE + word.replace(" ", SPACE))
        return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else self._literal(p))]

    def _marked(self, word: str) -> list[int]:
        """A word that holds the character which stands for a blank in pieces: it is written as bytes."""
        stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in word and c not in self.ids)
        ids, wanted, given = self.model.encode(word.replace(SPACE, stand_in)), self._literal(SPACE), self._literal(stand_in)
        for k in range(len(ids) - 2):
            if ids[k: k + 3] == given:
                ids[k: k + 3] = wanted
        return ids

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The piece ids of each text."""
        # The vocabulary puts a blank before every text, so every word has one before it; further blanks belong to the word.
        split = [
            [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if "  " in text or text[-1:] == " " or text[:1] == " "
            else text.split(" ") if text else []
            for text in texts
        ]
        needed = set().union(*split)
        new = needed - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {"": self.blank}, needed - {""}
        plain = [w for w in new if len(w) < CHUNK and SPACE not in w]
        for word, ids in zip(plain, self.model.encode(plain, num_threads=1), strict=True):
            self.words[word] = array("i", ids).tobytes()
        for word in new - self.words.keys():
            self.words[word] = array("i", self._marked(word) if SPACE in word else self._giant(word)).tobytes()
        for words in split:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; ids of control pieces add nothing."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder named by TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def encode(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to exactly its text.

    A NULL or empty text has no pieces.  Every row is encoded by itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).fill_null("").to_pylist()
                ids = list(encoder.encode(texts))
                exact = [encoder.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                edges = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(edges).astype(np.int64)), pa.array(exact), pieces],
                    ["doc_id", "n_pieces", "exact", "pieces"],
                )

    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_pieces long, exact boolean, pieces array<int>"
    )


def decode(encoded: DataFrame, model: bytes, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """``(doc_id, text)`` from piece ids; NULL gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = [encoder.decode(np.array(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col(id_column).alias("doc_id"), F.col(pieces_column).alias("pieces")).mapInArrow(run, "doc_id long, text string")
