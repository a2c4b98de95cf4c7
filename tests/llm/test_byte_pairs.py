"""Byte-pair encoding against the tokenizers library, and decoding back to the text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from bankmarts.llm import byte_pairs, lexicon

SCHEMA = "doc_id long, text string, ids string"
# Letters, blanks, digits and signs of several scripts, and blanks that only some programs know.
LETTERS = "abeehlorstv  '\t\n\r\x0b\x1c\x85\xa0 　​09²Ⅷ٣éñ漢かقÀ😀́-_#$<|>\0"


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.read_model()


@pytest.fixture(scope="module")
def library(model):
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], byte_pairs.MODEL_FILE)))


def test_words_merge_as_in_the_library(model, library):
    draw = random.Random(3)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(1, 40))) for _ in range(2000)]
    texts += ["aaaa" * 700, "hello" * 900, " " * 999 + "x", "".join(draw.choices("abcdehinrst", k=5000))]
    for text in texts:
        ids = [i for word in model.words(text) for i in model.merge(word)]
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_documents_encode_as_in_the_library_and_decode_to_their_text(spark, model, library):
    draw = random.Random(4)
    texts = [None, "", " ", "the end<|endoftext|> the start", "<|endoftext", "the same text", "the same text", "né à l'été"]
    texts += ["".join(draw.choices(LETTERS, k=200)) for _ in range(50)] + ["the long text of letters " * 60_000 + "x" * 50_000]
    frame = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, "no id", "x")], SCHEMA)
    rows = byte_pairs.decode(byte_pairs.encode(frame, model), model).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_ids_without_a_text_decode_as_in_the_library(spark, model, library):
    ids = [[], [128, 50_256, 11], [60_000, 256], [130, 131]]
    frame = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)] + [(9, None)], "doc_id long, ids binary")
    texts = {row["doc_id"]: row["text"] for row in byte_pairs.decode(frame, model).collect()}
    assert texts == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)} | {9: ""}


def test_no_documents(spark, model):
    assert byte_pairs.encode(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_lexicon_finds_its_words_only():
    draw = random.Random(5)
    words = sorted({bytes(draw.choices(b"abc\xff", k=draw.randint(1, 7))) for _ in range(3000)})
    known, others = words[::2], words[1::2]
    array = lexicon.compile_words(known, [[k, -k] for k in range(len(known))])
    found = lexicon.Lexicon(array)
    asked = known + others + [b""]
    lengths = np.array([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked), np.uint8)
    places = found.find(data, np.cumsum(lengths) - lengths, lengths)
    assert places.tolist() == [*range(len(known)), *[-1] * (len(others) + 1)]
    assert found.outputs[found.ends[7]: found.ends[8]].tolist() == [7, -7]


def test_lexicon_shares_beginnings_and_endings():
    words = sorted(a + b for a in (b"walk", b"talk", b"stalk") for b in (b"", b"ed", b"ing", b"s"))
    states = lexicon.compile_words(words, [[]] * len(words))[0]
    # The start, "s", "st" and "t"/"w" before "alk", four states along "alk", and the endings "e", "i", "in", the end and nowhere.
    assert states < 15
