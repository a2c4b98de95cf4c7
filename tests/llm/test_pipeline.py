"""The corpus pipeline on a small corpus with planted faults; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from bankmarts.llm import pieces

# Extra columns carry names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, new_text string, copies int, copy int, row int, kept boolean"


def prose(seed: int, lines: int = 8) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(f"w{rng.randrange(4000)}" for _ in range(12)) for _ in range(lines))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "x", 1, 2, 3, False) for i, t, s in rows], SCHEMA)


STAGES = dict(corpus_pipeline.STAGES)
BETWEEN = [name for name in STAGES if name != "sentencepiece"]


def test_each_stage_does_its_work_and_keeps_the_rest(spark):
    passage = prose(99, 4)
    rows = [(i, prose(i), f"src{i % 3}") for i in range(30)]
    rows += [
        (100, "too short", "src0"), (101, None, "src0"), (102, "", "src1"), (103, "spam spam spam " * 60, "src1"),
        (200, prose(1).replace("w", "w", 1) + " end", "src2"), (201, prose(2), None),
        (300, prose(300) + "\n" + passage, "src0"), (301, prose(301) + "\n\n" + passage, "src0"), (None, prose(7), "src0"),
    ]
    documents = frame(spark, rows)
    good = STAGES["quality_rules"](spark, documents, "").checkpoint()
    assert good.schema == documents.schema
    assert {r.doc_id for r in good.collect()} == {*range(30), 200, 201, 300, 301}

    lines = {r.doc_id: r for r in STAGES["line_dedup"](spark, good, "").collect()}
    assert lines[301].text == prose(301) + "\n" and lines[301].n_chars == len(prose(301)) + 1
    assert lines[300].text == prose(300) + "\n" + passage and lines[300].new_text == "x"
    assert 201 not in lines and all(lines[i].text == prose(i) for i in range(30))

    distinct = {r.doc_id for r in STAGES["ngram_jaccard_join"](spark, good, "").collect()}
    assert distinct == {*range(30), 300, 301}

    mixed = Counter(r.doc_id for r in STAGES["mix_sources"](spark, good, "").collect())
    assert set(mixed) <= {*range(30), 200, 201, 300, 301} and max(mixed.values()) <= 3


@pytest.mark.parametrize("name", BETWEEN)
def test_odd_rows_have_a_defined_result(spark, name):
    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (2, prose(2), None), (None, prose(3), "a"), (None, None, None)]
    documents = frame(spark, rows)
    result = STAGES[name](spark, documents, "")
    assert result.columns == documents.columns
    found = Counter(r.doc_id for r in result.collect())
    assert None not in found and set(found) <= {1, 2}
    if name != "mix_sources":
        assert found == {1: 2 if name == "quality_rules" else 1, 2: 1}
    assert STAGES[name](spark, documents.limit(0), "").count() == 0


def test_run_encodes_what_the_stages_keep(spark, scratch):
    rows = [(i, prose(i), f"src{i % 2}") for i in range(20)] + [(50, prose(3), "src0"), (51, "no", "src1")]
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.columns == pieces.encode(frame(spark, rows), pieces.read_model()).columns
    assert {r.doc_id for r in encoded.collect()} <= set(range(20))
