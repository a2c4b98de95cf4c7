"""The filter audit against applying every order of the filters to a small corpus, one after another."""

from __future__ import annotations

import re
from itertools import permutations

from bankmarts.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, toxic string"
LABELS = "doc_id long, quality int, toxic int, text string"


def _fails(doc_id, text, rows):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((t or "") == text and i < doc_id for i, t, *_ in rows),
    }
    return {name for name, fails in failed.items() if fails}


def _applied(rows, labels):
    """Every order applied document by document."""
    good = {i for i, quality, *_ in labels if quality == 1}
    toxic = {i for i, _, mark, *_ in labels if mark == 1}
    found = {}
    for part in {source or "" for _, _, source, *_ in rows}:
        own = [(i, _fails(i, text or "", rows)) for i, text, source, *_ in rows if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in x[1] for x in own) - len(gone),
                    sum(x[1] == {name} for x in own), sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone),
                ]
        for (where, order, step), counts in found.items():
            if where == part:
                counts.append(shapley[order[step - 1]])
    return found


def test_audit_equals_applying_every_order(spark):
    prose = " ".join(f"word{k}" for k in range(210))
    rows = [  # made up for the test
        (1, prose, "web", "x"), (2, prose, "web", "x"), (3, prose + " #", "web", "x"), (4, "SHOUT " * 300, "web", "x"),
        (5, "same words\v" * 150, "books", "x"), (6, None, "books", "x"), (7, "", None, "x"), (8, "A&B", "", "x"),
        (9, prose.upper(), "books", "x"), (9, prose.upper(), "books", "x"), (10, prose + " é", "books", "x"),
        (11, "same words\v" * 150, "web", "x"), (12, "$ " * 250, None, "x"),
    ]
    labels = [(1, 1, 0, "x"), (2, 1, 1, "x"), (3, None, 1, "x"), (4, 0, 1, "x"), (4, 1, None, "x"), (99, 1, 1, "x")]
    result = filter_audit.audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS))
    got = {tuple(row[:3]): list(row[3:]) for row in result.collect()}
    assert result.columns[3:] == [
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]
    assert len(got) == 3 * 120 * 5
    assert got == _applied(rows, labels)


def test_no_documents_give_no_rows(spark):
    result = filter_audit.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert result.count() == 0
