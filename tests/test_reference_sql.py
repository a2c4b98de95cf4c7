"""The reference SQL loader: dependencies inlined before use, parameters substituted."""

from __future__ import annotations

import datetime as dt

import pytest

from bankmarts.reference_sql import has_reference_sql, reference_sql


def test_unknown_query_has_no_sql():
    assert not has_reference_sql("no_such_query")
    with pytest.raises(KeyError):
        reference_sql("no_such_query", "2025-01-15", "2025-01-16 02:00:00")
