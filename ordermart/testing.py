"""Helpers to compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame


def normalize_value(v, digits: int = 9):
    """Make values from different engines comparable (floats rounded, NaN unified)."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return normalize_value(v.tolist(), digits)
    return v


def row_multiset(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(normalize_value(v, digits) for v in row) for row in rows)


def diff_rows(actual: DataFrame, expected_rows: Iterable[Sequence], digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in ``actual`` and rows only in ``expected`` (both as multisets)."""
    got = row_multiset((tuple(r) for r in actual.collect()), digits)
    want = row_multiset(expected_rows, digits)
    return got - want, want - got
