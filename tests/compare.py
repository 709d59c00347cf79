"""Comparing Spark results with expected rows."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(tz=None).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row, cols):
    out = []
    for c in cols:
        v = _norm(row.get(c))
        out.append((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def assert_same_rows(actual, expected, key, columns=None, rel=1e-9, abs_=1e-6):
    """Multiset equality of two lists of dicts, floats compared with tolerance."""
    columns = columns or (list(expected[0].keys()) if expected else list(actual[0].keys()) if actual else [])
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=lambda r: _sort_key(r, key))
    e = sorted(expected, key=lambda r: _sort_key(r, key))
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c in columns:
            assert _close(ra.get(c), re_.get(c), rel, abs_), f"row {i} column {c}: {ra.get(c)!r} != {re_.get(c)!r}\n{ra}\n{re_}"
