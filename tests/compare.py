"""Frame comparison for tests: same columns, same multiset of rows, floats within tolerance."""

from __future__ import annotations

import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(columns_a, rows_a, columns_b, rows_b, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same column names and the same multiset of rows (floats within tolerance, NaN equal to NaN)."""
    assert list(columns_a) == list(columns_b), (list(columns_a), list(columns_b))
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=repr)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)), (ra, rb)


def assert_df_matches(df, columns, rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = [tuple(r) for r in df.collect()]
    assert_rows_match(df.columns, got, columns, rows, rel, abs_tol)
