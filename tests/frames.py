"""Helpers for comparing a Spark result with a reference result as multisets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    return (1, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def same_cell(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_cell(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal column names and equal rows as multisets (floats within ``rel``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(same_cell(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
