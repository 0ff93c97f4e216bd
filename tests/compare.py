"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple):
    return tuple((v is None, repr(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g = sorted(rows(got), key=_sort_key)
    e = sorted(rows(expected), key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
