"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row, idx):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in (row[i] for i in idx))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel=1e-9, abs_=1e-9):
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    idx = [cols.index(k) for k in keys]
    a.sort(key=lambda r: _key(r, idx))
    e.sort(key=lambda r: _key(r, idx))
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, (c, ra, re_)
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
