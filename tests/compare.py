"""Multiset comparison of query results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if isinstance(x, float) else (2, str(x))
                 for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x) and not (isinstance(x, float) and math.isnan(x))) else x) for x in rec))
    return out


def diff_multisets(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Describe differences between two row multisets; empty when equal."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} != {len(right)}"]
    left = [tuple(_norm(x) for x in r) for r in left]
    right = [tuple(_norm(x) for x in r) for r in right]
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    problems = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
