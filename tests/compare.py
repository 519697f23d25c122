"""Order-insensitive comparison of result rows with a floating-point tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected, tol: float = 1e-9) -> None:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for x, y in zip(g, e):
        assert _close(x, y, tol), f"row {x} differs from expected {y}"
