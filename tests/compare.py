"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    """A total order: exact for integers, timestamps and text; floats rounded
    to nine significant digits so values within tolerance sort together."""
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, int):
            out.append((2, v, ""))
        elif isinstance(v, float):
            out.append((2, float(f"{v:.9g}"), ""))
        elif isinstance(v, datetime.datetime):
            out.append((3, v.timestamp(), ""))
        else:
            out.append((4, 0.0, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left, right):
    """Returns None when the two row lists agree, else a short explanation."""
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(ln) != len(rn):
        return f"row counts differ: {len(ln)} vs {len(rn)}"
    for i, (a, b) in enumerate(zip(ln, rn)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i} differs:\n  {a}\n  {b}"
    return None
