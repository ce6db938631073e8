"""Row-set comparison of Spark results with DuckDB results (order-free, float tolerant)."""

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else repr(x)) for x in row)


def close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, show=3):
    """Return a list of mismatch descriptions (empty when the row sets agree)."""
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    out = []
    if len(g) != len(w):
        out.append(f"row counts differ: spark={len(g)} duckdb={len(w)}")
    for a, b in zip(g, w):
        if not (len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))):
            out.append(f"spark={a!r:.300} duckdb={b!r:.300}")
            if len(out) > show:
                break
    return out
