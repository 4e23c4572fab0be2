"""Compare a Spark result with a DuckDB result as multisets of rows (and in order when asked)."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(got, want, ordered=False):
    """True when both hold the same rows; with ``ordered`` also in the same order."""
    if ordered:
        return got == want
    return sorted(got, key=_key) == sorted(want, key=_key)


def explain_diff(got, want, limit=5):
    g, w = set(got), set(want)
    return (f"{len(got)} rows vs {len(want)} expected; only ours: {sorted(g - w, key=_key)[:limit]}; "
            f"only expected: {sorted(w - g, key=_key)[:limit]}")
