"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, float_digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, float_digits) for x in v.tolist())
    return v


def rows_of_spark(df, float_digits=6):
    return sorted(
        (tuple(_norm(v, float_digits) for v in r) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql, float_digits=6):
    return sorted(
        (tuple(_norm(v, float_digits) for v in r) for r in con.execute(sql).fetchall()), key=repr
    )


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
