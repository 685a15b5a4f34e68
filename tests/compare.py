"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_pandas(pdf, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_rows, ref_rows, rel=1e-6):
    assert len(spark_rows) == len(ref_rows), f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ: {x} vs {y}"
