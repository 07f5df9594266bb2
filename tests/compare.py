"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_con, sql: str, digits: int = 6, columns=None) -> int:
    """Compare rows of a Spark DataFrame and a DuckDB query; returns the row count."""
    got = spark_df.toPandas()
    want = duck_con.sql(sql).df()
    cols = list(columns or spark_df.columns)
    assert set(cols) <= set(want.columns), f"reference lacks {set(cols) - set(want.columns)}"
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"row mismatch:\n spark {x}\n duck  {y}"
    return len(a)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return float(x) == float(y)
    return x == y
