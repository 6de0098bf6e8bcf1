"""Helpers to compare Spark results with the reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from procurelens.sources.schemas import ALL_TABLES, APPLICATION_SCHEMAS


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*ALL_TABLES, *APPLICATION_SCHEMAS):
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    con.close()
    return df


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _decimals(x: float) -> int:
    s = repr(x)
    if "e" in s or "E" in s:
        return 12
    return len(s.split(".")[1]) if "." in s else 0


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7):
            return True
        d = max(_decimals(float(a)), _decimals(float(b)))
        # Values rounded to few decimals may differ by one unit at a rounding tie.
        return d <= 4 and abs(a - b) <= 10 ** (-d) + 1e-9
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):+.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, name: str, keys: list[str] | None = None) -> None:
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in ref_df.columns]
    assert not missing, f"{name}: reference lacks columns {missing}"
    left, right = rows_of(spark_df, columns), rows_of(ref_df, columns)
    assert len(left) == len(right), f"{name}: {len(left)} rows from Spark, {len(right)} from the reference"
    idx = [columns.index(k) for k in keys] if keys else []

    def order(r):
        return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
    left.sort(key=order)
    right.sort(key=order)
    for lrow, rrow in zip(left, right):
        for c, a, b in zip(columns, lrow, rrow):
            assert _close(a, b), f"{name}: column {c} differs: spark={a!r} reference={b!r}\n spark row={lrow}\n ref row={rrow}"
