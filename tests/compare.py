"""Comparison of a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "shop_users", "shop_sessions", "shop_events", "shop_orders", "campaign_costs", "ab_assignment",
    "trade_history", "trade_abt", "flats", "advertisement", "cities", "flat_types",
]


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    if v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, duck, key_cols: int, tol: float = 1e-9):
    """Rows match one to one after sorting by the first ``key_cols`` columns."""
    s = sorted([tuple(r) for r in spark_rows], key=lambda r: _key(r[:key_cols]))
    d = sorted(duck, key=lambda r: _key(r[:key_cols]))
    assert len(s) == len(d), f"{len(s)} rows from Spark, {len(d)} from DuckDB"
    for rs, rd in zip(s, d):
        assert all(_close(a, b, tol) for a, b in zip(rs, rd)), f"{rs} != {rd}"
