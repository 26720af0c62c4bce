"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("shop_users", "web_events", "shop_orders")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return str([_norm(x) for x in list(v)])
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None).isoformat(sep=" ")
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: pd.DataFrame, columns=None):
    got = spark_df.toPandas()
    cols = list(columns or got.columns)
    assert list(ref.columns)[: len(cols)] == cols or set(cols) <= set(ref.columns), (cols, list(ref.columns))
    a, b = rows(got, cols), rows(ref, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"


def _close(x, y) -> bool:
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, (float, int)):
            if not math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif str(p) != str(q):
            return False
    return True
