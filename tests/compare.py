"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("retail_lines", "feed_rows", "churn_labels")


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "shape") and getattr(v, "ndim", 0) == 1:
        return tuple(v.tolist())
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "num", round(x, 6)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both frames hold the same multiset of rows, else a description of the difference."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} != {len(want)}"
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(want), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row differs: {x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row differs: {x} != {y}"
            elif hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                width = 10 if "date" in (type(u).__name__, type(v).__name__) else 19
                if str(u)[:width] != str(v)[:width]:
                    return f"row differs: {x} != {y}"
            elif u != v and not (u is not None and v is not None and str(u) == str(v)):
                return f"row differs: {x} != {y}"
    return None
