"""Compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = Path(path).stem
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def same(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, sql: str, base_dir: str, tol: float = 1e-6) -> tuple[bool, str]:
    """True when both give the same multiset of rows (columns by name, floats within ``tol``)."""
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = sorted(rows_of(got), key=_key), sorted(rows_of(want), key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for rg, rw in zip(g, w):
        if not all(same(x, y, tol) for x, y in zip(rg, rw)):
            return False, f"first differing row: {rg} vs {rw}"
    return True, f"{len(g)} rows match"
