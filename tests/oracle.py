"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("corpus_lines", "corpus_entries", "access_log", "stage_lines", "documents", "edge_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    """Comparable values: pandas turns whole numbers into floats where a column has nulls, so both read alike."""
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        v = v.item()
    if v is pd.NA:
        return "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        v = round(v, places)
        return int(v) if v.is_integer() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, places) for x in v.tolist())
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def rows_of(pdf: pd.DataFrame, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, root: str, places: int = 6) -> int:
    """Assert equal multisets of rows (doubles rounded); return the row count."""
    expected = duck(root).execute(sql).fetchdf()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, places), rows_of(expected, places)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:5]}; only sql: {list(sb - sa)[:5]}")
    return len(a)
