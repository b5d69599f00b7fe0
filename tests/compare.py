"""Comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = [
    "cause_deaths", "state_population", "state_unemployment", "county_deaths",
    "county_unemployment", "state_boundaries", "county_boundaries", "geometry_columns",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, 0, round(float(v), 6), ""))
        else:
            out.append((0, 1, 0.0, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """Fail unless the Spark DataFrame and the SQL give the same rows and columns."""
    got_cols = spark_df.columns
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = duckdb_for(data_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    w = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for c, x, y in zip(got_cols, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"
