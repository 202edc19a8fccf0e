"""Comparing a query with a DuckDB statement of the same result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("article_comments", "comment_authors", "comment_messages")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = pd.to_datetime(df[c])
            df[c] = s.dt.tz_convert(None) if s.dt.tz is not None else s
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-12) -> None:
    got = _normal(spark_df.toPandas())
    assert set(got.columns) == set(expected.columns), (list(got.columns), list(expected.columns))
    exp = _normal(expected[list(got.columns)])
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=rel, atol=0, equal_nan=True), c
        else:
            assert (a.astype(str).values == b.astype(str).values).all(), c
