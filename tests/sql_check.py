"""Comparison of a query with its equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["players", "payoffs", "runs", "run_roster", "game_rounds", "model_replies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        if v.is_integer():
            return str(int(v))
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return str(v)


def normalise(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False))


def assert_same(spark_df, con, sql: str) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:3]
    return len(g)
