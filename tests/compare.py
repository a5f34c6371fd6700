"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["meter_changes", "meter_status", "lookup_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        only_got = sorted(set(a) - set(b), key=str)[:5]
        only_exp = sorted(set(b) - set(a), key=str)[:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; only in result: {only_got}; "
                             f"only expected: {only_exp}")
