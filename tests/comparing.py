"""Compare the rows of DataFrames with each other and with SQL in DuckDB over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from tavola.schemas import SCHEMAS, SIDE_SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SCHEMAS, *SIDE_SCHEMAS):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def same_rows(spark_df, con, sql: str):
    got = rows_of(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, oracle has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
