"""Row comparison helpers: Spark results against DuckDB over the same files.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os

SOURCES = ("accounts", "account_details", "person", "person_profile", "person_iden")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(source_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.sql(f"SELECT {cols} FROM rel").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_same_rows(df, source_dir: str, sql: str):
    cols = df.columns
    got = rows_of(df)
    want = duckdb_rows(source_dir, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
