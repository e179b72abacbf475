"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("category_edges", "place_edges", "org_records", "update_lines", "path_updates", "part", "lineitem")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, float):  # sums depend on the order of addition in their last digits
        return float(f"{v:.12g}")
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as multisets unless ordered); returns the row count."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if got != expected:
        gs, es = set(got), set(expected)
        extra, missing = list(gs - es)[:5], list(es - gs)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
