"""Comparing a Spark result with a DuckDB reading of the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return rows_of(duck(tables_dir).execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got, want = spark_rows(df), duck_rows(tables_dir, sql)
    if not ordered:
        got, want = as_multiset(got), as_multiset(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
