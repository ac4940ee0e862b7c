"""Comparing a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime
import decimal

import duckdb

from storeloom.sources.departments import DEPARTMENT_TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in DEPARTMENT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(root, sql, df.columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")
