"""Helpers to compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("stat_pages", "crawl_runs", "probe_pages", "csv_lines", "team_keys")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*[f"`{c}`" for c in columns]).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql: str):
    cols = df.columns
    got, want = bag(spark_rows(df, cols)), bag(duck_rows(con, sql, cols))
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
