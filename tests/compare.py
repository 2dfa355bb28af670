"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("accidents", "accident_csv_lines", "population_pages")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(norm, v))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in d_cols], (spark_df.columns, d_cols)
    a, b = multiset(s_rows), multiset(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in SQL: {only_d}")
