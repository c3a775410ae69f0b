"""Test helpers: build small tables and compare Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["price_rows", "symbol_meta", "landing_lines", "archive_files", "score_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        if v == 0 or math.isinf(v):
            return v + 0.0
        digits = min(6, 9 - int(math.floor(math.log10(abs(v)))))
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str) -> int:
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    a, b = multiset(spark_df.collect()), multiset(rel.fetchall())
    assert len(a) == len(b)
    assert a == b
    return len(a)
