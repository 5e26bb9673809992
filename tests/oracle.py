"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("salaries", "apps", "price_updates", "restaurants", "csv_lines", "app_listings", "listing_price_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return len(got)
