"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "business", "reviews", "user_accounts", "tips", "checkins", "opening_hours",
    "business_attributes", "sentiment_lexicon", "app_reviews",
]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_matches(df, con, sql: str, ordered_by: str | None = None) -> None:
    cols, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if Counter(got) != Counter(expected):
        missing = list((Counter(expected) - Counter(got)).items())[:5]
        extra = list((Counter(got) - Counter(expected)).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    if ordered_by is not None:
        i = cols.index(ordered_by)
        keys = [r[i] for r in got]
        nulls = [k is None for k in keys]
        assert nulls == sorted(nulls, reverse=True), "nulls must come first"
        present = [k for k in keys if k is not None]
        assert present == sorted(present), f"rows not ordered by {ordered_by}"
