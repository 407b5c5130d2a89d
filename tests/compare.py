"""Helpers that compare Spark results with DuckDB results or with each other as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "geolocation", "category_translation", "customers", "sellers", "products", "shop_orders",
    "order_items", "order_payments", "order_reviews", "catalog_docs", "review_docs", "products_next",
    "synced_review_docs",
]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, int) and not isinstance(value, bool):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, expected_rows, expected_cols=None):
    got = spark_df.collect()
    if expected_cols is not None:
        assert list(spark_df.columns) == list(expected_cols)
    a, b = rows_of(got), rows_of(expected_rows)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
