"""Run a job and its reference SQL (in DuckDB) over the same tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "members", "member_orders", "order_items", "coupons", "coupon_grants",
    "deliveries", "feedback", "app_events", "store_signups",
)


def normalize(v):
    if hasattr(v, "asDict"):
        return normalize(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records) -> list:
    return sorted((normalize(tuple(r)) for r in records), key=repr)


def duck(folder: str):
    """DuckDB views over a folder holding ``<table>.parquet`` files or ``<table>/`` folders."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet" if os.path.exists(f"{folder}/{t}.parquet") else f"{folder}/{t}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(df, sql: str, folder: str):
    got = rows(df.collect())
    expected = rows(duck(folder).execute(sql).fetchall())
    if got != expected:
        g, e = set(got), set(expected)
        only_got = [r for r in got if r not in e][:3]
        only_expected = [r for r in expected if r not in g][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"only in result: {only_got}; only expected: {only_expected}"
        )
