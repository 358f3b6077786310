"""Comparison helpers: results as multisets of normalised Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = ["wallet_txns", "wallet_users", "clickstream", "customer_orders",
               "profile_changes", "meter_bills", "shops", "store_receipts", "vital_readings",
               "match_results", "ledger_entries"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> list[tuple]:
    return sorted(tuple(repr(norm(x)) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def local_rows(df) -> list[tuple]:
    """Rows of a Spark result normalised for comparison."""
    return multiset(rows(df))
