"""Feed monitoring: keys holding an outsized share of rows, what each column holds,
and keys that the master tables don't know.

The hot-key report tells jobs which keys to split or salt. Counting every key exactly
is a partial aggregate (each task sends one row per key it saw), so shares
are exact rather than estimated, and only keys above the reporting share
reach the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.quality import column_profile, unknown_keys
from eventlens.operators.sketches import heavy_hitters
from eventlens.plans import feeds
from eventlens.sources.schemas import FEEDS

# (table, key column) pairs watched for skew.
WATCHED_KEYS = [
    ("wallet_txns", "user_id"),
    ("clickstream", "user_id"),
    ("customer_orders", "customer_id"),
]
# (table, key column, master table, its key column) of every reference between feeds.
REFERENCES = [
    ("wallet_txns", "user_id", "wallet_users", "user_id"),
    ("clickstream", "user_id", "wallet_users", "user_id"),
    ("customer_orders", "customer_id", "profile_changes", "customer_id"),
    ("store_receipts", "store_id", "shops", "store_id"),
]
# Keys at or above 1% must be reported and keys below 0.5% must not be;
# the cut sits between the two.
REPORT_SHARE = 0.0075


def hot_key_report(spark: SparkSession, data_dir: str,
                   report_share: float = REPORT_SHARE) -> DataFrame:
    """Per watched table and key column: each key's share of all rows."""
    parts = []
    for table, column in WATCHED_KEYS:
        df = feeds.feed(spark, data_dir, table).select(column)
        hot = heavy_hitters(df, column, report_share)
        parts.append(hot.select(F.lit(table).alias("table_name"),
                                F.lit(column).alias("column_name"),
                                "key_value", F.col("share").alias("est_share")))
    return reduce(DataFrame.unionByName, parts)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every raw feed: rows, NULLs, blanks, distinct values, range."""
    return reduce(DataFrame.unionByName, [
        column_profile(feeds.feed(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in FEEDS])


def feed_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the event feeds point to a holder, customer or store that the
    master tables don't know."""
    return reduce(DataFrame.unionByName, [
        unknown_keys(feeds.feed(spark, data_dir, name), column, feeds.feed(spark, data_dir, master), key)
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for name, column, master, key in REFERENCES])


# Reference results in DuckDB SQL over the raw tables, used by the tests. Hot keys:
# the exact shares of keys with at least 1% of their table's rows.

HOT_KEY_REPORT_SQL = """
WITH s AS (
  SELECT 'wallet_txns' AS table_name, 'user_id' AS column_name, user_id AS key_value,
         COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM wallet_txns) AS est_share
  FROM wallet_txns WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL
  SELECT 'clickstream', 'user_id', user_id,
         COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM clickstream)
  FROM clickstream WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL
  SELECT 'customer_orders', 'customer_id', customer_id,
         COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM customer_orders)
  FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM s WHERE est_share >= 0.0075
"""

FEED_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {master})) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {master})) AS orphan_keys
FROM {name}""" for name, column, master, key in REFERENCES)
