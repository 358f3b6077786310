"""Wallet jobs that follow money: which credit paid for which spend, and each
holder's highest spend within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ledger import fifo_allocation
from eventlens.operators.sequences import rolling_total
from eventlens.plans import feeds
from eventlens.plans.wallet import CREDIT_KINDS, DEBIT_KINDS

LIMIT_WINDOW_MIN = 60


def _paid(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    """Transactions of the given kinds that have a holder and a positive amount."""
    txns = feeds.with_kind(feeds.wallet_txns(spark, data_dir, ["user_id", "txn_ts", "amount", "txn_type"]))
    return txns.filter(F.col("kind").isin(kinds) & F.col("user_id").isNotNull() & (F.col("amount") > 0))


def wallet_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credit paid for which spend of a wallet holder, the oldest money first.
    A spend that earlier credits don't cover is paid by later ones."""
    moves = _paid(spark, data_dir, CREDIT_KINDS + DEBIT_KINDS).withColumn(
        "is_credit", F.col("kind").isin(CREDIT_KINDS))
    split = feeds.split_for(spark, data_dir, "wallet_txns", "user_id", "txn_ts")
    return fifo_allocation(moves, "user_id", "txn_ts", "txn_id", "amount", "is_credit", split).select(
        "user_id", F.col("credit").alias("credit_txn_id"), F.col("debit").alias("spend_txn_id"),
        F.col("paid").alias("paid_amount"))


def rolling_hour_spend(spark: SparkSession, data_dir: str, window_min: float = LIMIT_WINDOW_MIN) -> DataFrame:
    """Each wallet holder's highest spend within any ``window_min`` minutes, counted
    from one of their spends; the earliest such window on a tie."""
    windows = rolling_total(_paid(spark, data_dir, DEBIT_KINDS).select("user_id", "txn_ts", "amount"),
                            "user_id", "txn_ts", "amount", window_min)
    best = F.max_by(F.struct("txn_ts", "window_count", "window_total"),
                    F.struct("window_total", F.negative(F.unix_micros("txn_ts"))))
    return windows.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", F.col("b.txn_ts").alias("window_start"), F.col("b.window_count").alias("spend_count"),
        F.col("b.window_total").alias("spend_amount"))


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_TXNS = """(SELECT *, upper(trim(txn_type)) AS kind FROM (SELECT *, row_number() OVER (
  PARTITION BY txn_id ORDER BY ingest_ts) AS rn FROM wallet_txns)
  WHERE rn = 1 AND user_id IS NOT NULL AND amount > 0)"""

WALLET_FIFO_ALLOCATION_SQL = f"""
WITH t AS (SELECT user_id, txn_id, amount, kind = 'SPEND' AS spend,
                  sum(amount) OVER (PARTITION BY user_id, kind = 'SPEND' ORDER BY txn_ts, txn_id) AS upto
           FROM {_TXNS} WHERE kind IN ('ADD', 'CASHBACK', 'SPEND'))
SELECT c.user_id, c.txn_id AS credit_txn_id, s.txn_id AS spend_txn_id,
       CAST(least(c.upto, s.upto) - greatest(c.upto - c.amount, s.upto - s.amount) AS BIGINT) AS paid_amount
FROM t c JOIN t s ON c.user_id = s.user_id AND NOT c.spend AND s.spend
 AND c.upto > s.upto - s.amount AND s.upto > c.upto - c.amount
"""

ROLLING_HOUR_SPEND_SQL = f"""
WITH s AS (SELECT user_id, txn_ts, amount FROM {_TXNS} WHERE kind = 'SPEND'),
w AS (SELECT user_id, txn_ts, count(*) OVER h AS n, sum(amount) OVER h AS total FROM s
      WINDOW h AS (PARTITION BY user_id ORDER BY txn_ts
                   RANGE BETWEEN CURRENT ROW AND INTERVAL 60 MINUTE FOLLOWING))
SELECT DISTINCT ON (user_id) user_id, txn_ts AS window_start, n AS spend_count,
       CAST(total AS BIGINT) AS spend_amount
FROM w ORDER BY user_id, total DESC, txn_ts
"""
