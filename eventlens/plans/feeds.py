"""Loading and de-duplicating the raw feeds.

Each feed has its own notion of "the same record":
- wallet transactions: rows sharing ``txn_id`` are one transaction; a late
  re-delivery may differ, so the copy with the earliest ``ingest_ts`` is the
  transaction (copies that also share ``ingest_ts`` are identical);
- orders, clicks, receipts, readings, profile changes: rows sharing their id
  are exact copies, so any one of them stands for the record;
- match results: exact repeated rows count once.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import iso_date, norm_upper, utc_day
from eventlens.operators.skew import HotSplit, plan_split
from eventlens.sources import read_feed


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed read with its declared schema."""
    return read_feed(spark, data_dir, name)


def first_delivery(txns: DataFrame, key: str = "txn_id", ingest: str = "ingest_ts",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy that landed first (a partial aggregate).

    ``columns`` limits the carried columns. Catalyst cannot prune fields
    inside the aggregate's struct, so a job that needs few columns says so
    here and the scan reads only those.
    """
    if columns is not None:
        txns = txns.select(*dict.fromkeys([key, ingest, *columns]))
    cols = txns.columns
    others = [c for c in cols if c != key]
    return (txns.groupBy(key)
                .agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col(ingest)).alias("_r"))
                .select(*[F.col(key) if c == key else F.col("_r")[c].alias(c) for c in cols]))


def unique_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing it are exact copies."""
    return df.dropDuplicates([key])


def wallet_txns(spark: SparkSession, data_dir: str,
                columns: list[str] | None = None) -> DataFrame:
    """Wallet transactions, one row per ``txn_id`` (first delivery), with
    ``txn_id``, ``ingest_ts`` and ``columns`` (all columns when None)."""
    return first_delivery(feed(spark, data_dir, "wallet_txns"), columns=columns)


def with_kind(txns: DataFrame) -> DataFrame:
    """Adds ``kind`` (txn_type trimmed, upper-cased) and ``txn_day`` (UTC)."""
    return txns.withColumn("kind", norm_upper("txn_type")).withColumn("txn_day", utc_day("txn_ts"))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, one row per ``order_id``, with ``order_day`` parsed strictly."""
    return (unique_by(feed(spark, data_dir, "customer_orders"), "order_id")
            .withColumn("order_day", iso_date("order_date")))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_by(feed(spark, data_dir, "clickstream"), "click_id")


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_by(feed(spark, data_dir, "store_receipts"), "receipt_id")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital readings, one row per ``reading_id``, with ``reading_day`` parsed."""
    return (unique_by(feed(spark, data_dir, "vital_readings"), "reading_id")
            .withColumn("reading_day", iso_date("reading_date")))


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_by(feed(spark, data_dir, "profile_changes"), "change_seq")


def match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows with exact repeats removed.

    Rows are first clustered by game, so removing repeats, the per-game
    window and the per-game aggregate that follow share one shuffle.
    """
    return feed(spark, data_dir, "match_results").repartition("game_id").distinct()


def split_for(spark: SparkSession, data_dir: str, table: str, key: str, ts: str) -> HotSplit:
    """Hot-key slicing plan for an ordered per-key window over a feed.

    Planned on the raw feed's two columns: repeated rows barely move a key's
    share, and the slicing only has to be roughly even, while the exact
    answer never depends on it.
    """
    raw = feed(spark, data_dir, table).select(key, ts)
    return replace(plan_split(raw, key, ts), rows=raw.count())


@contextmanager
def cached(df: DataFrame):
    """Persist ``df`` (memory, spilling to disk) for several reports, then release it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
