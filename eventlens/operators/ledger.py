"""Ledger operators: conditional totals, daily net amounts, running balances,
and which credit paid for which debit.

Balances are computed on per-day (or per-month) aggregates, so a pooled
account with a large share of the entries contributes one row per day to the
running-sum window.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.skew import PART, HotSplit, cumsum_split, plan_split, prior_max_split
from eventlens.session import checkpoint_root


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def conditional_sum(kind: str | Column, amount: str | Column, kinds: list[str]) -> Column:
    """Aggregate: sum of amounts whose kind is in ``kinds``; 0 when none match."""
    k = F.col(kind) if isinstance(kind, str) else kind
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(k.isin(kinds), a)), F.lit(0).cast("long"))


def conditional_totals(kind: str | Column, amount: str | Column,
                       buckets: dict[str, list[str]]) -> list[Column]:
    """One conditional sum per named set of kinds, e.g. credits and debits."""
    return [conditional_sum(kind, amount, ks).alias(name) for name, ks in buckets.items()]


def direction(amount: str | Column) -> Column:
    """CREDIT above 0, DEBIT below 0, otherwise ZERO."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > 0, "CREDIT").when(a < 0, "DEBIT").otherwise("ZERO")


def daily_net(df: DataFrame, keys: str | list[str], day: str, amount: str,
              name: str = "daily_balance", kind: str = "transaction_type") -> DataFrame:
    """Net amount per key and day with rows (0 when every amount is NULL)."""
    ks = _keys(keys)
    return (df.groupBy(*ks, day)
              .agg(F.coalesce(F.sum(amount), F.lit(0).cast("long")).alias(name))
              .withColumn(kind, direction(name)))


def running_balance(daily: DataFrame, keys: str | list[str], day: str, amount: str,
                    name: str = "running_balance") -> DataFrame:
    """Running sum of ``amount`` per key in day order, including the current day."""
    ks = _keys(keys)
    w = (Window.partitionBy(*ks).orderBy(day)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(name, F.sum(amount).over(w))


def fifo_allocation(moves: DataFrame, key: str, ts: str, tie: str, amount: str,
                    is_credit: str, split: HotSplit | None = None) -> DataFrame:
    """Which credit paid for which debit when the oldest money is used first.

    Credits and debits of a key, each in order of ``ts`` and ``tie``, are laid end
    to end on a line of money, so a credit pays for the debits it lies beside. Of
    two that overlap, one begins later, and then the other is the last of its kind
    to have begun: a look back along the line finds every pair once, without
    joining intervals. Amounts must be positive. Returns ``key``, ``credit``,
    ``debit`` (their ``tie``) and ``paid``.

    Ordinary keys stay in the tasks that laid out their line. Busy keys are split by
    time for that, and dealt out anew by place on the line to look back.
    """
    credit = F.col(is_credit)
    split = split or plan_split(moves, key, ts)
    # A task sorts its rows by time and again by place, so it gets half as many.
    laid = replace(split, rows=2 * split.rows).spread(
        split.assign(moves.select(key, ts, tie, amount, is_credit)))
    for name, side in (("_credits", credit), ("_debits", ~credit)):
        laid = cumsum_split(laid, split, [ts, tie], F.when(side, F.col(amount)).otherwise(0), name)
    end = F.when(credit, F.col("_credits")).otherwise(F.col("_debits"))
    laid = laid.select(key, PART, F.col(tie).alias("_id"), credit.alias("_credit"), end.alias("_end"),
                       (end - F.col(amount)).alias("_start"))
    beside = _last_begun(laid, HotSplit(key, "_line"))
    if split.has_hot:
        checkpoint_root(moves.sparkSession)
        beside = beside.checkpoint()
        # A split is by time, so a place on the line is written as one.
        busy = beside.filter(split.is_hot()).select(
            key, "_id", "_credit", "_end", "_start", F.timestamp_micros("_start").alias("_line"))
        by_place = plan_split(busy, key, "_line")
        beside = beside.filter(~split.is_hot()).unionByName(
            _last_begun(by_place.assign(busy).drop("_line"), by_place))
    other = F.col("_other")
    return (beside.select(
        key, F.when(F.col("_credit"), F.col("_id")).otherwise(other["_id"]).alias("credit"),
        F.when(F.col("_credit"), other["_id"]).otherwise(F.col("_id")).alias("debit"),
        (F.least("_end", other["_end"]) - F.col("_start")).alias("paid"), "_other")
        .filter(other.isNotNull() & (F.col("paid") > 0)).drop("_other"))


def _last_begun(laid: DataFrame, split: HotSplit) -> DataFrame:
    """Adds ``_other``: of the other kind, the last to have begun on the line of money."""
    place = F.struct("_start", "_end", "_id")
    for name, side in (("_last_credit", F.col("_credit")), ("_last_debit", ~F.col("_credit"))):
        laid = prior_max_split(laid, split, ["_start", "_credit"], F.when(side, place), name)
    return laid.withColumn("_other", F.when(F.col("_credit"), F.col("_last_debit"))
                           .otherwise(F.col("_last_credit"))).drop("_last_credit", "_last_debit")
