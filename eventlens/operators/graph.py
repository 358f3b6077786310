"""Groups of records that share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for every node that is
    linked to a smaller one. ``links`` holds pairs ``a`` and ``b``.

    In turn, every node hands its larger neighbours to its least one, then its
    smaller ones, until only stars are left. Long chains shrink by a constant
    factor each time, and neighbours are aggregated, never gathered.
    """
    checkpoint_root(links.sparkSession)
    star = _ordered(links.select(F.greatest("a", "b"), F.least("a", "b"))).checkpoint()
    seen = None
    while (state := star.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        around = star.union(star.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        star = _ordered(around.filter("other > node").join(least, "node").select("other", "least"))
        least = star.groupBy("high").agg(F.min("low").alias("least"))
        other = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
        star = _ordered(star.join(least, "high").select(other, "least")).checkpoint()
    return star.toDF("node", "root")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").filter("high != low").distinct()


def shared_value_groups(members: DataFrame, member: str, value: str) -> DataFrame:
    """Members linked by a chain of shared values: ``member``, ``group_id`` (the
    group's least member) and ``group_size``, for groups of two or more.

    ``members`` lists each member's values, one a row. Sharers of a value are
    linked to the least of them and never paired with each other, so a value
    that thousands share costs thousands of links. NULL values link nobody.
    """
    own = members.filter(F.col(value).isNotNull()).select(
        F.col(member).alias("b"), F.col(value).alias("_value")).distinct()
    least = own.groupBy("_value").agg(F.min("b").alias("a"), F.count("*").alias("_n")).filter("_n > 1")
    tree = components(own.join(least, "_value").select("a", "b"))
    groups = tree.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    return (tree.union(groups.select("root", "root")).join(groups, "root")
            .select(F.col("node").alias(member), F.col("root").alias("group_id"), "group_size"))
