"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for each linked node
    that isn't its own root. ``links`` holds pairs of numbers ``a`` and ``b``.

    Two steps repeat until nothing changes: every node hands its larger
    neighbours to its least one, then its smaller neighbours. Paths shrink
    to stars in a number of rounds that grows with their logarithm; a node's
    neighbours are only ever aggregated or joined, never gathered.
    """
    pairs = checkpointed(_pairs(links, F.greatest("a", "b"), F.least("a", "b")))
    before = None
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn(
            "least", F.least("node", "least"))
        pairs = _pairs(both.where("other > node").join(least, "node"),
                       F.col("other"), F.col("least"))
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        joined = pairs.join(least, "high")
        pairs = checkpointed(_pairs(
            joined, F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")),
            F.col("least")))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now


def _pairs(rows: DataFrame, high, low) -> DataFrame:
    return rows.select(high.alias("high"), low.alias("low")).where("high != low").distinct()
