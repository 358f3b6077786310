"""Approximate aggregates with stated error: distinct counts, quantiles and
heavy hitters.

All are single partial aggregates with small mergeable states (HyperLogLog++
registers, quantile summaries), so their cost is one pass over the data
whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.skew import key_shares


def approx_distinct(col: str | Column, rel_sd: float = 0.008) -> Column:
    """HyperLogLog++ distinct count; ``rel_sd`` is the relative standard error.

    The default 0.8% (2^15 registers) puts 2% at 2.5 standard errors (about
    99% of groups) and 5% at over 6; repeated rows and hot values do not
    change the sketch. Small groups are counted almost exactly.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd=rel_sd)


def approx_quantiles(col: str | Column, qs: list[float], accuracy: int = 10_000) -> Column:
    """``percentile_approx``: each result's rank is within ``1/accuracy`` of the
    requested fraction of the group's rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, qs, accuracy)


def heavy_hitters(df: DataFrame, key: str, report_share: float) -> DataFrame:
    """Key values holding at least ``report_share`` of all rows, with exact shares.

    NULL is not a key. Counting every key exactly is itself a partial
    aggregate (each task sends one row per key it saw), so exact shares cost
    no more than a sketch here and carry no estimation error.
    """
    return (key_shares(df, key)
            .filter(F.col("share") >= F.lit(report_share))
            .select(F.col(key).cast("string").alias("key_value"), "rows", "share"))
