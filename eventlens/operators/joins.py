"""Joins that stay fast when one side is small or one key is hot.

``broadcast_enrich`` broadcasts the dimension only after checking its size;
beyond the limit it falls back to a shuffle join. ``salted_join`` spreads the
rows of hot keys of the large side over several tasks and replicates only the
matching rows of the other side, giving exactly the rows of the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_enrich(facts: DataFrame, dim: DataFrame, keys: list[str], how: str = "left",
                     max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``dim`` onto ``facts`` by ``keys`` without shuffling the facts.

    The dimension is counted first; it is broadcast only when it has at most
    ``max_rows`` rows, otherwise the planner's shuffle join is used.
    """
    small = dim.count() <= max_rows
    return facts.join(F.broadcast(dim) if small else dim, on=keys, how=how)


def salted_join(big: DataFrame, other: DataFrame, key: str, hot_values: list,
                salts: int = 32, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` where the listed hot values are split ``salts`` ways.

    Rows of ``big`` with a hot key get a salt from a hash of the whole row;
    rows of ``other`` with a hot key are replicated once per salt. Ordinary
    keys use salt 0 on both sides, so only hot keys are replicated. NULL keys
    match nothing, as in a plain equi-join. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if not hot_values:
        return big.join(other, on=key, how=how)
    hot = F.col(key).isin(hot_values)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = big.withColumn("_salt", F.when(hot, F.pmod(row_hash, F.lit(salts))).otherwise(0))
    other_s = other.withColumn(
        "_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0)))))
    return big_s.join(other_s, on=[key, "_salt"], how=how).drop("_salt")


def salts_for(share: float, rows: int, rows_per_task: int = 2_000_000, max_salts: int = 512) -> int:
    """How many ways to split a key holding ``share`` of ``rows`` rows."""
    return int(min(max_salts, max(2, math.ceil(share * rows / rows_per_task))))
