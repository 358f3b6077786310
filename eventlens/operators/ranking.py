"""Grouped totals, ranking, leaders and latest-record deduplication.

Where a result is one row per group it is written as an aggregate
(``max_by`` over a struct that encodes the ordering) so Spark combines
partial results before the shuffle and a large group never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import round_half_away
from eventlens.operators.sketches import approx_quantiles


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_total(df: DataFrame, keys: str | list[str], amount: str,
                name: str = "total_sales") -> DataFrame:
    """Sum of non-NULL amounts per group (NULL when every amount is NULL)."""
    return df.groupBy(*_keys(keys)).agg(F.sum(amount).alias(name))


def rounded_average(df: DataFrame, keys: str | list[str], amount: str,
                    name: str = "avg_amount") -> DataFrame:
    """Mean of non-NULL amounts per group, rounded half away from zero.

    Groups with no non-NULL amount are left out.
    """
    return (df.filter(F.col(amount).isNotNull())
              .groupBy(*_keys(keys))
              .agg(round_half_away(F.sum(amount), F.count(amount)).alias(name)))


def average_daily_total(df: DataFrame, keys: str | list[str], day: str, amount: str,
                        name: str = "avg_daily_total") -> DataFrame:
    """Rounded mean of per-day totals over the days with rows."""
    ks = _keys(keys)
    daily = (df.filter(F.col(amount).isNotNull() & F.col(day).isNotNull())
               .groupBy(*ks, day).agg(F.sum(amount).alias("_daily")))
    return daily.groupBy(*ks).agg(round_half_away(F.sum("_daily"), F.count("_daily")).alias(name))


def top_member(totals: DataFrame, group: str, member: str, score: str) -> DataFrame:
    """One row per group: the member with the highest score, lowest member on a tie.

    ``totals`` has one row per group and member. Written as ``max_by`` over
    ``(score, -rank of member)`` would need a numeric member; a rank-1 window
    is used instead, which Spark limits per group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(member).asc())
    return (totals.filter(F.col(score).isNotNull())
                  .withColumn("_rn", F.row_number().over(w))
                  .filter(F.col("_rn") == 1).drop("_rn"))


def group_leaders(df: DataFrame, group: str, score: str) -> DataFrame:
    """Every row that ties for its group's highest non-NULL score."""
    w = Window.partitionBy(group)
    return (df.withColumn("_top", F.max(score).over(w))
              .filter(F.col(score) == F.col("_top")).drop("_top"))


def match_outcome(df: DataFrame, game: str, team: str, score: str,
                  total: str = "total_goals", winner: str = "winning_team",
                  draw: str = "DRAW") -> DataFrame:
    """Per game: total score and the single top-scoring team, or ``draw``.

    ``DRAW`` when more than one row holds the top score; NULL when no row has
    a score. A window max and an aggregate on the same key share one shuffle.
    """
    w = Window.partitionBy(game)
    top = F.col(score) == F.col("_top")
    return (df.withColumn("_top", F.max(score).over(w))
              .groupBy(game)
              .agg(F.sum(score).alias(total),
                   F.count_if(top).alias("_n_top"),
                   F.min(F.when(top, F.struct(F.col(team).isNull(), F.col(team))))
                    .alias("_t"))
              .select(game, total,
                      F.when(F.col("_n_top") > 1, F.lit(draw))
                       .when(F.col("_n_top") == 1, F.col("_t")[team]).alias(winner)))


def latest_record(df: DataFrame, keys: str | list[str], order: list[str | Column]) -> DataFrame:
    """The newest whole row per key: greatest ``order`` (a struct ordering).

    Written as ``max_by(row, order)``, a partial aggregate, so a key with
    many versions is reduced before the shuffle. Exact copies collapse.
    """
    ks = _keys(keys)
    cols = df.columns
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*ks)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_r"))
              .select(*[F.col("_r")[c].alias(c) for c in cols]))


def rank_bands(df: DataFrame, columns: list[str], bands: int = 5) -> dict[str, Column]:
    """For each whole-number column, its score from 1 to ``bands`` by rank: 1 + the
    whole part of ``bands * smaller / rows``, ``smaller`` being the rows with a
    smaller value. Columns hold no NULLs.

    No global sort is needed: a score rises where a value exceeds the one at rank
    ``k * rows / bands``. Approximate quantiles fence in each of those, and only the
    different values between the fences are put in order.
    """
    margin = 0.001  # ten times the error of the approximate quantiles
    shares = [k / bands for k in range(1, bands)]
    fences = [s + side for s in shares for side in (-margin, margin)]
    count, *found = df.agg(F.count(F.lit(1)), *[approx_quantiles(c, fences) for c in columns]).first()
    if not count:
        return {c: F.lit(1) for c in columns}
    wanted = [F.struct(F.lit(c).alias("column"), F.lit(k).alias("k"), F.col(c).cast("long").alias("value"),
                       F.lit(int(low)).alias("low"), F.lit(int(high)).alias("high"))
              for c, ends in zip(columns, found, strict=True)
              for k, low, high in zip(range(1, bands), ends[::2], ends[1::2], strict=True)]
    # Everything below the lower fence counts as one value just under it.
    values = (df.select(F.inline(F.array(*wanted))).filter(F.col("value") <= F.col("high"))
              .groupBy("column", "k", F.greatest("value", F.col("low") - 1).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy("column", "k").orderBy("value"))
    limits = (values.withColumn("upto", upto).filter(F.col("upto") * bands >= F.col("k") * count)
              .groupBy("column", "k").agg(F.min("value").alias("value")).collect())
    return {c: sum((F.when(F.col(c) > r["value"], 1).otherwise(0) for r in limits if r["column"] == c), F.lit(1))
            for c in columns}
