"""Cadence operators: activity spans, calendars, gaps and runs of days.

All of them first reduce an event feed to its distinct ``(key, day)`` pairs
with a partial aggregate, so even a key holding a large share of the rows
contributes at most one row per calendar day to the per-key windows that
follow. Gaps are found with ``lag``/``lead`` between observed days rather
than by building a full calendar and anti-joining it, which would grow with
keys x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import avg_gap_days


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def day_counts(df: DataFrame, keys: str | list[str], day: str,
               count_name: str = "n") -> DataFrame:
    """Rows per key and non-NULL day."""
    ks = _keys(keys)
    return (df.filter(F.col(day).isNotNull())
              .groupBy(*ks, day).agg(F.count(F.lit(1)).alias(count_name)))


def activity_span(df: DataFrame, keys: str | list[str], day: str,
                  first: str = "first_date", last: str = "last_date") -> DataFrame:
    """Earliest and latest day per key."""
    return df.groupBy(*_keys(keys)).agg(F.min(day).alias(first), F.max(day).alias(last))


def average_gap(df: DataFrame, keys: str | list[str], day: str,
                name: str = "avg_days_gap") -> DataFrame:
    """Mean days between consecutive dated rows per key (NULL for one row)."""
    return (df.filter(F.col(day).isNotNull()).groupBy(*_keys(keys))
              .agg(avg_gap_days(F.min(day), F.max(day), F.count(day)).alias(name)))


def date_spine(df: DataFrame, keys: str | list[str], day: str, out_day: str = "day",
               count_name: str = "n") -> DataFrame:
    """One row per key and calendar day from its first to its last day.

    ``count_name`` is the number of input rows on that day, 0 on missing
    days. Each observed day emits itself plus the missing days up to the next
    observed day, so no calendar join is needed.
    """
    ks = _keys(keys)
    counts = day_counts(df, ks, day, "_n")
    w = Window.partitionBy(*ks).orderBy(day)
    nxt = F.lead(day).over(w)
    filled = counts.select(
        *ks, day, "_n",
        F.when(F.datediff(nxt, F.col(day)) > 1,
               F.sequence(F.date_add(F.col(day), 1), F.date_sub(nxt, 1))).alias("_gap"))
    observed = filled.select(*ks, F.col(day).alias(out_day), F.col("_n").alias(count_name))
    missing = (filled.filter(F.col("_gap").isNotNull())
                     .select(*ks, F.explode("_gap").alias(out_day),
                             F.lit(0).cast("long").alias(count_name)))
    return observed.unionByName(missing)


def fill_between(df: DataFrame, keys: str | list[str], day: str, value: str,
                 estimated: str = "estimated") -> DataFrame:
    """One row per key and calendar day from its first to its last, given one row
    per key and day with a value. A missing day gets the value that lies on the
    straight line between its neighbours, and ``estimated`` marks it."""
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(day)
    ahead = df.select(*ks, day, value, F.lead(day).over(w).alias("_next_day"),
                      F.lead(value).over(w).alias("_next"))
    span = F.coalesce(F.datediff("_next_day", day), F.lit(1))
    step = (F.col("_next") - F.col(value)) * F.col("_i") / span
    return (ahead.withColumn("_i", F.explode(F.sequence(F.lit(0), span - 1)))
            .select(*ks, F.date_add(day, F.col("_i")).alias(day),
                    F.when(F.col("_i") > 0, F.col(value) + step).otherwise(F.col(value)).alias(value),
                    (F.col("_i") > 0).alias(estimated)))


def missing_date_ranges(df: DataFrame, keys: str | list[str], day: str,
                        start: str = "missing_from", end: str = "missing_to") -> DataFrame:
    """Maximal runs of days without rows, strictly inside each key's span."""
    ks = _keys(keys)
    days = df.filter(F.col(day).isNotNull()).select(*ks, day).distinct()
    w = Window.partitionBy(*ks).orderBy(day)
    prev = F.lag(day).over(w)
    return (days.select(*ks, day, prev.alias("_prev"))
                .filter(F.datediff(F.col(day), F.col("_prev")) > 1)
                .select(*ks, F.date_add("_prev", 1).alias(start),
                        F.date_sub(F.col(day), 1).alias(end)))


def missing_dates(df: DataFrame, keys: str | list[str], day: str,
                  name: str = "missing_date") -> DataFrame:
    """One row per day without rows, strictly inside each key's span."""
    ks = _keys(keys)
    ranges = missing_date_ranges(df, ks, day, "_from", "_to")
    return ranges.select(*ks, F.explode(F.sequence("_from", "_to")).alias(name))


def date_islands(df: DataFrame, keys: str | list[str], day: str, start: str = "run_from",
                 end: str = "run_to", length: str = "run_days") -> DataFrame:
    """Maximal runs of consecutive observed days per key.

    Distinct days minus their rank are constant along a run, so that
    difference names the run; repeated days are removed first.
    """
    ks = _keys(keys)
    days = df.filter(F.col(day).isNotNull()).select(*ks, day).distinct()
    w = Window.partitionBy(*ks).orderBy(day)
    grp = F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    return (days.withColumn("_grp", grp)
                .groupBy(*ks, "_grp")
                .agg(F.min(day).alias(start), F.max(day).alias(end),
                     F.count(F.lit(1)).alias(length))
                .drop("_grp"))


def longest_island(df: DataFrame, keys: str | list[str], day: str, start: str = "streak_from",
                   end: str = "streak_to", length: str = "streak_days") -> DataFrame:
    """The longest run of consecutive days per key; the earliest on a tie."""
    ks = _keys(keys)
    runs = date_islands(df, ks, day, "_s", "_e", "_len")
    best = F.max_by(F.struct("_s", "_e", "_len"), F.struct(F.col("_len"), F.negative(
        F.unix_date("_s"))))
    return (runs.groupBy(*ks).agg(best.alias("_b"))
                .select(*ks, F.col("_b._s").alias(start), F.col("_b._e").alias(end),
                        F.col("_b._len").alias(length)))


def returns_after_idle(df: DataFrame, keys: str | list[str], day: str, min_idle_days: int,
                       current: str = "return_day", previous: str = "previous_day",
                       idle: str = "idle_days") -> DataFrame:
    """Days whose previous observed day is at least ``min_idle_days + 1`` earlier."""
    ks = _keys(keys)
    days = df.filter(F.col(day).isNotNull()).select(*ks, day).distinct()
    w = Window.partitionBy(*ks).orderBy(day)
    prev = F.lag(day).over(w)
    return (days.select(*ks, F.col(day).alias(current), prev.alias(previous))
                .withColumn(idle, (F.datediff(current, previous) - 1).cast("int"))
                .filter(F.col(idle) >= min_idle_days))
