"""Hot-key splitting for ordered per-key windows.

A window partitioned by a key sends all of that key's rows to one task. When
one key holds a large share of a feed (a settlement pool, an automated
client), that task becomes the whole job. ``HotSplit`` spreads each hot key
over consecutive time slices: the window is partitioned by ``(key, slice)``,
so slices of one key run in parallel, and the few values that cross a slice
boundary (the last row of the previous slice, the running total of earlier
slices) come from a small per-slice table that is joined back. Results are
exactly those of the plain per-key window.

A key is hot when it has more rows than a slice should hold, whatever its share
of the feed. Hot keys and their slices are kept as a table: at most one row for
each slice's worth of input. Ordinary keys get slice 0 and keep the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root

PART = "_slice"
DAY_US = 86_400_000_000
# Cap on rows of a per-slice table that may be broadcast; beyond it the
# boundary join is left to the planner (sort-merge), which is still exact.
MAX_BROADCAST_SLICES = 2_000_000
# Rows that a task of chained windows should hold: each window and sort, and an
# aggregate after them, keeps a copy of them in memory.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class HotSplit:
    """Time slicing for the hot values of ``key``, ordered by timestamp ``ts``.

    ``hot`` has a row for each hot value: ``_hot_key``, the time ``_origin`` where its
    slices begin and their ``_width``, in microseconds. None: no value is hot.
    ``rows`` is how many rows the frame has, 0 if unknown.
    """

    key: str
    ts: str
    hot: DataFrame | None = None
    slice_rows_bound: int = 0
    rows: int = 0

    @property
    def has_hot(self) -> bool:
        return self.hot is not None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice number, 0 for ordinary keys and 1.. in time order for
        hot ones; keep it across chained ordered operators."""
        if self.hot is None:
            return df.withColumn(PART, F.lit(0).cast("long"))
        hot = F.broadcast(self.hot) if self.slice_rows_bound <= MAX_BROADCAST_SLICES else self.hot
        number = F.floor((F.unix_micros(F.col(self.ts)) - F.col("_origin")) / F.col("_width")) + 1
        return (df.join(hot, F.col(self.key).eqNullSafe(F.col("_hot_key")), "left")
                  .withColumn(PART, F.when(F.col("_width").isNotNull(), number).otherwise(0).cast("long"))
                  .drop("_hot_key", "_origin", "_width"))

    def spread(self, df: DataFrame) -> DataFrame:
        """An assigned frame dealt out for its windows by so many tasks that each has
        about ``TASK_ROWS`` rows. Few rows are left to the planner."""
        tasks = -(-self.rows // TASK_ROWS)
        if tasks <= df.sparkSession.sparkContext.defaultParallelism:
            return df
        return df.repartition(tasks, self.key, *([PART] if self.has_hot else []))

    @staticmethod
    def is_hot() -> Column:
        """Whether a row of an assigned frame belongs to a hot key (a hot row
        without a time has no slice number)."""
        return F.coalesce(F.col(PART) > 0, F.lit(True))

    def window(self, *order: str | Column) -> Window:
        return Window.partitionBy(self.key, PART).orderBy(*order)


def plan_split(df: DataFrame, key: str, ts: str, rows_per_slice: int | None = None) -> HotSplit:
    """Find keys with more than ``rows_per_slice`` rows and slice them.

    Each hot key is cut into equal time slices no longer than a day, and into
    enough of them that a slice holds about ``rows_per_slice`` rows (session
    setting ``eventlens.hotkey.rowsPerSlice``, default one million).
    """
    spark = df.sparkSession
    if rows_per_slice is None:
        rows_per_slice = int(spark.conf.get("eventlens.hotkey.rowsPerSlice", "1000000"))
    micros = F.unix_micros(F.col(ts))
    checkpoint_root(spark)
    sized = (df.groupBy(F.col(key).alias("_hot_key"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_origin"),
                    (F.max(micros) - F.min(micros) + 1).alias("_span"))
               .filter((F.col("_n") > rows_per_slice) & F.col("_origin").isNotNull()))
    width = F.ceil(F.col("_span") / F.ceil(F.col("_n") / rows_per_slice))
    hot = sized.withColumn("_width", F.greatest(F.lit(1_000_000), F.least(F.lit(DAY_US), width))).checkpoint()
    slices = hot.agg(F.sum(F.ceil(F.col("_span") / F.col("_width")) + 1)).first()[0]
    if slices is None:
        return HotSplit(key, ts)
    return HotSplit(key, ts, hot.select("_hot_key", "_origin", "_width"), int(slices))


def _boundary_join(df: DataFrame, split: HotSplit, table: DataFrame) -> DataFrame:
    """Left join of ``table`` (keyed by ``_bkey``, ``_bslice``) onto ``df``."""
    if split.slice_rows_bound <= MAX_BROADCAST_SLICES:
        table = F.broadcast(table)
    cond = F.col(split.key).eqNullSafe(F.col("_bkey")) & (F.col(PART) == F.col("_bslice"))
    return df.join(table, cond, "left").drop("_bkey", "_bslice")


def lag_split(df: DataFrame, split: HotSplit, order: list[str], cols: list[str],
              prefix: str = "prev_") -> DataFrame:
    """``lag(c)`` for each of ``cols`` per key in ``order``, on a sliced frame.

    ``df`` must carry the slice column (``split.assign``). ``order`` must be a
    total order within a key for the carried values to be deterministic.
    """
    w = split.window(*order)
    first = "_first_in_slice"
    out = split.spread(df).select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols],
                                  F.lag(F.lit(1)).over(w).isNull().alias(first))
    if not split.has_hot:
        return out.drop(first)
    last = (df.filter(split.is_hot())
              .groupBy(split.key, PART)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(split.key).orderBy(PART)
    carry = (last.select(F.col(split.key).alias("_bkey"), F.col(PART).alias("_bslice"),
                         F.lag("_last").over(wb).alias("_carry"))
                 .filter(F.col("_carry").isNotNull()))
    out = _boundary_join(out, split, carry)
    fix = F.col(first) & F.col("_carry").isNotNull()
    for c in cols:
        out = out.withColumn(prefix + c,
                             F.when(fix, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return out.drop(first, "_carry")


def cumsum_split(df: DataFrame, split: HotSplit, order: list[str], value: Column,
                 name: str, peers_together: bool = False) -> DataFrame:
    """Running sum of ``value`` per key in ``order``, up to and including the row.

    ``peers_together=True`` uses a RANGE frame, so rows with equal order values
    get the same running sum (all of them included). Earlier slices of a hot
    key contribute their totals through a small joined table.
    """
    w = split.window(*order)
    if not peers_together:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn(name, F.sum(value).over(w))
    if not split.has_hot:
        return out
    totals = (df.filter(split.is_hot())
                .groupBy(split.key, PART)
                .agg(F.sum(value).alias("_tot")))
    wb = (Window.partitionBy(split.key).orderBy(PART)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.select(F.col(split.key).alias("_bkey"), F.col(PART).alias("_bslice"),
                             F.sum("_tot").over(wb).alias("_offset"))
                     .filter(F.col("_offset").isNotNull()))
    out = _boundary_join(out, split, offsets)
    return (out.withColumn(name, F.col(name) + F.coalesce(F.col("_offset"), F.lit(0)))
               .drop("_offset"))


def prior_max_split(df: DataFrame, split: HotSplit, order: list[str], value: Column,
                    name: str) -> DataFrame:
    """Greatest ``value`` over the key's earlier rows in ``order`` (NULL on the
    first row), on a sliced frame. Earlier slices of a hot key contribute
    their maxima through a small joined table."""
    w = split.window(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(name, F.max(value).over(w))
    if not split.has_hot:
        return out
    highs = (df.filter(split.is_hot())
               .groupBy(split.key, PART)
               .agg(F.max(value).alias("_hi")))
    wb = (Window.partitionBy(split.key).orderBy(PART)
          .rowsBetween(Window.unboundedPreceding, -1))
    before = (highs.select(F.col(split.key).alias("_bkey"), F.col(PART).alias("_bslice"),
                           F.max("_hi").over(wb).alias("_before"))
                   .filter(F.col("_before").isNotNull()))
    out = _boundary_join(out, split, before)
    return (out.withColumn(name, F.greatest(F.col(name), F.col("_before")))
               .drop("_before"))


def key_shares(df: DataFrame, key: str) -> DataFrame:
    """Exact rows per non-NULL key value and its share of all rows.

    The total is one scalar action; the per-key counts are a partial
    aggregate, so no single task ever sees more than its share of keys.
    """
    total = df.count()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.lit(float(max(total, 1))))
