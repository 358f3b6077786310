"""State kept by the streaming jobs between micro-batches.

Each micro-batch writes its state as a new numbered version and its output
as its own numbered folder, both named by the batch id Spark assigns. Spark
re-runs a batch whose commit it did not record (after a crash or a stop), and
the re-run overwrites the same folders, so every batch takes effect exactly
once. A version counts only when its commit marker is present.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.fs import committed_versions, exists, remove


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that the planner knows to be empty (from its limit), so joins
    with it, and what they would read, fall away."""
    return spark.createDataFrame([], schema).limit(0)


class VersionedTable:
    """A table rewritten once per batch as ``<root>/v=<batch_id>``.

    A batch reads the version before its own, so of the versions that this run
    wrote only the last two are kept.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: list[int] = []

    def latest(self, below: int | None = None) -> DataFrame:
        """The newest committed version older than ``below`` (empty if none)."""
        versions = [v for v in committed_versions(self.spark, self.root)
                    if below is None or v < below]
        if not versions:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def write(self, df: DataFrame, batch_id: int, keys: list[str] | None = None) -> DataFrame:
        out = df.select(*self.schema.names)
        if keys:
            out = out.hint("rebalance", *keys)
        path = f"{self.root}/v={batch_id}"
        out.write.mode("overwrite").parquet(path)
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > 2:
            remove(self.spark, f"{self.root}/v={self._written.pop(0)}")
        return self.spark.read.schema(self.schema).parquet(path)


class BatchOutput:
    """Rows emitted by each batch, stored as ``<root>/batch=<batch_id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/batch={batch_id}"
        df.select(*self.schema.names).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, below: int | None = None) -> DataFrame:
        batches = [b for b in committed_versions(self.spark, self.root, "batch=")
                   if below is None or b < below]
        if not batches:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/batch={b}" for b in batches])


class SeenKeys:
    """Record ids already taken in, stored as ``<root>/batch=<id>/_month=<m>``.

    A re-delivery carries its record's event time, so it is looked up only in
    the event-month partitions of the incoming batch (partition pruning), not
    in the whole history. Months rather than days keep a batch that spans a
    long stretch of event time from writing one folder per day.
    """

    SCHEMA = T.StructType([T.StructField("_id", T.LongType(), True),
                           T.StructField("batch", T.LongType(), True),
                           T.StructField("_month", T.DateType(), True)])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def first_seen(self, batch: DataFrame, key: str, day: str, batch_id: int,
                   keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rows of ``batch`` (one per key) whose key no earlier batch took in;
        records them as taken by this batch.

        Recording reads the rows once, and the caller reads them again. ``keep``
        caches a frame, so that they are computed only once.
        """
        keep = keep or (lambda df: df)
        new = batch
        month = F.trunc(F.col(day), "month")
        if exists(self.spark, self.root):
            batch = keep(batch)
            months = [r[0] for r in batch.select(month).distinct().collect()]  # event months
            seen = (self.spark.read.schema(self.SCHEMA).parquet(self.root)
                    .filter((F.col("batch") < batch_id) & F.col("_month").isin(months))
                    .select(F.col("_id").alias(key)))
            new = batch.join(seen, key, "left_anti")
        new = keep(new)
        (new.select(F.col(key).alias("_id"), month.alias("_month"))
            .hint("rebalance", "_month")
            .write.mode("overwrite").partitionBy("_month")
            .parquet(f"{self.root}/batch={batch_id}"))
        return new


class DeltaLog:
    """Per-batch deltas with periodic compaction into a base snapshot.

    Each batch writes only the keys it touched (``<root>/deltas/batch=<id>``).
    Every ``compact_every`` batches the latest base and the deltas since are
    folded into a new base (``<root>/base/v=<id>``); reads take the newest
    base plus the deltas after it, so a read never grows with the whole
    history. ``fold`` merges a frame of base and delta rows into one row per
    key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, fold,
                 compact_every: int = 50):
        self.spark, self.root, self.fold = spark, root.rstrip("/"), fold
        self.compact_every = compact_every
        self.deltas = BatchOutput(spark, f"{self.root}/deltas", schema)
        self.base = VersionedTable(spark, f"{self.root}/base", schema)

    def _base_version(self, below: int | None) -> int:
        versions = [v for v in committed_versions(self.spark, f"{self.root}/base")
                    if below is None or v < below]
        return versions[-1] if versions else -1

    def current(self, below: int | None = None) -> DataFrame:
        """The merged table from batches before ``below`` (all when None)."""
        start = self._base_version(below)
        base = self.base.latest(below=start + 1)
        batches = [b for b in committed_versions(self.spark, self.deltas.root, "batch=")
                   if b > start and (below is None or b < below)]
        if not batches:
            return self.fold(base)
        delta = self.spark.read.schema(self.deltas.schema).parquet(
            *[f"{self.deltas.root}/batch={b}" for b in batches])
        return self.fold(base.unionByName(delta))

    def append(self, delta: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's delta; returns it as stored."""
        stored = self.deltas.write(delta, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.base.write(self.current(below=batch_id + 1), batch_id)
        return stored
