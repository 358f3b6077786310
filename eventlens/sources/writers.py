"""Writers: keyed tables, partitioned folders, bucketed tables, CSV, JSON.

Every writer returns the written data read back lazily, so a job's later
steps start from the persisted files (lineage is cut there) rather than
recomputing the plan that produced them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, keys: list[str] | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Parquet table, clustered by ``keys`` so each key's rows sit together.

    ``rebalance`` on the keys lets adaptive execution size the output files
    (splitting skewed keys) instead of one file per shuffle partition; with
    ``partition_by`` the rows are range-clustered on the partition columns.
    """
    out = df
    if partition_by:
        out = clustered_for_write(out, partition_by)
    elif keys:
        out = out.hint("rebalance", *keys)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 2_000_000


def write_tasks(df: DataFrame, rows: int | None) -> int:
    """Tasks for a write of about ``rows`` rows, at least the session's own number."""
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions")),
               df.sparkSession.sparkContext.defaultParallelism,
               math.ceil((rows or 0) / ROWS_PER_TASK))


def clustered_for_write(df: DataFrame, by: list[str], rows: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``by`` plus a hash of the whole row.

    Each task receives a contiguous slice of partition values, so a value is
    written by one task or, when it is large, split over several by the row
    hash (ranges come from a sample, so tasks are balanced). ``rows``, where
    known, is the size that the number of tasks follows.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(write_tasks(df, rows), *[F.col(c) for c in by], row_hash)


def write_partitioned(df: DataFrame, path: str, by: list[str],
                      max_rows_per_file: int = 500_000, fmt: str = "parquet",
                      rows: int | None = None) -> DataFrame:
    """Folder with one sub-folder per value of ``by`` and bounded files.

    Rows are clustered on the partition columns first (``clustered_for_write``)
    so each sub-folder gets few files; ``maxRecordsPerFile`` caps every file.
    Dynamic partition overwrite replaces only the sub-folders present in ``df``.
    """
    (clustered_for_write(df, by, rows)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", int(max_rows_per_file))
       .partitionBy(*by)
       .format(fmt)
       .save(path))
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def write_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int,
                   sort_by: list[str] | None = None) -> DataFrame:
    """Table clustered into ``buckets`` by ``keys``, sorted within each bucket.

    Rows are dealt to tasks by bucket first, and a bucket to several tasks only
    where it is large, so the number of files follows the table's size and not
    how its input was split.

    Saved at an explicit path, so it is an external table that outlives the
    session; later joins and windows on ``keys`` reuse the bucketing without
    a shuffle.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    parts = math.ceil(df.count() / (buckets * ROWS_PER_TASK))
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))  # as the writer assigns it
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts or 1))
    (df.repartition(buckets * (parts or 1), bucket, part).write.mode("overwrite")
       .bucketBy(buckets, *keys)
       .sortBy(*(sort_by or keys))
       .option("path", path)
       .format("parquet")
       .saveAsTable(table))
    return spark.table(table)


def write_csv(df: DataFrame, path: str, max_rows_per_file: int = 500_000) -> None:
    """CSV with a header; quoting set so any text survives a read back.

    Text may hold line ends, so a reader can't split a file. Bounded files let many
    tasks read a large table.
    """
    (df.write.mode("overwrite")
       .option("maxRecordsPerFile", int(max_rows_per_file))
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row; NULL fields are left out."""
    df.write.mode("overwrite").json(path)


def write_json_array(df: DataFrame, path: str) -> None:
    """One file holding a single JSON array, a row on each line.

    A JSON array has one writer, but its rows stream through it: the task sorts
    the brackets around them, spilling to disk, and never holds the table.
    """
    def bracket(order: int, text: str) -> DataFrame:
        return df.sparkSession.range(1).select(F.lit(order).alias("place"), F.lit(text).alias("value"))

    rows = df.select(F.lit(1).alias("place"), F.to_json(F.struct(*df.columns)).alias("value"))
    lines = bracket(0, "[").union(rows).union(bracket(2, "]")).repartition(1).sortWithinPartitions("place")
    # The line number comes first: it only counts the rows that it is asked for.
    later = (F.monotonically_increasing_id() > 1) & (F.col("place") == 1)
    lines.select(F.when(later, F.concat(F.lit(","), "value")).otherwise(F.col("value"))).write.mode(
        "overwrite").text(path)
