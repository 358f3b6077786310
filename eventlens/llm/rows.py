"""Row handling shared by the corpus operators: row numbers, Arrow maps that
keep a frame's own columns, and checkpoints in the shared folder."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import checkpoint_root

# Text handled at a time inside a task: bounds a worker's memory whatever the
# batch size, save for a single longer text.
BLOCK_BYTES = 8 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILE_BITS = 33  # a stored row's number holds its file above so many bits


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def constant_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few rows written out in the plan, made without Python workers."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names, strict=True)])
        for row in rows])))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet to ``path``, a new folder, and read from there:
    smaller than a checkpoint, and read by column. Later steps need only the table,
    so the shuffles behind it are dropped."""
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique row number in column ``name``.

    The number depends on how the input is split, which may differ the next time
    that ``df`` is computed. See :func:`stored_rows` for numbers that last.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def stored_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, a plain read of Parquet files, with a unique row number in
    column ``name`` that every read gives again.

    It is made of the file's place among all files by path and the row's place in
    the file, so it doesn't depend on how Spark splits the files.
    """
    stored = docs.metadataColumn("_metadata")
    path, file = free_name(docs, "file_path"), free_name(docs, "file_number")
    paths = sorted(r[0] for r in docs.select(stored["file_path"]).distinct().collect())
    files = docs.sparkSession.range(1).select(F.posexplode(F.from_json(
        F.lit(json.dumps(paths)), "array<string>")).alias(file, path))
    placed = docs.select("*", stored["file_path"].alias(path), stored["row_index"].alias(name))
    return placed.join(F.broadcast(files), path).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        (F.shiftleft(F.col(file).cast("long"), FILE_BITS) + F.col(name)).alias(name))


def keep_numbered(docs: DataFrame, choose: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose numbers ``choose(numbered docs, name)`` returns.

    ``docs`` must be a plain read of Parquet files (see :func:`stored_rows`).
    The choice is joined by row number, a unique key, so no group of copies
    meets in one task.
    """
    row = free_name(docs, "row_number")
    rows = stored_rows(docs, row)
    return rows.join(choose(rows, row), row, "left_semi").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def text_blocks(batch: pa.RecordBatch, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text (its last column)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(sizes):
        if i > start and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if len(sizes) > start:
        yield batch.slice(start)


def map_texts(df: DataFrame, text: Column, keep: dict[str, Column], added: str,
              fn: Callable[..., list], given: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns of every row plus the columns ``fn`` makes of its text.

    ``fn`` gets the texts of some rows as an Arrow string array without nulls
    (a null text is empty) and returns one array for each column of the DDL
    string ``added``. It also gets the ``given`` columns, one array each.
    """
    given, own_columns = given or {}, len(keep)
    own = df.select(*[c.alias(k) for k, c in keep.items()], *[c.alias(k) for k, c in given.items()],
                    F.coalesce(text.cast("string"), F.lit("")).alias("text_to_map"))
    new = T.StructType.fromDDL(added)
    schema = T.StructType(own.schema.fields[:own_columns] + new.fields)
    types = arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch):
                made = [pa.array(a, t) if not isinstance(a, pa.Array) else a.cast(t)
                        for a, t in zip(fn(part.columns[-1], *part.columns[own_columns:-1]), types, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[:own_columns] + made, names=schema.names)

    return own.mapInArrow(run, schema)


def expand_texts(df: DataFrame, keep: dict[str, Column], text: Column, schema: str,
                 fn: Callable[[pa.RecordBatch], list], block: int = BLOCK_BYTES) -> DataFrame:
    """Rows that ``fn`` makes of each block of rows: any number of them.

    ``fn`` gets a record batch of the ``keep`` columns with the texts last and
    returns one array for each column of the DDL string ``schema``.
    """
    own = df.select(*[c.alias(k) for k, c in keep.items()],
                    F.coalesce(text.cast("string"), F.lit("")).alias("text_to_map"))
    out = T.StructType.fromDDL(schema)
    types = arrow_types(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, block):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, t) for a, t in zip(fn(part), types, strict=True)],
                    names=out.names)

    return own.mapInArrow(run, out)


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema.fields]
