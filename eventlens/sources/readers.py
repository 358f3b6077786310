"""Readers for the raw feeds and for landed CSV / JSON / Parquet files.

All readers are lazy: they return a DataFrame whose scan Catalyst prunes to
the columns a job uses and to which it pushes the job's filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.schemas import FEEDS


# With the default null token ("") a quoted empty string would also read as
# NULL. A control character never written by the CSV writer takes its place,
# so an unquoted empty field is NULL and a quoted "" stays an empty string.
NULL_TOKEN = "\u0001"


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_glob(data_dir: str, name: str) -> str:
    """Glob naming exactly ``<data_dir>/<name>.parquet``, whether a file or a
    folder of part files: a streaming file source takes a folder or a glob,
    never a bare file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_parquet(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed (``<data_dir>/<name>.parquet``) with its declared schema."""
    return read_parquet(spark, feed_path(data_dir, name), FEEDS[name])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """CSV with a header row.

    With a declared schema nothing is inferred. Quotes and escapes are set so
    that text holding commas, quotes or newlines survives a write/read round
    trip; an empty quoted string stays empty and an unquoted empty field is
    NULL; timestamps keep their microseconds.
    """
    reader = (spark.read.option("header", True)
              .option("multiLine", True)
              .option("escape", '"')
              .option("emptyValue", "")
              .option("nullValue", NULL_TOKEN)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON Lines, or (``multiline=True``) files holding one top-level array.

    A top-level array read without ``multiLine`` turns its brackets into
    corrupt-record rows, so the caller states which layout the files have.
    ``FAILFAST`` makes a malformed record an error instead of a silent NULL row.
    """
    reader = (spark.read.option("multiLine", multiline).option("mode", "FAILFAST")
              .option("recursiveFileLookup", True))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON arrays with a row on each line, as ``write_json_array`` leaves them.

    Lines are parsed on their own, so many tasks share a file. For arrays laid out
    otherwise use ``read_json(multiline=True)``, which reads a file in one task.
    """
    row = F.regexp_extract("value", r"^\s*[\[,]?\s*(.*?)\s*,?\s*\]?\s*$", 1)
    return (spark.read.text(path).select(row.alias("row")).filter("row != ''")
            .select(F.from_json("row", schema, {"mode": "FAILFAST"}).alias("row")).select("row.*"))
