"""Small file-system helpers over Hadoop's FileSystem API, so paths work on
any storage Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Numbers of the ``<prefix><n>`` sub-folders of ``path`` holding a commit
    marker (``_SUCCESS``), ascending. A folder without one is an unfinished
    write and is ignored."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
