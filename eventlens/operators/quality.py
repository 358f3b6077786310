"""Data-quality operators: null handling, duplicate keys, column profiles, unknown
keys, rule reports,
business-rule labels and validation with quarantine.

A rule is a named boolean ``Column``. A rule whose predicate evaluates to
NULL counts as failed, so a missing value never passes silently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import WHITE_SPACE


def passes(pred: Column) -> Column:
    """TRUE only when the predicate is TRUE (NULL fails)."""
    return F.coalesce(pred, F.lit(False))


def handle_nulls(df: DataFrame, required: list[str], defaults: Mapping[str, object]) -> DataFrame:
    """Drop rows with a NULL in any required column, then fill defaults."""
    out = df.na.drop(how="any", subset=list(required)) if required else df
    return out.na.fill(dict(defaults)) if defaults else out


def find_duplicates(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values that occur in more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .filter(F.col(count_name) > 1))


def quality_report(df: DataFrame, rules: Mapping[str, Column],
                   unique: tuple[str, str] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``rows_checked``, ``rows_failed``.

    ``unique`` is a further rule's name and its column: it fails every row whose
    value there is NULL or also stands in another row. All rules are counted in
    one pass, which groups by that column first and then sums the groups, so no
    row is joined to its count.
    """
    rows = F.count(F.lit(1)).alias("rows_checked")
    failed = {name: F.count_if(~passes(pred)).alias(name) for name, pred in rules.items()}
    wide = df.agg(rows, *failed.values())
    if unique:
        name, column = unique
        repeated = F.when((F.col("rows_checked") > 1) | F.col(column).isNull(), F.col("rows_checked"))
        sums = {c: F.col(c) for c in ("rows_checked", *failed)} | {name: repeated}
        wide = df.groupBy(column).agg(rows, *failed.values()).agg(
            *[F.coalesce(F.sum(value), F.lit(0)).alias(c) for c, value in sums.items()])
        failed[name] = repeated
    return (wide.unpivot(["rows_checked"], list(failed), "rule", "rows_failed")
                .select("rule", F.col("rows_checked").cast("long"), F.col("rows_failed").cast("long")))


def apply_rules(rules: list[tuple[Column, str]], default: str) -> Column:
    """Label from the first matching rule, in order; ``default`` when none match.

    A rule whose condition is NULL does not match.
    """
    out = None
    for cond, label in rules:
        c = passes(cond)
        out = F.when(c, F.lit(label)) if out is None else out.when(c, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def first_failed_check(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that does not pass, NULL when all pass."""
    out = None
    for name, pred in checks:
        bad = ~passes(pred)
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def tag_failures(df: DataFrame, checks: list[tuple[str, Column]],
                 reason: str = "failed_check") -> DataFrame:
    """Rows with ``reason``: the name of their first failed check, or NULL."""
    return df.withColumn(reason, first_failed_check(checks))


def split_tagged(tagged: DataFrame, reason: str = "failed_check") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a frame from ``tag_failures``."""
    return (tagged.filter(F.col(reason).isNull()).drop(reason),
            tagged.filter(F.col(reason).isNotNull()))


def split_valid(df: DataFrame, checks: list[tuple[str, Column]],
                reason: str = "failed_check") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the name of their first failed check)."""
    return split_tagged(tag_failures(df, checks, reason), reason)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``row_count``, ``null_count``,
    ``blank_count`` (text that is empty or white space), the exact
    ``distinct_count`` of its values, and the least and greatest as text.

    All but the distinct counts come from one aggregate. For those, rows are turned
    into (column, value) pairs, which are counted together, so no column needs a
    shuffle of its own and a frequent value is reduced before it is sent. Zero
    equals minus zero, and NaN itself.
    """
    text = [isinstance(f.dataType, T.StringType) for f in df.schema]
    own = df.toDF(*[f"c{i}" for i in range(len(text))])
    column, value = F.col("column"), F.col("value")
    facts = own.agg(F.count(F.lit(1)).alias("row_count"), *[F.struct(
        F.count(c).alias("filled"),
        F.count_if(F.btrim(c, F.lit(WHITE_SPACE)) == "").alias("blank") if t else F.lit(0).cast("long").alias("blank"),
        F.min(c).cast("string").alias("least"), F.max(c).cast("string").alias("most")).alias(c)
        for c, t in zip(own.columns, text, strict=True)])
    values = [(F.col(f.name) + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name))
              .cast("string") for f in own.schema]
    distinct = (own.select(F.posexplode(F.array(*values)).alias("column", "value"))
                .filter(value.isNotNull()).distinct().groupBy("column").agg(F.count("*").alias("distinct_count")))
    each = facts.select("row_count", F.posexplode(F.array(*own.columns)).alias("column", "f"))
    names = F.array(*[F.lit(c) for c in df.columns])
    return each.join(distinct, "column", "left").select(
        names[column].alias("column_name"), "row_count",
        (F.col("row_count") - F.col("f.filled")).alias("null_count"), F.col("f.blank").alias("blank_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        F.col("f.least").alias("min_value"), F.col("f.most").alias("max_value"))


def unknown_keys(df: DataFrame, key: str, master: DataFrame, master_key: str) -> DataFrame:
    """One row: ``rows_checked``, ``null_rows``, and the ``orphan_rows`` and different
    ``orphan_keys`` that ``master`` lacks. Rows are reduced to a count per key before
    they meet the master's keys, so a key's weight doesn't matter."""
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = master.select(F.col(master_key).alias("_key"), F.lit(True).alias("_known")).distinct()
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0))

    return counts.join(known, "_key", "left").agg(
        rows(F.lit(True)).alias("rows_checked"), rows(F.col("_key").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
