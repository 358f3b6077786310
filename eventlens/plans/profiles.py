"""Customer profile jobs over the change log: latest record, CDC merge into a
persistent table, and type 2 history.

The change log holds UPSERT and DELETE rows (case and padding vary) keyed by
``customer_id`` and ordered by ``change_seq``; exact repeats are one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.history import apply_cdc, scd2_history
from eventlens.operators.ranking import latest_record
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_table
from eventlens.sources.fs import committed_versions

PROFILE_COLUMNS = ["full_name", "city", "email", "last_updated_ts"]
TRACKED = ["full_name", "city", "email"]
STATE_COLUMNS = ["customer_id", "full_name", "city", "email", "last_updated_ts",
                 "change_seq", "deleted"]


def latest_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest whole record per customer (greatest update time, then change_seq),
    written as a snapshot keyed by customer_id."""
    base = job_dir(spark, "latest_profile", out_dir)
    changes = feeds.feed(spark, data_dir, "profile_changes")
    snap = latest_record(changes, ["customer_id"], ["last_updated_ts", "change_seq"])
    return write_table(snap, f"{base}/snapshot", keys=["customer_id"])


# ------------------------------------------------------------ CDC merge

def merge_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Fold changes into the merge state: one row per customer holding the
    change with the greatest change_seq, deletes kept as tombstones so an
    older upsert arriving later cannot revive the customer."""
    return apply_cdc(state, changes, ["customer_id"], "change_seq", "op", PROFILE_COLUMNS)


def visible(state: DataFrame) -> DataFrame:
    """The customer table: live customers of the merge state."""
    return (state.filter(~F.col("deleted"))
                 .select("customer_id", "full_name", "city", "email", "last_updated_ts",
                         "change_seq"))


def merge_into_target(spark: SparkSession, changes: DataFrame, target: str) -> DataFrame:
    """Merge a batch of changes into the persistent target and return the table.

    The target keeps numbered state versions ``state/v=<n>``; a version counts
    only once its commit marker exists, so a merge stopped half way leaves the
    previous version in force and a rerun repeats it. Changes at or below the
    highest change_seq already applied are skipped, so merging the same
    changes again leaves the table unchanged.
    """
    versions = committed_versions(spark, f"{target}/state")
    state = None
    if versions:
        state = spark.read.parquet(f"{target}/state/v={versions[-1]}")
        high = state.agg(F.max("change_seq")).first()[0]
        if high is not None:
            changes = changes.filter(F.col("change_seq") > F.lit(high))
    new_state = merge_state(state, changes)
    nxt = (versions[-1] + 1) if versions else 0
    written = write_table(new_state, f"{target}/state/v={nxt}", keys=["customer_id"])
    return visible(written)


def profile_cdc_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      batches: int = 2) -> DataFrame:
    """Apply the change log to an initially empty customer table.

    The log is merged in ``batches`` slices of change_seq (as a scheduled job
    would meet it), each merge resuming from the previous committed state.
    """
    base = job_dir(spark, "profile_cdc_merge", out_dir, persistent=True)
    changes = feeds.feed(spark, data_dir, "profile_changes")
    bounds = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    result = None
    if bounds[0] is None:
        return visible(merge_state(None, changes))
    lo, hi = int(bounds[0]), int(bounds[1])
    step = max(1, (hi - lo + batches) // batches)
    for start in range(lo, hi + 1, step):
        part = changes.filter((F.col("change_seq") >= start) & (F.col("change_seq") < start + step))
        result = merge_into_target(spark, part, f"{base}/target")
    return result


def profile_scd2_history(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Type 2 history of name, city and email with validity intervals, written
    as a table."""
    base = job_dir(spark, "profile_scd2_history", out_dir)
    changes = feeds.profile_changes(spark, data_dir)
    hist = scd2_history(changes, "customer_id", "last_updated_ts", "change_seq", "op", TRACKED)
    return write_table(hist, f"{base}/history", keys=["customer_id"])


LATEST_PROFILE_SPARK_SQL = """
SELECT r.* FROM (
  SELECT max_by(struct(*), struct(last_updated_ts, change_seq)) AS r
  FROM profile_changes GROUP BY customer_id)
"""


def sql_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole profile record per customer as one SQL statement."""
    feeds.feed(spark, data_dir, "profile_changes").createOrReplaceTempView("profile_changes")
    return spark.sql(LATEST_PROFILE_SPARK_SQL)


# Reference results in DuckDB SQL over the raw tables, used by the tests.

LATEST_PROFILE_SQL = """
SELECT change_seq, customer_id, full_name, city, email, last_updated_ts, op, source_system
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY last_updated_ts DESC, change_seq DESC) AS rn
      FROM profile_changes) WHERE rn = 1
"""

PROFILE_CDC_MERGE_SQL = """
SELECT customer_id, full_name, city, email, last_updated_ts, change_seq
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn
      FROM profile_changes) WHERE rn = 1 AND upper(trim(op)) = 'UPSERT'
"""

PROFILE_SCD2_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) customer_id, last_updated_ts, change_seq, full_name,
                  city, email, upper(trim(op)) AS op FROM profile_changes),
l AS (SELECT *, lag(op) OVER w AS pop, lag(full_name) OVER w AS pn, lag(city) OVER w AS pc,
             lag(email) OVER w AS pe
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY last_updated_ts, change_seq)),
m AS (SELECT *, op = 'UPSERT' AND (pop IS NULL OR pop <> 'UPSERT'
                OR full_name IS DISTINCT FROM pn OR city IS DISTINCT FROM pc
                OR email IS DISTINCT FROM pe) AS opens FROM l),
e AS (SELECT *, lead(last_updated_ts) OVER (PARTITION BY customer_id
                                             ORDER BY last_updated_ts, change_seq) AS nxt
      FROM m WHERE opens OR op = 'DELETE')
SELECT customer_id, full_name, city, email, last_updated_ts AS valid_from, nxt AS valid_to,
       nxt IS NULL AS is_current
FROM e WHERE opens
"""
