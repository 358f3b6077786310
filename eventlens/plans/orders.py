"""Order-feed jobs: summaries, recency labels, validation, quality, rules and
customer views.

Orders are de-duplicated by ``order_id``; ``order_date`` text is accepted
only as a real ``yyyy-MM-dd`` day (after trimming spaces).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import avg_gap_days, iso_date, month_start, norm_upper, utc_day
from eventlens.operators.history import last_change
from eventlens.operators.quality import (
    apply_rules,
    handle_nulls,
    quality_report,
    split_tagged,
    tag_failures,
)
from eventlens.operators.status import days_since, recency_status
from eventlens.operators.udf import apply_udf
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_table

ORDER_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"]
DEFAULT_AS_OF = "2025-01-01"


# ---------------------------------------------------------------- summaries

def order_summary(orders: DataFrame) -> DataFrame:
    """Per customer over orders with a valid day: total, first, last, mean gap."""
    valid = orders.filter(F.col("order_day").isNotNull())
    return (valid.groupBy("customer_id")
                 .agg(F.sum("amount").alias("total_spent"),
                      F.min("order_day").alias("first_order"),
                      F.max("order_day").alias("last_order"),
                      F.count(F.lit(1)).alias("_n"))
                 .select("customer_id", "total_spent", "first_order", "last_order",
                         avg_gap_days("first_order", "last_order", "_n").alias("avg_days_gap")))


def customer_order_summary(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Per customer: total spent, first and last order day, mean days between orders.

    Reads the raw feed with its declared schema, sets orders with an invalid
    ``order_date`` aside (raw row) in ``quarantine/``, and writes the summary
    keyed by ``customer_id`` to ``summary/``; returns the written summary.
    """
    base = job_dir(spark, "customer_order_summary", out_dir)
    orders = feeds.orders(spark, data_dir)
    write_table(orders.filter(F.col("order_day").isNull()).drop("order_day"),
                f"{base}/quarantine")
    return write_table(order_summary(orders), f"{base}/summary", keys=["customer_id"])


def latest_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest valid order day per customer (repeats cannot change a maximum,
    so no de-duplication shuffle is needed)."""
    raw = feeds.feed(spark, data_dir, "customer_orders")
    return (raw.select("customer_id", iso_date("order_date").alias("d"))
               .filter(F.col("d").isNotNull())
               .groupBy("customer_id").agg(F.max("d").alias("latest_activity_date")))


def customer_activity_status(spark: SparkSession, data_dir: str,
                             as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest order day and Active (<= 30 days) / Dormant (<= 60) / Inactive label."""
    latest = latest_order_day(spark, data_dir)
    return latest.select("customer_id", "latest_activity_date",
                         recency_status(days_since("latest_activity_date", as_of), 30, 60)
                         .alias("status"))


def inactivity_ranking(spark: SparkSession, data_dir: str,
                       as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers by days since their latest order (most idle first), 90-day dormant band."""
    latest = latest_order_day(spark, data_dir)
    days = days_since("latest_activity_date", as_of).cast("int")
    return (latest.select("customer_id", "latest_activity_date", days.alias("days_inactive"))
                  .withColumn("status", recency_status("days_inactive", 30, 90))
                  .orderBy(F.col("days_inactive").desc(), F.col("customer_id").asc_nulls_last()))


# --------------------------------------------------------------- validation

def order_checks() -> list[tuple[str, Column]]:
    """Named checks, in the order they are reported."""
    return [
        ("customer_id_present", F.col("customer_id").isNotNull()),
        ("order_date_valid", iso_date("order_date").isNotNull()),
        ("amount_non_negative", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        ("status_known", norm_upper("status").isin(ORDER_STATUSES)),
    ]


def orders_validated_load(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Clean, typed orders; invalid ones quarantined with their first failed check.

    The clean table is partitioned by order month; the returned frame is the
    clean table read back (without the partition column).
    """
    base = job_dir(spark, "orders_validated_load", out_dir)
    raw = feeds.unique_by(feeds.feed(spark, data_dir, "customer_orders"), "order_id")
    with feeds.cached(tag_failures(raw, order_checks(), "failed_check")) as tagged:
        valid, bad = split_tagged(tagged, "failed_check")
        write_table(bad, f"{base}/quarantine")
        clean = valid.select("order_id", "customer_id",
                             iso_date("order_date").alias("order_date"), "amount",
                             norm_upper("status").alias("status"), "priority", "loaded_at")
        written = write_table(clean.withColumn("order_month", month_start("order_date")),
                              f"{base}/clean", keys=["order_month"],
                              partition_by=["order_month"])
        return written.drop("order_month")


def order_quality_rules() -> dict[str, Column]:
    day = iso_date("order_date")
    return {
        "customer_id_present": F.col("customer_id").isNotNull(),
        "order_date_valid": day.isNotNull(),
        "amount_non_negative": F.col("amount").isNotNull() & (F.col("amount") >= 0),
        "status_known": norm_upper("status").isin(ORDER_STATUSES),
        "loaded_after_order": day.isNotNull() & (day <= utc_day("loaded_at")),
    }


def order_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_date: dt.date | None = None) -> DataFrame:
    """Rows checked and failing per named rule over every raw order row.

    The report is also written to ``quality/`` stamped with the run date.
    """
    base = job_dir(spark, "order_quality_report", out_dir)
    raw = feeds.feed(spark, data_dir, "customer_orders")
    report = quality_report(raw, order_quality_rules(), ("order_id_unique", "order_id"))
    stamp = run_date or dt.date.today()
    written = write_table(report.withColumn("run_date", F.lit(stamp)), f"{base}/quality",
                          partition_by=["run_date"])
    return written.drop("run_date")


def order_null_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orders missing customer or date; fill amount 0 and status UNKNOWN."""
    raw = feeds.feed(spark, data_dir, "customer_orders")
    return handle_nulls(raw, ["customer_id", "order_date"], {"amount": 0, "status": "UNKNOWN"})


# -------------------------------------------------------------------- rules

def priority_label() -> Column:
    """HIGH_VALUE above 5000, else URGENT for priority 1-URGENT, else STANDARD."""
    return apply_rules([(F.col("amount") > 5000, "HIGH_VALUE"),
                        (F.col("priority") == "1-URGENT", "URGENT")], "STANDARD")


def order_priority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = feeds.unique_by(feeds.feed(spark, data_dir, "customer_orders"), "order_id")
    return orders.select("order_id", priority_label().alias("label"))


def priority_rule(amount: int | None, priority: str | None) -> str:
    """The priority labels as plain Python (an example of a caller's rule)."""
    if amount is not None and amount > 5000:
        return "HIGH_VALUE"
    if priority == "1-URGENT":
        return "URGENT"
    return "STANDARD"


def order_label_custom_rule(spark: SparkSession, data_dir: str,
                            rule=priority_rule) -> DataFrame:
    """Order labels from a caller's Python rule over (amount, priority)."""
    orders = feeds.unique_by(feeds.feed(spark, data_dir, "customer_orders"), "order_id")
    return orders.select("order_id",
                         apply_udf(rule, ["amount", "priority"], "string").alias("label"))


# ------------------------------------------------------------ customer views

def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the latest change (greatest change_seq) when it is an upsert."""
    changes = feeds.feed(spark, data_dir, "profile_changes")
    last = last_change(changes.select("customer_id", "change_seq", "full_name", "city", "op"),
                       ["customer_id"], "change_seq")
    return (last.filter(norm_upper("op") == "UPSERT")
                .select("customer_id", "full_name", "city"))


def customer_360(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Order totals, recency status and current profile per ordering customer."""
    base = job_dir(spark, "customer_360", out_dir)
    orders = feeds.orders(spark, data_dir).filter(F.col("customer_id").isNotNull())
    totals = (orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("amount").alias("total_spent"),
                         F.max("order_day").alias("last_order")))
    view = (totals.join(current_profiles(spark, data_dir), "customer_id", "left")
                  .select("customer_id", "order_count", "total_spent", "last_order",
                          recency_status(days_since("last_order", as_of), 30, 60)
                          .alias("status"),
                          "full_name", "city"))
    return write_table(view, f"{base}/customer_360", keys=["customer_id"])


def city_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct customers and amount per customer's current city."""
    orders = feeds.orders(spark, data_dir).select("order_id", "customer_id", "amount")
    prof = current_profiles(spark, data_dir).select(
        "customer_id", norm_upper("city").alias("city"))
    # One row for each customer joins, however many orders a reseller places.
    totals = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                               F.sum("amount").alias("amount"))
    return (totals.join(prof, "customer_id", "left").groupBy("city")
                  .agg(F.sum("orders").alias("order_count"),
                       F.count("customer_id").alias("customer_count"),
                       F.sum("amount").alias("total_amount")))


# ---------------------------------------------------------------------- SQL

ACTIVITY_STATUS_SPARK_SQL = """
WITH v AS (
  SELECT customer_id, CASE WHEN btrim(order_date, :white_space) RLIKE :date_pattern
                           THEN try_to_date(btrim(order_date, :white_space), 'yyyy-MM-dd') END AS d
  FROM customer_orders),
l AS (SELECT customer_id, max(d) AS latest_activity_date FROM v WHERE d IS NOT NULL GROUP BY customer_id)
SELECT customer_id, latest_activity_date,
       CASE WHEN datediff(CAST(:as_of AS DATE), latest_activity_date) <= :active_days THEN 'Active'
            WHEN datediff(CAST(:as_of AS DATE), latest_activity_date) <= :dormant_days THEN 'Dormant'
            ELSE 'Inactive' END AS status
FROM l
"""


def sql_customer_activity_status(spark: SparkSession, data_dir: str,
                                 as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The activity status as one SQL statement with its day and limits as parameters."""
    from eventlens.functions.columns import ISO_DATE_PATTERN, WHITE_SPACE

    feeds.feed(spark, data_dir, "customer_orders").createOrReplaceTempView("customer_orders")
    return spark.sql(ACTIVITY_STATUS_SPARK_SQL, args={
        "date_pattern": ISO_DATE_PATTERN, "white_space": WHITE_SPACE, "as_of": str(as_of),
        "active_days": 30, "dormant_days": 60})


ORDER_SUMMARY_SPARK_SQL = """
SELECT customer_id,
       SUM(amount)                                  AS total_spent,
       MIN(d)                                       AS first_order,
       MAX(d)                                       AS last_order,
       try_divide(CAST(datediff(MAX(d), MIN(d)) AS DOUBLE),
                  CAST(COUNT(*) - 1 AS DOUBLE))     AS avg_days_gap
FROM (
  SELECT customer_id, amount,
         CASE WHEN btrim(order_date, :white_space) RLIKE :date_pattern
              THEN try_to_date(btrim(order_date, :white_space), :date_format) END AS d
  FROM (SELECT DISTINCT * FROM customer_orders)
)
WHERE d IS NOT NULL
GROUP BY customer_id
"""


def sql_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer order summary as one SQL statement with named parameters."""
    from eventlens.functions.columns import ISO_DATE_PATTERN, WHITE_SPACE

    feeds.feed(spark, data_dir, "customer_orders").createOrReplaceTempView("customer_orders")
    return spark.sql(ORDER_SUMMARY_SPARK_SQL,
                     args={"date_pattern": ISO_DATE_PATTERN, "white_space": WHITE_SPACE,
                           "date_format": "yyyy-MM-dd"})


# Reference results in DuckDB SQL over the raw tables, used by the tests.

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders),
v AS (SELECT customer_id, amount,
             CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d
      FROM o)
SELECT customer_id, CAST(SUM(amount) AS BIGINT) AS total_spent, MIN(d) AS first_order,
       MAX(d) AS last_order,
       CASE WHEN COUNT(*) > 1 THEN (MAX(d) - MIN(d))::DOUBLE / (COUNT(*) - 1) END AS avg_days_gap
FROM v WHERE d IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_ACTIVITY_STATUS_SQL = """
WITH v AS (SELECT customer_id,
             CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d
           FROM customer_orders),
l AS (SELECT customer_id, MAX(d) AS latest_activity_date FROM v WHERE d IS NOT NULL GROUP BY 1)
SELECT customer_id, latest_activity_date,
       CASE WHEN DATE '2025-01-01' - latest_activity_date <= 30 THEN 'Active'
            WHEN DATE '2025-01-01' - latest_activity_date <= 60 THEN 'Dormant'
            ELSE 'Inactive' END AS status
FROM l
"""

INACTIVITY_RANKING_SQL = """
WITH v AS (SELECT customer_id,
             CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d
           FROM customer_orders),
l AS (SELECT customer_id, MAX(d) AS latest_activity_date FROM v WHERE d IS NOT NULL GROUP BY 1)
SELECT customer_id, latest_activity_date,
       CAST(DATE '2025-01-01' - latest_activity_date AS INTEGER) AS days_inactive,
       CASE WHEN DATE '2025-01-01' - latest_activity_date <= 30 THEN 'Active'
            WHEN DATE '2025-01-01' - latest_activity_date <= 90 THEN 'Dormant'
            ELSE 'Inactive' END AS status
FROM l ORDER BY days_inactive DESC, customer_id ASC NULLS LAST
"""

ORDERS_VALIDATED_LOAD_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d
      FROM o)
SELECT order_id, customer_id, d AS order_date, amount, upper(trim(status)) AS status,
       priority, loaded_at
FROM v
WHERE customer_id IS NOT NULL AND d IS NOT NULL AND amount IS NOT NULL AND amount >= 0
  AND upper(trim(status)) IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
"""

ORDER_QUALITY_REPORT_SQL = """
WITH v AS (SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d,
                     COUNT(*) OVER (PARTITION BY order_id) AS id_rows
           FROM customer_orders),
f AS (SELECT
  COUNT(*) AS n,
  COUNT(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS customer_id_present,
  COUNT(*) FILTER (WHERE NOT coalesce(d IS NOT NULL, false)) AS order_date_valid,
  COUNT(*) FILTER (WHERE NOT coalesce(amount >= 0, false)) AS amount_non_negative,
  COUNT(*) FILTER (WHERE NOT coalesce(upper(trim(status)) IN
      ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'), false)) AS status_known,
  COUNT(*) FILTER (WHERE NOT coalesce(id_rows = 1, false)) AS order_id_unique,
  COUNT(*) FILTER (WHERE NOT coalesce(d <= (loaded_at AT TIME ZONE 'UTC')::DATE, false))
      AS loaded_after_order
  FROM v)
SELECT rule, CAST(n AS BIGINT) AS rows_checked, CAST(failed AS BIGINT) AS rows_failed
FROM f UNPIVOT (failed FOR rule IN (customer_id_present, order_date_valid, amount_non_negative,
                                    status_known, order_id_unique, loaded_after_order))
"""

ORDER_NULL_HANDLING_SQL = """
SELECT order_id, customer_id, order_date, coalesce(amount, 0) AS amount,
       coalesce(status, 'UNKNOWN') AS status, priority, loaded_at
FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""

ORDER_PRIORITY_LABELS_SQL = """
SELECT order_id,
       CASE WHEN amount > 5000 THEN 'HIGH_VALUE' WHEN priority = '1-URGENT' THEN 'URGENT'
            ELSE 'STANDARD' END AS label
FROM (SELECT DISTINCT ON (order_id) * FROM customer_orders)
"""

CURRENT_PROFILE_SQL = """
SELECT customer_id, full_name, city FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn
  FROM profile_changes) WHERE rn = 1 AND upper(trim(op)) = 'UPSERT'
"""

CUSTOMER_360_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders WHERE customer_id IS NOT NULL),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d FROM o),
t AS (SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS BIGINT) AS total_spent,
             MAX(d) AS last_order FROM v GROUP BY 1),
p AS ({CURRENT_PROFILE_SQL})
SELECT t.customer_id, CAST(order_count AS BIGINT) AS order_count, total_spent, last_order,
       CASE WHEN DATE '2025-01-01' - last_order <= 30 THEN 'Active'
            WHEN DATE '2025-01-01' - last_order <= 60 THEN 'Dormant'
            ELSE 'Inactive' END AS status,
       p.full_name, p.city
FROM t LEFT JOIN p ON t.customer_id = p.customer_id
"""

CITY_ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders),
p AS ({CURRENT_PROFILE_SQL})
SELECT upper(trim(p.city)) AS city, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS customer_count,
       CAST(SUM(o.amount) AS BIGINT) AS total_amount
FROM o LEFT JOIN p ON o.customer_id = p.customer_id
GROUP BY 1
"""
