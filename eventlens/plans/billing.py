"""Electricity billing jobs: daily calendars, billed runs, gaps and monthly use.

Bills are keyed by ``account_no``; ``billing_date`` text is accepted only as
a real ``yyyy-MM-dd`` day. Every job first reduces bills to one row per
account and day, so the per-account windows see at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import iso_date, month_start
from eventlens.operators.cadence import date_islands, date_spine, fill_between, missing_date_ranges
from eventlens.operators.ranking import latest_record
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_table


def billed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with a valid day (``bill_day``); invalid dates are ignored."""
    bills = feeds.feed(spark, data_dir, "meter_bills")
    return (bills.withColumn("bill_day", iso_date("billing_date"))
                 .filter(F.col("bill_day").isNotNull()))


def billing_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from each account's first to last bill, with bills that day."""
    return date_spine(billed_days(spark, data_dir).select("account_no", "bill_day"),
                      "account_no", "bill_day", out_day="bill_day", count_name="bill_count")


def billing_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive billed days per account."""
    return date_islands(billed_days(spark, data_dir), "account_no", "bill_day",
                        "run_from", "run_to", "run_days")


def billing_gap_report(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Maximal runs of unbilled days between each account's first and last bill.

    Written as a table (``gaps/``) and returned from it.
    """
    base = job_dir(spark, "billing_gap_report", out_dir)
    gaps = missing_date_ranges(billed_days(spark, data_dir), "account_no", "bill_day")
    return write_table(gaps, f"{base}/gaps", keys=["account_no"])


def meter_daily_usage_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete daily series of units per account. Days without a counted bill are
    estimated on a straight line between their neighbours; of a day's bills, the one
    with the greatest ``bill_id`` counts."""
    units = F.col("units_kwh")
    counted = billed_days(spark, data_dir).filter(
        units.isNotNull() & ~F.isnan(units) & (F.abs(units) != float("inf")))
    daily = counted.groupBy("account_no", "bill_day").agg(F.max_by("units_kwh", "bill_id").alias("units_kwh"))
    return fill_between(daily, "account_no", "bill_day", "units_kwh")


def meter_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billed days, missing days, units and amount per account.

    A day billed twice counts once, with the bill of the greatest ``bill_id``.
    Missing days of a month lie between the account's overall first and last
    billed day; these bounds come from a window over the account's monthly
    rows (at most one per month), not from a join.
    """
    bills = billed_days(spark, data_dir).select(
        "bill_id", "account_no", "bill_day", "units_kwh", "bill_amount")
    daily = latest_record(bills, ["account_no", "bill_day"], ["bill_id"])
    monthly = (daily.withColumn("month", month_start("bill_day"))
                    .groupBy("account_no", "month")
                    .agg(F.count(F.lit(1)).alias("billed_days"),
                         F.min("bill_day").alias("_lo"), F.max("bill_day").alias("_hi"),
                         F.sum("units_kwh").alias("units_kwh"),
                         F.sum("bill_amount").alias("bill_amount")))
    w = Window.partitionBy("account_no")
    first, last = F.min("_lo").over(w), F.max("_hi").over(w)
    month_end = F.last_day("month")
    inside = (F.datediff(F.least(month_end, last), F.greatest(F.col("month"), first)) + 1)
    return monthly.select("account_no", "month", "billed_days",
                          (inside - F.col("billed_days")).cast("long").alias("missing_days"),
                          "units_kwh", "bill_amount")


def meter_reread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days an account was billed more than once, for auditing meter re-reads.

    One row per account and valid day with two or more bills: how many, the
    bill kept by the monthly consumption report (greatest ``bill_id``), the
    lowest and highest units and amount among them, and whether the readings
    differ (NULL readings are left out of the comparison).
    """
    bills = billed_days(spark, data_dir)
    zero = F.lit(False)
    return (bills.groupBy("account_no", "bill_day")
                 .agg(F.count(F.lit(1)).alias("bills"),
                      F.max("bill_id").alias("kept_bill_id"),
                      F.min("units_kwh").alias("units_min"), F.max("units_kwh").alias("units_max"),
                      F.min("bill_amount").alias("amount_min"),
                      F.max("bill_amount").alias("amount_max"))
                 .filter(F.col("bills") > 1)
                 .withColumn("readings_differ",
                             F.coalesce(F.col("units_max") > F.col("units_min"), zero)
                             | F.coalesce(F.col("amount_max") > F.col("amount_min"), zero)))


BILLING_GAP_SPARK_SQL = """
WITH b AS (
  SELECT DISTINCT account_no,
         CASE WHEN btrim(billing_date, :white_space) RLIKE :date_pattern
              THEN try_to_date(btrim(billing_date, :white_space), 'yyyy-MM-dd') END AS d
  FROM meter_bills),
l AS (SELECT account_no, d, lag(d) OVER (PARTITION BY account_no ORDER BY d) AS p
      FROM b WHERE d IS NOT NULL)
SELECT account_no, date_add(p, 1) AS missing_from, date_sub(d, 1) AS missing_to
FROM l WHERE datediff(d, p) > 1
"""


def sql_billing_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing gap report as one SQL statement with a named date pattern."""
    from eventlens.functions.columns import ISO_DATE_PATTERN, WHITE_SPACE

    feeds.feed(spark, data_dir, "meter_bills").createOrReplaceTempView("meter_bills")
    return spark.sql(BILLING_GAP_SPARK_SQL, args={"date_pattern": ISO_DATE_PATTERN, "white_space": WHITE_SPACE})


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_VALID_BILLS = """
SELECT *, CASE WHEN regexp_full_match(trim(billing_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(trim(billing_date), '%Y-%m-%d')::DATE END AS d
FROM meter_bills
"""

BILLING_DATE_SPINE_SQL = f"""
WITH b AS (SELECT account_no, d FROM ({_VALID_BILLS}) WHERE d IS NOT NULL),
span AS (SELECT account_no, MIN(d) AS lo, MAX(d) AS hi FROM b GROUP BY 1),
cal AS (SELECT account_no, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
c AS (SELECT account_no, d, COUNT(*) AS n FROM b GROUP BY 1, 2)
SELECT cal.account_no, cal.day AS bill_day, CAST(coalesce(c.n, 0) AS BIGINT) AS bill_count
FROM cal LEFT JOIN c ON cal.account_no = c.account_no AND cal.day = c.d
"""

BILLING_ACTIVE_RUNS_SQL = f"""
WITH b AS (SELECT DISTINCT account_no, d FROM ({_VALID_BILLS}) WHERE d IS NOT NULL),
g AS (SELECT account_no, d,
             d - CAST(row_number() OVER (PARTITION BY account_no ORDER BY d) AS INTEGER) AS grp
      FROM b)
SELECT account_no, MIN(d) AS run_from, MAX(d) AS run_to, CAST(COUNT(*) AS BIGINT) AS run_days
FROM g GROUP BY account_no, grp
"""

BILLING_GAP_REPORT_SQL = f"""
WITH b AS (SELECT DISTINCT account_no, d FROM ({_VALID_BILLS}) WHERE d IS NOT NULL),
l AS (SELECT account_no, d, lag(d) OVER (PARTITION BY account_no ORDER BY d) AS p FROM b)
SELECT account_no, p + 1 AS missing_from, d - 1 AS missing_to FROM l WHERE d - p > 1
"""

METER_MONTHLY_CONSUMPTION_SQL = f"""
WITH b AS (SELECT * FROM ({_VALID_BILLS}) WHERE d IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_no, d
                                                  ORDER BY bill_id DESC) AS rn FROM b)
      WHERE rn = 1),
span AS (SELECT account_no, MIN(d) AS lo, MAX(d) AS hi FROM k GROUP BY 1),
cal AS (SELECT account_no, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
m AS (SELECT account_no, date_trunc('month', d)::DATE AS month, COUNT(*) AS billed_days,
             SUM(units_kwh) AS units_kwh, CAST(SUM(bill_amount) AS BIGINT) AS bill_amount
      FROM k GROUP BY 1, 2),
miss AS (SELECT cal.account_no, date_trunc('month', cal.day)::DATE AS month, COUNT(*) AS n
         FROM cal LEFT JOIN k ON cal.account_no = k.account_no AND cal.day = k.d
         WHERE k.d IS NULL GROUP BY 1, 2)
SELECT m.account_no, m.month, CAST(m.billed_days AS BIGINT) AS billed_days,
       CAST(coalesce(miss.n, 0) AS BIGINT) AS missing_days, m.units_kwh, m.bill_amount
FROM m LEFT JOIN miss ON m.account_no = miss.account_no AND m.month = miss.month
"""

METER_REREAD_AUDIT_SQL = f"""
SELECT account_no, d AS bill_day, CAST(COUNT(*) AS BIGINT) AS bills, MAX(bill_id) AS kept_bill_id,
       MIN(units_kwh) AS units_min, MAX(units_kwh) AS units_max,
       MIN(bill_amount) AS amount_min, MAX(bill_amount) AS amount_max,
       coalesce(MAX(units_kwh) > MIN(units_kwh), false)
         OR coalesce(MAX(bill_amount) > MIN(bill_amount), false) AS readings_differ
FROM ({_VALID_BILLS}) WHERE d IS NOT NULL GROUP BY account_no, d HAVING COUNT(*) > 1
"""

METER_DAILY_USAGE_FILLED_SQL = r"""
WITH b AS (SELECT *, CASE WHEN regexp_full_match(trim(billing_date, E' \t\n\r\x0b\x0c'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(trim(billing_date, E' \t\n\r\x0b\x0c') AS DATE) END AS d FROM meter_bills),
u AS (SELECT account_no, d, arg_max(units_kwh, bill_id) AS u FROM b
      WHERE d IS NOT NULL AND isfinite(units_kwh) GROUP BY 1, 2),
s AS (SELECT account_no, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS bill_day
      FROM u GROUP BY 1),
n AS (SELECT s.*, (SELECT max(d) FROM u WHERE u.account_no = s.account_no AND d <= bill_day) AS d0,
             (SELECT min(d) FROM u WHERE u.account_no = s.account_no AND d >= bill_day) AS d1 FROM s)
SELECT n.account_no, bill_day,
       CASE WHEN d0 = d1 THEN a.u ELSE a.u + (b.u - a.u) * (bill_day - d0) / (d1 - d0) END AS units_kwh,
       d0 < d1 AS estimated
FROM n JOIN u a ON a.account_no = n.account_no AND a.d = d0 JOIN u b ON b.account_no = n.account_no AND b.d = d1
"""
