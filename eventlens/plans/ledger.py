"""Bank ledger jobs: daily net amounts with running balances, and monthly
statements.

Entries are reduced to one row per account and day (or month) before the
running-sum window, so a pooled account with a large share of the entries
puts at most one row per day into that window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import iso_date, month_start
from eventlens.operators.ledger import daily_net, running_balance
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_table


def valid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    led = feeds.feed(spark, data_dir, "ledger_entries")
    return (led.withColumn("entry_day", iso_date("transaction_date"))
               .filter(F.col("entry_day").isNotNull()))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = valid_entries(spark, data_dir).select("account_id", "entry_day", "amount")
    daily = daily_net(entries, "account_id", "entry_day", "amount")
    return (running_balance(daily, "account_id", "entry_day", "daily_balance")
            .select("account_id", F.col("entry_day").alias("transaction_date"),
                    "daily_balance", "transaction_type", "running_balance"))


def account_running_balance(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Per account and day: net amount, its direction and the running balance.

    Written as a table and returned from it.
    """
    base = job_dir(spark, "account_running_balance", out_dir)
    return write_table(daily_balances(spark, data_dir), f"{base}/daily",
                       keys=["account_id"])


def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month with entries: opening, credits, debits, closing."""
    entries = (valid_entries(spark, data_dir).filter(F.col("amount").isNotNull())
               .withColumn("month", month_start("entry_day")))
    zero = F.lit(0).cast("long")
    monthly = (entries.groupBy("account_id", "month")
                      .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero)
                           .alias("credits"),
                           F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), zero)
                           .alias("debits")))
    w = (Window.partitionBy("account_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.coalesce(F.sum(F.col("credits") + F.col("debits")).over(w), zero)
    return (monthly.withColumn("opening_balance", opening)
                   .select("account_id", "month", "opening_balance", "credits", "debits",
                           (F.col("opening_balance") + F.col("credits") + F.col("debits"))
                           .alias("closing_balance")))


def account_overdraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, each run of days with a balance below zero.

    A balance holds until the day before the next entry. The entries since the
    last balance of zero or more make one run.
    """
    days = Window.partitionBy("account_id").orderBy("transaction_date")
    held = F.date_sub(F.lead("transaction_date").over(days), 1)
    below = F.col("running_balance") < 0
    balances = daily_balances(spark, data_dir).select(
        "account_id", "transaction_date", "running_balance",
        F.coalesce(held, F.col("transaction_date")).alias("held_to"),
        F.count_if(~below).over(days).alias("run"))
    runs = balances.filter(below).groupBy("account_id", "run").agg(
        F.min("transaction_date").alias("overdrawn_from"), F.max("held_to").alias("overdrawn_to"),
        F.min("running_balance").alias("lowest_balance"))
    length = F.datediff("overdrawn_to", "overdrawn_from") + 1
    return runs.select("account_id", "overdrawn_from", "overdrawn_to",
                       length.cast("long").alias("overdrawn_days"), "lowest_balance")


ACCOUNT_BALANCE_SPARK_SQL = """
SELECT account_id, transaction_date, daily_balance,
       CASE WHEN daily_balance > 0 THEN 'CREDIT' WHEN daily_balance < 0 THEN 'DEBIT'
            ELSE 'ZERO' END AS transaction_type,
       SUM(daily_balance) OVER (PARTITION BY account_id ORDER BY transaction_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_balance
FROM (
  SELECT account_id, d AS transaction_date, coalesce(SUM(amount), 0L) AS daily_balance
  FROM (SELECT account_id, amount,
               CASE WHEN btrim(transaction_date, :white_space) RLIKE :date_pattern
                    THEN try_to_date(btrim(transaction_date, :white_space), 'yyyy-MM-dd') END AS d
        FROM ledger_entries)
  WHERE d IS NOT NULL
  GROUP BY account_id, d
)
"""


def sql_account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily account balance report as one SQL statement."""
    from eventlens.functions.columns import ISO_DATE_PATTERN, WHITE_SPACE

    feeds.feed(spark, data_dir, "ledger_entries").createOrReplaceTempView("ledger_entries")
    return spark.sql(ACCOUNT_BALANCE_SPARK_SQL,
                     args={"date_pattern": ISO_DATE_PATTERN, "white_space": WHITE_SPACE})


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_ENTRIES = """(SELECT *, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(trim(transaction_date), '%Y-%m-%d')::DATE END AS d
               FROM ledger_entries)"""

ACCOUNT_RUNNING_BALANCE_SQL = f"""
WITH d AS (SELECT account_id, d, CAST(coalesce(SUM(amount), 0) AS BIGINT) AS b
           FROM {_ENTRIES} WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT account_id, d AS transaction_date, b AS daily_balance,
       CASE WHEN b > 0 THEN 'CREDIT' WHEN b < 0 THEN 'DEBIT' ELSE 'ZERO' END AS transaction_type,
       CAST(SUM(b) OVER (PARTITION BY account_id ORDER BY d) AS BIGINT) AS running_balance
FROM d
"""

MONTHLY_ACCOUNT_STATEMENT_SQL = f"""
WITH m AS (SELECT account_id, date_trunc('month', d)::DATE AS month,
                  CAST(coalesce(SUM(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS credits,
                  CAST(coalesce(SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS debits
           FROM {_ENTRIES} WHERE d IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT account_id, month,
       CAST(coalesce(SUM(credits + debits) OVER (PARTITION BY account_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_balance,
       credits, debits,
       CAST(coalesce(SUM(credits + debits) OVER (PARTITION BY account_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + credits + debits AS BIGINT)
         AS closing_balance
FROM m
"""

ACCOUNT_OVERDRAFT_DAYS_SQL = f"""
WITH n AS (SELECT account_id, d, coalesce(SUM(amount), 0) AS net FROM {_ENTRIES}
           WHERE d IS NOT NULL GROUP BY ALL),
b AS (SELECT *, SUM(net) OVER w AS bal, lead(d) OVER w AS next
      FROM n WINDOW w AS (PARTITION BY account_id ORDER BY d)),
r AS (SELECT *, COUNT(*) FILTER (WHERE bal >= 0) OVER (PARTITION BY account_id ORDER BY d) AS run FROM b)
SELECT account_id, MIN(d) AS overdrawn_from, MAX(coalesce(next - 1, d)) AS overdrawn_to,
       CAST(MAX(coalesce(next - 1, d)) - MIN(d) + 1 AS BIGINT) AS overdrawn_days,
       CAST(MIN(bal) AS BIGINT) AS lowest_balance
FROM r WHERE bal < 0 GROUP BY account_id, run
"""
