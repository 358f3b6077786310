"""Invariants the reports must satisfy on the dirty sample."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.sequences import sessionize, sessionize_capped
from eventlens.plans import billing, clicks, feeds, ledger, stores, wallet
from tests.helpers import multiset, rows


def test_last_balance_is_credits_minus_debits(spark, odd_dir):
    bal = wallet.wallet_running_balance(spark, odd_dir)
    w = Window.partitionBy("user_id").orderBy(F.col("txn_ts").desc(), F.col("txn_id").desc())
    last = (bal.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
               .select("user_id", "balance"))
    summ = wallet.wallet_user_summary(spark, odd_dir).select(
        "user_id", (F.col("total_credit") - F.col("total_debit")).alias("balance"))
    assert multiset(rows(last)) == multiset(rows(summ))


def test_account_balance_and_statement_laws(spark, odd_dir):
    daily = ledger.account_running_balance(spark, odd_dir)
    w = Window.partitionBy("account_id").orderBy(F.col("transaction_date").desc())
    last = daily.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    totals = daily.groupBy("account_id").agg(F.sum("daily_balance").alias("t"))
    bad = last.join(totals, "account_id").filter(F.col("running_balance") != F.col("t"))
    assert bad.count() == 0
    st = ledger.monthly_account_statement(spark, odd_dir)
    prev = F.lag("closing_balance").over(Window.partitionBy("account_id").orderBy("month"))
    assert st.withColumn("_p", prev).filter(
        F.col("_p").isNotNull() & (F.col("_p") != F.col("opening_balance"))).count() == 0


def test_runs_cover_billed_days(spark, odd_dir):
    runs = billing.billing_active_runs(spark, odd_dir)
    per = runs.groupBy("account_no").agg(F.sum("run_days").alias("n"))
    days = (billing.billed_days(spark, odd_dir).select("account_no", "bill_day").distinct()
            .groupBy("account_no").agg(F.count(F.lit(1)).alias("n")))
    assert multiset(rows(per)) == multiset(rows(days))


def test_rollup_levels_add_up(spark, odd_dir):
    r = stores.store_sales_rollup(spark, odd_dir)
    sums = {row[0]: (row[1], row[2]) for row in
            r.groupBy("level").agg(F.sum("total_sales"), F.sum("receipts")).collect()}
    assert sums["store"] == sums["city"] == sums["month"] == sums["all"]


def test_huge_cap_equals_gap_sessions(spark, odd_dir):
    c = feeds.clicks(spark, odd_dir)
    plain = sessionize(c, "user_id", "click_time", "click_id", 30).select(
        "click_id", "session_new_name")
    capped = sessionize_capped(c, "user_id", "click_time", "click_id", 30, 10 ** 9).select(
        "click_id", "session_id")
    assert multiset(rows(plain)) == multiset(rows(capped))


def test_partition_count_does_not_change_results(spark, odd_dir):
    base = multiset(rows(clicks.click_sessions(spark, odd_dir)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert multiset(rows(clicks.click_sessions(spark, odd_dir))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
