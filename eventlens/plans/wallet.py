"""Wallet jobs: user summaries, gaps and streaks, rapid-spend flags, running
balances, lateness, validation, duplicate keys, skew-safe enrichment,
quantiles, and partitioned or bucketed storage.

A transaction is one ``txn_id``; when a re-delivery differs, the first
delivery (earliest ``ingest_ts``) is the transaction. A row's kind is
``txn_type`` trimmed and upper-cased; its day is the UTC date of ``txn_ts``.
The settlement pool holds a large share of all rows, so per-transaction
windows run on a hot-key split (see ``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import avg_gap_days, norm_upper, utc_day
from eventlens.operators.cadence import (
    activity_span,
    date_islands,
    missing_date_ranges,
    returns_after_idle,
)
from eventlens.operators.joins import BROADCAST_ROW_LIMIT, salted_join, salts_for
from eventlens.operators.ledger import conditional_sum
from eventlens.operators.quality import split_tagged, tag_failures
from eventlens.operators.sequences import rapid_spend_flag
from eventlens.operators.sketches import approx_quantiles, heavy_hitters
from eventlens.operators.skew import cumsum_split
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_bucketed, write_partitioned, write_table

TXN_TYPES = ["ADD", "SPEND", "CASHBACK", "REFUND", "REVERSAL"]
CREDIT_KINDS = ["ADD", "CASHBACK"]
DEBIT_KINDS = ["SPEND"]
RAPID_WITHIN_MIN = 2
RAPID_ABOVE = 1_000_000  # minor units


BASIC = ["user_id", "txn_ts", "amount", "txn_type"]


def txns(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction with ``kind`` and ``txn_day``; carries the
    user, time, amount and type unless ``columns`` says otherwise."""
    return feeds.with_kind(feeds.wallet_txns(spark, data_dir, columns or BASIC))


def txn_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, txn_day) of every raw row; repeats cannot change a set of days."""
    raw = feeds.feed(spark, data_dir, "wallet_txns")
    return raw.select("user_id", utc_day("txn_ts").alias("txn_day"))


# ---------------------------------------------------------------- summaries

def wallet_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: credits, debits, first and last day, mean days between transactions."""
    t = txns(spark, data_dir)
    return (t.groupBy("user_id")
             .agg(conditional_sum("kind", "amount", CREDIT_KINDS).alias("total_credit"),
                  conditional_sum("kind", "amount", DEBIT_KINDS).alias("total_debit"),
                  F.min("txn_day").alias("first_txn_date"),
                  F.max("txn_day").alias("last_txn_date"),
                  F.count(F.lit(1)).alias("_n"))
             .select("user_id", "total_credit", "total_debit", "first_txn_date", "last_txn_date",
                     avg_gap_days("first_txn_date", "last_txn_date", "_n").alias("avg_days_gap")))


def transaction_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of days without transactions inside each user's span."""
    return missing_date_ranges(txn_days(spark, data_dir), "user_id", "txn_day")


def user_active_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive active days (earliest on a tie)."""
    days = txn_days(spark, data_dir).filter(F.col("user_id").isNotNull())
    runs = date_islands(days, "user_id", "txn_day", "_s", "_e", "_len")
    best = F.max_by(F.struct("_s", "_e", "_len"),
                    F.struct(F.col("_len"), F.negative(F.unix_date("_s"))))
    return (runs.groupBy("user_id")
                .agg(best.alias("_b"), F.sum("_len").alias("active_days"))
                .select("user_id", F.col("_b._s").alias("streak_from"),
                        F.col("_b._e").alias("streak_to"),
                        F.col("_b._len").alias("streak_days"), "active_days"))


def user_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction days that follow 30 or more idle days, per user."""
    days = txn_days(spark, data_dir).filter(F.col("user_id").isNotNull())
    return returns_after_idle(days, "user_id", "txn_day", 30)


def txn_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transactions, those landing over an hour late, worst lateness."""
    t = feeds.wallet_txns(spark, data_dir, ["txn_ts"])
    late_sec = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("txn_ts")) / 1_000_000)
    return (t.withColumn("_late", late_sec.cast("long"))
             .groupBy(utc_day("txn_ts").alias("txn_day"))
             .agg(F.count(F.lit(1)).alias("txns"),
                  F.count_if(F.col("_late") > 3600).alias("late_txns"),
                  F.max("_late").alias("max_lateness_sec")))


# ------------------------------------------------------- sequences and flags

def flagged_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with predecessor amount/time and ``fraud_flag``."""
    t = feeds.wallet_txns(spark, data_dir, ["user_id", "txn_ts", "amount", "disputed"])
    split = feeds.split_for(spark, data_dir, "wallet_txns", "user_id", "txn_ts")
    return rapid_spend_flag(t, "user_id", "txn_ts", "amount", "txn_id",
                            within_min=RAPID_WITHIN_MIN, above=RAPID_ABOVE, split=split)


def rapid_spend_flags(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Every transaction, flagged YES when it follows the user's previous one
    within two minutes and both exceed the limit; YES rows also go to an
    ``alerts/`` table."""
    base = job_dir(spark, "rapid_spend_flags", out_dir)
    cols = ["txn_id", "user_id", "txn_ts", "amount", "prev_amount", "prev_ts",
            "time_diff_min", "fraud_flag"]
    flagged = write_table(flagged_txns(spark, data_dir).select(*cols), f"{base}/flags")
    write_table(flagged.filter(F.col("fraud_flag") == "YES"), f"{base}/alerts",
                keys=["user_id"])
    return flagged


def fraud_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day with alerts: count, largest amount and KYC tier."""
    alerts = (flagged_txns(spark, data_dir)
              .filter((F.col("fraud_flag") == "YES") & F.col("user_id").isNotNull()))
    digest = (alerts.groupBy("user_id", utc_day("txn_ts").alias("alert_day"))
                    .agg(F.count(F.lit(1)).alias("alert_count"),
                         F.max("amount").alias("max_amount")))
    users = feeds.feed(spark, data_dir, "wallet_users").select("user_id", "kyc_tier")
    return digest.join(users, "user_id", "left")


def rapid_spend_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute rate of flagged against unflagged transactions."""
    f = flagged_txns(spark, data_dir).filter(F.col("disputed").isNotNull())
    return (f.groupBy("fraud_flag")
             .agg(F.count(F.lit(1)).alias("txns"),
                  F.count_if(F.col("disputed") == 1).alias("disputed_txns"))
             .withColumn("dispute_rate", F.col("disputed_txns") / F.col("txns")))


def signed_amount() -> Column:
    """Amount for credits, minus amount for debits, 0 otherwise (or NULL)."""
    k, a = F.col("kind"), F.col("amount")
    return F.coalesce(F.when(k.isin(CREDIT_KINDS), a).when(k.isin(DEBIT_KINDS), -a),
                      F.lit(0).cast("long"))


def wallet_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its signed effect and the user's balance after it."""
    t = txns(spark, data_dir).withColumn("signed_amount", signed_amount())
    split = feeds.split_for(spark, data_dir, "wallet_txns", "user_id", "txn_ts")
    framed = split.assign(t)
    out = cumsum_split(framed, split, ["txn_ts", "txn_id"], F.col("signed_amount"), "balance")
    return out.select("txn_id", "user_id", "txn_ts", "signed_amount", "balance")


# ------------------------------------------------------------- load, checks

def txn_checks() -> list[tuple[str, Column]]:
    return [
        ("user_id_present", F.col("user_id").isNotNull()),
        ("amount_positive", F.col("amount").isNotNull() & (F.col("amount") > 0)),
        ("txn_type_known", norm_upper("txn_type").isin(TXN_TYPES)),
    ]


def wallet_txns_validated_load(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Clean transactions (first delivery, normalised kind) partitioned by day;
    invalid ones quarantined with the first failed check."""
    base = job_dir(spark, "wallet_txns_validated_load", out_dir)
    t = feeds.wallet_txns(spark, data_dir)
    with feeds.cached(tag_failures(t, txn_checks(), "failed_check")) as tagged:
        valid, bad = split_tagged(tagged, "failed_check")
        write_table(bad, f"{base}/quarantine")
        clean = valid.select("txn_id", "user_id", "txn_ts", utc_day("txn_ts").alias("txn_date"),
                             "amount", norm_upper("txn_type").alias("txn_type"), "channel",
                             "note", "ingest_ts", "disputed")
        return write_partitioned(clean, f"{base}/clean", ["txn_date"],
                                 rows=feeds.feed(spark, data_dir, "wallet_txns").count()
                                 ).select(*clean.columns)


def txn_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one row: rows, distinct versions, ingest span.

    Rows are first reduced to distinct versions (a partial aggregate over all
    columns), then to one row per id.
    """
    raw = feeds.feed(spark, data_dir, "wallet_txns")
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("txn_id")
                    .agg(F.sum("_copies").alias("row_count"),
                         F.count(F.lit(1)).alias("distinct_rows"),
                         F.min("ingest_ts").alias("first_ingest_ts"),
                         F.max("ingest_ts").alias("last_ingest_ts"))
                    .filter(F.col("row_count") > 1))


def txn_user_skew_join(spark: SparkSession, data_dir: str,
                       broadcast_rows: int = BROADCAST_ROW_LIMIT,
                       min_share: float = 0.01) -> DataFrame:
    """Every transaction row of a known holder with the holder's profile.

    When the holder table is small enough it is broadcast and the
    transactions are never shuffled. Otherwise the holders that own at least
    ``min_share`` of the rows are split over several tasks with a salted
    join, the other keys joining as usual; rows are those of the plain join.
    """
    t = feeds.feed(spark, data_dir, "wallet_txns")
    users = feeds.feed(spark, data_dir, "wallet_users").select(
        "user_id", "full_name", "city", "kyc_tier")
    if users.count() <= broadcast_rows:
        return t.join(F.broadcast(users), "user_id", "inner").select(*t.columns, "full_name",
                                                                      "city", "kyc_tier")
    hot = heavy_hitters(t, "user_id", min_share).collect()  # at most 1 / min_share rows
    total = t.count()
    salts = max([salts_for(r["share"], total) for r in hot], default=1)
    joined = salted_join(t, users, "user_id", [r["key_value"] for r in hot], salts=salts)
    return joined.select(*t.columns, "full_name", "city", "kyc_tier")


def user_span_and_totals(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Activity span and money moved per user, two reports from one cached set.

    The prepared transactions are persisted, both reports read them, their
    join (NULL users match each other) is written, and the cache is released.
    """
    base = job_dir(spark, "user_span_and_totals", out_dir)
    prepared = txns(spark, data_dir).select("user_id", "txn_day", "amount")
    with feeds.cached(prepared) as t:
        span = activity_span(t, "user_id", "txn_day", "first_txn_date", "last_txn_date")
        money = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("txn_count"),
                                         F.sum("amount").alias("total_amount"))
        joined = (span.join(money, span["user_id"].eqNullSafe(money["user_id"]))
                      .select(span["user_id"], "first_txn_date", "last_txn_date", "txn_count",
                              "total_amount"))
        return write_table(joined, f"{base}/report", keys=["user_id"])


def txn_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median, p90, p99 of amounts per kind."""
    t = (txns(spark, data_dir)
         .filter(F.col("amount").isNotNull() & F.col("kind").isNotNull()))
    return (t.groupBy("kind")
             .agg(F.count(F.lit(1)).alias("n"),
                  approx_quantiles("amount", [0.5, 0.9, 0.99]).alias("_q"))
             .select("kind", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                     F.col("_q")[2].alias("p99")))


# -------------------------------------------------------------------- storage

def txn_partitioned_write(spark: SparkSession, data_dir: str, max_rows_per_file: int = 500_000,
                          out_dir: str | None = None) -> DataFrame:
    """Every row written under one folder per transaction day, files capped at
    ``max_rows_per_file`` rows, then read back."""
    base = job_dir(spark, "txn_partitioned_write", out_dir)
    raw = feeds.feed(spark, data_dir, "wallet_txns")
    dated = raw.withColumn("txn_date", utc_day("txn_ts"))
    return write_partitioned(dated, f"{base}/by_day", ["txn_date"], max_rows_per_file,
                             rows=raw.count())


def txn_bucketed_table(spark: SparkSession, data_dir: str, buckets: int = 64,
                       out_dir: str | None = None) -> DataFrame:
    """Every row saved into ``buckets`` buckets by user, sorted by user and time."""
    base = job_dir(spark, "txn_bucketed_table", out_dir)
    raw = feeds.feed(spark, data_dir, "wallet_txns")
    name = "wallet_txns_by_user_" + base.rstrip("/").rsplit("-", 1)[-1].replace("/", "_")
    return write_bucketed(raw, name, f"{base}/bucketed", ["user_id"], buckets,
                          ["user_id", "txn_ts"])


RAPID_SPEND_SPARK_SQL = """
WITH own AS (
  SELECT *, lag(struct(amount, txn_ts)) OVER (PARTITION BY user_id, _slice ORDER BY txn_ts, txn_id) AS before
  FROM {txns}),
handed_on AS (  -- the last transaction of each slice of a busy user goes to the next slice
  SELECT user_id AS u, _slice AS s, lag(latest) OVER (PARTITION BY user_id ORDER BY _slice) AS latest
  FROM (SELECT user_id, _slice, max_by(struct(amount, txn_ts), struct(txn_ts, txn_id)) AS latest
        FROM {txns} WHERE _slice > 0 GROUP BY user_id, _slice)),
paired AS (
  SELECT txn_id, user_id, txn_ts, amount, coalesce(before, latest) AS p
  FROM own LEFT JOIN handed_on ON before IS NULL AND user_id <=> u AND _slice = s),
timed AS (SELECT *, unix_seconds(txn_ts) - unix_seconds(p.txn_ts) AS seconds FROM paired)
SELECT txn_id, user_id, txn_ts, amount, p.amount AS prev_amount, p.txn_ts AS prev_ts,
       CAST(round(CAST(seconds AS DECIMAL(20, 0)) / 60, 2) AS DOUBLE) AS time_diff_min,
       CASE WHEN seconds <= :within_sec AND amount > :above AND p.amount > :above
            THEN 'YES' ELSE 'NO' END AS fraud_flag
FROM timed
"""


def sql_rapid_spend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rapid-spend flags as one SQL statement, with the limits as parameters. Its
    windows run over slices of busy users, like those of the DataFrame form."""
    split = feeds.split_for(spark, data_dir, "wallet_txns", "user_id", "txn_ts")
    own = split.assign(feeds.wallet_txns(spark, data_dir, ["user_id", "txn_ts", "amount"]))
    return spark.sql(RAPID_SPEND_SPARK_SQL, {"within_sec": RAPID_WITHIN_MIN * 60, "above": RAPID_ABOVE}, txns=own)


TRANSACTION_GAP_SPARK_SQL = """
WITH d AS (SELECT DISTINCT user_id,
             date_from_unix_date(CAST(floor(unix_micros(txn_ts) / 86400000000) AS INT)) AS d
           FROM wallet_txns WHERE txn_ts IS NOT NULL),
l AS (SELECT user_id, d, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS p FROM d)
SELECT user_id, date_add(p, 1) AS missing_from, date_sub(d, 1) AS missing_to
FROM l WHERE datediff(d, p) > 1
"""


def sql_transaction_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction gap report as one SQL statement: the window runs over
    one row for each user and day, so a busy user is no larger than the calendar."""
    feeds.feed(spark, data_dir, "wallet_txns").createOrReplaceTempView("wallet_txns")
    return spark.sql(TRANSACTION_GAP_SPARK_SQL)


WALLET_USER_SUMMARY_SPARK_SQL = """
WITH t AS (
  SELECT min_by(struct(user_id, txn_ts, amount, txn_type), ingest_ts) AS r
  FROM wallet_txns GROUP BY txn_id),
k AS (
  SELECT r.user_id AS user_id, r.amount AS amount, upper(trim(r.txn_type)) AS kind,
         date_from_unix_date(CAST(floor(unix_micros(r.txn_ts) / 86400000000) AS INT)) AS day
  FROM t)
SELECT user_id,
       coalesce(SUM(CASE WHEN array_contains(:credit_kinds, kind) THEN amount END), 0L)
         AS total_credit,
       coalesce(SUM(CASE WHEN array_contains(:debit_kinds, kind) THEN amount END), 0L)
         AS total_debit,
       MIN(day) AS first_txn_date, MAX(day) AS last_txn_date,
       try_divide(CAST(datediff(MAX(day), MIN(day)) AS DOUBLE), CAST(COUNT(*) - 1 AS DOUBLE))
         AS avg_days_gap
FROM k GROUP BY user_id
"""


def sql_wallet_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet user summary as one SQL statement; the credit and debit
    kinds are named array parameters."""
    feeds.feed(spark, data_dir, "wallet_txns").createOrReplaceTempView("wallet_txns")
    kinds = {"credit_kinds": F.array(*[F.lit(k) for k in CREDIT_KINDS]),
             "debit_kinds": F.array(*[F.lit(k) for k in DEBIT_KINDS])}
    return spark.sql(WALLET_USER_SUMMARY_SPARK_SQL, args=kinds)


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS rn_
             FROM wallet_txns) WHERE rn_ = 1)"""
_DAY = "(txn_ts AT TIME ZONE 'UTC')::DATE"

WALLET_USER_SUMMARY_SQL = f"""
SELECT user_id,
  CAST(coalesce(SUM(amount) FILTER (WHERE upper(trim(txn_type)) IN ('ADD', 'CASHBACK')), 0) AS BIGINT)
    AS total_credit,
  CAST(coalesce(SUM(amount) FILTER (WHERE upper(trim(txn_type)) = 'SPEND'), 0) AS BIGINT)
    AS total_debit,
  MIN({_DAY}) AS first_txn_date, MAX({_DAY}) AS last_txn_date,
  CASE WHEN COUNT(*) > 1 THEN (MAX({_DAY}) - MIN({_DAY}))::DOUBLE / (COUNT(*) - 1) END
    AS avg_days_gap
FROM {_FIRST} GROUP BY user_id
"""

TRANSACTION_GAP_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY} AS d FROM wallet_txns),
l AS (SELECT user_id, d, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS p FROM d)
SELECT user_id, p + 1 AS missing_from, d - 1 AS missing_to FROM l WHERE d - p > 1
"""

USER_ACTIVE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY} AS d FROM wallet_txns WHERE user_id IS NOT NULL),
g AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER)
             AS grp FROM d),
r AS (SELECT user_id, MIN(d) AS s, MAX(d) AS e, COUNT(*) AS len FROM g GROUP BY user_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rn,
             SUM(len) OVER (PARTITION BY user_id) AS active FROM r)
SELECT user_id, s AS streak_from, e AS streak_to, CAST(len AS BIGINT) AS streak_days,
       CAST(active AS BIGINT) AS active_days FROM b WHERE rn = 1
"""

USER_REACTIVATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY} AS d FROM wallet_txns WHERE user_id IS NOT NULL),
l AS (SELECT user_id, d, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS p FROM d)
SELECT user_id, d AS return_day, p AS previous_day, CAST(d - p - 1 AS INTEGER) AS idle_days
FROM l WHERE d - p >= 31
"""

TXN_ARRIVAL_LATENESS_SQL = f"""
WITH t AS (SELECT txn_ts, (epoch_us(ingest_ts) - epoch_us(txn_ts)) // 1000000 AS late
           FROM {_FIRST})
SELECT {_DAY} AS txn_day, CAST(COUNT(*) AS BIGINT) AS txns,
       CAST(COUNT(*) FILTER (WHERE late > 3600) AS BIGINT) AS late_txns,
       CAST(MAX(late) AS BIGINT) AS max_lateness_sec
FROM t GROUP BY 1
"""

_FLAGS = f"""(SELECT *, CASE WHEN epoch_us(txn_ts) // 1000000 - epoch_us(prev_ts) // 1000000 <= 120
                        AND amount > 1000000 AND prev_amount > 1000000 THEN 'YES' ELSE 'NO' END
                   AS fraud_flag
  FROM (SELECT *, lag(amount) OVER w AS prev_amount, lag(txn_ts) OVER w AS prev_ts
        FROM {_FIRST} WINDOW w AS (PARTITION BY user_id ORDER BY txn_ts, txn_id)))"""

RAPID_SPEND_FLAGS_SQL = f"""
SELECT txn_id, user_id, txn_ts, amount, prev_amount, prev_ts,
       round((epoch_us(txn_ts) // 1000000 - epoch_us(prev_ts) // 1000000)::DECIMAL(20,0) / 60, 2)::DOUBLE
         AS time_diff_min,
       fraud_flag
FROM {_FLAGS}
"""

FRAUD_ALERT_DIGEST_SQL = f"""
SELECT f.user_id, (f.txn_ts AT TIME ZONE 'UTC')::DATE AS alert_day,
       CAST(COUNT(*) AS BIGINT) AS alert_count, MAX(f.amount) AS max_amount, u.kyc_tier
FROM {_FLAGS} f LEFT JOIN wallet_users u ON f.user_id = u.user_id
WHERE f.fraud_flag = 'YES' AND f.user_id IS NOT NULL
GROUP BY f.user_id, alert_day, u.kyc_tier
"""

RAPID_SPEND_RULE_PRECISION_SQL = f"""
SELECT fraud_flag, CAST(COUNT(*) AS BIGINT) AS txns,
       CAST(COUNT(*) FILTER (WHERE disputed = 1) AS BIGINT) AS disputed_txns,
       COUNT(*) FILTER (WHERE disputed = 1)::DOUBLE / COUNT(*) AS dispute_rate
FROM {_FLAGS} WHERE disputed IS NOT NULL GROUP BY fraud_flag
"""

WALLET_RUNNING_BALANCE_SQL = f"""
WITH s AS (SELECT txn_id, user_id, txn_ts,
                  CAST(coalesce(CASE WHEN upper(trim(txn_type)) IN ('ADD', 'CASHBACK') THEN amount
                                     WHEN upper(trim(txn_type)) = 'SPEND' THEN -amount END, 0)
                       AS BIGINT) AS signed_amount
           FROM {_FIRST})
SELECT txn_id, user_id, txn_ts, signed_amount,
       CAST(SUM(signed_amount) OVER (PARTITION BY user_id ORDER BY txn_ts, txn_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM s
"""

WALLET_TXNS_VALIDATED_LOAD_SQL = f"""
SELECT txn_id, user_id, txn_ts, {_DAY} AS txn_date, amount, upper(trim(txn_type)) AS txn_type,
       channel, note, ingest_ts, disputed
FROM {_FIRST}
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND amount > 0
  AND upper(trim(txn_type)) IN ('ADD', 'SPEND', 'CASHBACK', 'REFUND', 'REVERSAL')
"""

TXN_DUPLICATE_KEYS_SQL = """
SELECT txn_id, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT (txn_id, user_id, txn_ts, amount, txn_type, channel, note, ingest_ts,
                            disputed)) AS BIGINT) AS distinct_rows,
       MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM wallet_txns GROUP BY txn_id HAVING COUNT(*) > 1
"""

TXN_USER_SKEW_JOIN_SQL = """
SELECT t.*, u.full_name, u.city, u.kyc_tier
FROM wallet_txns t JOIN wallet_users u ON t.user_id = u.user_id
"""

USER_SPAN_AND_TOTALS_SQL = f"""
SELECT user_id, MIN({_DAY}) AS first_txn_date, MAX({_DAY}) AS last_txn_date,
       CAST(COUNT(*) AS BIGINT) AS txn_count, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM {_FIRST} GROUP BY user_id
"""

TXN_PARTITIONED_WRITE_SQL = f"SELECT *, {_DAY} AS txn_date FROM wallet_txns"

TXN_BUCKETED_TABLE_SQL = "SELECT * FROM wallet_txns"
