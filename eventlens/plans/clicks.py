"""Clickstream jobs: sessions, session summaries, daily activity, spend
conversion and approximate distinct users.

Clicks are de-duplicated by ``click_id``. An automated client makes a large
share of the clicks, so the per-user ordered windows run on a hot-key split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import norm_upper, utc_day
from eventlens.operators.sequences import sessionize, sessionize_capped
from eventlens.operators.sketches import approx_distinct
from eventlens.plans import feeds

GAP_MIN = 30
CAP_MIN = 120
SPEND_GRACE_MIN = 30


def sessionized(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    c = feeds.clicks(spark, data_dir)
    split = feeds.split_for(spark, data_dir, "clickstream", "user_id", "click_time")
    return sessionize(c, "user_id", "click_time", "click_id", gap_min, split)


def click_sessions(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    """Every click with its session; more than ``gap_min`` idle minutes open one."""
    return sessionized(spark, data_dir, gap_min).select(
        "click_id", "user_id", "click_time", "click_timestamp", "prev_click_timestamp",
        "timestamp_diff", "session_new", "session_new_name")


def click_sessions_capped(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN,
                          cap_min: float = CAP_MIN) -> DataFrame:
    """Every click with its session, sessions also ending ``cap_min`` after they began."""
    c = feeds.clicks(spark, data_dir).select("click_id", "user_id", "click_time")
    split = feeds.split_for(spark, data_dir, "clickstream", "user_id", "click_time")
    return sessionize_capped(c, "user_id", "click_time", "click_id", gap_min, cap_min,
                             split).select("click_id", "user_id", "click_time", "session_start",
                                           "session_index", "session_id")


def session_summary(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    """One row per session: start, end, clicks, distinct pages, duration."""
    s = sessionized(spark, data_dir, gap_min)
    return (s.groupBy("user_id", F.col("session_new_name").alias("session_id"))
             .agg(F.min("click_time").alias("session_start"),
                  F.max("click_time").alias("session_end"),
                  F.count(F.lit(1)).alias("click_count"),
                  F.countDistinct("page_url").alias("distinct_pages"))
             .withColumn("duration_sec",
                         F.floor((F.unix_micros("session_end") - F.unix_micros("session_start"))
                                 / 1_000_000).cast("long")))


def capped_session_summary(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN,
                           cap_min: float = CAP_MIN) -> DataFrame:
    """One row per capped session: start, end, clicks, distinct pages, duration.

    Capped sessions last at most ``cap_min`` minutes, so each group is small.
    """
    c = feeds.clicks(spark, data_dir).select("click_id", "user_id", "click_time", "page_url")
    split = feeds.split_for(spark, data_dir, "clickstream", "user_id", "click_time")
    s = sessionize_capped(c, "user_id", "click_time", "click_id", gap_min, cap_min, split)
    return (s.groupBy("user_id", "session_id")
             .agg(F.min("click_time").alias("session_start"),
                  F.max("click_time").alias("session_end"),
                  F.count(F.lit(1)).alias("click_count"),
                  F.countDistinct("page_url").alias("distinct_pages"))
             .withColumn("duration_sec",
                         F.floor((F.unix_micros("session_end") - F.unix_micros("session_start"))
                                 / 1_000_000).cast("long")))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and clicks per UTC day."""
    c = feeds.clicks(spark, data_dir)
    return (c.groupBy(utc_day("click_time").alias("activity_day"))
             .agg(F.countDistinct("user_id").alias("active_users"),
                  F.count(F.lit(1)).alias("clicks")))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str,
                                rel_sd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (raw rows: repeats
    do not change a sketch, so no de-duplication shuffle is needed)."""
    raw = feeds.feed(spark, data_dir, "clickstream")
    return (raw.groupBy(utc_day("click_time").alias("activity_day"))
               .agg(approx_distinct("user_id", rel_sd).cast("long").alias("est_users")))


def session_spend_conversion(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN,
                             grace_min: float = SPEND_GRACE_MIN) -> DataFrame:
    """Spending by the same user during a session or ``grace_min`` after it.

    A range join done as an equi-join: each session window is listed once per
    UTC day it touches, each spend is keyed by its day, and the pair is kept
    when the spend time lies in the window. Windows of one user never overlap,
    so a spend meets at most one session.
    """
    sessions = session_summary(spark, data_dir, gap_min).select(
        "user_id", "session_id", "session_start", "session_end")
    win_end = F.col("session_end") + F.expr(f"INTERVAL {int(grace_min * 60)} SECONDS")
    windows = (sessions.withColumn("_win_end", win_end)
                       .withColumn("_day", F.explode(F.sequence(utc_day("session_start"),
                                                                utc_day("_win_end")))))
    spends = (feeds.wallet_txns(spark, data_dir, ["user_id", "txn_ts", "amount", "txn_type"])
              .filter((norm_upper("txn_type") == "SPEND") & F.col("amount").isNotNull()
                      & F.col("user_id").isNotNull())
              .select(F.col("user_id").alias("_uid"), "txn_ts", "amount",
                      utc_day("txn_ts").alias("_tday")))
    hits = (windows.join(spends, (F.col("user_id") == F.col("_uid"))
                         & (F.col("_day") == F.col("_tday"))
                         & F.col("txn_ts").between(F.col("session_start"), F.col("_win_end")))
                   .groupBy("session_id")
                   .agg(F.count(F.lit(1)).alias("spend_count"),
                        F.sum("amount").alias("spend_amount")))
    zero = F.lit(0).cast("long")
    return (sessions.join(hits, "session_id", "left")
                    .select("user_id", "session_id", "session_start",
                            F.coalesce("spend_count", zero).alias("spend_count"),
                            F.coalesce("spend_amount", zero).alias("spend_amount"),
                            (F.coalesce("spend_count", zero) > 0).alias("converted")))


CLICK_SESSIONS_SPARK_SQL = """
WITH timed AS (SELECT *, unix_seconds(click_time) AS second FROM {clicks}),
own AS (
  SELECT *, lag(second) OVER (PARTITION BY user_id, _slice ORDER BY click_time, click_id) AS before FROM timed),
handed_on AS (  -- the last second of each slice of a busy user goes to the next slice
  SELECT user_id AS u, _slice AS s, lag(latest) OVER (PARTITION BY user_id ORDER BY _slice) AS latest
  FROM (SELECT user_id, _slice, max(second) AS latest FROM timed WHERE _slice > 0 GROUP BY user_id, _slice)),
paired AS (
  SELECT *, coalesce(before, latest) AS previous, (second - coalesce(before, latest)) / 60D AS minutes
  FROM own LEFT JOIN handed_on ON before IS NULL AND user_id <=> u AND _slice = s),
marked AS (SELECT *, CASE WHEN minutes > :gap_min THEN 1 ELSE 0 END AS opens FROM paired),
earlier AS (  -- sessions opened in the slices before
  SELECT user_id AS eu, _slice AS es, sum(n) OVER (PARTITION BY user_id ORDER BY _slice) - n AS sessions
  FROM (SELECT user_id, _slice, sum(opens) AS n FROM marked WHERE _slice > 0 GROUP BY user_id, _slice))
SELECT click_id, user_id, click_time, second AS click_timestamp, previous AS prev_click_timestamp,
       coalesce(minutes, 0D) AS timestamp_diff, opens AS session_new,
       user_id || '--S' || (coalesce(sessions, 0) + sum(opens) OVER (
           PARTITION BY user_id, _slice ORDER BY second)) AS session_new_name
FROM marked LEFT JOIN earlier ON user_id <=> eu AND _slice = es
"""


def sql_click_sessions(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    """Click sessions as one SQL statement. Its windows run over slices of busy users,
    like those of the DataFrame form."""
    split = feeds.split_for(spark, data_dir, "clickstream", "user_id", "click_time")
    own = split.spread(split.assign(
        feeds.clicks(spark, data_dir).select("click_id", "user_id", "click_time")))
    return spark.sql(CLICK_SESSIONS_SPARK_SQL, {"gap_min": gap_min}, clicks=own)


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_CLICKS = "(SELECT DISTINCT ON (click_id) * FROM clickstream)"

SESSIONS_SQL = f"""(SELECT *, user_id || '--S' || CAST(SUM(session_new) OVER (PARTITION BY user_id
                     ORDER BY click_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     AS VARCHAR) AS session_new_name
  FROM (SELECT *, CASE WHEN timestamp_diff > 30 THEN 1 ELSE 0 END AS session_new
        FROM (SELECT *, coalesce((click_timestamp - prev_click_timestamp) / 60.0, 0.0)
                          AS timestamp_diff
              FROM (SELECT click_id, user_id, click_time, page_url,
                           epoch_us(click_time) // 1000000 AS click_timestamp,
                           lag(epoch_us(click_time) // 1000000) OVER (PARTITION BY user_id
                               ORDER BY click_time, click_id) AS prev_click_timestamp
                    FROM {_CLICKS}))))"""

CLICK_SESSIONS_SQL = f"""
SELECT click_id, user_id, click_time, click_timestamp, prev_click_timestamp, timestamp_diff,
       CAST(session_new AS INTEGER) AS session_new, session_new_name
FROM {SESSIONS_SQL}
"""

_SUMMARY = f"""(SELECT user_id, session_new_name AS session_id, MIN(click_time) AS session_start,
       MAX(click_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS click_count,
       CAST(COUNT(DISTINCT page_url) AS BIGINT) AS distinct_pages,
       CAST((epoch_us(MAX(click_time)) - epoch_us(MIN(click_time))) // 1000000 AS BIGINT)
         AS duration_sec
FROM {SESSIONS_SQL} GROUP BY user_id, session_new_name)"""

SESSION_SUMMARY_SQL = f"SELECT * FROM {_SUMMARY}"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT (click_time AT TIME ZONE 'UTC')::DATE AS activity_day,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users, CAST(COUNT(*) AS BIGINT) AS clicks
FROM {_CLICKS} GROUP BY 1
"""

SESSION_SPEND_CONVERSION_SQL = f"""
WITH s AS {_SUMMARY},
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS rn
                     FROM wallet_txns)
      WHERE rn = 1 AND upper(trim(txn_type)) = 'SPEND' AND amount IS NOT NULL),
h AS (SELECT s.session_id, COUNT(*) AS n, SUM(p.amount) AS amt
      FROM s JOIN p ON p.user_id = s.user_id
       AND p.txn_ts BETWEEN s.session_start AND s.session_end + INTERVAL 30 MINUTE
      GROUP BY 1)
SELECT s.user_id, s.session_id, s.session_start, CAST(coalesce(h.n, 0) AS BIGINT) AS spend_count,
       CAST(coalesce(h.amt, 0) AS BIGINT) AS spend_amount, coalesce(h.n, 0) > 0 AS converted
FROM s LEFT JOIN h USING (session_id)
"""

CLICK_SESSIONS_CAPPED_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (click_id) click_id, user_id, click_time,
                            epoch_us(click_time) // 1000000 AS t FROM clickstream),
sec AS (SELECT DISTINCT user_id, t FROM c),
o AS (SELECT user_id, t, row_number() OVER (PARTITION BY user_id ORDER BY t) AS i,
             lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pt FROM sec),
walk AS (
  SELECT user_id, i, t, t AS start FROM o WHERE i = 1
  UNION ALL
  SELECT o.user_id, o.i, o.t,
         CASE WHEN o.t - o.pt > 1800 OR o.t - w.start > 7200 THEN o.t ELSE w.start END
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.i = w.i + 1
),
n AS (SELECT user_id, t, start,
             CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY start) - 1 AS INTEGER) AS idx
      FROM walk)
SELECT c.click_id, c.user_id, c.click_time,
       MIN(c.click_time) OVER (PARTITION BY c.user_id, n.idx) AS session_start,
       n.idx AS session_index, c.user_id || '--S' || CAST(n.idx AS VARCHAR) AS session_id
FROM c JOIN n ON c.user_id = n.user_id AND c.t = n.t
"""

CAPPED_SESSION_SUMMARY_SQL = f"""
SELECT s.user_id, s.session_id, MIN(s.click_time) AS session_start,
       MAX(s.click_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS click_count,
       CAST(COUNT(DISTINCT c.page_url) AS BIGINT) AS distinct_pages,
       CAST((epoch_us(MAX(s.click_time)) - epoch_us(MIN(s.click_time))) // 1000000 AS BIGINT)
         AS duration_sec
FROM ({CLICK_SESSIONS_CAPPED_SQL}) s
JOIN (SELECT DISTINCT ON (click_id) click_id, page_url FROM clickstream) c USING (click_id)
GROUP BY s.user_id, s.session_id
"""
