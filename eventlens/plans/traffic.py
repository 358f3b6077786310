"""Site traffic by day, from click sessions: how many reach the checkout, and how
many are open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import utc_day
from eventlens.operators.sequences import peak_open
from eventlens.plans.clicks import GAP_MIN, SESSIONS_SQL, sessionized

SECTION = r"^[^/?#]*://[^/?#]*/([^/?#]*)"


def url_section(url: str) -> Column:
    """The first path segment of a URL, empty if it has none."""
    return F.regexp_extract(url, SECTION, 1)


def session_checkout_funnel(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    """Per day: sessions begun, those that reach the cart, those that go on to the
    checkout, and the share of carts that is abandoned. A checkout counts only at or
    after a cart click of its session."""
    clicks = sessionized(spark, data_dir, gap_min).withColumn("section", url_section("page_url"))
    sessions = clicks.groupBy("user_id", "session_index").agg(
        F.min("click_time").alias("start"),
        F.min(F.when(F.col("section") == "cart", F.col("click_time"))).alias("cart"),
        F.max(F.when(F.col("section") == "checkout", F.col("click_time"))).alias("checkout"))
    daily = sessions.groupBy(utc_day("start").alias("session_day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("cart").alias("cart_sessions"),
        F.count_if(F.col("checkout") >= F.col("cart")).alias("checkout_sessions"))
    return daily.withColumn("abandon_rate", 1 - F.try_divide("checkout_sessions", "cart_sessions"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str, gap_min: float = GAP_MIN) -> DataFrame:
    """Per day, the most sessions open at one instant and when that was first reached.
    A session is open from its first to its last click and counts on each day it touches."""
    sessions = sessionized(spark, data_dir, gap_min).groupBy("user_id", "session_index").agg(
        F.min("click_time").alias("start"), F.max("click_time").alias("end"))
    return peak_open(sessions, "start", "end").select(
        F.col("day").alias("session_day"), F.col("peak").alias("peak_sessions"), "peak_at")


# Reference results in DuckDB SQL over the raw tables, used by the tests.

SESSION_CHECKOUT_FUNNEL_SQL = rf"""
WITH c AS (SELECT *, regexp_extract(page_url, '^[^/?#]*://[^/?#]*/([^/?#]*)', 1) AS section FROM {SESSIONS_SQL}),
s AS (SELECT session_new_name AS id, min(click_time) AS start, bool_or(section = 'cart') AS cart
      FROM c GROUP BY 1),
k AS (SELECT DISTINCT a.session_new_name AS id FROM c a JOIN c b USING (session_new_name)
      WHERE a.section = 'cart' AND b.section = 'checkout' AND b.click_time >= a.click_time)
SELECT (start AT TIME ZONE 'UTC')::DATE AS session_day, count(*) AS sessions,
       count(*) FILTER (WHERE cart) AS cart_sessions, count(k.id) AS checkout_sessions,
       1 - count(k.id) / nullif(count(*) FILTER (WHERE cart), 0) AS abandon_rate
FROM s LEFT JOIN k USING (id) GROUP BY 1
"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT min(click_time) AT TIME ZONE 'UTC' AS a, max(click_time) AT TIME ZONE 'UTC' AS b
           FROM {SESSIONS_SQL} GROUP BY session_new_name),
d AS (SELECT DISTINCT unnest(generate_series(a::DATE, b::DATE, INTERVAL 1 DAY))::DATE AS day FROM s),
i AS (SELECT day, day::TIMESTAMP AS t FROM d UNION SELECT a::DATE, a FROM s),
n AS (SELECT i.day, i.t, (SELECT count(*) FROM s WHERE a <= i.t AND b >= i.t) AS open FROM i)
SELECT DISTINCT ON (day) day AS session_day, open AS peak_sessions, t AT TIME ZONE 'UTC' AS peak_at
FROM n ORDER BY day, open DESC, t
"""
