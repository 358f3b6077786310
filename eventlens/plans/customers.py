"""Customer jobs that follow people rather than single orders: the profile in force
at a purchase, people registered twice, and how cohorts keep ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import month_start, norm_upper, utc_day
from eventlens.functions.columns import WHITE_SPACE
from eventlens.operators.asof import asof_join
from eventlens.operators.graph import shared_value_groups
from eventlens.operators.ranking import rank_bands
from eventlens.operators.status import days_since
from eventlens.plans import feeds
from eventlens.session import checkpoint_root


def order_profile_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer profile in force at the end of the order's day.

    Later profile changes don't rewrite old sales. The profile is NULL before a
    customer's first change and after a delete.
    """
    orders = feeds.orders(spark, data_dir).select(
        "order_id", "customer_id", F.col("order_day").alias("order_date"), "amount",
        F.timestamp_micros((F.unix_date("order_day").cast("long") + 1) * 86_400_000_000 - 1).alias("day_end"))
    profile = ["change_seq", "full_name", "city", "email"]
    live = norm_upper("op") == "UPSERT"
    changes = feeds.feed(spark, data_dir, "profile_changes").select(
        "customer_id", "last_updated_ts", F.col("change_seq").alias("seq"),
        *[F.when(live, F.col(c)).alias(c) for c in profile])
    return asof_join(orders, changes, "customer_id", "day_end", "last_updated_ts", "seq", profile).drop("day_end")


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who are probably one person: linked by the same current email, or the
    same name and city, through any number of others."""
    def folded(column: str) -> Column:
        return F.nullif(F.upper(F.btrim(column, F.lit(WHITE_SPACE))), F.lit(""))

    current = (feeds.feed(spark, data_dir, "profile_changes").groupBy("customer_id")
               .agg(F.max_by(F.struct("op", "full_name", "city", "email"), "change_seq").alias("p"))
               .select("customer_id", "p.*").filter(folded("op") == "UPSERT"))
    no_city = F.lit(None).cast("string")
    shared = F.array(F.struct(folded("email").alias("first"), no_city.alias("second")),
                     F.when(folded("city").isNotNull(),
                            F.struct(folded("full_name").alias("first"), folded("city").alias("second"))))
    values = (current.select("customer_id", F.explode(shared).alias("value"))
              .filter(F.col("value.first").isNotNull()))
    return shared_value_groups(values, "customer_id", "value")


def customer_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first order and months since: how many of its customers order
    again, their share, and what they spend.

    Orders are reduced to one row per customer and month first, from which a window
    takes the first month, so the feed isn't joined with itself.
    """
    monthly = (feeds.orders(spark, data_dir)
               .filter(F.col("order_day").isNotNull() & F.col("customer_id").isNotNull())
               .groupBy("customer_id", month_start("order_day").alias("month"))
               .agg(F.sum("amount").alias("amount")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", later.alias("months_later"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("total_amount")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_amount")


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Every customer with scores from 1 to 5 for how recently, how often and for how
    much they order, each by rank among all customers."""
    checkpoint_root(spark)
    customers = (feeds.orders(spark, data_dir)
                 .filter(F.col("order_day").isNotNull() & F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.max("order_day").alias("latest"), F.count(F.lit(1)).alias("order_count"),
                      F.coalesce(F.sum("amount"), F.lit(0)).alias("total_spent"))
                 .withColumn("latest_day", F.unix_date("latest")).checkpoint())
    score = rank_bands(customers, ["latest_day", "order_count", "total_spent"])
    return customers.select(
        "customer_id", days_since("latest", as_of).alias("recency_days"), "order_count", "total_spent",
        score["latest_day"].alias("recency_score"), score["order_count"].alias("frequency_score"),
        score["total_spent"].alias("monetary_score"))


def order_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order and month of loading: what late orders added to the total
    that had been reported before."""
    loads = (feeds.orders(spark, data_dir)
             .filter(F.col("order_day").isNotNull() & F.col("amount").isNotNull())
             .groupBy(month_start("order_day").alias("order_month"), month_start(utc_day("loaded_at")).alias("load_month"))
             .agg(F.count(F.lit(1)).alias("added_orders"), F.sum("amount").alias("added_amount")))
    upto = F.sum("added_amount").over(Window.partitionBy("order_month").orderBy("load_month"))
    before = F.col("known_amount") - F.col("added_amount")
    return loads.withColumn("known_amount", upto).withColumn("change_rate", F.try_divide("added_amount", before))


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_ORDERS = r"""(SELECT DISTINCT ON (order_id) *, CASE WHEN regexp_full_match(
  trim(order_date, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(trim(order_date, E' \t\n\r\x0b\x0c') AS DATE) END AS d FROM customer_orders)"""

ORDER_PROFILE_AT_PURCHASE_SQL = f"""
WITH m AS (
  SELECT o.order_id, o.customer_id, o.d, o.amount, c.*,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.last_updated_ts DESC NULLS LAST,
                            c.change_seq DESC) AS rn
  FROM {_ORDERS} o LEFT JOIN profile_changes c ON c.customer_id = o.customer_id
   AND (c.last_updated_ts AT TIME ZONE 'UTC')::DATE <= o.d)
SELECT order_id, customer_id, d AS order_date, amount,
       CASE WHEN upper(trim(op)) = 'UPSERT' THEN change_seq END AS change_seq,
       CASE WHEN upper(trim(op)) = 'UPSERT' THEN full_name END AS full_name,
       CASE WHEN upper(trim(op)) = 'UPSERT' THEN city END AS city,
       CASE WHEN upper(trim(op)) = 'UPSERT' THEN email END AS email
FROM m WHERE rn = 1
"""

CUSTOMER_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE p AS (
  SELECT customer_id, nullif(upper(trim(full_name, E' \t\n\r\x0b\x0c')), '') AS n,
         nullif(upper(trim(city, E' \t\n\r\x0b\x0c')), '') AS c,
         nullif(upper(trim(email, E' \t\n\r\x0b\x0c')), '') AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn
        FROM profile_changes) WHERE rn = 1 AND upper(trim(op)) = 'UPSERT'),
l AS (SELECT a.customer_id AS a, b.customer_id AS b FROM p a JOIN p b USING (e)
      UNION SELECT a.customer_id, b.customer_id FROM p a JOIN p b USING (n, c)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS group_id, CAST(count(*) AS BIGINT) AS group_size
FROM r GROUP BY a HAVING count(*) > 1
"""

CUSTOMER_ORDER_COHORTS_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', d)::DATE AS m, amount FROM {_ORDERS}
           WHERE d IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, CAST(sum(amount) AS BIGINT) AS total_amount
FROM o JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, CAST(DATE '2025-01-01' - max(d) AS INTEGER) AS recency_days,
                  count(*) AS order_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_spent
           FROM {_ORDERS} WHERE d IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS monetary_score
FROM c
"""

ORDER_MONTH_RESTATEMENT_SQL = f"""
WITH o AS (SELECT date_trunc('month', d)::DATE AS order_month, amount,
                  date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS load_month
           FROM {_ORDERS} WHERE d IS NOT NULL AND amount IS NOT NULL),
k AS (SELECT a.order_month, a.load_month,
             (SELECT sum(amount) FROM o WHERE o.order_month = a.order_month AND o.load_month < a.load_month) AS b,
             count(*) AS added_orders, CAST(sum(amount) AS BIGINT) AS added_amount
      FROM o a GROUP BY 1, 2)
SELECT order_month, load_month, added_orders, added_amount,
       CAST(coalesce(b, 0) + added_amount AS BIGINT) AS known_amount, added_amount / nullif(b, 0) AS change_rate
FROM k
"""
