"""Retail jobs over till receipts and the store master.

Receipts are de-duplicated by ``receipt_id`` and aggregated per store before
they meet the store master, so the join handles one row per store; the
master itself (a fixed, small table) is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import iso_date, month_start
from eventlens.operators.joins import broadcast_enrich
from eventlens.operators.ranking import average_daily_total, group_total, rounded_average
from eventlens.plans import feeds


def shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed(spark, data_dir, "shops")


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: sum of non-NULL amounts (all receipts, any date)."""
    return group_total(feeds.receipts(spark, data_dir), "store_id", "sale_amount")


def city_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per city of the store master (refunds included)."""
    per_store = store_totals(spark, data_dir)
    dim = shops(spark, data_dir).select("store_id", "city")
    return group_total(broadcast_enrich(per_store, dim, ["store_id"], how="inner"), "city", "total_sales")


def store_average_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean receipt amount per store, rounded half away from zero."""
    per_store = rounded_average(feeds.receipts(spark, data_dir), "store_id", "sale_amount",
                                "avg_receipt_amount")
    dim = shops(spark, data_dir).select("store_id", "store_name")
    return (broadcast_enrich(per_store, dim, ["store_id"])
            .select("store_id", "store_name", "avg_receipt_amount"))


def store_average_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean of per-day totals per store, over days with receipts."""
    rec = feeds.receipts(spark, data_dir).withColumn("sale_day", iso_date("sale_date"))
    per_store = average_daily_total(rec, "store_id", "sale_day", "sale_amount", "avg_daily_sales")
    dim = shops(spark, data_dir).select("store_id", "store_name")
    return (broadcast_enrich(per_store, dim, ["store_id"])
            .select("store_id", "store_name", "avg_daily_sales"))


def top_store_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store with the highest total sales per city; lowest store_id on a tie.

    A ``max_by`` over ``(total, -store_id)``: a partial aggregate, no window.
    """
    per_store = store_totals(spark, data_dir).filter(F.col("total_sales").isNotNull())
    dim = shops(spark, data_dir).select("store_id", "store_name", "city")
    cand = broadcast_enrich(per_store, dim, ["store_id"], how="inner")
    best = F.max_by(F.struct("store_id", "store_name", "total_sales"),
                    F.struct(F.col("total_sales"), F.negative(F.col("store_id"))))
    return (cand.groupBy("city").agg(best.alias("_b"))
                .select("city", "_b.store_id", "_b.store_name", "_b.total_sales"))


def store_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales at four levels: store, city, month and all.

    Receipts are first reduced to one row per store and month; the grouping
    sets then run over that small table.
    """
    rec = (feeds.receipts(spark, data_dir)
           .withColumn("month", month_start(iso_date("sale_date")))
           .filter(F.col("month").isNotNull() & F.col("sale_amount").isNotNull()))
    per_store = rec.groupBy("store_id", "month").agg(F.sum("sale_amount").alias("_s"),
                                                     F.count(F.lit(1)).alias("_n"))
    dim = shops(spark, data_dir).select("store_id", "city")
    base = broadcast_enrich(per_store, dim, ["store_id"], how="inner")
    rolled = (base.groupingSets([["city", "store_id", "month"], ["city", "month"], ["month"], []],
                                "city", "store_id", "month")
                  .agg(F.sum("_s").alias("total_sales"), F.sum("_n").alias("receipts"),
                       F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 2, "city")
              .when(F.col("_gid") == 6, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "city", "store_id", "month",
                         F.col("total_sales").cast("long").alias("total_sales"),
                         F.col("receipts").cast("long").alias("receipts"))


def store_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month, how many receipts are refunds and what they add up to."""
    rec = (feeds.receipts(spark, data_dir)
           .withColumn("month", month_start(iso_date("sale_date")))
           .filter(F.col("month").isNotNull() & F.col("sale_amount").isNotNull()))
    refund = F.col("sale_amount") < 0
    refunded = F.sum(F.when(refund, F.col("sale_amount")))
    return (rec.groupBy("store_id", "month")
               .agg(F.count(F.lit(1)).alias("receipts"), F.count_if(refund).alias("refunds"),
                    F.coalesce(refunded, F.lit(0)).cast("long").alias("refund_total"))
               .select("store_id", "month", "receipts", "refunds",
                       (F.col("refunds") / F.col("receipts")).alias("refund_rate"), "refund_total"))


def receipt_shop_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt row with the store master's name, city and format."""
    rec = feeds.feed(spark, data_dir, "store_receipts")
    dim = shops(spark, data_dir).select("store_id", F.col("store_name").alias("shop_name"),
                                        F.col("city").alias("shop_city"), "store_format")
    return broadcast_enrich(rec, dim, ["store_id"], how="left").select(
        "receipt_id", "store_id", "store_name", "city", "sale_date", "sale_amount", "till_no",
        "shop_name", "shop_city", "store_format")


TOP_STORE_SPARK_SQL = """
WITH t AS (SELECT store_id, SUM(sale_amount) AS total_sales
           FROM (SELECT DISTINCT * FROM store_receipts) GROUP BY store_id)
SELECT city, b.store_id, b.store_name, b.total_sales
FROM (SELECT s.city,
             max_by(struct(t.store_id, s.store_name, t.total_sales),
                    struct(t.total_sales, -t.store_id)) AS b
      FROM t JOIN shops s ON t.store_id = s.store_id
      WHERE t.total_sales IS NOT NULL
      GROUP BY s.city)
"""


def sql_top_store_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top store per city as one SQL statement."""
    feeds.feed(spark, data_dir, "store_receipts").createOrReplaceTempView("store_receipts")
    shops(spark, data_dir).createOrReplaceTempView("shops")
    return spark.sql(TOP_STORE_SPARK_SQL)


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_RECEIPTS = "(SELECT DISTINCT ON (receipt_id) * FROM store_receipts)"
_VALID_DAY = """CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(sale_date), '%Y-%m-%d')::DATE END"""

CITY_SALES_TOTALS_SQL = f"""
SELECT s.city, CAST(SUM(r.sale_amount) AS BIGINT) AS total_sales
FROM {_RECEIPTS} r JOIN shops s USING (store_id) GROUP BY s.city
"""

STORE_AVERAGE_RECEIPT_SQL = f"""
SELECT r.store_id, s.store_name,
       CAST(round(SUM(r.sale_amount)::DECIMAL(38,6) / COUNT(r.sale_amount)) AS BIGINT)
         AS avg_receipt_amount
FROM {_RECEIPTS} r LEFT JOIN shops s USING (store_id)
WHERE r.sale_amount IS NOT NULL GROUP BY r.store_id, s.store_name
"""

STORE_AVERAGE_DAILY_SALES_SQL = f"""
WITH d AS (SELECT store_id, {_VALID_DAY} AS day, SUM(sale_amount) AS t
           FROM {_RECEIPTS} WHERE sale_amount IS NOT NULL GROUP BY 1, 2)
SELECT d.store_id, s.store_name,
       CAST(round(SUM(t)::DECIMAL(38,6) / COUNT(*)) AS BIGINT) AS avg_daily_sales
FROM d LEFT JOIN shops s USING (store_id) WHERE day IS NOT NULL GROUP BY 1, 2
"""

TOP_STORE_PER_CITY_SQL = f"""
WITH t AS (SELECT store_id, SUM(sale_amount) AS total FROM {_RECEIPTS} GROUP BY 1),
c AS (SELECT s.city, t.store_id, s.store_name, t.total,
             row_number() OVER (PARTITION BY s.city ORDER BY t.total DESC, t.store_id) AS rn
      FROM t JOIN shops s USING (store_id) WHERE t.total IS NOT NULL)
SELECT city, store_id, store_name, CAST(total AS BIGINT) AS total_sales FROM c WHERE rn = 1
"""

STORE_SALES_ROLLUP_SQL = f"""
WITH r AS (SELECT s.city, r.store_id, date_trunc('month', {_VALID_DAY})::DATE AS month,
                  r.sale_amount
           FROM {_RECEIPTS} r JOIN shops s USING (store_id)
           WHERE {_VALID_DAY} IS NOT NULL AND r.sale_amount IS NOT NULL)
SELECT CASE grouping(city, store_id, month) WHEN 0 THEN 'store' WHEN 2 THEN 'city'
            WHEN 6 THEN 'month' ELSE 'all' END AS level,
       city, store_id, month, CAST(SUM(sale_amount) AS BIGINT) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS receipts
FROM r GROUP BY GROUPING SETS ((city, store_id, month), (city, month), (month), ())
HAVING COUNT(*) > 0
"""

RECEIPT_SHOP_ENRICH_SQL = """
SELECT r.receipt_id, r.store_id, r.store_name, r.city, r.sale_date, r.sale_amount, r.till_no,
       s.store_name AS shop_name, s.city AS shop_city, s.store_format
FROM store_receipts r LEFT JOIN shops s USING (store_id)
"""

STORE_REFUND_RATE_SQL = f"""
SELECT store_id, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS receipts,
       COUNT(*) FILTER (WHERE sale_amount < 0) AS refunds,
       COUNT(*) FILTER (WHERE sale_amount < 0) / COUNT(*) AS refund_rate,
       CAST(coalesce(SUM(sale_amount) FILTER (WHERE sale_amount < 0), 0) AS BIGINT) AS refund_total
FROM (SELECT *, {_VALID_DAY} AS d FROM {_RECEIPTS}) WHERE d IS NOT NULL AND sale_amount IS NOT NULL
GROUP BY 1, 2
"""
