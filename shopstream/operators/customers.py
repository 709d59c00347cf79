"""Sales by every combination of city, category and date, and the return of customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.money import exact_sum
from shopstream.functions.time import event_time, utc_date
from shopstream.operators.products import catalog_categories

CUBE = ["city", "category", "date"]


def sales_cube(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, revenue and customers for each subset of city, catalog category and order date.

    ``by_city``, ``by_category`` and ``by_date`` tell a subtotal, whose column is
    null, from a group of orders without that value.
    """
    orders = clean.join(catalog_categories(catalog), "product_id", "left").select(
        "city", F.col("catalog_category").alias("category"), utc_date(event_time(F.col("order_timestamp"))).alias("date"),
        "customer_id", "total_amount",
    )
    # the cube repeats each row once per subtotal, so it gets one row per customer and finest group
    per_customer = orders.groupBy(*CUBE, "customer_id").agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("total_amount")).alias("amount"))
    cube = per_customer.cube(*CUBE).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in CUBE],
        F.sum("n").alias("orders"), exact_sum(F.col("amount")).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return cube.select(
        *[f"by_{c}" for c in CUBE], *CUBE, "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avg_order_value"), "customers")


def customer_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each weekly cohort order again in later weeks, and their revenue.

    Weeks begin on Monday; a customer's first order sets the cohort. The windows run
    over one row per customer and week, and over one row per cohort and week.
    """
    week = F.date_trunc("week", event_time(F.col("order_timestamp"))).cast("date")
    weekly = clean.withColumn("week", week).filter(F.col("week").isNotNull()).groupBy("customer_id", "week").agg(
        exact_sum(F.col("total_amount")).alias("revenue"))
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    per_week = cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count(F.lit(1)).alias("customers"), exact_sum(F.col("revenue")).alias("revenue"))
    size = F.max(F.when(F.col("week_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return per_week.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
SALES_CUBE_SQL = f"""WITH {oracle.CLEAN},
o AS (SELECT c.city, p.category, CAST({oracle.event_time('c.order_timestamp')} AS DATE) AS date, c.customer_id, c.total_amount
      FROM clean c LEFT JOIN product_catalog p USING (product_id))
SELECT grouping(city) = 0 AS by_city, grouping(category) = 0 AS by_category, grouping(date) = 0 AS by_date, city, category, date,
  CAST(count(*) AS BIGINT) AS orders, {oracle.exact_sum('total_amount')} AS revenue,
  {oracle.exact_sum('total_amount')} / count(*) AS avg_order_value, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM o GROUP BY CUBE (city, category, date) HAVING count(*) > 0"""
COHORT_WEEKS_SQL = f"""WITH {oracle.CLEAN},
o AS (SELECT customer_id, total_amount, CAST(date_trunc('week', {oracle.event_time('order_timestamp')}) AS DATE) AS week FROM clean),
f AS (SELECT customer_id, min(week) AS cohort_week FROM o WHERE week IS NOT NULL GROUP BY customer_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, o.week) // 7 AS INTEGER) AS week_number,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
  count(DISTINCT customer_id) / any_value(s.cohort_size) AS retention, {oracle.exact_sum('total_amount')} AS revenue
FROM o JOIN f USING (customer_id) JOIN s USING (cohort_week) WHERE o.week IS NOT NULL GROUP BY f.cohort_week, o.week"""
