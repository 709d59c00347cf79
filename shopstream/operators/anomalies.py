"""Hours whose revenue is unlike that of the same hour on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.joins import broadcast_if_small
from shopstream.functions.money import exact_sum
from shopstream.functions.time import event_time

DAYS_BACK = 14
LEAST_DAYS = 7


def category_revenue_anomalies(clean: DataFrame, catalog: DataFrame, messages: DataFrame, spreads: float = 3) -> DataFrame:
    """Revenue per catalog category and hour, with what earlier days let expect.

    The series has every hour between the first and the last record of ``messages``; hours
    without orders count as zero. An hour is compared with the same clock hour of the 14
    days before, by a window over days instead of rows, and is unusual if it lies more than
    ``spreads`` standard deviations from their mean. With fewer than seven days before
    there is no comparison. Orders without a category form one of their own.
    """
    ends = messages.agg(F.date_trunc("hour", F.min("broker_ts")).alias("first"), F.date_trunc("hour", F.max("broker_ts")).alias("last"))
    hours = ends.select(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).scalar()
    timed = clean.select("product_id", "total_amount", F.date_trunc("hour", event_time(F.col("order_timestamp"))).alias("hour"))
    within = timed.where(F.col("hour").between(ends.select("first").scalar(), ends.select("last").scalar()))
    sold = within.join(broadcast_if_small(catalog.select("product_id", "category")), "product_id", "left").groupBy("category", "hour").agg(
        exact_sum(F.col("total_amount")).alias("revenue"))
    empty = sold.select("category").distinct().select("category", F.explode(hours).alias("hour"), F.lit(0.0).alias("revenue"))
    series = sold.unionByName(empty).groupBy("category", "hour").agg(F.sum("revenue").alias("revenue")).withColumn("day", F.unix_date(F.to_date("hour")))
    before = Window.partitionBy("category", F.hour("hour")).orderBy("day").rangeBetween(-DAYS_BACK, -1)
    enough = F.count(F.lit(1)).over(before) >= LEAST_DAYS
    compared = series.select(
        "category", "hour", "revenue", F.when(enough, F.avg("revenue").over(before)).alias("expected"),
        F.when(enough, F.stddev_samp("revenue").over(before)).alias("spread"))
    return compared.withColumn("unusual", F.abs(F.col("revenue") - F.col("expected")) > spreads * F.col("spread"))


# Reference SQL (DuckDB, raw tables as views) stating what the job above returns.
CATEGORY_ANOMALIES_SQL = f"""WITH {oracle.CLEAN},
ends AS (SELECT date_trunc('hour', min(timezone('UTC', broker_ts))) AS a, date_trunc('hour', max(timezone('UTC', broker_ts))) AS b FROM order_messages),
sold AS (
  SELECT c.category, date_trunc('hour', {oracle.event_time('order_timestamp')}) AS hour, total_amount
  FROM clean LEFT JOIN product_catalog c USING (product_id)),
inside AS (SELECT s.* FROM sold s, ends WHERE hour BETWEEN a AND b),
series AS (
  SELECT k.category, h.hour, coalesce((SELECT {oracle.exact_sum('total_amount')} FROM inside i
    WHERE i.category IS NOT DISTINCT FROM k.category AND i.hour = h.hour), 0) AS revenue
  FROM (SELECT DISTINCT category FROM inside) k, (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM ends) h),
compared AS (
  SELECT *, count(*) OVER w AS days, avg(revenue) OVER w AS mean, stddev_samp(revenue) OVER w AS deviation FROM series
  WINDOW w AS (PARTITION BY category, hour(hour) ORDER BY CAST(hour AS DATE)
    RANGE BETWEEN INTERVAL {DAYS_BACK} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT category, hour, revenue, CASE WHEN days >= {LEAST_DAYS} THEN mean END AS expected,
  CASE WHEN days >= {LEAST_DAYS} THEN deviation END AS spread,
  CASE WHEN days >= {LEAST_DAYS} THEN abs(revenue - mean) > 3 * deviation END AS unusual
FROM compared"""
