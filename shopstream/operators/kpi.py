"""KPIs over clean orders: revenue, order value, failures and cancellations.

Revenue is gross: failed and cancelled orders count towards sums and means.
Status matches are exact ('FAILED' is not 'failed'). All aggregates are
partial, so skewed cities or customers are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.money import exact_avg, exact_sum
from shopstream.functions.time import event_time, utc_date


def failed(c: str = "payment_status") -> Column:
    return F.col(c) == F.lit("failed")


def cancelled(c: str = "order_status") -> Column:
    return F.col(c) == F.lit("cancelled")


def kpi_columns() -> list[Column]:
    return [
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_avg(F.col("total_amount")).alias("avg_order_value"),
        F.count_if(failed()).alias("failed_payments"),
        F.count_if(cancelled()).alias("cancelled_orders"),
    ]


def kpi_by(orders: DataFrame, *keys: str) -> DataFrame:
    """The four KPIs per key; zero counts are kept."""
    return orders.groupBy(*keys).agg(*kpi_columns())


def kpi_city(clean: DataFrame) -> DataFrame:
    return kpi_by(clean, "city")


def with_order_date(clean: DataFrame) -> DataFrame:
    """Clean orders with their UTC order date; unreadable times left out."""
    return clean.withColumn("date", utc_date(event_time(F.col("order_timestamp")))).filter(
        F.col("date").isNotNull()
    )


def kpi_city_daily(clean: DataFrame) -> DataFrame:
    return kpi_by(with_order_date(clean), "city", "date")


def kpi_country(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country").agg(
        F.count_distinct("city").alias("cities"), *kpi_columns()
    ).select("country", "cities", "revenue", "avg_order_value", "failed_payments", "cancelled_orders")


def failure_analysis(clean: DataFrame) -> DataFrame:
    """Failure and cancellation counts and rates per payment type."""
    return (
        clean.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(failed()).alias("failed"),
            F.count_if(cancelled()).alias("cancelled"),
        )
        .withColumn("failed_rate", F.col("failed") / F.col("orders"))
        .withColumn("cancelled_rate", F.col("cancelled") / F.col("orders"))
    )


def tier_performance(clean: DataFrame) -> DataFrame:
    """Per loyalty tier as stated on each order."""
    return clean.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_avg(F.col("total_amount")).alias("avg_order_value"),
        F.count_if(failed()).alias("failed_payments"),
    )


# The scheduled job's KPI query, run against the fact registered as view `orders`.
KPI_CITY_SQL = """
SELECT
  city,
  COALESCE(CAST(exact AS DOUBLE), plain) AS revenue,
  COALESCE(CAST(exact AS DOUBLE), plain) / amounts AS avg_order_value,
  failed_payments,
  cancelled_orders
FROM (
  SELECT
    city,
    CASE WHEN COUNT_IF(total_amount IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(38,10)) IS NULL) = 0
      THEN TRY_SUM(TRY_CAST(total_amount AS DECIMAL(38,10))) END AS exact,
    SUM(total_amount) AS plain,
    COUNT(total_amount) AS amounts,
    COUNT_IF(payment_status = 'failed') AS failed_payments,
    COUNT_IF(order_status = 'cancelled') AS cancelled_orders
  FROM orders
  GROUP BY city
)
"""


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
CITY_KPIS_SQL = f"WITH {oracle.CLEAN} SELECT city, {oracle.kpis()} FROM clean GROUP BY city"
CITY_DAILY_KPIS_SQL = f"""WITH {oracle.CLEAN},
d AS (SELECT *, CAST({oracle.event_time('order_timestamp')} AS DATE) AS date FROM clean)
SELECT city, date, {oracle.kpis()} FROM d WHERE date IS NOT NULL GROUP BY city, date"""
COUNTRY_KPIS_SQL = f"""WITH {oracle.CLEAN}
SELECT country, CAST(count(DISTINCT city) AS BIGINT) AS cities, {oracle.kpis()} FROM clean GROUP BY country"""
PAYMENT_FAILURES_SQL = f"""WITH {oracle.CLEAN},
g AS (
  SELECT payment_type, CAST(count(*) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed,
    CAST(count(*) FILTER (WHERE order_status = 'cancelled') AS BIGINT) AS cancelled
  FROM clean GROUP BY payment_type
)
SELECT *, failed / orders AS failed_rate, cancelled / orders AS cancelled_rate FROM g"""
TIER_KPIS_SQL = f"""WITH {oracle.CLEAN}
SELECT loyalty_tier, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  {oracle.exact_sum('total_amount')} AS revenue,
  {oracle.exact_sum('total_amount')} / count(total_amount) AS avg_order_value,
  CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed_payments
FROM clean GROUP BY loyalty_tier"""


def order_status_matrix(clean: DataFrame) -> DataFrame:
    """Orders and revenue per (payment_status, order_status) pair, with each pair's share of orders.

    Shows how failed payments and cancellations overlap; statuses are
    compared exactly, so 'FAILED' is its own row.
    """
    pairs = clean.groupBy("payment_status", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue")
    )
    # One row per status pair: the share's global window runs over a handful of rows.
    return pairs.withColumn("share_of_orders", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


STATUS_PAIRS_SQL = f"""WITH {oracle.CLEAN},
g AS (SELECT payment_status, order_status, CAST(count(*) AS BIGINT) AS orders,
        {oracle.exact_sum('total_amount')} AS revenue FROM clean GROUP BY payment_status, order_status)
SELECT *, orders / sum(orders) OVER () AS share_of_orders FROM g"""
