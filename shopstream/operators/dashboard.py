"""Dashboard numbers over the live store.

The live store is read leniently (see ``parse_store``): a document may lack
an amount or a city. Panels leave null cities out; failure and cancellation
panels list only cities that have some. Everything is aggregated on the
cluster; only the small results reach a client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.money import dollars, exact_avg, exact_sum, exact_sum_decimal
from shopstream.operators.kpi import cancelled, failed

DASHBOARD_FIELDS = ["city", "total_amount", "payment_status", "order_status"]


def scan_live_projected(store_orders: DataFrame) -> DataFrame:
    """The four dashboard fields of every document."""
    return store_orders.select(*DASHBOARD_FIELDS)


def _with_city(store_orders: DataFrame) -> DataFrame:
    return store_orders.filter(F.col("city").isNotNull())


def revenue_by_city(store_orders: DataFrame) -> DataFrame:
    return _with_city(store_orders).groupBy("city").agg(
        F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias("revenue")
    )


def aov_by_city(store_orders: DataFrame) -> DataFrame:
    return _with_city(store_orders).groupBy("city").agg(
        exact_avg(F.col("total_amount")).alias("avg_order_value")
    )


def failed_payments_by_city(store_orders: DataFrame) -> DataFrame:
    return (
        _with_city(store_orders).filter(failed())
        .groupBy("city").agg(F.count(F.lit(1)).alias("failed_payments"))
    )


def cancelled_orders_by_city(store_orders: DataFrame) -> DataFrame:
    return (
        _with_city(store_orders).filter(cancelled())
        .groupBy("city").agg(F.count(F.lit(1)).alias("cancelled_orders"))
    )


def city_panels(store_orders: DataFrame) -> DataFrame:
    """All four city panels from one aggregate, with zero counts kept."""
    return _with_city(store_orders).groupBy("city").agg(
        F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias("revenue"),
        exact_avg(F.col("total_amount")).alias("avg_order_value"),
        F.count_if(failed()).alias("failed_payments"),
        F.count_if(cancelled()).alias("cancelled_orders"),
    )


def headline_kpis(store_orders: DataFrame) -> DataFrame:
    """Total revenue, total orders and average order value, raw and formatted.

    One global aggregate; on an empty store all three texts read 'N/A'.
    """
    agg = store_orders.agg(
        exact_sum_decimal(F.col("total_amount")).alias("_exact"),
        exact_sum(F.col("total_amount")).alias("_rev"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_amount").alias("_n"),
    )
    rev = F.coalesce("_rev", F.lit(0.0))
    # amounts beyond the decimal are formatted from the double
    rev_text = F.coalesce(dollars(F.col("_exact")), dollars(rev))
    aov_text = F.coalesce(dollars(F.col("_exact") / F.col("_n")), dollars(F.col("_rev") / F.col("_n")))
    empty = F.col("total_orders") == 0
    return agg.select(
        rev.alias("total_revenue"),
        "total_orders",
        (F.col("_rev") / F.col("_n")).alias("avg_order_value"),
        F.when(empty, F.lit("N/A")).otherwise(rev_text).alias("revenue_text"),
        F.when(empty, F.lit("N/A")).otherwise(F.col("total_orders").cast("string")).alias("orders_text"),
        F.when(empty, F.lit("N/A")).otherwise(F.coalesce(aov_text, F.lit("N/A"))).alias("aov_text"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
DASHBOARD_FIELDS_SQL = f"WITH {oracle.STORE} SELECT city, total_amount, payment_status, order_status FROM store_orders"
CITY_REVENUE_SQL = f"""WITH {oracle.STORE}
SELECT city, coalesce({oracle.exact_sum('total_amount')}, 0.0) AS revenue FROM store_orders
WHERE city IS NOT NULL GROUP BY city"""
CITY_ORDER_VALUE_SQL = f"""WITH {oracle.STORE}
SELECT city, {oracle.exact_sum('total_amount')} / count(total_amount) AS avg_order_value FROM store_orders
WHERE city IS NOT NULL GROUP BY city"""
CITY_FAILED_PAYMENTS_SQL = f"""WITH {oracle.STORE}
SELECT city, CAST(count(*) AS BIGINT) AS failed_payments FROM store_orders
WHERE city IS NOT NULL AND payment_status = 'failed' GROUP BY city"""
CITY_CANCELLED_ORDERS_SQL = f"""WITH {oracle.STORE}
SELECT city, CAST(count(*) AS BIGINT) AS cancelled_orders FROM store_orders
WHERE city IS NOT NULL AND order_status = 'cancelled' GROUP BY city"""
HEADLINE_SQL = f"""WITH {oracle.STORE},
g AS (SELECT sum(CAST(total_amount AS DECIMAL(38,10))) AS rev, count(*) AS n, count(total_amount) AS n_amount
      FROM store_orders)
SELECT CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
  CAST(rev AS DOUBLE) / n_amount AS avg_order_value,
  CASE WHEN n = 0 THEN 'N/A' ELSE '$' || format('{{:,.2f}}', round(coalesce(rev, 0), 2)) END AS revenue_text,
  CASE WHEN n = 0 THEN 'N/A' ELSE CAST(n AS VARCHAR) END AS orders_text,
  CASE WHEN n = 0 OR n_amount = 0 THEN 'N/A'
       ELSE '$' || format('{{:,.2f}}', round(rev / n_amount, 2)) END AS aov_text
FROM g"""
LIVE_CITY_KPIS_SQL = f"""WITH {oracle.LENIENT}
SELECT city, coalesce({oracle.exact_sum('total_amount')}, 0.0) AS revenue,
  {oracle.exact_sum('total_amount')} / count(total_amount) AS avg_order_value,
  CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed_payments,
  CAST(count(*) FILTER (WHERE order_status = 'cancelled') AS BIGINT) AS cancelled_orders
FROM dedup WHERE city IS NOT NULL GROUP BY city"""
