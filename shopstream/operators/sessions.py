"""Buying sessions: orders of a customer that follow each other without a long break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.money import exact_sum
from shopstream.functions.time import event_time
from shopstream.operators.kpi import failed
from shopstream.operators.ordered import last_known
from shopstream.plans.io import written

GAP_SECONDS = 30 * 60
ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "total_amount", "payment_status"]


def timed_orders(orders: DataFrame) -> DataFrame:
    """What sessions need of each order whose time can be read."""
    return orders.select(*ORDER_COLUMNS, event_time(F.col("order_timestamp")).alias("at")).where("at IS NOT NULL")


def _seconds(time: Column) -> Column:
    return F.unix_micros(time) / 1_000_000


def customer_sessions(orders: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session of :func:`timed_orders`, one per order id.

    Less than ``gap_seconds`` lie between neighbours of a session, at least as many
    between two sessions. Orders of one customer are dealt over tasks by day, also where
    a session runs through several days.
    """
    orders = written(orders, "session-orders")
    follows = last_known(orders, "customer_id", "at", F.col("at"), "previous", tie="order_id", before=True)
    begins = F.col("previous").isNull() | (_seconds(F.col("at")) - _seconds(F.col("previous")) >= gap_seconds)
    marked = written(follows.withColumn("begin", F.when(begins, F.col("at"))).drop("previous"), "session-starts")
    placed = last_known(marked, "customer_id", "at", F.col("begin"), "session_start", tie="order_id")
    return placed.groupBy("customer_id", "session_start").agg(
        F.max("at").alias("session_end"), F.count(F.lit(1)).alias("orders"), F.count_distinct("product_id").alias("products"),
        exact_sum(F.col("total_amount")).alias("revenue"), F.count_if(failed()).alias("failed_payments"),
    ).select("customer_id", "session_start", "session_end", "orders", "products", "revenue", "failed_payments")


# Reference SQL (DuckDB, raw tables as views) stating what the job above returns.
CUSTOMER_SESSIONS_SQL = f"""WITH {oracle.CLEAN},
firsts AS (
  SELECT *, {oracle.event_time('order_timestamp')} AS ts FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, topic_offset) AS rn FROM clean)
  WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL {GAP_SECONDS} SECOND THEN 0 ELSE 1 END AS begins
  FROM firsts WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ts, order_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS session FROM marked)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT product_id) AS BIGINT) AS products, {oracle.exact_sum('total_amount')} AS revenue,
  CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed_payments
FROM numbered GROUP BY customer_id, session"""
