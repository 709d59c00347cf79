"""Customer behaviour and time trends over clean orders.

Event time is the order timestamp read as UTC ISO-8601 text; rows whose time
does not read are left out of time-bucketed views. Late records fall in the
bucket of their order time, not of their arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.money import exact_avg, exact_sum
from shopstream.functions.time import event_time
from shopstream.operators.kpi import with_order_date

# Error bound of the distinct-customer sketch: log2 of its buckets. With 2^14
# buckets the HLL standard error is about 0.8 %, and below a few thousand
# values the sketch still holds every hash, so small counts are exact.
HLL_LG_K = 14
# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def with_event_time(clean: DataFrame) -> DataFrame:
    return clean.withColumn("event_time", event_time(F.col("order_timestamp")))


def revenue_trend(clean: DataFrame, width: str = "1 hour") -> DataFrame:
    """Orders, revenue and mean order value per epoch-aligned time bucket."""
    timed = with_event_time(clean).filter(F.col("event_time").isNotNull())
    return (
        timed.groupBy(F.window("event_time", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "orders",
            "revenue",
            (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        )
    )


def hourly_revenue_profile(clean: DataFrame) -> DataFrame:
    """Orders and revenue by UTC hour of day across the whole period."""
    per_hour = (
        with_event_time(clean)
        .filter(F.col("event_time").isNotNull())
        .groupBy(F.hour("event_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue"))
    )
    # At most 24 rows: the share's global window runs over the aggregate only.
    total = F.sum("orders").over(Window.partitionBy())
    return per_hour.withColumn("share_of_orders", F.col("orders") / total)


def customer_activity(clean: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per customer and UTC day."""
    return with_order_date(clean).groupBy("customer_id", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_avg(F.col("total_amount")).alias("avg_order_value"),
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """One profile row per customer."""
    timed = with_event_time(clean)
    return timed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        F.min("event_time").alias("first_order_time"),
        F.max("event_time").alias("last_order_time"),
        F.count_distinct("loyalty_tier").alias("tiers_seen"),
    )


def top_customers_by_revenue(clean: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue; ties by customer_id.

    The top-n is taken per partition and merged (TakeOrderedAndProject), so
    only ``n`` rows per partition travel; the rank window runs on ``n`` rows.
    """
    per_customer = clean.groupBy("customer_id").agg(
        exact_sum(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "revenue", "orders",
    )


def approx_distinct_customers_by_city(clean: DataFrame) -> DataFrame:
    """Estimated distinct customers per city from a mergeable HLL sketch.

    The sketch ignores empty text, so every id is counted with a leading character.
    """
    return clean.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "customer_id"), HLL_LG_K)).alias("customers_estimate"),
        F.count(F.lit(1)).alias("exact_orders"),
    )


def order_value_quantiles_by_city(clean: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per city."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        clean.groupBy("city")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("city", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def arrival_lag_profile(lenient: DataFrame) -> DataFrame:
    """Per UTC arrival day, how late records reach the topic.

    ``lenient`` holds accepted records; a record fetched twice counts once.
    """
    records = lenient.filter(F.col("event_time").isNotNull()).dropDuplicates(
        ["topic_partition", "topic_offset"]
    )
    lag = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    lagged = records.select(F.to_date("broker_ts").alias("day"), lag.alias("lag"))
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.count_if((F.col("lag") >= 0) & (F.col("lag") <= 1)).alias("within_1s"),
        F.count_if((F.col("lag") > 1) & (F.col("lag") <= 3600)).alias("within_1h"),
        F.count_if((F.col("lag") > 3600) & (F.col("lag") <= 86400)).alias("within_1d"),
        F.count_if(F.col("lag") > 86400).alias("over_1d"),
        F.max("lag").alias("max_lag_seconds"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
_TIMED = f"""{oracle.CLEAN},
timed AS (SELECT *, {oracle.event_time('order_timestamp')} AS ts FROM clean)"""
HOURLY_BUCKETS_SQL = f"""WITH {_TIMED},
b AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS window_start FROM timed WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS orders,
  {oracle.exact_sum('total_amount')} AS revenue, {oracle.exact_sum('total_amount')} / count(*) AS avg_order_value
FROM b GROUP BY window_start"""
HOUR_OF_DAY_SQL = f"""WITH {_TIMED},
h AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders,
    {oracle.exact_sum('total_amount')} AS revenue
  FROM timed WHERE ts IS NOT NULL GROUP BY hour(ts)
)
SELECT *, orders / sum(orders) OVER () AS share_of_orders FROM h"""
CUSTOMER_DAYS_SQL = f"""WITH {_TIMED}
SELECT customer_id, CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders,
  {oracle.exact_sum('total_amount')} AS revenue, {oracle.exact_sum('total_amount')} / count(total_amount) AS avg_order_value
FROM timed WHERE ts IS NOT NULL GROUP BY customer_id, CAST(ts AS DATE)"""
CUSTOMER_PROFILES_SQL = f"""WITH {_TIMED}
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
  {oracle.exact_sum('total_amount')} AS revenue, min(ts) AS first_order_time, max(ts) AS last_order_time,
  CAST(count(DISTINCT loyalty_tier) AS BIGINT) AS tiers_seen
FROM timed GROUP BY customer_id"""
TOP_CUSTOMERS_SQL = f"""WITH {oracle.CLEAN},
g AS (SELECT customer_id, {oracle.exact_sum('total_amount')} AS revenue, CAST(count(*) AS BIGINT) AS orders
      FROM clean GROUP BY customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, * FROM g)
SELECT * FROM r WHERE rank <= 100"""
ARRIVAL_LAGS_SQL = f"""WITH {oracle.LENIENT},
r AS (
  SELECT DISTINCT ON (topic_partition, topic_offset) broker_ts, event_time FROM lenient WHERE event_time IS NOT NULL
),
l AS (SELECT CAST(broker_ts AS DATE) AS day,
        (epoch_us(CAST(broker_ts AS TIMESTAMP)) - epoch_us(event_time)) / 1000000.0 AS lag FROM r)
SELECT day, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early,
  CAST(count(*) FILTER (WHERE lag >= 0 AND lag <= 1) AS BIGINT) AS within_1s,
  CAST(count(*) FILTER (WHERE lag > 1 AND lag <= 3600) AS BIGINT) AS within_1h,
  CAST(count(*) FILTER (WHERE lag > 3600 AND lag <= 86400) AS BIGINT) AS within_1d,
  CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS over_1d,
  max(lag) AS max_lag_seconds
FROM l GROUP BY day"""
