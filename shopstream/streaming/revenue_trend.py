"""Hourly revenue, overall and with all KPIs per city, as streams: buckets emitted once final.

The watermark trails the greatest order time seen by the allowed lateness;
a bucket is emitted once the watermark passes its end, and later rows for it
are dropped. Append mode writes each bucket once; the checkpoint keeps open
buckets across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.money import exact_sum
from shopstream.functions.time import event_time
from shopstream.operators.kpi import kpi_columns
from shopstream.operators.parse import clean_orders


def _timed_orders(topic: DataFrame, lateness: str) -> DataFrame:
    clean = clean_orders(topic).withColumn("event_time", event_time(F.col("order_timestamp")))
    return clean.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)


def trend_stream(topic: DataFrame, width: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    return (
        _timed_orders(topic, lateness).groupBy(F.window("event_time", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("revenue"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "revenue")
    )


def city_trend_stream(topic: DataFrame, width: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """Orders and the city KPIs per city and bucket of order time."""
    return (
        _timed_orders(topic, lateness).groupBy("city", F.window("event_time", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), *kpi_columns())
        .select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders",
                "revenue", "avg_order_value", "failed_payments", "cancelled_orders")
    )


def _start(buckets: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = buckets.writeStream.outputMode("append").format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_revenue_trend(
    topic: DataFrame, out_path: str, checkpoint: str, width: str = "1 hour", lateness: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    return _start(trend_stream(topic, width, lateness), out_path, checkpoint, available_now)


def start_city_trend(
    topic: DataFrame, out_path: str, checkpoint: str, width: str = "1 hour", lateness: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of city KPIs per bucket; ``out_path`` is a table with the columns of :func:`city_trend_stream`."""
    return _start(city_trend_stream(topic, width, lateness), out_path, checkpoint, available_now)


def read_trend(spark: SparkSession, out_path: str) -> DataFrame:
    rows = spark.read.parquet(out_path)
    revenue = F.col("revenue")
    return rows.select(
        "window_start", "window_end", "orders",
        revenue, (revenue / F.col("orders")).alias("avg_order_value"),
    )
