"""Total revenue, orders and average order value, minute by minute, as orders stream in.

Each micro-batch adds its share to the minutes in which its orders arrived; readers add up
the shares. Orders count once, with their winning record, whatever fields they lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import oracle
from shopstream.functions.money import EXACT
from shopstream.streaming.live_orders import ROCKSDB_PROVIDER, changed_orders

ORDERS = "order_id string, total_amount double, broker_ts timestamp, known boolean"
SHARES = "minute timestamp, orders bigint, amounts bigint, exact decimal(38,10), plain double, beyond bigint"


def _shares(orders: DataFrame, sign: int) -> DataFrame:
    """What ``orders`` add to each minute; ``sign`` -1 takes it out again."""
    amount = F.col("total_amount")
    fits = amount.try_cast(EXACT)
    return orders.groupBy(F.date_trunc("minute", "broker_ts").alias("minute")).agg(
        (F.count(F.lit(1)) * sign).alias("orders"), (F.count(amount) * sign).alias("amounts"),
        F.try_sum(F.coalesce(fits if sign > 0 else -fits, F.lit(0).cast(EXACT))).alias("exact"),
        F.sum(F.coalesce(amount * sign, F.lit(0.0))).alias("plain"), (F.count_if(amount.isNotNull() & fits.isNull()) * sign).alias("beyond"))


def headline_batch_writer(out_root: str):
    """The foreachBatch function that writes the shares of :func:`changed_orders`."""
    root = out_root.rstrip("/")

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/orders/batch_id={batch_id}")
        log = changed.sparkSession.read.schema(f"{ORDERS}, batch_id bigint").parquet(f"{root}/orders")
        new = log.where(F.col("batch_id") == batch_id)
        shares, replaced = _shares(new, 1), new.where("known").select("order_id")
        if not replaced.isEmpty():  # rare: a record that arrived before one of an earlier micro-batch
            former = log.where(F.col("batch_id") < batch_id).join(replaced, "order_id", "left_semi").groupBy("order_id").agg(
                F.max_by(F.struct("total_amount", "broker_ts"), "batch_id").alias("former"))
            shares = shares.unionByName(_shares(former.select("former.*"), -1))
        shares.coalesce(1).write.mode("overwrite").parquet(f"{root}/minutes/batch_id={batch_id}")

    return write


def start_headline_totals(topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of totals; known orders are kept in RocksDB unless the session names another provider."""
    conf = topic.sparkSession.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    changed = changed_orders(topic, ["total_amount", "broker_ts"])
    writer = changed.writeStream.outputMode("update").foreachBatch(headline_batch_writer(out_root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_headline_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals at the end of each minute in which orders arrived."""
    shares = spark.read.schema(f"{SHARES}, batch_id bigint").parquet(f"{out_root.rstrip('/')}/minutes")
    exact = F.when(F.count_if(F.col("exact").isNull()) == 0, F.try_sum("exact"))
    minutes = shares.groupBy("minute").agg(exact.alias("exact"), *(F.sum(c).alias(c) for c in ("orders", "amounts", "plain", "beyond"))).where("orders > 0")
    upto = Window.orderBy("minute")  # one row a minute
    whole = F.when((F.sum("beyond").over(upto) == 0) & (F.count_if(F.col("exact").isNull()).over(upto) == 0), F.try_sum("exact").over(upto))
    revenue, amounts = F.coalesce(whole.cast("double"), F.sum("plain").over(upto)), F.sum("amounts").over(upto)
    return minutes.select(
        "minute", F.sum("orders").over(upto).alias("total_orders"), revenue.alias("total_revenue"), F.when(amounts > 0, revenue / amounts).alias("avg_order_value"))


# Reference SQL (DuckDB, raw tables as views) stating what the stream returns in the end.
HEADLINE_MINUTES_SQL = f"""WITH {oracle.LENIENT},
minutes AS (
  SELECT date_trunc('minute', timezone('UTC', m.broker_ts)) AS minute, count(*) AS orders, count(d.total_amount) AS amounts,
    sum(CAST(d.total_amount AS DECIMAL(38, 10))) AS revenue
  FROM dedup d JOIN (SELECT DISTINCT topic_partition, topic_offset, broker_ts FROM order_messages) m USING (topic_partition, topic_offset)
  GROUP BY 1)
SELECT minute, CAST(sum(orders) OVER w AS BIGINT) AS total_orders, CAST(coalesce(sum(revenue) OVER w, 0) AS DOUBLE) AS total_revenue,
  CAST(sum(revenue) OVER w AS DOUBLE) / nullif(sum(amounts) OVER w, 0) AS avg_order_value
FROM minutes WINDOW w AS (ORDER BY minute)"""
