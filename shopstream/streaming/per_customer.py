"""Tables that a stream keeps current customer by customer: loyalty tiers and buying sessions.

Each micro-batch logs what it brings under ``log/batch_id=N``, works out the customers it
changes from the whole log, and writes their rows anew under ``current/batch_id=N``, with
their ids under ``changed/batch_id=N``. Readers take each customer's latest rows. Late
orders, another cut of the stream and replayed micro-batches therefore change nothing in
the end. A micro-batch costs one read of the narrow log and the orders of its customers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import oracle
from shopstream.functions.orders import FACT_FIELDS
from shopstream.functions.time import event_time
from shopstream.operators.ordered import as_of_join, validity_intervals
from shopstream.operators.parse import ARRIVAL_ORDER, clean_orders, clean_orders_with_records, first_per_order
from shopstream.operators.sessions import ORDER_COLUMNS, customer_sessions
from shopstream.plans.io import written


def _batch_writer(root: str, narrow: Callable[[DataFrame], DataFrame], current: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]):
    """The foreachBatch function of one such table.

    ``narrow`` makes a micro-batch's rows of the log; ``current`` gets the log and the new
    rows, and returns the customers that change and all rows of these.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = narrow(batch)
        new.write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
        log = spark.read.schema(f"{fields}, batch_id bigint").parquet(f"{root}/log").where(F.col("batch_id") <= batch_id)
        changed, rows = current(log.drop("batch_id"), log.where(F.col("batch_id") == batch_id).drop("batch_id"))
        changed.write.mode("overwrite").parquet(f"{root}/changed/batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(f"{root}/current/batch_id={batch_id}")

    return write


def _read_current(spark: SparkSession, root: str) -> DataFrame:
    latest = spark.read.parquet(f"{root}/changed").groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{root}/current").join(latest, ["customer_id", "batch_id"]).drop("batch_id")


def _start(topic: DataFrame, write: Callable, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# --- loyalty tiers ------------------------------------------------------------------------

def tier_points(orders: DataFrame) -> DataFrame:
    """Each customer's tier at each of their order times, with the order that states it.

    Among orders of one time the largest id wins, then the largest tier.
    """
    best = F.max(F.struct("order_id", "loyalty_tier"))
    timed = orders.select("customer_id", event_time(F.col("order_timestamp")).alias("at"), "order_id", "loyalty_tier").where("at IS NOT NULL")
    return timed.groupBy("customer_id", "at").agg(best.alias("best")).select("customer_id", "at", "best.*")


def _tiers(log: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    changed = written(new.select("customer_id").distinct(), "changed-customers")
    points = log.join(changed, "customer_id", "left_semi").groupBy("customer_id", "at").agg(
        F.max(F.struct("order_id", "loyalty_tier")).getField("loyalty_tier").alias("loyalty_tier"))
    return changed, validity_intervals(written(points, "tier-points"), "customer_id", "at", "loyalty_tier")


def start_tier_history(topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the history of loyalty tiers under ``out_root``."""
    return _start(topic, _batch_writer(out_root.rstrip("/"), lambda batch: tier_points(clean_orders(batch)), _tiers), checkpoint, available_now)


def read_tier_history(spark: SparkSession, out_root: str) -> DataFrame:
    """Every customer's tiers, each with the time from which and, excluded, up to which it held."""
    return _read_current(spark, out_root.rstrip("/")).select("customer_id", "loyalty_tier", "valid_from", "valid_to")


def orders_with_tier(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows with the tier that their customer had when they ordered; null if the time can't be read."""
    timed = written(fact.withColumn("order_time", event_time(F.col("order_timestamp"))), "timed-orders")
    return as_of_join(timed, history, "customer_id", "order_time", "valid_from", ["loyalty_tier"])


# --- buying sessions ------------------------------------------------------------------------

def _first_orders(records: DataFrame) -> DataFrame:
    return first_per_order(records, [*ORDER_COLUMNS, "at", *ARRIVAL_ORDER])


def _session_log(batch: DataFrame) -> DataFrame:
    # orders without a readable time stay in the log, as they can win over later records
    return _first_orders(clean_orders_with_records(batch).withColumn("at", event_time(F.col("order_timestamp"))))


def _sessions(log: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    # an order may have named another customer before
    named = log.join(new.select("order_id"), "order_id", "left_semi").select("customer_id")
    changed = written(named.distinct(), "changed-customers")
    orders = log.join(changed, "customer_id", "left_semi").select("order_id").distinct()
    firsts = _first_orders(log.join(orders, "order_id", "left_semi")).join(changed, "customer_id", "left_semi")
    return changed, customer_sessions(firsts.where("at IS NOT NULL").select(*ORDER_COLUMNS, "at"))


def start_customer_sessions(topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the buying sessions under ``out_root``."""
    return _start(topic, _batch_writer(out_root.rstrip("/"), _session_log, _sessions), checkpoint, available_now)


def read_customer_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The sessions of all orders so far; see :func:`shopstream.operators.sessions.customer_sessions`."""
    return _read_current(spark, out_root.rstrip("/")).select(
        "customer_id", "session_start", "session_end", "orders", "products", "revenue", "failed_payments")


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
_TIERS = f"""{oracle.CLEAN},
points AS (
  SELECT customer_id, ts, arg_max(loyalty_tier, (order_id, loyalty_tier)) AS loyalty_tier
  FROM (SELECT *, {oracle.event_time('order_timestamp')} AS ts FROM clean) WHERE ts IS NOT NULL GROUP BY customer_id, ts),
starts AS (
  SELECT * FROM (SELECT *, lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY ts) AS former FROM points)
  WHERE former IS NULL OR former <> loyalty_tier),
history AS (
  SELECT customer_id, loyalty_tier, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to FROM starts)"""
TIER_HISTORY_SQL = f"WITH {_TIERS} SELECT * FROM history"
ORDERS_WITH_TIER_SQL = f"""WITH {_TIERS},
fact AS (SELECT {', '.join(FACT_FIELDS)}, {oracle.event_time('order_timestamp')} AS order_time FROM clean)
SELECT f.*, h.loyalty_tier FROM fact f LEFT JOIN history h
  ON h.customer_id = f.customer_id AND f.order_time >= h.valid_from AND (h.valid_to IS NULL OR f.order_time < h.valid_to)"""
