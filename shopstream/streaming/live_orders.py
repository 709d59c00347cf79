"""Streaming the topic into the live orders table, and its running city KPIs.

The first record of an order by arrival (broker time, partition, offset) wins,
whichever micro-batch brings it. :func:`start_live_orders` therefore appends, per
micro-batch, the first record of each order in it to ``live/batch_id=N`` and the
refused records to ``rejects/batch_id=N``, at a cost that follows the micro-batch
alone; readers keep the earliest record of each order.
:func:`compact_live_orders` rewrites what has gathered as one row per order.

:func:`start_running_kpis` keeps the earliest record of each order in the state
store, with its KPI fields only. When a later micro-batch brings an earlier record,
the order's former figures are taken out of the totals again.

Each batch overwrites its own folders, so replaying one after a failure gives the
same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import oracle
from shopstream.functions.money import EXACT
from shopstream.functions.time import utc_date
from shopstream.operators.kpi import cancelled, failed
from shopstream.operators.parse import (
    ARRIVAL_ORDER,
    DEDUP_COLUMNS,
    REJECT_COLUMNS,
    classify_records,
    first_per_order,
    lenient_from_classified,
    rejects_from_classified,
)
from shopstream.plans.io import last_finished, path_exists
from shopstream.sources.tables import ORDER_MESSAGES
from shopstream.streaming.star_schema import write_concurrently

LIVE_COLUMNS = [c for c in DEDUP_COLUMNS if c not in ("topic_partition", "topic_offset")]
#: Live rows with their place in the order of arrival.
LOG_COLUMNS = LIVE_COLUMNS + ARRIVAL_ORDER
KPI_FIELDS = ["city", "total_amount", "payment_status", "order_status"]
KPI_ORDERS = "order_id string, city string, total_amount double, payment_status string, order_status string, known boolean"
SNAPSHOT = (
    "city string, exact decimal(38,10), plain double, beyond bigint, amounts bigint, "
    "failed_payments bigint, cancelled_orders bigint, orders bigint"
)
#: Records of a micro-batch for which a date gets one more task that writes it.
SHARE = 250_000
COMPACTIONS = "version string, last_batch bigint"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


# --- live orders -------------------------------------------------------------------

def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("order_date", utc_date(F.col("event_time")))


def live_batch_writer(out_root: str):
    """The foreachBatch function of the live orders stream."""
    root = out_root.rstrip("/")

    def write_table(rows: DataFrame, table: str, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy("order_date") if table == "live" else writer).parquet(f"{root}/{table}/batch_id={batch_id}")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            shares = classified.count() // SHARE + 1
            firsts = _dated(first_per_order(lenient_from_classified(classified), LOG_COLUMNS))
            outputs = {
                # few files per date, although every task holds orders of most dates; a large micro-batch parts its dates
                "live": firsts.repartition("order_date", F.pmod(F.xxhash64("order_id"), F.lit(shares))),
                "rejects": rejects_from_classified(classified),
            }
            write_concurrently(outputs, lambda rows, table: write_table(rows, table, batch_id))
        finally:
            classified.unpersist()

    return write


def start_live_orders(
    topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Start the stream into the live orders table; ``available_now`` drains what is there and stops."""
    return _start(topic.writeStream.foreachBatch(live_batch_writer(out_root)), checkpoint, available_now, processing_time)


def _read_records(spark: SparkSession, path: str, columns: list[str], partitions: str) -> DataFrame:
    """Classified records under ``path``; none when nothing has been written there."""
    empty = classify_records(spark.createDataFrame([], ORDER_MESSAGES)).select(*columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in empty.schema)
    schema = f"{fields}, {partitions}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _last_compaction(spark: SparkSession, root: str) -> tuple[str, int] | None:
    if not path_exists(spark, f"{root}/compactions"):
        return None
    return spark.read.schema(COMPACTIONS).json(f"{root}/compactions").orderBy(F.desc("last_batch"), "version").first()


def _first_versions(spark: SparkSession, out_root: str) -> DataFrame:
    """The winning record of each order: the compacted table together with later micro-batches."""
    root = out_root.rstrip("/")
    log = _read_records(spark, f"{root}/live", LOG_COLUMNS, "batch_id bigint, order_date date")
    done = _last_compaction(spark, root)
    if done is None:
        return first_per_order(log, LOG_COLUMNS)
    later = log.filter(F.col("batch_id") > done["last_batch"]).select(*LOG_COLUMNS)
    return first_per_order(later.unionByName(_compacted(spark, root, done["version"]).select(*LOG_COLUMNS)), LOG_COLUMNS)


def _compacted(spark: SparkSession, root: str, version: str) -> DataFrame:
    return _read_records(spark, f"{root}/compacted/version={version}", LOG_COLUMNS, "order_date date")


def read_live(spark: SparkSession, out_root: str) -> DataFrame:
    """The live orders table: one row per order_id across all batches."""
    return _first_versions(spark, out_root).select(*LIVE_COLUMNS)


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_records(spark, f"{out_root.rstrip('/')}/rejects", REJECT_COLUMNS, "batch_id bigint").select(*REJECT_COLUMNS)


def compact_live_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """Rewrite the live orders as one set of files per order date, one row per order; returns them.

    The new version counts once its line in ``compactions`` is written, so a stop
    before that changes nothing. The stream may go on meanwhile: readers add the
    micro-batches that came after. Merged files are left for readers still at work;
    every ``live/batch_id=N`` up to ``last_batch`` and every older version can go
    when these have finished. Without new micro-batches nothing is written.
    """
    root = out_root.rstrip("/")
    done, last = _last_compaction(spark, root), last_finished(spark, f"{root}/live", "batch_id")
    if last is not None and (done is None or done["last_batch"] < last):
        version = f"{last}-{uuid.uuid4().hex[:8]}"
        # a date gets few files, and a large one is written by several tasks
        rows = _dated(_first_versions(spark, root)).hint("rebalance", "order_date")
        rows.write.partitionBy("order_date").parquet(f"{root}/compacted/version={version}")
        spark.createDataFrame([(version, last)], COMPACTIONS).coalesce(1).write.mode("append").json(f"{root}/compactions")
        done = {"version": version}
    rows = _compacted(spark, root, done["version"]) if done else _dated(_first_versions(spark, root))
    return rows.select("order_date", *LIVE_COLUMNS)


# --- running KPIs -------------------------------------------------------------------

def changed_orders(topic: DataFrame, fields: list[str] = KPI_FIELDS) -> DataFrame:
    """``fields`` of orders whose winning record came with the current micro-batch; ``known`` if they had another before.

    Within a micro-batch ``current_timestamp`` is one fixed time, also when the batch is replayed.
    """
    now = F.current_timestamp()
    version = F.struct(*ARRIVAL_ORDER, now.alias("received"), *(f for f in fields if f not in ARRIVAL_ORDER))
    records = lenient_from_classified(classify_records(topic)).select("order_id", version.alias("version"))
    orders = records.groupBy("order_id").agg(
        F.min("version").alias("first"), F.min("version.received").alias("since"), F.max("version.received").alias("until")
    )
    known = (F.col("since") != now) | (F.col("until") != now)
    return orders.filter(F.col("first.received") == now).select(
        "order_id", *[F.col(f"first.{f}").alias(f) for f in fields], known.alias("known")
    )


def kpi_parts(orders: DataFrame, sign: int) -> DataFrame:
    """City totals of ``orders`` in a form that adds up; ``sign`` -1 takes them out again."""
    amount = F.col("total_amount")
    fits = amount.try_cast(EXACT)
    one = F.lit(sign).cast("long")

    def times(condition: F.Column) -> F.Column:
        return F.count_if(condition) * one

    return orders.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.try_sum(F.coalesce(fits if sign > 0 else -fits, F.lit(0).cast(EXACT))).alias("exact"),
        F.sum(F.coalesce(amount * sign, F.lit(0.0))).alias("plain"),
        times(amount.isNotNull() & fits.isNull()).alias("beyond"),
        times(amount.isNotNull()).alias("amounts"),
        times(failed()).alias("failed_payments"),
        times(cancelled()).alias("cancelled_orders"),
        times(F.lit(True)).alias("orders"),
    )


def add_parts(parts: DataFrame) -> DataFrame:
    """One row per city; an exact sum that the decimal can't hold is null from then on."""
    exact = F.when(F.count_if(F.col("exact").isNull()) == 0, F.try_sum("exact"))
    return parts.groupBy("city").agg(
        exact.alias("exact"), *[F.sum(c).alias(c) for c in ("plain", "beyond", "amounts", "failed_payments", "cancelled_orders", "orders")]
    )


def kpi_batch_writer(out_root: str):
    """The foreachBatch function that brings the city KPIs up to date with :func:`changed_orders`."""
    root = out_root.rstrip("/")

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{root}/kpi_orders/batch_id={batch_id}")
        log = spark.read.schema(f"{KPI_ORDERS}, batch_id bigint").parquet(f"{root}/kpi_orders")
        new = log.filter(F.col("batch_id") == batch_id)
        parts = kpi_parts(new, 1)
        replaced = new.filter("known").select("order_id")
        if not replaced.isEmpty():  # rare: a record that arrived before one of an earlier micro-batch
            former = log.filter(F.col("batch_id") < batch_id).join(replaced, "order_id", "left_semi").groupBy("order_id").agg(
                F.max_by(F.struct(*KPI_FIELDS), "batch_id").alias("former")
            )
            parts = parts.unionByName(kpi_parts(former.select("former.*"), -1))
        if batch_id > 0:
            parts = parts.unionByName(spark.read.schema(SNAPSHOT).parquet(f"{root}/kpi_snapshots/batch_id={batch_id - 1}"))
        add_parts(parts).write.mode("overwrite").parquet(f"{root}/kpi_snapshots/batch_id={batch_id}")

    return write


def start_running_kpis(
    topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Start the stream of city KPIs: a complete result after every micro-batch, kept across restarts.

    State is kept in RocksDB unless the session names another provider.
    """
    conf = topic.sparkSession.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = changed_orders(topic).writeStream.outputMode("update").foreachBatch(kpi_batch_writer(out_root))
    return _start(writer, checkpoint, available_now, processing_time)


def read_running_kpis(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest complete city KPI snapshot."""
    path = f"{out_root.rstrip('/')}/kpi_snapshots"
    last = last_finished(spark, path, "batch_id")
    latest = spark.createDataFrame([], SNAPSHOT) if last is None else spark.read.schema(SNAPSHOT).parquet(f"{path}/batch_id={last}")
    revenue = F.coalesce(F.when(F.col("beyond") == 0, F.col("exact").cast("double")), F.col("plain"))
    return latest.filter("orders > 0").select(
        "city", revenue.alias("revenue"), F.when(F.col("amounts") > 0, revenue / F.col("amounts")).alias("avg_order_value"),
        "failed_payments", "cancelled_orders",
    )


# Reference SQL (DuckDB, raw tables as views): the final live orders table, and its compacted form.
LIVE_ORDERS_SQL = f"WITH {oracle.LENIENT} SELECT {', '.join(LIVE_COLUMNS)} FROM dedup"
COMPACTED_ORDERS_SQL = f"WITH {oracle.LENIENT} SELECT CAST(event_time AS DATE) AS order_date, {', '.join(LIVE_COLUMNS)} FROM dedup"
