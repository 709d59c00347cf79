"""Streaming ETL from the order topic into a star schema.

Each micro-batch is parsed with the fixed schema, incomplete rows dropped,
and fanned out to five dimensions, the fact table and a per-batch city KPI
log. The batch is persisted once for the seven writes. Every table is
written to its own ``batch_id=N`` partition with overwrite, so a replayed
batch replaces its own output instead of appending twice; the checkpoint
makes a restart re-read nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.orders import FACT_FIELDS, ORDER_SCHEMA
from shopstream.operators import star
from shopstream.operators.kpi import kpi_columns
from shopstream.operators.parse import clean_orders

STAR_TABLES = ["dim_customers", "dim_products", "dim_time", "dim_location", "dim_payments", "fact_orders", "kpis"]

MEMBER_COLUMNS = [
    "dimension", "customer_id", "loyalty_tier", "product_id", "category", "order_timestamp", "date", "hour", "minute",
    "city", "country", "payment_type", "payment_status",
]

FACT_SCHEMA = T.StructType([ORDER_SCHEMA[f] for f in FACT_FIELDS])


def write_batch_partition(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")


def write_concurrently(jobs: dict[str, DataFrame], write) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(write, df, name) for name, df in jobs.items()]
        for f in futures:
            f.result()


def star_batch_writer(out_root: str):
    """The foreachBatch function writing one micro-batch into the star tables.

    The clean batch is parsed once and cached; the seven outputs only read
    the cache, so they run as concurrent jobs.
    """
    root = out_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = clean_orders(batch).persist()
        try:
            clean.count()
            outputs = {
                "dim_customers": star.dim_customers(clean),
                "dim_products": star.dim_products(clean),
                "dim_time": star.dim_time(clean),
                "dim_location": star.dim_location(clean),
                "dim_payments": star.dim_payments(clean),
                "fact_orders": clean.select(*FACT_FIELDS),
                "kpis": clean.groupBy("city").agg(*kpi_columns(), F.count(F.lit(1)).alias("order_count")),
            }
            write_concurrently(outputs, lambda df, table: write_batch_partition(df, root, table, batch_id))
        finally:
            clean.unpersist()

    return write


def start_star_schema(
    topic: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Start the streaming ETL; ``available_now`` drains what is there and stops."""
    writer = topic.writeStream.foreachBatch(star_batch_writer(out_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_star_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One star table across all micro-batches (with its batch_id column)."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}")


def create_star_views(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """Register the streamed tables as SQL views ``fact_orders`` and ``dim_*``; returns the dimensions.

    Every micro-batch appends its members, so a dimension table repeats them; its
    view holds each once, and a join with the fact keeps the fact's row count where
    the joined columns are the whole member.
    """
    read_fact(spark, out_root).createOrReplaceTempView("fact_orders")
    views = {}
    for table in STAR_TABLES[:5]:
        views[table] = read_star_table(spark, out_root, table).drop("batch_id").distinct()
        views[table].createOrReplaceTempView(table)
    return views


def star_members(views: dict[str, DataFrame]) -> DataFrame:
    """The members of all dimensions in one table, named in ``dimension``."""
    tagged = [view.select(F.lit(table.removeprefix("dim_")).alias("dimension"), "*") for table, view in views.items()]
    rows = tagged[0]
    for more in tagged[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.select(*MEMBER_COLUMNS)


def read_fact(spark: SparkSession, out_root: str) -> DataFrame:
    """The fact table written by the stream, read with its explicit schema."""
    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/fact_orders").select(*FACT_FIELDS)


def read_kpi_log(spark: SparkSession, out_root: str) -> DataFrame:
    """The per-batch city KPI log: one row per (micro-batch, city) of that batch alone.

    ``order_count`` makes batches mergeable: a city's overall mean order
    value is the sum of revenue over the sum of order counts.
    """
    log = spark.read.parquet(f"{out_root.rstrip('/')}/kpis")
    return log.select(
        F.col("batch_id").cast("long").alias("batch_id"), "city", "revenue", "avg_order_value",
        "failed_payments", "cancelled_orders", "order_count",
    )
