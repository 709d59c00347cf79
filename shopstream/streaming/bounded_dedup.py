"""Deduplicates the order stream with a memory that stops growing.

A record is dropped if one of the same order was kept shortly before it. What was kept is
the output itself, so the memory is the part of it that is recent enough: each micro-batch
reads only records kept since its first arrival less the length of the memory. Orders sent
again later are let in again and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.parse import ARRIVAL_ORDER, first_per_order, parse_lenient
from shopstream.plans.io import read_parquet_or_none

MEMORY_SECONDS = 3600
KEPT = "order_id string, topic_partition int, topic_offset bigint, broker_ts timestamp"


def dedup_batch_writer(out_root: str, memory_seconds: int = MEMORY_SECONDS):
    """The foreachBatch function that appends a micro-batch's new orders to ``kept``.

    The first record of an order in the micro-batch stands for all of them.
    """
    path = f"{out_root.rstrip('/')}/kept"

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_order(parse_lenient(batch), ["order_id", *ARRIVAL_ORDER]).persist()
        try:
            begin = firsts.agg(F.min("broker_ts")).first()[0]
            kept = read_parquet_or_none(batch.sparkSession, path)
            if kept is not None and begin is not None:
                since = F.lit(begin) - F.make_dt_interval(secs=F.lit(memory_seconds))
                recent = kept.where((F.col("batch_id") < batch_id) & (F.col("broker_ts") >= since)).select("order_id", F.col("broker_ts").alias("known"))
                age = F.unix_micros("broker_ts") - F.unix_micros("known")
                new = firsts.join(recent.groupBy("order_id").agg(F.max("known").alias("known")), "order_id", "left").where(
                    F.col("known").isNull() | (age > memory_seconds * 1_000_000))
            else:
                new = firsts
            new.select("order_id", "topic_partition", "topic_offset", "broker_ts").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            firsts.unpersist()

    return write


def start_bounded_dedup(
    topic: DataFrame, out_root: str, checkpoint: str, memory_seconds: int = MEMORY_SECONDS, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``topic`` must arrive in order, as a broker's partitions do."""
    writer = topic.writeStream.foreachBatch(dedup_batch_writer(out_root, memory_seconds)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_kept(spark: SparkSession, out_root: str) -> DataFrame:
    """Every kept record; ``readmitted`` unless it is the first of its order."""
    kept = spark.read.schema(f"{KEPT}, batch_id bigint").parquet(f"{out_root.rstrip('/')}/kept")
    arrival = Window.partitionBy("order_id").orderBy(*ARRIVAL_ORDER)
    return kept.select("order_id", "topic_partition", "topic_offset", "broker_ts", (F.row_number().over(arrival) > 1).alias("readmitted"))
