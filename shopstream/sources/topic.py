"""The order topic as a stream.

On a cluster the topic is read from the broker (``format("kafka")``); offline,
a folder of topic-dump Parquet files with the ``order_messages`` columns is
read as a file stream. Both give the same columns: topic, topic_partition,
topic_offset, broker_ts and value.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import ensure_session
from shopstream.sources.tables import ORDER_MESSAGES


def topic_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a folder (or glob of folders) of topic-dump Parquet files, oldest file first."""
    ensure_session(spark)
    reader = spark.readStream.schema(ORDER_MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a broker topic from the earliest offset (needs the Kafka connector)."""
    ensure_session(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def topic_parts(messages: DataFrame, folder: str, parts: int) -> Iterator[str]:
    """Write a topic dump in ``parts`` parts in arrival order, each when it is asked for.

    A part holds a broker-time slice of every partition, written by all tasks that read
    it to ``<folder>/chunk-NNNNN/``. A stream over ``<folder>/*`` that runs after each part
    takes the topic in order, one part per micro-batch. Records without a time are in the
    first part.
    """
    bounds = messages.agg(
        F.min(F.unix_micros("broker_ts")).alias("lo"), F.max(F.unix_micros("broker_ts")).alias("hi")
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    span = max(1, (hi - lo + 1)) if lo is not None else 1
    part = F.floor((F.unix_micros("broker_ts") - F.lit(lo or 0)) * F.lit(parts) / F.lit(span))
    tagged = messages.withColumn("_part", F.coalesce(part, F.lit(0)))
    for i in range(parts):
        path = f"{folder.rstrip('/')}/chunk-{i:05d}"
        tagged.filter(F.col("_part") == i).drop("_part").write.mode("errorifexists").parquet(path)
        yield path


def replay_topic_dump(messages: DataFrame, folder: str, chunks: int) -> list[str]:
    """Write all parts of :func:`topic_parts`; returns their folders.

    Where one task reads the dump, each part is one file, and a file stream with
    ``maxFilesPerTrigger=1`` replays them one per micro-batch.
    """
    return list(topic_parts(messages, folder, chunks))
