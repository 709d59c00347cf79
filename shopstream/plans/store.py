"""Merging topic orders into the live store (insert if absent, never replace), and restoring a lost one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.orders import ORDER_FIELDS
from shopstream.operators.archive import archive_documents, invalid_archive_files, store_order_ids
from shopstream.operators.parse import (
    classify_records,
    first_per_order,
    lenient_from_classified,
    parse_lenient,
    rejects_from_classified,
)

MERGED_COLUMNS = ["doc_id", "order_id", "source", "inserted_at", "payload"]


def new_doc_id(inserted_at: F.Column, order_id: F.Column) -> F.Column:
    """A 24-hex document id: the insert second, then 16 hex digits of the order_id hash.

    Deterministic, so merging the same records twice gives the same ids.
    """
    seconds = F.lpad(F.lower(F.hex(F.unix_seconds(inserted_at))), 8, "0")
    return F.concat(seconds, F.substring(F.sha2(order_id, 256), 1, 16))


def merge_candidates(store: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(existing documents, new documents, rejected records) of a merge."""
    classified = classify_records(messages)
    lenient = lenient_from_classified(classified)
    stored = store_order_ids(store, ("doc_id", "inserted_at", "doc"))
    stored_ids = stored.filter(F.col("order_id").isNotNull()).select("order_id")
    first = first_per_order(lenient, ["order_id", "broker_ts", "topic_partition", "topic_offset", "payload"])
    fresh = first.join(stored_ids, "order_id", "left_anti")
    new_docs = fresh.select(
        new_doc_id(F.col("broker_ts"), F.col("order_id")).alias("doc_id"),
        "order_id",
        F.lit("topic").alias("source"),
        F.col("broker_ts").alias("inserted_at"),
        "payload",
    )
    existing = stored.select(
        "doc_id", "order_id", F.lit("store").alias("source"), "inserted_at", F.col("doc").alias("payload")
    )
    return existing, new_docs, rejects_from_classified(classified)


def live_store_merge(store: DataFrame, messages: DataFrame, out_root: str) -> DataFrame:
    """Write the merged store and the rejected records; return the merged store.

    Stored documents are copied unchanged; a topic order is added only when
    no stored document has its order_id, the first record by arrival winning.
    """
    spark = store.sparkSession
    root = out_root.rstrip("/")
    existing, new_docs, rejects = merge_candidates(store, messages)
    existing.unionByName(new_docs).write.mode("overwrite").parquet(f"{root}/store")
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/store").select(*MERGED_COLUMNS)


def restored_orders(files: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per order found in the archive snapshots or on the topic.

    The latest snapshot's document wins over older ones (then the smallest file name
    and position), and any document over the topic, whose first record by arrival
    counts. Documents without an order_id are one order when all other fields are equal.
    """
    latest_first = F.coalesce(-F.unix_micros("snapshot_at"), F.lit(2**63 - 1))
    archived = archive_documents(files).select(
        *ORDER_FIELDS, F.struct(F.lit(0).alias("source"), latest_first.alias("time"), F.col("file_name").alias("file"),
                                F.col("position").alias("part"), F.lit(0).cast("long").alias("offset")).alias("rank"))
    sent = parse_lenient(messages).select(
        *ORDER_FIELDS, F.struct(F.lit(1).alias("source"), F.unix_micros("broker_ts").alias("time"), F.lit("").alias("file"),
                                F.col("topic_partition").alias("part"), F.col("topic_offset").alias("offset")).alias("rank"))
    unnamed = F.when(F.col("order_id").isNull(), F.struct(*ORDER_FIELDS[1:]))
    winners = archived.unionByName(sent).groupBy("order_id", unnamed.alias("unnamed")).agg(
        F.min("rank.source").alias("source"), F.min_by(F.struct(*ORDER_FIELDS[1:]), "rank").alias("first"))
    return winners.select(F.when(F.col("source") == 0, "archive").otherwise("topic").alias("source"), "order_id", "first.*")


def live_store_restore(files: DataFrame, messages: DataFrame, out_root: str) -> DataFrame:
    """Write the restored orders and the names of unreadable archive files; return the orders."""
    root = out_root.rstrip("/")
    invalid_archive_files(files).select("file_name").write.mode("overwrite").parquet(f"{root}/unreadable")
    orders = restored_orders(files, messages)
    orders.write.mode("overwrite").parquet(f"{root}/store")
    return files.sparkSession.read.schema(orders.schema).parquet(f"{root}/store")


# Reference SQL (DuckDB, raw tables as views) stating what the restored store holds.
_FIELDS = ", ".join(ORDER_FIELDS)
RESTORED_ORDERS_SQL = f"""WITH {oracle.LENIENT}, {oracle.ARCHIVE},
newest AS (SELECT {_FIELDS} FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY snapshot_at DESC NULLS LAST, file_name, position) AS rn FROM archive_docs WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT 'archive' AS source, * FROM newest
UNION ALL SELECT DISTINCT 'archive' AS source, {_FIELDS} FROM archive_docs WHERE order_id IS NULL
UNION ALL SELECT 'topic' AS source, {_FIELDS} FROM dedup WHERE order_id NOT IN (SELECT order_id FROM newest)"""
