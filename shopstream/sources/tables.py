"""Explicit-schema readers of the raw order-feed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder. Schemas are given explicitly so that an empty table still has the
right columns and no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.session import ensure_session

ORDER_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

LIVE_STORE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

SCHEMAS = {
    "order_messages": ORDER_MESSAGES,
    "live_store": LIVE_STORE,
    "archive_files": ARCHIVE_FILES,
    "offset_commits": OFFSET_COMMITS,
    "product_catalog": PRODUCT_CATALOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its explicit schema."""
    ensure_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def order_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_messages")


def live_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_store")


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_files")


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")
