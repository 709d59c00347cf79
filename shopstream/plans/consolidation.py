"""Merging full archive snapshots, which overlap, into one archive that holds each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.orders import ORDER_FIELDS, null_nan_money, parse_order_columns
from shopstream.functions.time import event_time, utc_date
from shopstream.operators.archive import invalid_archive_files, snapshot_stamp, with_documents
from shopstream.plans.archive import FILES_PER_DAY
from shopstream.plans.io import written

MANIFEST_SCHEMA = "day date, record_count bigint, copies_left_out bigint, archived_at timestamp, min_ts timestamp, max_ts timestamp"


def latest_copies(files: DataFrame) -> DataFrame:
    """One document per order in the readable files, with the number of its copies.

    Documents are copies of one order when they share an order id, or when they have none
    and all their other fields are equal. The latest snapshot's copy counts.
    """
    documents = with_documents(files).select("file_name", snapshot_stamp(F.col("file_name")).alias("snapshot_at"), F.posexplode("docs").alias("position", "doc"))
    place = ["file_name", "snapshot_at", "position", "doc"]
    orders = null_nan_money(parse_order_columns(documents, "doc", place))
    latest_first = F.struct(F.col("snapshot_at").isNull(), -F.unix_micros("snapshot_at"), "file_name", "position")
    unnamed = F.when(F.col("order_id").isNull(), F.struct(*ORDER_FIELDS[1:]))
    kept = orders.groupBy("order_id", unnamed.alias("unnamed")).agg(
        F.min_by(F.struct("doc", "order_timestamp", "snapshot_at"), latest_first).alias("kept"), F.count(F.lit(1)).alias("copies"))
    timed = kept.select("kept.*", "copies").withColumn("event_time", event_time(F.col("order_timestamp")))
    return timed.select("doc", "snapshot_at", "copies", "event_time", utc_date(F.col("event_time")).alias("day"))


def consolidate_archives(files: DataFrame, out: str) -> DataFrame:
    """Write the archive to the new folder ``out`` and return its manifest, one row per day.

    ``orders/day=<d>/`` holds the documents whole, one per line; ``unreadable/`` names the
    files that could not be read; ``manifest/`` comes last, so an archive without it
    is one that stopped. The snapshots stay as they are.
    """
    spark = files.sparkSession
    kept = written(latest_copies(files), "latest-copies")
    # raw line breaks in JSON are white space between its parts
    lines = kept.select(F.translate("doc", "\r\n", "  ").alias("doc"), "day")
    lines.repartition("day", F.pmod(F.xxhash64("doc"), F.lit(FILES_PER_DAY))).write.partitionBy("day").text(f"{out}/orders")
    invalid_archive_files(files).select("file_name").write.json(f"{out}/unreadable")
    kept.groupBy("day").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(F.col("copies") - 1).alias("copies_left_out"), F.max("snapshot_at").alias("archived_at"),
        F.min("event_time").alias("min_ts"), F.max("event_time").alias("max_ts"),
    ).write.parquet(f"{out}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/manifest")


# Reference SQL (DuckDB, raw tables as views) stating the manifest.
_OTHERS = ", ".join(ORDER_FIELDS[1:])
CONSOLIDATED_DAYS_SQL = f"""WITH {oracle.ARCHIVE},
c AS (
  SELECT *, {oracle.event_time('order_timestamp')} AS ts, row_number() OVER w AS k, count(*) OVER (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN ({_OTHERS}) END) AS n
  FROM archive_docs WINDOW w AS (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN ({_OTHERS}) END
    ORDER BY snapshot_at DESC NULLS LAST, file_name, position))
SELECT CAST(ts AS DATE) AS day, count(*) AS record_count, CAST(sum(n - 1) AS BIGINT) AS copies_left_out, max(snapshot_at) AS archived_at,
  min(ts) AS min_ts, max(ts) AS max_ts FROM c WHERE k = 1 GROUP BY ALL"""
