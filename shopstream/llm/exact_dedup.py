"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, that outlives the
session at its path. A batch is reduced to one row per digest, anti-joined with
the index by sort-merge, and what is new is appended. Only the batch is ever
shuffled, so the cost of a run follows the batch and one ordered read of the index.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

#: Buckets of a new index; choose about one for each 100 million texts, at least 16.
BUCKETS = 16


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """Name in this session of the digest index at ``path``, created there if there is none."""
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    place = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT, keep_batch STRING) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name


def deduplicate(documents: DataFrame, index: str, batch: str, doc_id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Add a batch to an index; one row per row of ``documents`` with what became of it.

    Texts are equal when their bytes are; null is the empty text. Of equal texts
    that the index lacks, the row with the largest id stays; texts that an earlier
    ``batch`` brought all go, and ``keep_id`` names the document that stayed then.
    Of rows that repeat both id and text, one stays. A row without an id stays only
    if all its equals lack one too. ``group_size`` counts the equal texts of this
    batch. Adding a batch again under its own name gives the same result,
    however its rows are divided into partitions then.
    """
    spark = documents.sparkSession
    rows = stored(documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "dedup-digests")
    groups = stored(rows.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")), "dedup-groups")
    fresh = groups.repartition(buckets, "text_sha256").hint("merge").join(spark.table(index), "text_sha256", "left_anti")
    fresh.select("text_sha256", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("keep_batch")).write.insertInto(index)
    settled = stored(groups.hint("merge").join(spark.table(index), "text_sha256"), "dedup-settled")
    return rows.join(settled, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("keep_batch") == batch) & (F.col("last.row") == F.col("row"))).alias("kept"), "text_sha256")
