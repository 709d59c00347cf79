"""Restarting a stopped consumer group from its committed offsets.

The group's resume position per partition is its latest commit; records at
or above it are read (a re-fetched record counts once), orders the live
store lacks are inserted, and the new positions are committed, so a second
run reads nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.operators.archive import store_order_ids
from shopstream.operators.offsets import partition_extents, resume_positions
from shopstream.operators.parse import classify_records, first_per_order, lenient_from_classified
from shopstream.plans.io import read_parquet_or_none
from shopstream.sources.tables import OFFSET_COMMITS

INSERTED_COLUMNS = ["order_id", "topic_partition", "topic_offset", "broker_ts", "payload"]
DEFAULT_GROUP = "orders-live-consumer"


def records_after_commits(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records at or above the group's resume position, each fetched record once."""
    positions = (
        resume_positions(commits.filter(F.col("group_id") == group_id))
        .select("topic", "topic_partition", "committed_offset")
    )
    starts = partition_extents(messages).join(positions, ["topic", "topic_partition"], "left").select(
        "topic", "topic_partition",
        F.coalesce("committed_offset", "start_offset").alias("resume_offset"),
    )
    # One row per topic partition. As literals the positions reach the scan, which then
    # skips the payloads of row groups that were read before.
    unread = [
        (F.col("topic") == r["topic"]) & (F.col("topic_partition") == r["topic_partition"])
        & (F.col("topic_offset") >= r["resume_offset"])
        for r in starts.collect()
    ] or [F.lit(False)]
    while len(unread) > 1:  # in pairs, so that the condition stays shallow
        unread = [reduce(or_, unread[i : i + 2]) for i in range(0, len(unread), 2)]
    return messages.filter(unread[0]).dropDuplicates(["topic", "topic_partition", "topic_offset"])


def stream_resume(
    messages: DataFrame,
    commits: DataFrame,
    store: DataFrame,
    out_root: str,
    group_id: str = DEFAULT_GROUP,
) -> DataFrame:
    """Insert the orders that arrived after the group's commits; commit new positions.

    Earlier runs' inserts and commits under ``out_root`` are taken into
    account, so running again after a complete run inserts nothing.
    """
    spark = messages.sparkSession
    root = out_root.rstrip("/")
    own_commits = read_parquet_or_none(spark, f"{root}/commits", OFFSET_COMMITS)
    all_commits = commits if own_commits is None else commits.unionByName(own_commits)
    earlier = read_parquet_or_none(spark, f"{root}/inserted")

    read = records_after_commits(messages, all_commits, group_id)
    read = read.persist()
    try:
        lenient = lenient_from_classified(classify_records(read))
        known = store_order_ids(store).filter(F.col("order_id").isNotNull()).select("order_id")
        if earlier is not None:
            known = known.unionByName(earlier.select("order_id"))
        inserted = first_per_order(lenient, INSERTED_COLUMNS).join(known, "order_id", "left_anti")
        run = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
        inserted.write.mode("errorifexists").parquet(f"{root}/inserted/run={run}")

        next_commit_id = all_commits.agg(F.max("commit_id")).first()[0] or 0
        new_positions = read.groupBy("topic", "topic_partition").agg(
            (F.max("topic_offset") + 1).alias("committed_offset")
        )
        new_commits = new_positions.select(
            (F.lit(next_commit_id) + F.row_number().over(Window.orderBy("topic", "topic_partition"))).cast("long").alias("commit_id"),
            F.lit(group_id).alias("group_id"),
            "topic",
            F.col("topic_partition").cast("int"),
            F.col("committed_offset").cast("long"),
            F.current_timestamp().alias("committed_at"),
        )
        new_commits.write.mode("append").parquet(f"{root}/commits")
    finally:
        read.unpersist()
    return spark.read.parquet(f"{root}/inserted/run={run}").select(*INSERTED_COLUMNS)


# Reference SQL (DuckDB, raw tables as views): a first run for the default group.
RESUMED_INSERTS_SQL = f"""WITH {oracle.LENIENT},
pos AS (SELECT topic_partition, arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset
        FROM offset_commits WHERE group_id = '{DEFAULT_GROUP}' GROUP BY topic_partition),
ext AS (SELECT topic_partition, min(topic_offset) AS start_offset FROM order_messages GROUP BY topic_partition),
stored AS (SELECT DISTINCT json_extract_string(doc, '$.order_id') AS order_id FROM live_store
           WHERE json_type(doc, '$.order_id') = 'VARCHAR'),
cand AS (
  SELECT l.* FROM lenient l JOIN ext USING (topic_partition) LEFT JOIN pos USING (topic_partition)
  WHERE l.topic_offset >= coalesce(pos.committed_offset, ext.start_offset)
    AND l.order_id NOT IN (SELECT order_id FROM stored)
)
SELECT order_id, topic_partition, topic_offset, broker_ts, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, topic_offset) AS rn FROM cand
) WHERE rn = 1"""
