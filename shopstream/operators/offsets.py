"""Consumer-group positions on the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.plans.io import written

GROUP_PARTITION = ["group_id", "topic", "topic_partition"]


def resume_positions(commits: DataFrame) -> DataFrame:
    """Where each group resumes in each partition: its latest commit.

    The latest commit is by ``committed_at`` (ties: larger ``commit_id``), even
    when an earlier commit held a higher offset (a rewind after a rebalance).
    """
    latest = F.max_by(
        F.struct("committed_offset", "committed_at"), F.struct("committed_at", "commit_id")
    )
    return commits.groupBy(*GROUP_PARTITION).agg(
        latest.alias("_c"), F.count(F.lit(1)).alias("commits")
    ).select(*GROUP_PARTITION, "_c.committed_offset", "_c.committed_at", "commits")


def partition_extents(messages: DataFrame) -> DataFrame:
    """Smallest offset and end offset (largest + 1) of each topic partition."""
    return messages.groupBy("topic", "topic_partition").agg(
        F.min("topic_offset").alias("start_offset"),
        (F.max("topic_offset") + 1).alias("end_offset"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition of its topic.

    Every group is paired with every partition, also of topics it never
    committed on; such a partition counts from its smallest offset.
    """
    positions = resume_positions(commits)
    groups = commits.agg(F.collect_set("group_id")).scalar()  # the few group names
    pairs = partition_extents(messages).withColumn("group_id", F.explode(groups))
    joined = pairs.join(
        positions.select(*GROUP_PARTITION, "committed_offset"), GROUP_PARTITION, "left"
    )
    return joined.select(
        *GROUP_PARTITION,
        "end_offset",
        "committed_offset",
        (F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.col("start_offset"))).alias("lag"),
    )


#: Offsets that one join key covers: a record meets only the commits that reach its bin.
OFFSETS_A_BIN = 1 << 16


def first_coverage(commits: DataFrame, extents: DataFrame) -> DataFrame:
    """Which offsets each commit was the first of its group to cover, from ``low`` up to ``high``, excluded.

    A commit that repeats or rewinds an offset covers nothing new. Ranges of a group don't
    overlap, and they end where the partition's records do.
    """
    earlier = Window.partitionBy(*GROUP_PARTITION).orderBy("committed_at", "commit_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = commits.withColumn("reached", F.max("committed_offset").over(earlier)).join(extents, ["topic", "topic_partition"])
    ranges = reached.select(
        *GROUP_PARTITION, "committed_at",
        F.greatest("reached", "start_offset").alias("low"), F.least("committed_offset", "end_offset").alias("high"))
    return ranges.where("low < high")


def processing_delay(messages: DataFrame, commits: DataFrame, share: int = 95, bin_size: int = OFFSETS_A_BIN) -> DataFrame:
    """How long the records of each hour waited until each group had committed them.

    Records are joined with the ranges of :func:`first_coverage` by bins of offsets, never
    with all commits. The ``share`` percentile is exact: whole seconds are counted first,
    then only the second that holds it is looked at by microseconds, so no task sorts the
    records of an hour.
    """
    records = written(messages.groupBy("topic", "topic_partition", "topic_offset").agg(F.min("broker_ts").alias("broker_ts")), "record-times")
    ranges = first_coverage(commits, partition_extents(records))
    bins = F.sequence(F.expr(f"low DIV {bin_size}"), F.expr(f"(high - 1) DIV {bin_size}"))
    covered = records.withColumn("bin", F.expr(f"topic_offset DIV {bin_size}")).join(
        ranges.withColumn("bin", F.explode(bins)), ["topic", "topic_partition", "bin"]
    ).where("topic_offset >= low AND topic_offset < high")
    wait = (F.unix_micros("committed_at") - F.unix_micros("broker_ts")).alias("wait")
    waits = written(covered.select("group_id", F.date_trunc("hour", "broker_ts").alias("hour"), wait).groupBy("group_id", "hour", "wait").agg(
        F.count(F.lit(1)).alias("n")), "record-waits").withColumn("second", F.floor(F.col("wait") / 1_000_000))

    hour = Window.partitionBy("group_id", "hour")
    seconds = waits.groupBy("group_id", "hour", "second").agg(F.sum("n").alias("held")).withColumns({
        "upto": F.sum("held").over(hour.orderBy("second")), "wanted": F.ceil(F.sum("held").over(hour) * share / 100)})
    held = seconds.where("upto >= wanted AND upto - held < wanted").select("group_id", "hour", "second", (F.col("wanted") - F.col("upto") + F.col("held")).alias("rank"))
    inside = waits.join(held, ["group_id", "hour", "second"]).withColumn("upto", F.sum("n").over(hour.orderBy("wait")))
    percentile = inside.where("upto >= rank").groupBy("group_id", "hour").agg(F.min("wait").alias("p95"))
    totals = waits.groupBy("group_id", "hour").agg(
        F.sum("n").alias("processed"), F.sum(F.col("wait").cast("decimal(38,0)") * F.col("n")).alias("total"), F.max("wait").alias("longest"))

    groups = commits.agg(F.collect_set("group_id")).scalar()  # the few group names
    hours = records.groupBy(F.date_trunc("hour", "broker_ts").alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    found = hours.withColumn("group_id", F.explode(groups)).join(totals.join(percentile, ["group_id", "hour"]), ["group_id", "hour"], "left")
    return found.select(
        "group_id", "hour", "records", F.coalesce("processed", F.lit(0)).alias("processed"),
        (F.col("total").cast("double") / F.col("processed") / 1e6).alias("avg_wait_seconds"),
        (F.col("p95") / 1e6).alias("p95_wait_seconds"), (F.col("longest") / 1e6).alias("max_wait_seconds"))


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
_POSITIONS = """
positions AS (
  SELECT group_id, topic, topic_partition,
    arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset,
    timezone('UTC', arg_max(committed_at, (committed_at, commit_id))) AS committed_at,
    CAST(count(*) AS BIGINT) AS commits
  FROM offset_commits GROUP BY group_id, topic, topic_partition
)"""
RESUME_POSITIONS_SQL = f"WITH {_POSITIONS} SELECT * FROM positions"
CONSUMER_LAG_SQL = f"""WITH {_POSITIONS},
ext AS (SELECT topic, topic_partition, min(topic_offset) AS start_offset, max(topic_offset) + 1 AS end_offset
        FROM order_messages GROUP BY topic, topic_partition),
groups AS (SELECT DISTINCT group_id FROM offset_commits)
SELECT g.group_id, e.topic, e.topic_partition, e.end_offset, p.committed_offset,
  e.end_offset - coalesce(p.committed_offset, e.start_offset) AS lag
FROM ext e CROSS JOIN groups g
LEFT JOIN positions p ON p.group_id = g.group_id AND p.topic = e.topic AND p.topic_partition = e.topic_partition"""

PROCESSING_DELAY_SQL = """WITH records AS (
  SELECT topic, topic_partition, topic_offset, min(broker_ts) AS broker_ts FROM order_messages
  GROUP BY topic, topic_partition, topic_offset),
waits AS (
  SELECT g.group_id, timezone('UTC', date_trunc('hour', r.broker_ts)) AS hour,
    (SELECT min(epoch_us(c.committed_at)) FROM offset_commits c WHERE c.group_id = g.group_id AND c.topic = r.topic
      AND c.topic_partition = r.topic_partition AND c.committed_offset > r.topic_offset) - epoch_us(r.broker_ts) AS wait
  FROM records r CROSS JOIN (SELECT DISTINCT group_id FROM offset_commits) g)
SELECT group_id, hour, CAST(count(*) AS BIGINT) AS records, CAST(count(wait) AS BIGINT) AS processed,
  avg(wait) / 1e6 AS avg_wait_seconds, quantile_disc(wait, 0.95) / 1e6 AS p95_wait_seconds, max(wait) / 1e6 AS max_wait_seconds
FROM waits GROUP BY group_id, hour"""
