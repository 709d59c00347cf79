"""Shards by jump consistent hashing, and gapless row numbers within each shard.

A key walks through ever larger shard numbers; from shard ``b`` it jumps to
``floor((b + 1) / r)``, where the key and ``b`` alone decide the random number
``r``. The last stop below the number of shards is its shard. With one more shard
a walk is the same but for a jump that lands exactly on the new one, so only that
shard gains rows, and no table of ranges or ring positions exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs per shard that are numbered on their own before their numbers are joined up.
RUNS = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """``struct(shard, grown_shard)`` of a key: among ``shards``, and among one more."""
    def jump(walk: Column, _: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, walk["next"]), 11) + 1) / F.lit(2.0**53)
        onward = F.struct(walk["next"].alias("at"), F.floor((walk["next"] + 1) / chance).cast("long").alias("next"))
        return F.when(walk["next"] < shards, onward).otherwise(walk)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda walk: F.struct(
        walk["at"].cast("int").alias("shard"),
        F.when(walk["next"] == shards, F.lit(shards)).otherwise(walk["at"]).cast("int").alias("grown_shard")))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` and ``slot``, their place in the shard from 0.

    Slots have no gaps. Null keys share a shard, and rows with equal keys get
    neighbouring slots in no set order. Columns of these names are replaced.
    Each shard is numbered in 1,024 runs side by side, so no task sorts a shard.
    """
    placed = (
        rows.drop("shard", "grown_shard", "slot").withColumn("_walk", jump_hash(F.col(key), shards))
        .select("*", "_walk.shard", "_walk.grown_shard", F.pmod(F.xxhash64(F.lit("run"), F.col(key)), F.lit(RUNS)).alias("_run")).drop("_walk")
    )
    # at most shards * RUNS rows of three numbers
    sizes = placed.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    starts = sizes.selectExpr(
        "shard", "_run", "coalesce(sum(_n) over (partition by shard order by _run rows between unbounded preceding and 1 preceding), 0) as _start")
    return placed.selectExpr("*", f"row_number() over (partition by shard, _run order by `{key}`) - 1 as _place").join(
        F.broadcast(starts), ["shard", "_run"]).withColumn("slot", F.col("_start") + F.col("_place")).drop("_run", "_start", "_place")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet in one folder per shard under ``path``."""
    rows.drop("shard").withColumn("shard", jump_hash(F.col(key), shards)["shard"]).write.partitionBy("shard").parquet(path)
