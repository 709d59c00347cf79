"""Reading the corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import ensure_session, work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    ensure_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no more than its
    own tasks, and adaptive execution sees plain scans whose skewed join
    partitions it can split.
    """
    spark = ensure_session(df.sparkSession)
    path = work_dir(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
