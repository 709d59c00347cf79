"""Small filesystem helpers for jobs that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.session import work_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) filesystem."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def last_finished(spark: SparkSession, path: str, partition: str) -> int | None:
    """The greatest N whose folder ``<path>/<partition>=N`` was written to its end; None when there is none."""
    if not path_exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    numbers = sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{partition}=")), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{path}/{partition}={n}/_SUCCESS")), None)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``; running it twice leaves one copy."""
    df.write.mode("overwrite").format(fmt).save(path)


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint directory and read back.

    For rows that several later steps read: they are computed once, and a lost executor
    costs no more than its own tasks.
    """
    path = work_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
