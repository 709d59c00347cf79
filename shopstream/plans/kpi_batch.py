"""The scheduled KPI job: the whole fact table, city KPIs in SQL, overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.kpi import KPI_CITY_SQL
from shopstream.plans.io import overwrite_table
from shopstream.streaming.star_schema import read_fact


def kpi_city_batch(spark: SparkSession, star_root: str, out_root: str) -> DataFrame:
    """Read the streamed fact with its explicit schema, run the KPI SQL, overwrite ``kpi_city``.

    Running it twice leaves one copy of the result.
    """
    fact = read_fact(spark, star_root)
    kpis = spark.sql(KPI_CITY_SQL.replace("FROM orders", "FROM {orders}"), orders=fact)
    target = f"{out_root.rstrip('/')}/kpi_city"
    overwrite_table(kpis, target)
    return spark.read.parquet(target)
