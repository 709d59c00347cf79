"""Product and category views of clean orders against the product catalog.

The catalog is small and fixed in size, so it is broadcast after a size
check. Orders are aggregated per product first and joined to the catalog
afterwards, so the join sees one row per product instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.joins import broadcast_if_small
from shopstream.functions.money import exact_sum
from shopstream.operators.kpi import with_order_date


def catalog_categories(catalog: DataFrame) -> DataFrame:
    return broadcast_if_small(
        catalog.select("product_id", F.col("category").alias("catalog_category"))
    )


def category_performance(clean: DataFrame, catalog: DataFrame, min_revenue: float = 0.0) -> DataFrame:
    """Orders, units, revenue, discount and tax per catalog category.

    The order's own category is ignored; products without a catalog
    category form the null category. Categories below ``min_revenue`` are cut.
    """
    per_product = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        exact_sum(F.col("discount")).alias("discount"),
        exact_sum(F.col("tax")).alias("tax"),
    )
    return (
        per_product.join(catalog_categories(catalog), "product_id", "left")
        .groupBy(F.col("catalog_category").alias("category"))
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            exact_sum(F.col("revenue")).alias("revenue"),
            exact_sum(F.col("discount")).alias("discount"),
            exact_sum(F.col("tax")).alias("tax"),
        )
        .filter(F.col("revenue") >= F.lit(float(min_revenue)))
    )


def product_performance(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Demand per product against the catalog's list price."""
    per_product = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        (exact_sum(F.col("unit_price")) / F.count("unit_price")).alias("avg_unit_price"),
    )
    prices = broadcast_if_small(catalog.select("product_id", "list_price"))
    return (
        per_product.join(prices, "product_id", "left")
        .withColumn("price_ratio", F.col("avg_unit_price") / F.col("list_price"))
        .select("product_id", "orders", "units", "revenue", "avg_unit_price", "list_price", "price_ratio")
    )


def category_daily_trend(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, units and revenue per catalog category and UTC order date."""
    per_product_day = with_order_date(clean).groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        exact_sum(F.col("total_amount")).alias("revenue"),
    )
    return (
        per_product_day.join(catalog_categories(catalog), "product_id", "left")
        .groupBy(F.col("catalog_category").alias("category"), "date")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            exact_sum(F.col("revenue")).alias("revenue"),
        )
    )


def category_mismatch(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products whose orders carry a category other than the catalog's.

    A null catalog category, or a product missing from the catalog, differs
    from every order category.
    """
    per_pair = clean.groupBy("product_id", F.col("category").alias("order_category")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return (
        per_pair.join(catalog_categories(catalog), "product_id", "left")
        .filter(F.col("catalog_category").isNull() | (F.col("order_category") != F.col("catalog_category")))
        .select("product_id", "order_category", "catalog_category", "orders")
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
_WITH_CATALOG = f"""{oracle.CLEAN},
c AS (SELECT clean.*, p.category AS catalog_category, p.list_price
      FROM clean LEFT JOIN product_catalog p USING (product_id))"""
CATEGORY_TOTALS_SQL = f"""WITH {_WITH_CATALOG}
SELECT catalog_category AS category, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
  {oracle.exact_sum('total_amount')} AS revenue, {oracle.exact_sum('discount')} AS discount,
  {oracle.exact_sum('tax')} AS tax
FROM c GROUP BY catalog_category"""
PRODUCT_TOTALS_SQL = f"""WITH {_WITH_CATALOG},
g AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
    {oracle.exact_sum('total_amount')} AS revenue, {oracle.exact_sum('unit_price')} / count(unit_price) AS avg_unit_price,
    any_value(list_price) AS list_price
  FROM c GROUP BY product_id
)
SELECT *, avg_unit_price / list_price AS price_ratio FROM g"""
CATEGORY_DAYS_SQL = f"""WITH {_WITH_CATALOG},
d AS (SELECT *, CAST({oracle.event_time('order_timestamp')} AS DATE) AS date FROM c)
SELECT catalog_category AS category, date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
  {oracle.exact_sum('total_amount')} AS revenue
FROM d WHERE date IS NOT NULL GROUP BY catalog_category, date"""
CATEGORY_MISMATCHES_SQL = f"""WITH {_WITH_CATALOG}
SELECT product_id, category AS order_category, catalog_category, CAST(count(*) AS BIGINT) AS orders
FROM c WHERE catalog_category IS NULL OR category <> catalog_category
GROUP BY product_id, category, catalog_category"""
