"""The star schema over clean orders: dimensions, fact and wide orders.

Dimensions are distinct value combinations of clean orders, compared exactly.
``dim_time`` holds calendar parts that are a pure function of the timestamp
text, so the wide join computes them in place instead of joining a table as
large as the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.joins import broadcast_if_small
from shopstream.functions.orders import FACT_FIELDS, ORDER_FIELDS
from shopstream.functions.time import calendar_parts, event_time
from shopstream.plans.io import written


def dim_customers(clean: DataFrame) -> DataFrame:
    return clean.select("customer_id", "loyalty_tier").distinct()


def dim_products(clean: DataFrame) -> DataFrame:
    return clean.select("product_id", "category").distinct()


def dim_location(clean: DataFrame) -> DataFrame:
    return clean.select("city", "country").distinct()


def dim_payments(clean: DataFrame) -> DataFrame:
    return clean.select("payment_type", "payment_status").distinct()


def dim_time(clean: DataFrame) -> DataFrame:
    """Distinct timestamp texts with UTC date, hour and minute (null if unreadable)."""
    return (
        clean.select("order_timestamp").distinct()
        .withColumns(calendar_parts(F.col("order_timestamp")))
    )


def latest_customer_tier(clean: DataFrame) -> DataFrame:
    """Each customer's tier on their latest order.

    Orders whose time does not read rank below all others; ties go to the
    larger order_id, then the larger tier text. ``max`` of a struct is a
    partial aggregate, so a customer holding a large share of all orders is
    reduced before the shuffle.
    """
    ts = event_time(F.col("order_timestamp"))
    rank_key = F.struct(
        ts.isNotNull().alias("readable"),
        ts.alias("ts"),
        F.col("order_id"),
        F.col("loyalty_tier"),
    )
    return (
        clean.groupBy("customer_id")
        .agg(
            F.max(rank_key).alias("_latest"),
            F.max(ts).alias("last_order_time"),
            F.count_distinct("loyalty_tier").alias("tiers_seen"),
        )
        .select(
            "customer_id",
            F.col("_latest.loyalty_tier").alias("loyalty_tier"),
            "last_order_time",
            "tiers_seen",
        )
    )


#: Tasks over which a hot customer's orders are dealt in a join.
SALTS = 16
#: A customer with more than one in this many orders is hot, so there are fewer hot customers than this.
HOT_SHARE = 1000


def customer_tiers(orders: DataFrame, tiers: DataFrame) -> DataFrame:
    """``orders`` with the ``loyalty_tier`` that ``tiers``, one row per customer, has for their customer.

    Only hot customers are dealt over ``SALTS`` tasks, their tier row repeated once
    per task. Their list is broadcast; it has fewer than ``HOT_SHARE`` rows whatever the data.
    """
    total = orders.agg(F.count(F.lit(1))).scalar()
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    hot = written(counts.where(F.col("n") * HOT_SHARE > total).select("customer_id", F.lit(SALTS).alias("_salts")), "hot-customers")

    def salts(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(hot), "customer_id", "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))

    dealt = salts(orders).withColumn("_salt", F.pmod(F.xxhash64("order_id"), F.col("_salts")).cast("int"))
    repeated = salts(tiers).select("customer_id", "loyalty_tier", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    return dealt.join(repeated, ["customer_id", "_salt"], "left").select(*orders.columns, "loyalty_tier")


def star_join(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows widened with tier, catalog category and calendar parts.

    Every lookup side is unique on its key, so the fact keeps its row count.
    The catalog is broadcast after a size check. Orders are parsed once and written,
    as the customers' latest tiers are read from them before the join.
    """
    orders = written(clean.select(*FACT_FIELDS, "loyalty_tier"), "wide-orders")
    categories = broadcast_if_small(catalog.select("product_id", "category"))
    return (
        customer_tiers(orders.drop("loyalty_tier"), latest_customer_tier(orders))
        .join(categories, "product_id", "left")
        .withColumns(calendar_parts(F.col("order_timestamp")))
        .select(*FACT_FIELDS, "loyalty_tier", "category", "date", "hour", "minute")
    )


def encode_orders(clean: DataFrame) -> DataFrame:
    """Each clean order as one JSON object text, the form the topic carries."""
    return clean.select("order_id", F.to_json(F.struct(*ORDER_FIELDS)).alias("json"))


DECIMAL = "decimal(30,10)"


def _total_exactly(price: Column, discount: Column, tax: Column, shipping: Column, quantity: Column) -> Column:
    price, discount, tax, shipping = (part.try_cast(DECIMAL) for part in (price, discount, tax, shipping))
    return F.round(price * quantity.cast("decimal(10,0)") - discount + tax + shipping, 2)


def order_total(price: Column, discount: Column, tax: Column, shipping: Column, quantity: Column) -> Column:
    """An order's total from its parts, exact and rounded half-up to cents; in doubles where the decimal can't hold a part."""
    exact = _total_exactly(price, discount, tax, shipping, quantity)
    return F.coalesce(exact.cast("double"), F.round(price * quantity.cast("double") - discount + tax + shipping, 2))


def price_orders(clean: DataFrame) -> DataFrame:
    """Re-price orders from their parts and measure each stored total's gap.

    Floors: quantity 1, unit price 5, shipping 3. Discount and tax apply once
    per order. The expected total is computed in decimal and rounded half-up
    to cents; a stored total may differ by up to half a cent per unit plus
    one, because producers total the unrounded price. Orders with an amount that the
    decimal can't hold are computed in doubles.
    """
    q = F.greatest(F.col("quantity"), F.lit(1))
    price = F.greatest(F.col("unit_price"), F.lit(5.0))
    shipping = F.greatest(F.col("shipping_cost"), F.lit(3.0))
    parts = [price, F.col("discount"), F.col("tax"), shipping, q]
    exact, expected = _total_exactly(*parts), order_total(*parts)
    exact_gap = F.col("total_amount").try_cast(DECIMAL) - exact
    gap = F.coalesce(exact_gap.cast("double"), F.col("total_amount") - expected)
    return clean.select(
        "order_id",
        q.cast("int").alias("quantity_used"),
        price.alias("price_used"),
        shipping.alias("shipping_used"),
        expected.alias("expected_total"),
        gap.alias("total_gap"),
        (F.abs(gap) <= F.lit(0.005) * (q.cast("long") + 1) + F.lit(1e-9)).alias("within_rounding"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
def _dim_sql(a: str, b: str) -> str:
    return f"WITH {oracle.CLEAN} SELECT DISTINCT {a}, {b} FROM clean"


CUSTOMER_DIMENSION_SQL = _dim_sql("customer_id", "loyalty_tier")
PRODUCT_DIMENSION_SQL = _dim_sql("product_id", "category")
LOCATION_DIMENSION_SQL = _dim_sql("city", "country")
PAYMENT_DIMENSION_SQL = _dim_sql("payment_type", "payment_status")
TIME_DIMENSION_SQL = f"""WITH {oracle.CLEAN},
t AS (SELECT DISTINCT order_timestamp FROM clean),
e AS (SELECT order_timestamp, {oracle.event_time('order_timestamp')} AS ts FROM t)
SELECT order_timestamp, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(minute(ts) AS INTEGER) AS minute FROM e"""
_LATEST = f"""{oracle.CLEAN},
timed AS (SELECT *, {oracle.event_time('order_timestamp')} AS ts FROM clean),
latest AS (
  SELECT customer_id,
    arg_max(loyalty_tier, (ts IS NOT NULL, coalesce(ts, TIMESTAMP '1970-01-01'), order_id, loyalty_tier)) AS loyalty_tier,
    max(ts) AS last_order_time, CAST(count(DISTINCT loyalty_tier) AS BIGINT) AS tiers_seen
  FROM timed GROUP BY customer_id
)"""
LATEST_CUSTOMER_TIER_SQL = f"WITH {_LATEST} SELECT * FROM latest"
WIDE_ORDERS_SQL = f"""WITH {_LATEST}
SELECT {', '.join('t.' + f for f in FACT_FIELDS)}, l.loyalty_tier, p.category,
  CAST(t.ts AS DATE) AS date, CAST(hour(t.ts) AS INTEGER) AS hour, CAST(minute(t.ts) AS INTEGER) AS minute
FROM timed t LEFT JOIN latest l USING (customer_id) LEFT JOIN product_catalog p USING (product_id)"""
REPRICED_ORDERS_SQL = f"""WITH {oracle.CLEAN},
p AS (
  SELECT order_id, greatest(quantity, 1) AS q, greatest(unit_price, 5.0) AS price,
    greatest(shipping_cost, 3.0) AS ship, discount, tax, total_amount FROM clean
),
e AS (
  SELECT *, round(CAST(CAST(price AS VARCHAR) AS DECIMAL(30,10)) * q - CAST(CAST(discount AS VARCHAR) AS DECIMAL(30,10))
    + CAST(CAST(tax AS VARCHAR) AS DECIMAL(30,10)) + CAST(CAST(ship AS VARCHAR) AS DECIMAL(30,10)), 2) AS expected
  FROM p
)
SELECT order_id, CAST(q AS INTEGER) AS quantity_used, price AS price_used, ship AS shipping_used,
  CAST(expected AS DOUBLE) AS expected_total,
  CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(30,10)) - expected AS DOUBLE) AS total_gap,
  abs(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(30,10)) - expected AS DOUBLE)) <= 0.005 * (q + 1) + 1e-9
    AS within_rounding
FROM e"""
