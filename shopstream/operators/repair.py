"""Filling the gaps of incomplete orders from what other tables and orders tell.

The star schema drops an order when any field is missing. Most gaps can be filled: the
catalog knows a product's category, other orders know a city's country and a customer's
tier, and a total follows from its parts. Complete orders pass through untouched; only the
few others take part in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.joins import broadcast_if_small
from shopstream.functions.orders import JSON_OPTIONS, ORDER_FIELDS
from shopstream.functions.time import event_time
from shopstream.operators.ordered import as_of_join
from shopstream.operators.star import order_total
from shopstream.plans.io import written


def stated_quantity(payload: Column) -> Column:
    """The quantity a payload states as a text of digits or as a number of whole value; null if it fits no INT."""
    value = F.from_json(payload, "quantity variant", JSON_OPTIONS).getField("quantity")
    kind, text = F.schema_of_variant(value), value.cast("string")
    number = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), text.try_cast("decimal(38,20)"))
    digits = F.when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)"))
    return F.coalesce(F.when(number == F.floor(number), number.try_cast("int")), digits.try_cast("int"))


def repair_orders(orders: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """``orders`` with their null fields filled where possible; one row per row.

    ``orders`` has the order fields and ``payload``, ``clean`` the complete orders to learn from.

    * quantity: what the payload states as text or as a decimal number;
    * category: the catalog's;
    * country: that of the city in complete orders, if they agree;
    * loyalty tier: that of the customer's latest complete order up to this one's time;
    * total amount: recomputed from its parts, exactly, rounded half-up to cents.

    ``repaired_fields`` counts the fields filled, ``complete`` tells whether none is missing now.
    """
    whole = F.lit(True)
    for f in ORDER_FIELDS:
        whole = whole & F.col(f).isNotNull()
    quantity = F.when(F.col("quantity").isNull(), stated_quantity(F.col("payload")))
    found = written(orders.select(*ORDER_FIELDS, quantity.alias("_quantity"), whole.alias("complete")), "orders-to-repair")
    known = written(clean.select("order_id", "order_timestamp", "customer_id", "city", "country", "loyalty_tier"), "complete-orders")

    categories = catalog.select("product_id", F.col("category").alias("_category"))
    countries = known.groupBy("city").agg(F.min("country").alias("_country"), F.max("country").alias("_other")).where("_country = _other").drop("_other")
    broken = (
        found.where("not complete").withColumn("_time", event_time(F.col("order_timestamp")))
        .join(broadcast_if_small(categories), "product_id", "left").join(broadcast_if_small(countries), "city", "left"))
    tiers = known.select("customer_id", "order_id", "loyalty_tier", event_time(F.col("order_timestamp")).alias("_since")).where("_since is not null")
    # of a customer's orders at one time, the last id tells
    history = tiers.groupBy("customer_id", "_since").agg(F.max(F.struct("order_id", "loyalty_tier")).getField("loyalty_tier").alias("_tier"))
    dated = as_of_join(broken, history, "customer_id", "_time", "_since", ["_tier"])

    filled = dated.select(*[
        F.coalesce(f, from_).alias(f) if (from_ := {
            "quantity": "_quantity", "category": "_category", "country": "_country", "loyalty_tier": "_tier"}.get(f)) else F.col(f)
        for f in ORDER_FIELDS], F.struct(*ORDER_FIELDS).alias("_before"))
    total = order_total(*(F.col(f) for f in ("unit_price", "discount", "tax", "shipping_cost", "quantity")))
    filled = filled.withColumn("total_amount", F.coalesce("total_amount", total))
    gaps = [F.col(f).isNotNull() & F.col(f"_before.{f}").isNull() for f in ORDER_FIELDS]
    repaired = filled.select(*ORDER_FIELDS, sum((g.cast("int") for g in gaps), F.lit(0)).alias("repaired_fields"), whole.alias("complete"))
    return found.where("complete").select(*ORDER_FIELDS, F.lit(0).alias("repaired_fields"), "complete").unionByName(repaired)


# Reference SQL (DuckDB, raw tables as views) stating what the job above returns.
_FILLED = ["quantity", "category", "country", "loyalty_tier", "total_amount"]
_KEPT = ", ".join(f"r.{f}" for f in ORDER_FIELDS if f not in _FILLED)
REPAIRED_ORDERS_SQL = f"""WITH {oracle.BOTH_BRANCHES},
cities AS (SELECT city, min(country) AS country FROM clean GROUP BY city HAVING count(DISTINCT country) = 1),
timed AS (SELECT *, {oracle.event_time('order_timestamp')} AS ts FROM clean),
stated AS (
  SELECT d.*, json_extract_string({oracle.normalised_json('payload')}, '$.quantity') AS said,
    json_type({oracle.normalised_json('payload')}, '$.quantity') AS kind FROM dedup d),
r AS (
  SELECT s.* EXCLUDE (quantity), s.quantity AS old_quantity, coalesce(s.quantity, CASE
      WHEN kind = 'VARCHAR' AND regexp_full_match(said, '[0-9]+') THEN try_cast(said AS INTEGER)
      WHEN kind = 'DOUBLE' AND CAST(said AS DOUBLE) = floor(CAST(said AS DOUBLE)) THEN try_cast(CAST(said AS DOUBLE) AS INTEGER) END) AS quantity,
    coalesce(s.category, p.category) AS new_category, coalesce(s.country, c.country) AS new_country,
    coalesce(s.loyalty_tier, (SELECT arg_max(t.loyalty_tier, (t.ts, t.order_id, t.loyalty_tier)) FROM timed t
      WHERE t.customer_id = s.customer_id AND t.ts <= s.event_time)) AS new_tier
  FROM stated s LEFT JOIN product_catalog p USING (product_id) LEFT JOIN cities c ON c.city = s.city),
e AS (
  SELECT *, coalesce(total_amount, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(30,10)) * quantity
    - CAST(CAST(discount AS VARCHAR) AS DECIMAL(30,10)) + CAST(CAST(tax AS VARCHAR) AS DECIMAL(30,10))
    + CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(30,10)), 2) AS DOUBLE)) AS new_total FROM r)
SELECT {_KEPT}, quantity, new_category AS category, new_country AS country, new_tier AS loyalty_tier, new_total AS total_amount,
  CAST((old_quantity IS NULL AND quantity IS NOT NULL)::INT + (category IS NULL AND new_category IS NOT NULL)::INT
    + (country IS NULL AND new_country IS NOT NULL)::INT + (loyalty_tier IS NULL AND new_tier IS NOT NULL)::INT
    + (total_amount IS NULL AND new_total IS NOT NULL)::INT AS INTEGER) AS repaired_fields,
  {' AND '.join(f'r.{f} IS NOT NULL' for f in ORDER_FIELDS if f not in _FILLED)} AND quantity IS NOT NULL AND new_category IS NOT NULL
    AND new_country IS NOT NULL AND new_tier IS NOT NULL AND new_total IS NOT NULL AS complete
FROM e r"""
