"""Products that the same customers buy, as the basis for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.plans.io import written

#: Products of one customer that a task pairs with all others of this customer.
BASKET = 500


def product_affinity(clean: DataFrame) -> DataFrame:
    """Pairs of products bought by at least one common customer, with how many there are.

    ``lift`` compares ``customers_both`` with what chance would give: above 1, who buys one
    product is more likely than others to buy the other. How often a customer
    buys a product doesn't matter. Pairs are counted before they are shuffled, and a
    customer of very many products is dealt over tasks, ``BASKET`` products each.
    """
    bought = written(clean.select("customer_id", "product_id").distinct(), "baskets")
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / BASKET).cast("int").alias("parts"))
    dealt = bought.join(sizes, "customer_id")
    one = dealt.select("customer_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"), F.col("product_id").alias("product_a"))
    other = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    both = one.join(other, ["customer_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("customers_both"))

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    for side in "ab":
        both = both.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    lift = F.col("customers_both") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


# Reference SQL (DuckDB, raw tables as views) stating what the job above returns.
PRODUCT_PAIRS_SQL = f"""WITH {oracle.CLEAN},
b AS (SELECT DISTINCT customer_id, product_id FROM clean),
n AS (SELECT product_id, count(*) AS customers FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, a.customers AS customers_a, c.customers AS customers_b, customers_both,
  customers_both * (SELECT count(DISTINCT customer_id) FROM b) / (a.customers * c.customers) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"""
