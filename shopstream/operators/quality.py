"""Data quality and reconciliation reports over the topic and the live store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions import oracle
from shopstream.functions.money import exact_sum
from shopstream.functions.orders import (
    INT_FIELDS,
    JSON_OPTIONS,
    MONEY_FIELDS,
    ORDER_FIELDS,
    TEXT_FIELDS,
    is_one_value,
    json_values,
    parse_json_fields,
    the_value,
)
from shopstream.functions.time import event_time

FETCH_KEY = ["topic_partition", "topic_offset"]


def redelivery_report(lenient: DataFrame) -> DataFrame:
    """Orders held by two or more distinct topic records, and whether copies differ.

    A record fetched twice has one (partition, offset), so distinct fetch keys
    count records; payloads are compared through their SHA-256, so the
    shuffle carries 32 bytes per record instead of the payload text.
    """
    fetch = F.struct(*FETCH_KEY)
    return (
        lenient.groupBy("order_id")
        .agg(
            F.count_distinct(fetch).alias("copies"),
            F.count_distinct(F.sha2("payload", 256)).alias("distinct_payloads"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
            F.count_distinct("topic_partition").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Refused records per reason; a record fetched twice counts once."""
    return rejects.groupBy("reason").agg(
        F.count_distinct(F.struct(*FETCH_KEY)).alias("records"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )


def payload_field_census(lenient: DataFrame) -> DataFrame:
    """Top-level field names of accepted payloads, with how often each is null.

    Each record contributes one row per field plus one marker row (null
    field name), so a single aggregation yields both the per-field counts and
    the number of records; the share is taken over the small per-field result.
    """
    fields = F.from_json("payload", "map<string,string>", JSON_OPTIONS)
    entries = F.concat(
        F.transform(F.map_entries(fields),
                    lambda e: F.struct(e["key"].alias("field"), e["value"].isNull().alias("is_null"))),
        F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("is_null"))),
    )
    # parse before deduplicating fetch copies, so the shuffle carries the short
    # field list instead of the payload text
    records = lenient.select(*FETCH_KEY, entries.alias("entries")).dropDuplicates(FETCH_KEY)
    per_field = (
        records.select(F.explode("entries").alias("e"))
        .groupBy(F.col("e.field").alias("field"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("e.is_null").alias("null_values"))
    )
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy())
    return (
        per_field.withColumn("share", F.col("records") / total)
        .filter(F.col("field").isNotNull())
    )


def _mistyped(values: F.Column) -> F.Column:
    """True when some present, non-null field does not fit its order type."""
    cond = F.lit(False)
    for f in ORDER_FIELDS:
        value = F.try_element_at(values, F.lit(f))
        kind = F.schema_of_variant(value)
        if f in TEXT_FIELDS:
            fits = kind == "STRING"
        elif f in INT_FIELDS:
            fits = (kind == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull()
        else:
            fits = kind.isin("DOUBLE", "FLOAT", "BIGINT") | kind.startswith("DECIMAL")
        cond = cond | F.coalesce((kind != "VOID") & ~fits, F.lit(False))
    return cond


QUALITY_CHECKS = [
    "not_json_object", "missing_order_id", "duplicate_order_id",
    "missing_field", "mistyped_field", "unreadable_time",
]


def store_checks(store: DataFrame) -> DataFrame:
    """Per document, which quality checks it fails."""
    read = store.select("doc_id", F.inline(F.array(json_values(F.col("doc"), T.MapType(T.StringType(), T.VariantType())))))
    docs = read.select("doc_id", F.explode(F.array(F.when(is_one_value(T.MapType), the_value()))).alias("fields"))

    def text(name: str) -> F.Column:
        value = F.try_element_at("fields", F.lit(name))
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    missing = F.lit(False)
    for f in ORDER_FIELDS:
        missing = missing | ~F.map_contains_key("fields", F.lit(f))
    return docs.select(
        "doc_id",
        text("order_id").alias("order_id"),
        F.col("fields").isNull().alias("not_json_object"),
        text("order_id").isNull().alias("missing_order_id"),
        (F.col("fields").isNotNull() & missing).alias("missing_field"),
        _mistyped(F.col("fields")).alias("mistyped_field"),
        (text("order_timestamp").isNotNull() & event_time(text("order_timestamp")).isNull()).alias("unreadable_time"),
    )


def store_quality_counts(store: DataFrame) -> DataFrame:
    """One row per check with the number of documents failing it (zeros kept).

    One pass over the store: the checks are added up by ``order_id`` first, which
    also shows the ids that several documents share.
    """
    others = [c for c in QUALITY_CHECKS if c != "duplicate_order_id"]
    per_order = store_checks(store).groupBy("order_id").agg(
        F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in others])
    shared = F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n"))
    wide = per_order.agg(F.sum(shared).alias("duplicate_order_id"), *[F.sum(c).alias(c) for c in others])
    stack = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, documents)")


class StoreQualityError(RuntimeError):
    """The live store broke its unique order_id promise."""


def store_quality_report(store: DataFrame) -> DataFrame:
    """Validate the store; fail when two documents share an order_id.

    The report is six rows; it is computed once, checked, and returned as a
    small local DataFrame.
    """
    rows = store_quality_counts(store).collect()
    by_check = {r["check"]: r["documents"] for r in rows}
    if by_check.get("duplicate_order_id", 0) > 0:
        raise StoreQualityError(
            f"{by_check['duplicate_order_id']} documents share an order_id with another document"
        )
    spark = store.sparkSession
    return spark.createDataFrame(
        [(c, int(by_check.get(c, 0))) for c in QUALITY_CHECKS], "check string, documents bigint"
    )


def live_store_gaps(lenient: DataFrame, store: DataFrame) -> DataFrame:
    """order_ids present on only one side of topic and store."""
    topic = lenient.groupBy("order_id").agg(F.min("broker_ts").alias("topic_seen"))
    stored = (
        parse_json_fields(store, "doc", ["order_id"], ["inserted_at"])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.min("inserted_at").alias("store_seen"))
    )
    joined = topic.join(stored, "order_id", "full_outer")
    return joined.filter(F.col("topic_seen").isNull() | F.col("store_seen").isNull()).select(
        "order_id",
        F.when(F.col("store_seen").isNull(), F.lit("topic_only")).otherwise(F.lit("store_only")).alias("side"),
        F.coalesce("topic_seen", "store_seen").alias("first_seen"),
    )


def branch_reconciliation(fact: DataFrame, live: DataFrame) -> DataFrame:
    """Per city, the strict fact branch against the lenient deduplicated branch."""
    def side(df: DataFrame, n: str, rev: str) -> DataFrame:
        return df.filter(F.col("city").isNotNull()).groupBy("city").agg(
            F.count(F.lit(1)).alias(n),
            F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias(rev),
        )

    joined = side(fact, "fact_orders_n", "fact_revenue").join(
        side(live, "live_orders_n", "live_revenue"), "city", "full_outer"
    )
    filled = joined.fillna(0, ["fact_orders_n", "live_orders_n"]).fillna(0.0, ["fact_revenue", "live_revenue"])
    return filled.select(
        "city", "fact_orders_n", "live_orders_n", "fact_revenue", "live_revenue",
        (F.col("fact_revenue") - F.col("live_revenue")).alias("revenue_gap"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
REDELIVERED_ORDERS_SQL = f"""WITH {oracle.LENIENT},
r AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM lenient)
SELECT order_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT payload) AS BIGINT) AS distinct_payloads,
  min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
  CAST(count(DISTINCT topic_partition) AS BIGINT) AS partitions
FROM r GROUP BY order_id HAVING count(*) >= 2"""
REJECT_REASONS_SQL = f"""WITH {oracle.LENIENT},
r AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM rejects)
SELECT reason, CAST(count(*) AS BIGINT) AS records, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM r GROUP BY reason"""
FIELD_CENSUS_SQL = f"""WITH {oracle.LENIENT},
r AS (SELECT DISTINCT ON (topic_partition, topic_offset) payload FROM lenient),
n AS (SELECT {oracle.normalised_json('payload')} AS doc FROM r),
k AS (SELECT doc, unnest(json_keys(doc)) AS field FROM n)
SELECT field, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE json_type(doc, '$."' || field || '"') = 'NULL') AS BIGINT) AS null_values,
  count(*) / (SELECT count(*) FROM r) AS share
FROM k GROUP BY field"""
STORE_TOPIC_GAPS_SQL = f"""WITH {oracle.LENIENT}, {oracle.STORE},
t AS (SELECT order_id, min(broker_ts) AS seen FROM lenient GROUP BY order_id),
s AS (SELECT order_id, min(inserted_at) AS seen FROM store_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(t.order_id, s.order_id) AS order_id,
  CASE WHEN s.order_id IS NULL THEN 'topic_only' ELSE 'store_only' END AS side,
  coalesce(t.seen, s.seen) AS first_seen
FROM t FULL OUTER JOIN s ON t.order_id = s.order_id
WHERE t.order_id IS NULL OR s.order_id IS NULL"""
BRANCH_GAPS_SQL = f"""WITH {oracle.BOTH_BRANCHES},
f AS (SELECT city, count(*) AS n, coalesce({oracle.exact_sum('total_amount')}, 0.0) AS rev
      FROM clean WHERE city IS NOT NULL GROUP BY city),
l AS (SELECT city, count(*) AS n, coalesce({oracle.exact_sum('total_amount')}, 0.0) AS rev
      FROM dedup WHERE city IS NOT NULL GROUP BY city)
SELECT coalesce(f.city, l.city) AS city, CAST(coalesce(f.n, 0) AS BIGINT) AS fact_orders_n,
  CAST(coalesce(l.n, 0) AS BIGINT) AS live_orders_n, coalesce(f.rev, 0.0) AS fact_revenue,
  coalesce(l.rev, 0.0) AS live_revenue, coalesce(f.rev, 0.0) - coalesce(l.rev, 0.0) AS revenue_gap
FROM f FULL OUTER JOIN l ON f.city = l.city"""


def _misfit_sql(f: str) -> str:
    t = f"json_type(doc, '$.{f}')"
    if f in MONEY_FIELDS:
        return f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT'))"
    if f in INT_FIELDS:
        return (f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} IN ('UBIGINT', 'BIGINT') AND "
                f"CAST(json_extract_string(doc, '$.{f}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))")
    return f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} <> 'VARCHAR')"


STORE_CHECKS_SQL = f"""WITH {oracle.STORE},
ids AS (SELECT order_id, count(*) AS n FROM store_orders WHERE order_id IS NOT NULL GROUP BY order_id),
flags AS (
  SELECT s.doc IS NULL AS not_json_object,
    json_type(s.doc, '$.order_id') IS DISTINCT FROM 'VARCHAR' AS missing_order_id,
    coalesce(ids.n > 1, false) AS duplicate_order_id,
    s.doc IS NOT NULL AND ({' OR '.join(f"json_type(s.doc, '$.{f}') IS NULL" for f in ORDER_FIELDS)}) AS missing_field,
    s.doc IS NOT NULL AND ({' OR '.join(_misfit_sql(f).replace('doc', 's.doc') for f in ORDER_FIELDS)}) AS mistyped_field,
    json_type(s.doc, '$.order_timestamp') = 'VARCHAR'
      AND {oracle.event_time("json_extract_string(s.doc, '$.order_timestamp')")} IS NULL AS unreadable_time
  FROM store_docs s LEFT JOIN ids ON json_extract_string(s.doc, '$.order_id') = ids.order_id
    AND json_type(s.doc, '$.order_id') = 'VARCHAR'
)
SELECT * FROM (VALUES
  ('not_json_object', (SELECT CAST(count(*) FILTER (WHERE not_json_object) AS BIGINT) FROM flags)),
  ('missing_order_id', (SELECT CAST(count(*) FILTER (WHERE missing_order_id) AS BIGINT) FROM flags)),
  ('duplicate_order_id', (SELECT CAST(count(*) FILTER (WHERE duplicate_order_id) AS BIGINT) FROM flags)),
  ('missing_field', (SELECT CAST(count(*) FILTER (WHERE missing_field) AS BIGINT) FROM flags)),
  ('mistyped_field', (SELECT CAST(count(*) FILTER (WHERE mistyped_field) AS BIGINT) FROM flags)),
  ('unreadable_time', (SELECT CAST(count(*) FILTER (WHERE unreadable_time) AS BIGINT) FROM flags))
) AS t("check", documents)"""


# ICU collation that ignores case and treats canonically equivalent Unicode
# forms (composed or decomposed accents) as equal.
CITY_COLLATION = "UNICODE_CI"


def city_name_variants(clean: DataFrame) -> DataFrame:
    """Raw city spellings that collapse to one city once trimmed, case-folded and normalised.

    One row per spelling of a city that has two or more spellings: the
    spelling, the group's most common spelling (ties: smaller text), orders
    with this spelling, orders of the whole group and the number of spellings.
    Grouping uses a JVM collation, so no Python runs; the window runs over
    one row per spelling, never over orders.
    """
    key = F.collate(F.trim(F.col("city")), CITY_COLLATION)
    spellings = (
        clean.filter(F.col("city").isNotNull())
        .groupBy(key.alias("_key"), F.col("city"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    group = Window.partitionBy("_key")
    ranked = spellings.withColumns({
        "canonical_city": F.min_by("city", F.struct(-F.col("orders"), F.col("city"))).over(group),
        "group_orders": F.sum("orders").over(group),
        "spellings": F.count(F.lit(1)).over(group),
    })
    return ranked.filter(F.col("spellings") > 1).select(
        "city", "canonical_city", "orders", "group_orders", "spellings"
    )
