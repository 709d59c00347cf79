"""DuckDB SQL that states the order-feed rules independently of Spark.

These fragments build the reference SQL that tests compare the Spark jobs
with, over the raw tables registered as DuckDB views under their own names.
DuckDB's JSON reader takes neither single quotes nor NaN and its decoder
rejects invalid UTF-8, so the payload is normalised first: single-quoted
objects get double quotes, a bare NaN becomes a marker string, and the bytes
0xFF and 0xFE (never valid in UTF-8) become U+FFFD.
"""

from __future__ import annotations

ORDER_FIELDS = [
    "order_id", "order_timestamp", "customer_id", "product_id", "category",
    "quantity", "unit_price", "discount", "tax", "shipping_cost", "total_amount",
    "payment_type", "payment_status", "city", "country", "loyalty_tier", "order_status",
]
MONEY = ["unit_price", "discount", "tax", "shipping_cost", "total_amount"]
FACT_FIELDS = [
    "order_id", "customer_id", "product_id", "order_timestamp", "city", "country",
    "payment_type", "payment_status", "quantity", "unit_price", "discount", "tax",
    "shipping_cost", "total_amount", "order_status",
]

NAN_MARK = "#NaN#"


def typed_field(doc: str, f: str, nan_as_null: bool) -> str:
    """DuckDB expression typing field ``f`` of JSON ``doc`` as the order schema does."""
    path = f"'$.{f}'"
    if f in MONEY:
        nan = "NULL" if nan_as_null else "'NaN'::DOUBLE"
        return (
            f"CASE WHEN json_extract_string({doc}, {path}) = '{NAN_MARK}' THEN {nan} "
            f"WHEN json_type({doc}, {path}) IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract_string({doc}, {path}) AS DOUBLE) END"
        )
    if f == "quantity":
        return (
            f"CASE WHEN json_type({doc}, {path}) IN ('UBIGINT', 'BIGINT') "
            f"AND CAST(json_extract_string({doc}, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(json_extract_string({doc}, {path}) AS INTEGER) END"
        )
    return f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN json_extract_string({doc}, {path}) END"


def typed_fields(doc: str, nan_as_null: bool) -> str:
    return ",\n  ".join(f"{typed_field(doc, f, nan_as_null)} AS {f}" for f in ORDER_FIELDS)


def event_time(text: str) -> str:
    """ISO-8601 text -> UTC TIMESTAMP, NULL when it does not read."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}"
        f"(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:?\\d{{2}})?') THEN "
        f"CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE try_cast({text} AS TIMESTAMP) END END"
    )


def normalised_json(text: str) -> str:
    """Payload text as strict JSON (NULL when it is not one JSON object)."""
    quoted = f"CASE WHEN starts_with({text}, '{{''') THEN replace({text}, '''', '\"') ELSE {text} END"
    marked = f"regexp_replace({quoted}, ':\\s*NaN\\b', ':\"{NAN_MARK}\"', 'g')"
    return f"CASE WHEN json_valid({marked}) AND json_type({marked}) = 'OBJECT' THEN {marked} END"


# Topic records with decoded payload, its strict-JSON form and UTF-8 validity.
TOPIC_RECORDS = f"""
records AS (
  SELECT topic, topic_partition, topic_offset, timezone('UTC', broker_ts) AS broker_ts, value,
    value IS NULL AS null_payload,
    value IS NOT NULL AND try(decode(value)) IS NOT NULL AS utf8_ok,
    coalesce(try(decode(value)), try(decode(unhex(replace(replace(replace(
      regexp_replace(hex(value), '(..)', '\\1 ', 'g'), 'FF ', 'EFBFBD '), 'FE ', 'EFBFBD '), ' ', ''))))) AS payload
  FROM order_messages
),
docs AS (
  SELECT *, {normalised_json('payload')} AS doc FROM records
)"""

PARSED_CTE = f"""
parsed AS (
  SELECT topic, topic_partition, topic_offset, broker_ts,
  {typed_fields('doc', nan_as_null=False)}
  FROM docs
)"""

CLEAN_CTE = f"""
clean AS (
  SELECT * FROM parsed
  WHERE {' AND '.join(f'{f} IS NOT NULL' for f in ORDER_FIELDS)}
    AND {' AND '.join(f'NOT isnan({f})' for f in MONEY)}
)"""

LENIENT_CTES = f"""
classified AS (
  SELECT topic_partition, topic_offset, broker_ts, payload,
  {typed_fields('doc', nan_as_null=True)},
  coalesce(utf8_ok AND doc IS NOT NULL AND json_type(doc, '$.order_id') = 'VARCHAR', false) AS accepted,
  CASE WHEN null_payload THEN 'null_payload' WHEN NOT utf8_ok THEN 'invalid_utf8'
       WHEN doc IS NULL THEN 'malformed' ELSE 'missing_order_id' END AS reason
  FROM docs
),
lenient AS (
  SELECT {', '.join(ORDER_FIELDS)}, {event_time('order_timestamp')} AS event_time,
    topic_partition, topic_offset, broker_ts, payload
  FROM classified WHERE accepted
),
rejects AS (
  SELECT topic_partition, topic_offset, broker_ts, reason, payload FROM classified WHERE NOT accepted
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, topic_offset) AS rn
    FROM lenient) WHERE rn = 1
)"""

# Strict branch: every record parsed; clean = complete records.
PARSED = f"{TOPIC_RECORDS},{PARSED_CTE}"
CLEAN = f"{PARSED},{CLEAN_CTE}"
# Lenient branch: accepted records, rejects and the first version per order_id.
LENIENT = f"{TOPIC_RECORDS},{LENIENT_CTES}"
# Both branches over one decoding of the topic.
BOTH_BRANCHES = f"{TOPIC_RECORDS},{PARSED_CTE},{CLEAN_CTE},{LENIENT_CTES}"

STORE = f"""
store_docs AS (
  SELECT doc_id, timezone('UTC', inserted_at) AS inserted_at, doc AS raw,
    CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS doc
  FROM live_store
),
store_orders AS (
  SELECT doc_id, inserted_at, raw,
  {typed_fields('doc', nan_as_null=True)}
  FROM store_docs
)"""

ARCHIVE = f"""
archive_valid AS (
  SELECT file_name, content,
    CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM archive_files
),
archive_docs AS (
  SELECT file_name,
    CAST(strptime(regexp_extract(file_name, 'archive_(\\d{{14}})', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) AS snapshot_at,
    CAST(e.key AS INTEGER) AS position,
    {typed_fields('e.value', nan_as_null=True)}
  FROM archive_valid, json_each(arr) AS e
  WHERE arr IS NOT NULL
)"""


def exact_sum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


def kpis(amount: str = "total_amount") -> str:
    return (
        f"{exact_sum(amount)} AS revenue, "
        f"{exact_sum(amount)} / COUNT({amount}) AS avg_order_value, "
        "CAST(COUNT(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed_payments, "
        "CAST(COUNT(*) FILTER (WHERE order_status = 'cancelled') AS BIGINT) AS cancelled_orders"
    )
