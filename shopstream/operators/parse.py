"""From topic records and stored documents to typed orders.

Two readings of the same records, as the two branches of the feed need:

* strict -- :func:`parse_orders` then :func:`clean_orders`: the fixed schema,
  a row dropped when any field is null or NaN, repeats kept. Feeds the star
  schema and the Spark KPIs.
* lenient -- :func:`parse_lenient`: every record that carries an ``order_id``
  string is kept, mistyped or missing fields become null, NaN amounts become
  null; everything else goes to :func:`parse_rejects` with one reason. Feeds
  the live orders table and the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.orders import (
    FACT_FIELDS,
    ORDER_FIELDS,
    complete_order,
    decode_payload,
    is_valid_utf8,
    null_nan_money,
    parse_order_columns,
)
from shopstream.functions.time import event_time

RECORD_COLUMNS = ["topic", "topic_partition", "topic_offset", "broker_ts"]
RECORD_KEY = ["topic", "topic_partition", "topic_offset"]
# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ["broker_ts", "topic_partition", "topic_offset"]


def decoded_records(messages: DataFrame) -> DataFrame:
    """Record metadata plus the payload as text and its UTF-8 validity."""
    return messages.select(
        *RECORD_COLUMNS,
        decode_payload(F.col("value")).alias("payload"),
        (F.col("value").isNotNull() & is_valid_utf8(F.col("value"))).alias("utf8_ok"),
        F.col("value").isNull().alias("null_payload"),
    )


def parse_orders(messages: DataFrame) -> DataFrame:
    """Every topic record parsed with the fixed 17-field schema.

    One row per record, repeats included; text is kept exactly as sent.
    """
    decoded = messages.select(decode_payload(F.col("value")).alias("payload"))
    return parse_order_columns(decoded, "payload", [])


def clean_orders(messages: DataFrame) -> DataFrame:
    """Parsed orders with all 17 fields present and no NaN amount."""
    parsed = parse_orders(messages)
    return parsed.filter(complete_order(parsed))


def clean_orders_with_records(messages: DataFrame) -> DataFrame:
    """Clean orders together with the record they came from."""
    decoded = messages.select(*RECORD_COLUMNS, decode_payload(F.col("value")).alias("payload"))
    parsed = parse_order_columns(decoded, "payload", RECORD_COLUMNS)
    return parsed.filter(complete_order(parsed))


def fact_orders(messages: DataFrame) -> DataFrame:
    """The 15-column fact table: clean orders, repeats kept."""
    return clean_orders(messages).select(*FACT_FIELDS)


def classify_records(messages: DataFrame) -> DataFrame:
    """Every record with its lenient fields, ``accepted`` flag and reject reason.

    A record is accepted when its payload is non-null, valid UTF-8, one JSON
    object (single quotes accepted) and holds ``order_id`` as a string. The
    reason of a refused record is the first of null_payload, invalid_utf8,
    malformed, missing_order_id that applies.
    """
    decoded = decoded_records(messages)
    parsed = parse_order_columns(
        decoded, "payload", RECORD_COLUMNS + ["payload", "utf8_ok", "null_payload"], is_object="is_object"
    )
    parsed = null_nan_money(parsed)
    accepted = F.col("utf8_ok") & F.col("order_id").isNotNull()
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("null_payload"), F.lit("null_payload"))
        .when(~F.col("utf8_ok"), F.lit("invalid_utf8"))
        .when(~F.col("is_object"), F.lit("malformed"))
        .otherwise(F.lit("missing_order_id"))
    )
    return parsed.select(
        *RECORD_COLUMNS,
        "payload",
        *ORDER_FIELDS,
        event_time(F.col("order_timestamp")).alias("event_time"),
        accepted.alias("accepted"),
        reason.alias("reason"),
    )


LENIENT_COLUMNS = ORDER_FIELDS + ["event_time", "topic_partition", "topic_offset", "broker_ts", "payload"]
REJECT_COLUMNS = ["topic_partition", "topic_offset", "broker_ts", "reason", "payload"]


def lenient_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter("accepted").select(*LENIENT_COLUMNS)


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("accepted")).select(*REJECT_COLUMNS)


def parse_lenient(messages: DataFrame) -> DataFrame:
    """Accepted topic records, leniently typed, with record metadata and payload."""
    return lenient_from_classified(classify_records(messages))


def parse_rejects(messages: DataFrame) -> DataFrame:
    """Refused topic records, each with one reason; repeats repeat."""
    return rejects_from_classified(classify_records(messages))


def first_per_order(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``order_id``: the record that arrived first.

    ``min_by`` is a partial aggregate, so a hot order_id (or the copies of a
    retried record) is reduced map-side before the shuffle.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    value = F.struct(*columns)
    return (
        records.groupBy("order_id")
        .agg(F.min_by(value, arrival).alias("_first"))
        .select("_first.*")
    )


DEDUP_COLUMNS = ORDER_FIELDS + ["event_time", "topic_partition", "topic_offset", "payload"]


def dedup_orders(messages: DataFrame) -> DataFrame:
    """First accepted record per order_id; later versions dropped even if different."""
    lenient = parse_lenient(messages)
    return first_per_order(lenient, DEDUP_COLUMNS + ["broker_ts"]).select(*DEDUP_COLUMNS)


def fact_orders_deduplicated(messages: DataFrame) -> DataFrame:
    """Fact table with one row per order_id: the first clean record wins."""
    clean = clean_orders_with_records(messages)
    return first_per_order(clean, FACT_FIELDS + ARRIVAL_ORDER).select(*FACT_FIELDS)


STORE_COLUMNS = ["doc_id", "inserted_at"] + ORDER_FIELDS + ["event_time"]


def parse_store(store: DataFrame) -> DataFrame:
    """Live store documents typed into order columns, store metadata kept."""
    parsed = null_nan_money(parse_order_columns(store, "doc", ["doc_id", "inserted_at"]))
    return parsed.select(
        "doc_id", "inserted_at", *ORDER_FIELDS,
        event_time(F.col("order_timestamp")).alias("event_time"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.
_FIELDS = ", ".join(ORDER_FIELDS)
_FACT = ", ".join(FACT_FIELDS)

PARSED_ORDERS_SQL = f"WITH {oracle.PARSED} SELECT {_FIELDS} FROM parsed"
CLEAN_ORDERS_SQL = f"WITH {oracle.CLEAN} SELECT {_FIELDS} FROM clean"
FACT_ORDERS_SQL = f"WITH {oracle.CLEAN} SELECT {_FACT} FROM clean"
LENIENT_ORDERS_SQL = f"WITH {oracle.LENIENT} SELECT * FROM lenient"
REJECTED_RECORDS_SQL = f"WITH {oracle.LENIENT} SELECT * FROM rejects"
FIRST_VERSION_ORDERS_SQL = f"""WITH {oracle.LENIENT}
SELECT {_FIELDS}, event_time, topic_partition, topic_offset, payload FROM dedup"""
FIRST_CLEAN_ORDERS_SQL = f"""WITH {oracle.CLEAN}
SELECT {_FACT} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, topic_offset) AS rn
  FROM clean) WHERE rn = 1"""
STORE_ORDERS_SQL = f"""WITH {oracle.STORE}
SELECT doc_id, inserted_at, {_FIELDS}, {oracle.event_time('order_timestamp')} AS event_time FROM store_orders"""
