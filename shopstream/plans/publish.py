"""Publishing orders as unkeyed JSON messages to a topic or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.orders import ORDER_FIELDS, parse_json_fields


def order_messages_of(orders: DataFrame) -> DataFrame:
    """key null, value the UTF-8 bytes of the order's 17 fields as one JSON object."""
    return orders.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(F.struct(*ORDER_FIELDS)), "UTF-8").alias("value"),
    )


def publish_orders(orders: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write one message per order and return what was written (order_id, value).

    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``topic`` options
    publishes to a broker; any file format writes a folder of key/value rows.
    """
    messages = order_messages_of(orders)
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
        return _with_order_id(messages)
    writer.mode("overwrite").format(fmt).save(target)
    return _with_order_id(orders.sparkSession.read.format(fmt).load(target))


def _with_order_id(messages: DataFrame) -> DataFrame:
    text = messages.select("value", F.col("value").cast("string").alias("text"))
    return parse_json_fields(text, "text", ["order_id"], ["value"]).select("order_id", "value")
