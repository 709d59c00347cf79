"""The order event: its 17 fields, payload decoding and typed parsing.

Every job that reads an order -- from the topic, the live store or an archive
file -- goes through :func:`parse_order_columns`, so all of them agree on what
a field holds when the JSON is dirty.
"""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 17 fields of an order event, in payload order.
ORDER_FIELDS = [
    "order_id", "order_timestamp", "customer_id", "product_id", "category",
    "quantity", "unit_price", "discount", "tax", "shipping_cost", "total_amount",
    "payment_type", "payment_status", "city", "country", "loyalty_tier", "order_status",
]
MONEY_FIELDS = ["unit_price", "discount", "tax", "shipping_cost", "total_amount"]
INT_FIELDS = ["quantity"]
TEXT_FIELDS = [f for f in ORDER_FIELDS if f not in MONEY_FIELDS and f not in INT_FIELDS]

# The 15 columns of the fact table, in table order.
FACT_FIELDS = [
    "order_id", "customer_id", "product_id", "order_timestamp", "city", "country",
    "payment_type", "payment_status", "quantity", "unit_price", "discount", "tax",
    "shipping_cost", "total_amount", "order_status",
]


def _field_type(name: str) -> T.DataType:
    if name in MONEY_FIELDS:
        return T.DoubleType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.StringType()


ORDER_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in ORDER_FIELDS])

# JSON reading rules for order payloads: single-quoted names and strings and
# NaN as a number are accepted, as the producers send them.
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}


def decode_payload(value: Column) -> Column:
    """Binary payload -> UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


#: Names the wrapping of :func:`json_values`. No payload can know it, so none can end the wrapping itself.
SEAL = f"seal_{uuid.uuid4().hex}"


def json_values(text: Column, element: T.DataType) -> Column:
    """Parse ``text`` as the first of two elements of an array, a struct with the array as ``SEAL``.

    Spark's reader ignores what follows a JSON value at the top level. Here it would make
    the array longer or malformed, or keep it from ending with the second element, which
    bears the seal; :func:`is_one_value` tells.
    """
    if isinstance(element, T.StructType):
        element = T.StructType([*element.fields, T.StructField(SEAL, T.StringType())])
    last = f'["{SEAL}"]' if isinstance(element, T.ArrayType) else f'{{"{SEAL}":"{SEAL}"}}'
    whole = T.StructType([T.StructField(SEAL, T.ArrayType(element))])
    return F.from_json(F.concat(F.lit(f'{{"{SEAL}":['), text, F.lit(f",{last}]}}")), whole, JSON_OPTIONS)


def the_value(values: Column | str = SEAL) -> Column:
    """The parsed value in the array of :func:`json_values`."""
    return F.get(values, F.lit(0))


def is_one_value(element: type[T.DataType] = T.StructType, values: Column | str = SEAL) -> Column:
    """True when the array of :func:`json_values` holds exactly one value of the wanted kind, and then the seal."""
    last = F.get(values, F.lit(1))
    sealed = {
        T.StructType: lambda: last.getField(SEAL).isNotNull(),
        T.MapType: lambda: F.map_contains_key(last, SEAL),
        T.ArrayType: lambda: F.get(last, F.lit(0)) == SEAL,
    }[element]()
    return F.coalesce((F.size(values) == 2) & sealed & the_value(values).isNotNull(), F.lit(False))


def _exact_type(name: str) -> T.DataType:
    return T.VariantType() if name in TEXT_FIELDS else T.StringType()


def may_hold_misfit(text: Column, fields: list[str]) -> Column:
    """True when a typed value could come from a JSON value of another type.

    Spark turns a number, boolean, object or array in a text field into its text, and the
    string "NaN" in an amount into NaN. So the text is searched for a text field's name
    before anything but a string or null, an amount's name before a string, and for escaped
    letters, which a name could hold.
    """
    def before(names: list[str], value: str) -> list[str]:
        # names are told apart by their first letter, which spares most comparisons
        first = [f"{letter}(?:{'|'.join(name[1:] for name in same)})" for letter, same in groupby(sorted(names), lambda name: name[0])]
        return [f"""(?:{'|'.join(first)})["']\\s*+:\\s*+{value}"""] if names else []

    texts, amounts = ([f for f in fields if f in kind] for kind in (TEXT_FIELDS, MONEY_FIELDS))
    misfits = "|".join(before(texts, """[^"'\\sn]""") + before(amounts, """["']"""))
    return text.rlike(f"""["'](?:{misfits})""") | (text.contains("\\u00") & text.rlike(r"\\u00[5-7]"))


def parse_json_fields(df: DataFrame, text_col: str, fields: list[str], keep: list[str], is_object: str | None = None) -> DataFrame:
    """Select ``keep`` plus the typed order ``fields`` of the JSON object in ``text_col``.

    A field takes its value when the JSON value fits the field's type: a JSON
    string for text, an integer within INT range for ``quantity`` (``2.0`` or
    ``"2"`` give null), any number for money. Missing fields, misfits and JSON
    null give null; extra fields are ignored. Text that is not one JSON object,
    with nothing behind it, gives all fields null; ``is_object`` names an
    optional column that tells.

    Generators hold the parse and its fields, so filters and repeated references
    read their output instead of cloning the parse per use. Rows whose text could hold a
    misfit, a few in a thousand, are read a second time with their JSON types.
    """
    text = F.col(text_col)
    typed = T.StructType([ORDER_SCHEMA[f] for f in fields])
    kinds = T.StructType([T.StructField(f, _exact_type(f)) for f in fields if f not in INT_FIELDS])
    again = F.when(may_hold_misfit(text, fields), json_values(text, kinds))
    read = df.select(*keep, F.inline(F.array(F.struct(
        json_values(text, typed).getField(SEAL).alias("_typed"), again.getField(SEAL).alias("_again")))))

    def exact(f: str) -> Column:
        typed_value, value = F.col(f), the_value("_again").getField(f)
        if f in INT_FIELDS:
            return typed_value.alias(f)
        if f in TEXT_FIELDS:
            fits = (F.schema_of_variant(value) == "STRING") & (value.cast("string") == typed_value)
        else:  # a bare NaN or Infinity reads as quoted text, a string as its text
            fits = ~(F.isnan(typed_value) | (F.abs(typed_value) == float("inf"))) | ~value.rlike("^[A-Za-z+-]")
        return F.when(F.col("_again").isNull() | fits, typed_value).alias(f)

    one = is_one_value(values="_typed")
    flag = [one.alias(is_object)] if is_object else []
    orders = read.select(*keep, "_again", *flag, F.inline_outer(F.when(one, F.array(the_value("_typed")))))
    return orders.select(*keep, *([is_object] if is_object else []), *[exact(f) for f in fields])


def parse_order_columns(df: DataFrame, text_col: str, keep: list[str], is_object: str | None = None) -> DataFrame:
    """Select ``keep`` plus all 17 typed order fields; see :func:`parse_json_fields`."""
    return parse_json_fields(df, text_col, ORDER_FIELDS, keep, is_object)


def null_nan_money(df: DataFrame) -> DataFrame:
    """Lenient typing: NaN money values become null."""
    return df.withColumns({
        f: F.when(F.isnan(F.col(f)), F.lit(None).cast("double")).otherwise(F.col(f))
        for f in MONEY_FIELDS
        if f in df.columns
    })


def complete_order(df: DataFrame) -> Column:
    """True when all 17 fields are non-null and no money field is NaN."""
    cond = F.lit(True)
    for f in ORDER_FIELDS:
        cond = cond & F.col(f).isNotNull()
    for f in MONEY_FIELDS:
        cond = cond & ~F.isnan(F.col(f))
    return cond
