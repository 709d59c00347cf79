"""Hand-computed orders and dirty payloads through both branches.

Every order, customer and city below is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from shopstream.operators import dashboard, kpi, parse, star
from shopstream.sources.tables import LIVE_STORE, ORDER_MESSAGES, PRODUCT_CATALOG
from tests.compare import assert_same_rows, rows_of

GOLDEN = [
    {"order_id": "o1", "order_timestamp": "2025-01-01T10:00:05.120000", "customer_id": "CUST-1001",
     "product_id": "P1002", "category": "Fashion", "quantity": 2, "unit_price": 80.0, "discount": 8.0, "tax": 6.4,
     "shipping_cost": 10.0, "total_amount": 168.4, "payment_type": "credit_card", "payment_status": "success",
     "city": "Lahore", "country": "Pakistan", "loyalty_tier": "gold", "order_status": "delivered"},
    {"order_id": "o2", "order_timestamp": "2025-01-01T10:00:40.000001", "customer_id": "CUST-1001",
     "product_id": "P1001", "category": "Electronics", "quantity": 1, "unit_price": 1200.0, "discount": 0.0,
     "tax": 96.0, "shipping_cost": 12.5, "total_amount": 1308.5, "payment_type": "paypal",
     "payment_status": "failed", "city": "Lahore", "country": "Pakistan", "loyalty_tier": "silver",
     "order_status": "cancelled"},
    {"order_id": "o3", "order_timestamp": "2025-01-01T10:01:00", "customer_id": "CUST-1002", "product_id": "P1003",
     "category": "Home", "quantity": 3, "unit_price": 300.0, "discount": 45.0, "tax": 24.0, "shipping_cost": 3,
     "total_amount": 882.0, "payment_type": "cod", "payment_status": "failed", "city": "Karachi",
     "country": "Pakistan", "loyalty_tier": "platinum", "order_status": "delivered"},
    {"order_id": "o4", "order_timestamp": "2025-01-02T00:00:00.500000", "customer_id": "CUST-1002",
     "product_id": "P1002", "category": "Fashion", "quantity": 4, "unit_price": 50.0, "discount": 0.0, "tax": 4.0,
     "shipping_cost": 8.0, "total_amount": 212.0, "payment_type": "debit_card", "payment_status": "success",
     "city": "Karachi", "country": "Pakistan", "loyalty_tier": "platinum", "order_status": "cancelled"},
    {"order_id": "o5", "order_timestamp": "2025-01-02T23:59:59.999999", "customer_id": "CUST-1003",
     "product_id": "P1004", "category": "Beauty", "quantity": 1, "unit_price": 60.0, "discount": 3.0, "tax": 4.8,
     "shipping_cost": 9.2, "total_amount": 71.0, "payment_type": "credit_card", "payment_status": "success",
     "city": "Islamabad", "country": "Pakistan", "loyalty_tier": "gold", "order_status": "delivered"},
]

T0 = datetime(2025, 1, 1, 10, 0, 0)


def _messages(spark, payloads):
    rows = [("t", 0, i, T0 + timedelta(seconds=i), None if p is None else bytearray(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ORDER_MESSAGES)


def _encode(o):
    return json.dumps(o).encode()


def test_golden_city_kpis_and_dimensions(spark):
    messages = _messages(spark, [_encode(o) for o in GOLDEN])
    clean = parse.clean_orders(messages)
    expected = [
        {"city": "Islamabad", "revenue": 71.0, "avg_order_value": 71.0, "failed_payments": 0, "cancelled_orders": 0},
        {"city": "Karachi", "revenue": 1094.0, "avg_order_value": 547.0, "failed_payments": 1, "cancelled_orders": 1},
        {"city": "Lahore", "revenue": 1476.9, "avg_order_value": 738.45, "failed_payments": 1, "cancelled_orders": 1},
    ]
    assert_same_rows(rows_of(kpi.kpi_city(clean)), expected, ["city"])
    counts = {name: getattr(star, name)(clean).count() for name in
              ["dim_customers", "dim_products", "dim_time", "dim_location", "dim_payments"]}
    assert counts == {"dim_customers": 4, "dim_products": 4, "dim_time": 5, "dim_location": 3, "dim_payments": 4}
    catalog = spark.createDataFrame([("P1002", "Fashion", "Scarf ", 79.0)], PRODUCT_CATALOG)
    wide = rows_of(star.star_join(clean, catalog))
    assert len(wide) == 5
    assert {r["loyalty_tier"] for r in wide if r["customer_id"] == "CUST-1001"} == {"silver"}
    assert {r["order_id"]: r["category"] for r in wide}["o1"] == "Fashion"
    assert {r["order_id"]: r["category"] for r in wide}["o2"] is None
    assert star.dim_customers(clean).join(clean, "customer_id").count() == 7


def test_golden_dashboard_headline(spark):
    docs = [(f"{i:024x}", T0, json.dumps(o)) for i, o in enumerate(GOLDEN)]
    store = parse.parse_store(spark.createDataFrame(docs, LIVE_STORE))
    head = rows_of(dashboard.headline_kpis(store))[0]
    assert (head["revenue_text"], head["orders_text"], head["aov_text"]) == ("$2,641.90", "5", "$528.38")
    assert {r["city"] for r in rows_of(dashboard.failed_payments_by_city(store))} == {"Karachi", "Lahore"}
    assert {r["city"] for r in rows_of(dashboard.cancelled_orders_by_city(store))} == {"Karachi", "Lahore"}
    empty = parse.parse_store(spark.createDataFrame([], LIVE_STORE))
    head = rows_of(dashboard.headline_kpis(empty))[0]
    assert (head["revenue_text"], head["orders_text"], head["aov_text"], head["total_orders"]) == \
        ("N/A", "N/A", "N/A", 0)


def _variant(change):
    o = dict(GOLDEN[0])
    change(o)
    return o


# (payload, kept by the strict branch, lenient outcome: reason or a field check)
DIRTY = [
    ("extra number", _encode(_variant(lambda o: o.update(x=1))), True, None),
    ("extra true", _encode(_variant(lambda o: o.update(x=True))), True, None),
    ("single quotes", json.dumps(GOLDEN[0]).replace('"', "'").encode(), True, None),
    ("city missing", _encode(_variant(lambda o: o.pop("city"))), False, ("city", None)),
    ("city null", _encode(_variant(lambda o: o.update(city=None))), False, ("city", None)),
    ("city empty", _encode(_variant(lambda o: o.update(city=""))), True, ("city", "")),
    ("quantity text", _encode(_variant(lambda o: o.update(quantity="2"))), False, ("quantity", None)),
    ("quantity float", _encode(_variant(lambda o: o.update(quantity=2.0))), False, ("quantity", None)),
    ("quantity negative", _encode(_variant(lambda o: o.update(quantity=-2))), True, ("quantity", -2)),
    ("total NaN", _encode(_variant(lambda o: o.update(total_amount=float("nan")))), False, ("total_amount", None)),
    ("time unreadable", _encode(_variant(lambda o: o.update(order_timestamp="oops"))), True, ("event_time", None)),
    ("order_id missing", _encode(_variant(lambda o: o.pop("order_id"))), False, "missing_order_id"),
    ("truncated", _encode(GOLDEN[0])[:-20], False, "malformed"),
    ("array", b"[" + _encode(GOLDEN[0]) + b"]", False, "malformed"),
    ("empty", b"", False, "malformed"),
    ("null payload", None, False, "null_payload"),
    ("bad utf-8", _encode(GOLDEN[0]).replace(b"Lahore", b"Lah\xffore"), True, "invalid_utf8"),
]


@pytest.mark.parametrize("label,payload,strict,lenient", DIRTY, ids=[d[0] for d in DIRTY])
def test_dirty_payloads(spark, label, payload, strict, lenient):
    messages = _messages(spark, [payload])
    assert parse.clean_orders(messages).count() == (1 if strict else 0)
    accepted = rows_of(parse.parse_lenient(messages))
    rejected = rows_of(parse.parse_rejects(messages))
    assert len(accepted) + len(rejected) == 1
    if isinstance(lenient, str):
        assert rejected and rejected[0]["reason"] == lenient
    else:
        assert accepted, rejected
        if lenient is not None:
            field, value = lenient
            assert accepted[0][field] == value


def test_bad_utf8_text_is_replaced(spark):
    messages = _messages(spark, [b'{"order_id": "x\xff"}'])
    row = rows_of(parse.parse_rejects(messages))[0]
    assert row["payload"] == '{"order_id": "x�"}'
    assert rows_of(parse.parse_orders(messages))[0]["order_id"] == "x�"


def test_first_version_wins(spark):
    o1 = _encode(GOLDEN[0])
    resent = _encode(_variant(lambda o: o.update(total_amount=999.0)))
    messages = _messages(spark, [o1, o1, resent, _encode(GOLDEN[1])])
    dedup = rows_of(parse.dedup_orders(messages))
    assert sorted(r["order_id"] for r in dedup) == ["o1", "o2"]
    assert {r["order_id"]: r["total_amount"] for r in dedup}["o1"] == 168.4
    again = parse.dedup_orders(messages)
    assert again.count() == 2
    assert parse.fact_orders(messages).count() == 4
