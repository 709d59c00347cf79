"""Order repair, product affinity, archive consolidation and demand forecasts on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopstream.functions.orders import ORDER_FIELDS, ORDER_SCHEMA
from shopstream.operators import affinity, forecast, repair
from shopstream.plans import consolidation
from shopstream.queries import demand_forecast as forecast_of_topic
from tests.conftest import data_root

ORDER = {
    "order_id": "o", "order_timestamp": "2026-03-05T10:00:00", "customer_id": "c", "product_id": "p", "category": "k", "quantity": 2,
    "unit_price": 10.005, "discount": 1.0, "tax": 0.5, "shipping_cost": 3.0, "total_amount": 22.51, "payment_type": "cod",
    "payment_status": "success", "city": "Town", "country": "Land", "loyalty_tier": "gold", "order_status": "delivered",
}


def table(spark, *changes):
    return spark.createDataFrame([tuple((ORDER | c)[f] for f in ORDER_FIELDS) for c in changes], ORDER_SCHEMA)


@pytest.mark.parametrize("stated, quantity", [
    ('"3"', 3), ("3.0", 3), ("3e0", 3), ('"007"', 7), ("2.5", None), ('"2.0"', None), ('" 2"', None), ('"-2"', None), ("-2.0", -2), ("true", None),
    ("null", None), ('""', None), ("3000000000", None), ('"3000000000"', None), ("1e300", None), ("NaN", None), ("[2]", None), ('"٣"', None)])
def test_quantity_is_read_from_text_and_whole_numbers(spark, stated, quantity):
    row = spark.createDataFrame([(f'{{"quantity": {stated}}}',)], "payload string").select(repair.stated_quantity(F.col("payload")).alias("q")).first()
    assert row.q == quantity


def test_gaps_are_filled_from_what_was_known_then(spark):
    clean = table(
        spark, {"order_id": "1", "order_timestamp": "2026-03-01T00:00:00", "loyalty_tier": "silver"}, {"order_id": "2", "order_timestamp": "2026-03-05T10:00:00"},
        {"order_id": "3", "order_timestamp": "2026-03-09T00:00:00", "loyalty_tier": "platinum"}, {"order_id": "4", "city": "Both"},
        {"order_id": "5", "city": "Both", "country": "Other", "customer_id": "d"})
    gaps = {
        "whole": {}, "tier": {"loyalty_tier": None}, "early": {"loyalty_tier": None, "order_timestamp": "2026-03-02T00:00:00"},
        "untimed": {"loyalty_tier": None, "order_timestamp": "soon"}, "country": {"country": None}, "unclear": {"country": None, "city": "Both"},
        "total": {"total_amount": None}, "both": {"total_amount": None, "quantity": None}, "category": {"category": None}, "lost": {"payment_type": None},
        "unknown": {"category": None, "product_id": "new", "customer_id": None, "loyalty_tier": None}}
    broken = table(spark, *({"order_id": k} | v for k, v in gaps.items())).withColumn("payload", F.lit('{"quantity": "2"}'))
    catalog = spark.createDataFrame([("p", "tools")], "product_id string, category string")
    rows = {r.order_id: r for r in repair.repair_orders(broken, clean, catalog).collect()}
    assert {k: (r.repaired_fields, r.complete) for k, r in rows.items()} == {
        "whole": (0, True), "tier": (1, True), "early": (1, True), "untimed": (0, False), "country": (1, True), "unclear": (0, False),
        "total": (1, True), "both": (2, True), "category": (1, True), "lost": (0, False), "unknown": (0, False)}
    assert rows["whole"].category == "k" and rows["category"].category == "tools"
    assert (rows["tier"].loyalty_tier, rows["early"].loyalty_tier) == ("gold", "silver")
    assert rows["country"].country == "Land"
    assert rows["total"].total_amount == rows["both"].total_amount == 22.51


def test_large_baskets_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BASKET", 4)
    bought = [("much", f"p{k:02}") for k in range(23)] + [("few", "p01"), ("few", "p07"), ("few", "p01"), ("one", "p07"), ("", "P01"), ("", "p01")]
    rows = affinity.product_affinity(spark.createDataFrame(bought, "customer_id string, product_id string")).collect()
    baskets, buyers = defaultdict(set), Counter(p for _, p in set(bought))
    for customer, product in bought:
        baskets[customer].add(product)
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    assert {(r.product_a, r.product_b): r.customers_both for r in rows} == pairs and len(rows) == len(pairs)
    for r in rows:
        assert (r.customers_a, r.customers_b) == (buyers[r.product_a], buyers[r.product_b])
        assert r.lift == pytest.approx(r.customers_both * 4 / (r.customers_a * r.customers_b))


def test_a_further_snapshot_changes_no_count(spark, scratch):
    first = [ORDER | {"order_id": "a", "note": "kept\nwhole"}, ORDER | {"order_id": "b", "order_timestamp": "soon"}, {"city": "Town"}, {"city": "Town"}]
    later = [ORDER | {"order_id": "a", "note": "newer"}, *first[1:], ORDER | {"order_id": "c", "order_timestamp": "2026-03-06T00:00:00"}]
    files = [("archive_20260310000000.json", json.dumps(first)), ("archive_20260311000000.json", json.dumps(later)), ("archive_20260312000000.json", "[{")]
    more = [*files, ("archive_20260313000000.json", json.dumps(later))]
    found = []
    for k, snapshots in enumerate((files, files, more)):
        out = f"{scratch}/{k}"
        manifest = consolidation.consolidate_archives(spark.createDataFrame(snapshots, "file_name string, content string"), out).collect()
        found.append(sorted((str(r.day), r.record_count) for r in manifest))
        assert sum(r.record_count + r.copies_left_out for r in manifest) == sum(len(json.loads(c)) for _, c in snapshots if c != "[{")
        assert [r.file_name for r in spark.read.json(f"{out}/unreadable").collect()] == ["archive_20260312000000.json"]
        orders = {json.loads(r.value).get("order_id"): json.loads(r.value) for r in spark.read.text(f"{out}/orders").collect()}
        assert set(orders) == {"a", "b", "c", None} and orders["a"]["note"] == "newer"
    assert found == [[("2026-03-05", 1), ("2026-03-06", 1), ("None", 2)]] * 3


def sales(spark, days, units, late=()):
    """Orders of ``units(day)`` for each day, arriving at once, and a catalog; the days before and after are cut off."""
    start = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    rows = [(p, units(d, p), (start + timedelta(d)).strftime("%Y-%m-%dT%H:%M:%S"), start + timedelta(d)) for d in range(days + 2) for p in "pq"]
    rows += [("p", n, (start + timedelta(d)).strftime("%Y-%m-%dT%H:%M:%S"), start + timedelta(arrives)) for d, n, arrives in late]
    orders = spark.createDataFrame(rows, "product_id string, quantity int, order_timestamp string, broker_ts timestamp")
    return orders, spark.createDataFrame([("p", "tools")], "product_id string, category string"), orders


def by_day(df):
    return {((r.day - datetime(2026, 3, 1).date()).days, r.category): (r.units, r.forecast) for r in df.collect()}


def test_steady_weeks_are_forecast_exactly(spark):
    def weekly(d, p):
        return 5 + (d % 7) ** 2 + (p == "q")

    found = by_day(forecast.demand_forecast(*sales(spark, 28, weekly)))
    assert found == {(d, c): (weekly(d, p) if d < 29 else None, weekly(d, p)) for d in range(22, 36) for c, p in (("tools", "p"), (None, "q"))}


def test_forecasts_know_only_what_had_arrived(spark):
    plain, surprised = (by_day(forecast.demand_forecast(*sales(spark, 20, lambda d, p: 4, late))) for late in ((), [(12, 900, 16), (17, 50, 17)]))
    past = [k for k in plain if k[0] < 21]
    assert len(past) == 14 and all(plain[k][1] == surprised[k][1] == 4 for k in past)
    assert surprised[17, "tools"][0] == 54


def test_no_forecast_from_less_than_two_weeks(spark):
    assert forecast.demand_forecast(*sales(spark, 13, lambda d, p: 1)).count() == 0
    assert forecast.demand_forecast(*sales(spark, 14, lambda d, p: 1)).count() == 28
    orders, catalog, _ = sales(spark, 14, lambda d, p: 1)
    assert forecast.demand_forecast(orders.limit(0), catalog, orders.limit(0)).count() == 0


def test_forecast_beats_the_week_before(spark):
    rng = random.Random(4)
    noise = {(d, p): rng.randrange(50, 150) for d in range(40) for p in "pq"}
    found = by_day(forecast.demand_forecast(*sales(spark, 35, lambda d, p: noise[d, p])))
    past = {k: v for k, v in found.items() if v[0] is not None}
    assert sum(abs(f - u) for u, f in past.values()) <= sum(abs(u - noise[d - 7, "p" if c else "q"]) for (d, c), (u, _) in past.items())
    root = os.path.join(data_root(), "sf0.01")
    rows = forecast_of_topic(spark, root).collect()
    assert len(rows) == 14 * len({r.category for r in rows}) > 0 and all(0 <= r.forecast < float("inf") for r in rows)
