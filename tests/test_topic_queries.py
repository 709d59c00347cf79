"""Topic-based jobs against the brute-force model, over whole test tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from shopstream import queries as q
from tests import model
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

ROOTS = ["sf0.01", "odd"]


def _root(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


class Topic:
    def __init__(self, root):
        t = pq.read_table(os.path.join(root, "order_messages.parquet")).to_pylist()
        for r in t:
            r["broker_ts"] = model.to_utc_naive(r["broker_ts"])
        self.messages = t
        self.lenient, self.rejects = model.classify(t)
        self.clean = model.clean(t)
        cat = pq.read_table(os.path.join(root, "product_catalog.parquet")).to_pylist()
        self.catalog = {r["product_id"]: r for r in cat}


_cache = {}


@pytest.fixture(params=ROOTS)
def topic(request):
    root = _root(request.param)
    if root not in _cache:
        _cache[root] = Topic(root)
    return root, _cache[root]


def fsum(xs):
    xs = [x for x in xs if x is not None]
    return math.fsum(xs) if xs else None


def kpis(rows):
    amounts = [r["total_amount"] for r in rows if r["total_amount"] is not None]
    rev = fsum(amounts)
    return {
        "revenue": rev,
        "avg_order_value": rev / len(amounts) if amounts else None,
        "failed_payments": sum(r["payment_status"] == "failed" for r in rows),
        "cancelled_orders": sum(r["order_status"] == "cancelled" for r in rows),
    }


def group(rows, *keys):
    g = defaultdict(list)
    for r in rows:
        g[tuple(r[k] for k in keys)].append(r)
    return g


def test_parse_orders(spark, topic):
    root, t = topic
    expected = []
    for m in t.messages:
        order, _ = model.parse_object(model.decode(m["value"])[0])
        expected.append(order)
    actual = rows_of(q.parse_orders(spark, root))
    assert_same_rows(actual, expected, model.ORDER_FIELDS)


def test_clean_and_fact(spark, topic):
    root, t = topic
    expected = [{k: r[k] for k in model.ORDER_FIELDS} for r in t.clean]
    assert_same_rows(rows_of(q.clean_orders(spark, root)), expected, model.ORDER_FIELDS)
    fact = q.fact_orders(spark, root)
    assert fact.columns == model.FACT_FIELDS
    assert_same_rows(rows_of(fact), [{k: r[k] for k in model.FACT_FIELDS} for r in t.clean], model.FACT_FIELDS)


def test_lenient_and_rejects_partition_the_topic(spark, topic):
    root, t = topic
    cols = model.ORDER_FIELDS + ["event_time", "topic_partition", "topic_offset", "broker_ts", "payload"]
    lenient = q.parse_lenient(spark, root)
    assert lenient.columns == cols
    assert_same_rows(rows_of(lenient), [{c: r[c] for c in cols} for r in t.lenient],
                     ["topic_partition", "topic_offset", "payload"])
    rcols = ["topic_partition", "topic_offset", "broker_ts", "reason", "payload"]
    assert_same_rows(rows_of(q.parse_rejects(spark, root)), [{c: r[c] for c in rcols} for r in t.rejects],
                     ["topic_partition", "topic_offset", "reason"])
    assert len(t.lenient) + len(t.rejects) == len(t.messages)


def _first(rows):
    return min(rows, key=lambda r: (r["broker_ts"], r["topic_partition"], r["topic_offset"]))


def test_dedup_orders(spark, topic):
    root, t = topic
    cols = model.ORDER_FIELDS + ["event_time", "topic_partition", "topic_offset", "payload"]
    expected = [{c: _first(rs)[c] for c in cols} for rs in group(t.lenient, "order_id").values()]
    actual = q.dedup_orders(spark, root)
    assert actual.columns == cols
    assert_same_rows(rows_of(actual), expected, ["order_id"])


def test_fact_orders_deduplicated(spark, topic):
    root, t = topic
    expected = []
    for rs in group(t.clean, "order_id").values():
        w = min(rs, key=lambda r: r["_key"])
        expected.append({c: w[c] for c in model.FACT_FIELDS})
    assert_same_rows(rows_of(q.fact_orders_deduplicated(spark, root)), expected, ["order_id"])


def test_kpi_city(spark, topic):
    root, t = topic
    expected = [{"city": k[0], **kpis(rs)} for k, rs in group(t.clean, "city").items()]
    assert_same_rows(rows_of(q.kpi_city(spark, root)), expected, ["city"])


def test_kpi_country(spark, topic):
    root, t = topic
    expected = [{"country": k[0], "cities": len({r["city"] for r in rs}), **kpis(rs)}
                for k, rs in group(t.clean, "country").items()]
    assert_same_rows(rows_of(q.kpi_country(spark, root)), expected, ["country"])


def test_kpi_city_daily(spark, topic):
    root, t = topic
    timed = [dict(r, date=model.read_time(r["order_timestamp"]).date()) for r in t.clean
             if model.read_time(r["order_timestamp"])]
    expected = [{"city": k[0], "date": k[1], **kpis(rs)} for k, rs in group(timed, "city", "date").items()]
    assert_same_rows(rows_of(q.kpi_city_daily(spark, root)), expected, ["city", "date"])


def test_dimensions(spark, topic):
    root, t = topic
    for name, cols in [("dim_customers", ["customer_id", "loyalty_tier"]),
                       ("dim_products", ["product_id", "category"]),
                       ("dim_location", ["city", "country"]),
                       ("dim_payments", ["payment_type", "payment_status"])]:
        expected = [dict(zip(cols, k)) for k in {tuple(r[c] for c in cols) for r in t.clean}]
        actual = getattr(q, name)(spark, root)
        assert actual.columns == cols
        assert_same_rows(rows_of(actual), expected, cols)
    expected = []
    for ts in {r["order_timestamp"] for r in t.clean}:
        dt = model.read_time(ts)
        expected.append({"order_timestamp": ts, "date": dt.date() if dt else None,
                         "hour": dt.hour if dt else None, "minute": dt.minute if dt else None})
    assert_same_rows(rows_of(q.dim_time(spark, root)), expected, ["order_timestamp"])


def _latest(rs):
    def key(r):
        ts = model.read_time(r["order_timestamp"])
        return (ts is not None, ts or 0, r["order_id"], r["loyalty_tier"])
    return max(rs, key=lambda r: (key(r)[0], key(r)[1] if key(r)[0] else 0, key(r)[2], key(r)[3]))


def test_latest_customer_tier_and_star_join(spark, topic):
    root, t = topic
    expected = []
    tier = {}
    for k, rs in group(t.clean, "customer_id").items():
        w = _latest(rs)
        times = [model.read_time(r["order_timestamp"]) for r in rs]
        times = [x for x in times if x]
        tier[k[0]] = w["loyalty_tier"]
        expected.append({"customer_id": k[0], "loyalty_tier": w["loyalty_tier"],
                         "last_order_time": max(times) if times else None,
                         "tiers_seen": len({r["loyalty_tier"] for r in rs})})
    assert_same_rows(rows_of(q.latest_customer_tier(spark, root)), expected, ["customer_id"])

    wide = []
    for r in t.clean:
        dt = model.read_time(r["order_timestamp"])
        cat = t.catalog.get(r["product_id"], {}).get("category")
        wide.append({**{c: r[c] for c in model.FACT_FIELDS}, "loyalty_tier": tier[r["customer_id"]],
                     "category": cat, "date": dt.date() if dt else None,
                     "hour": dt.hour if dt else None, "minute": dt.minute if dt else None})
    actual = q.star_join(spark, root)
    assert_same_rows(rows_of(actual), wide, model.FACT_FIELDS)


def test_encode_orders_round_trip(spark, topic):
    root, t = topic
    rows = rows_of(q.encode_orders(spark, root))
    decoded = []
    for r in rows:
        order, obj = model.parse_object(r["json"])
        assert obj is not None and set(obj) == set(model.ORDER_FIELDS)
        decoded.append(order)
    assert_same_rows(decoded, [{k: r[k] for k in model.ORDER_FIELDS} for r in t.clean], model.ORDER_FIELDS,
                     rel=0, abs_=0)


def test_price_orders(spark, topic):
    root, t = topic
    expected = []
    for r in t.clean:
        qty = max(r["quantity"], 1)
        price = max(r["unit_price"], 5.0)
        ship = max(r["shipping_cost"], 3.0)
        exp = (Decimal(repr(price)) * qty - Decimal(repr(r["discount"])) + Decimal(repr(r["tax"]))
               + Decimal(repr(ship))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        gap = Decimal(repr(r["total_amount"])) - exp
        expected.append({"order_id": r["order_id"], "quantity_used": qty, "price_used": price,
                         "shipping_used": ship, "expected_total": float(exp), "total_gap": float(gap),
                         "within_rounding": abs(float(gap)) <= 0.005 * (qty + 1) + 1e-9})
    assert_same_rows(rows_of(q.price_orders(spark, root)), expected,
                     ["order_id", "expected_total", "total_gap", "price_used", "quantity_used"])


def test_failure_and_tier_views(spark, topic):
    root, t = topic
    expected = []
    for k, rs in group(t.clean, "payment_type").items():
        n = len(rs)
        f = sum(r["payment_status"] == "failed" for r in rs)
        c = sum(r["order_status"] == "cancelled" for r in rs)
        expected.append({"payment_type": k[0], "orders": n, "failed": f, "cancelled": c,
                         "failed_rate": f / n, "cancelled_rate": c / n})
    assert_same_rows(rows_of(q.failure_analysis(spark, root)), expected, ["payment_type"])
    expected = []
    for k, rs in group(t.clean, "loyalty_tier").items():
        k4 = kpis(rs)
        expected.append({"loyalty_tier": k[0], "orders": len(rs), "customers": len({r["customer_id"] for r in rs}),
                         "revenue": k4["revenue"], "avg_order_value": k4["avg_order_value"],
                         "failed_payments": k4["failed_payments"]})
    assert_same_rows(rows_of(q.tier_performance(spark, root)), expected, ["loyalty_tier"])


def test_catalog_views(spark, topic):
    root, t = topic
    def cat(pid):
        return t.catalog.get(pid, {}).get("category")

    expected = []
    for k, rs in group([dict(r, cc=cat(r["product_id"])) for r in t.clean], "cc").items():
        expected.append({"category": k[0], "orders": len(rs), "units": sum(r["quantity"] for r in rs),
                         "revenue": fsum(r["total_amount"] for r in rs),
                         "discount": fsum(r["discount"] for r in rs), "tax": fsum(r["tax"] for r in rs)})
    assert_same_rows(rows_of(q.category_performance(spark, root)), expected, ["category"])

    expected = []
    for k, rs in group(t.clean, "product_id").items():
        lp = t.catalog.get(k[0], {}).get("list_price")
        avg = fsum(r["unit_price"] for r in rs) / len(rs)
        expected.append({"product_id": k[0], "orders": len(rs), "units": sum(r["quantity"] for r in rs),
                         "revenue": fsum(r["total_amount"] for r in rs), "avg_unit_price": avg,
                         "list_price": lp, "price_ratio": avg / lp if lp else None})
    assert_same_rows(rows_of(q.product_performance(spark, root)), expected, ["product_id"])

    timed = [dict(r, cc=cat(r["product_id"]), date=model.read_time(r["order_timestamp"]).date())
             for r in t.clean if model.read_time(r["order_timestamp"])]
    expected = [{"category": k[0], "date": k[1], "orders": len(rs), "units": sum(r["quantity"] for r in rs),
                 "revenue": fsum(r["total_amount"] for r in rs)} for k, rs in group(timed, "cc", "date").items()]
    assert_same_rows(rows_of(q.category_daily_trend(spark, root)), expected, ["category", "date"])

    mism = defaultdict(int)
    for r in t.clean:
        cc = cat(r["product_id"])
        if cc is None or cc != r["category"]:
            mism[(r["product_id"], r["category"], cc)] += 1
    expected = [{"product_id": a, "order_category": b, "catalog_category": c, "orders": n}
                for (a, b, c), n in mism.items()]
    assert_same_rows(rows_of(q.category_mismatch(spark, root)), expected, ["product_id", "order_category"])


def test_time_and_customer_views(spark, topic):
    root, t = topic
    timed = [dict(r, et=model.read_time(r["order_timestamp"])) for r in t.clean]
    ok = [r for r in timed if r["et"]]
    buckets = group([dict(r, ws=r["et"].replace(minute=0, second=0, microsecond=0)) for r in ok], "ws")
    expected = []
    for k, rs in buckets.items():
        rev = fsum(r["total_amount"] for r in rs)
        expected.append({"window_start": k[0], "window_end": k[0] + timedelta(hours=1), "orders": len(rs),
                         "revenue": rev, "avg_order_value": rev / len(rs)})
    assert_same_rows(rows_of(q.revenue_trend(spark, root)), expected, ["window_start"])

    hours = group([dict(r, h=r["et"].hour) for r in ok], "h")
    expected = [{"hour": k[0], "orders": len(rs), "revenue": fsum(r["total_amount"] for r in rs),
                 "share_of_orders": len(rs) / len(ok)} for k, rs in hours.items()]
    assert_same_rows(rows_of(q.hourly_revenue_profile(spark, root)), expected, ["hour"])

    days = group([dict(r, date=r["et"].date()) for r in ok], "customer_id", "date")
    expected = [{"customer_id": k[0], "date": k[1], "orders": len(rs),
                 "revenue": fsum(r["total_amount"] for r in rs),
                 "avg_order_value": fsum(r["total_amount"] for r in rs) / len(rs)} for k, rs in days.items()]
    assert_same_rows(rows_of(q.customer_activity(spark, root)), expected, ["customer_id", "date"])

    expected = []
    per_customer = group(timed, "customer_id")
    for k, rs in per_customer.items():
        ts = [r["et"] for r in rs if r["et"]]
        expected.append({"customer_id": k[0], "orders": len(rs), "distinct_orders": len({r["order_id"] for r in rs}),
                         "revenue": fsum(r["total_amount"] for r in rs), "first_order_time": min(ts) if ts else None,
                         "last_order_time": max(ts) if ts else None,
                         "tiers_seen": len({r["loyalty_tier"] for r in rs})})
    assert_same_rows(rows_of(q.customer_summary(spark, root)), expected, ["customer_id"])

    ranked = sorted(((-fsum(r["total_amount"] for r in rs), k[0], len(rs)) for k, rs in per_customer.items()))
    expected = [{"rank": i + 1, "customer_id": c, "revenue": -nr, "orders": n}
                for i, (nr, c, n) in enumerate(ranked[:100])]
    actual = rows_of(q.top_customers_by_revenue(spark, root))
    assert_same_rows(actual, expected, ["rank"])


def test_sketches_within_bounds(spark, topic):
    root, t = topic
    per_city = group(t.clean, "city")
    est = {r["city"]: r for r in rows_of(q.approx_distinct_customers_by_city(spark, root))}
    assert set(est) == {k[0] for k in per_city}
    for k, rs in per_city.items():
        exact = len({r["customer_id"] for r in rs})
        got = est[k[0]]
        assert got["exact_orders"] == len(rs)
        if exact < 100:
            assert got["customers_estimate"] == exact
        else:
            assert abs(got["customers_estimate"] - exact) <= 0.05 * exact
    quant = {r["city"]: r for r in rows_of(q.order_value_quantiles_by_city(spark, root))}
    for k, rs in per_city.items():
        values = sorted(r["total_amount"] for r in rs)
        n = len(values)
        got = quant[k[0]]
        assert got["orders"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_topic_reports(spark, topic):
    root, t = topic
    distinct = {}
    for r in t.lenient:
        distinct[(r["topic_partition"], r["topic_offset"])] = r
    recs = list(distinct.values())
    expected = []
    for k, rs in group(recs, "order_id").items():
        if len(rs) >= 2:
            expected.append({"order_id": k[0], "copies": len(rs), "distinct_payloads": len({r["payload"] for r in rs}),
                             "first_broker_ts": min(r["broker_ts"] for r in rs),
                             "last_broker_ts": max(r["broker_ts"] for r in rs),
                             "partitions": len({r["topic_partition"] for r in rs})})
    assert_same_rows(rows_of(q.redelivery_report(spark, root)), expected, ["order_id"])

    rej = {(r["topic_partition"], r["topic_offset"]): r for r in t.rejects}.values()
    expected = [{"reason": k[0], "records": len(rs), "first_broker_ts": min(r["broker_ts"] for r in rs),
                 "last_broker_ts": max(r["broker_ts"] for r in rs)} for k, rs in group(list(rej), "reason").items()]
    assert_same_rows(rows_of(q.reject_summary(spark, root)), expected, ["reason"])

    counts, nulls = defaultdict(int), defaultdict(int)
    for r in recs:
        obj = model.read_json(r["payload"])
        for k, v in obj.items():
            counts[k] += 1
            nulls[k] += v is None
    expected = [{"field": k, "records": n, "null_values": nulls[k], "share": n / len(recs)} for k, n in counts.items()]
    assert_same_rows(rows_of(q.payload_field_census(spark, root)), expected, ["field"])

    lag_rows = defaultdict(list)
    for r in recs:
        if r["event_time"] is not None:
            lag_rows[r["broker_ts"].date()].append((r["broker_ts"] - r["event_time"]).total_seconds())
    expected = []
    for d, lags in lag_rows.items():
        expected.append({"day": d, "records": len(lags), "early": sum(x < 0 for x in lags),
                         "within_1s": sum(0 <= x <= 1 for x in lags), "within_1h": sum(1 < x <= 3600 for x in lags),
                         "within_1d": sum(3600 < x <= 86400 for x in lags), "over_1d": sum(x > 86400 for x in lags),
                         "max_lag_seconds": max(lags)})
    assert_same_rows(rows_of(q.arrival_lag_profile(spark, root)), expected, ["day"])


def test_branch_reconciliation(spark, topic):
    root, t = topic
    live = [_first(rs) for rs in group(t.lenient, "order_id").values()]
    fact = {k[0]: rs for k, rs in group(t.clean, "city").items() if k[0] is not None}
    lv = {k[0]: rs for k, rs in group(live, "city").items() if k[0] is not None}
    expected = []
    for c in set(fact) | set(lv):
        fr = fsum(r["total_amount"] for r in fact.get(c, [])) or 0.0
        lr = fsum(r["total_amount"] for r in lv.get(c, [])) or 0.0
        expected.append({"city": c, "fact_orders_n": len(fact.get(c, [])), "live_orders_n": len(lv.get(c, [])),
                         "fact_revenue": fr, "live_revenue": lr, "revenue_gap": fr - lr})
    assert_same_rows(rows_of(q.branch_reconciliation(spark, root)), expected, ["city"], abs_=1e-6)


def test_city_name_variants(spark, topic):
    import unicodedata

    root, t = topic
    spellings = defaultdict(int)
    for r in t.clean:
        spellings[r["city"]] += 1
    groups = defaultdict(list)
    for city, n in spellings.items():
        groups[unicodedata.normalize("NFC", city.strip()).casefold()].append((city, n))
    expected = []
    for members in groups.values():
        if len(members) < 2:
            continue
        canonical = min(members, key=lambda m: (-m[1], m[0]))[0]
        total = sum(n for _, n in members)
        expected += [{"city": c, "canonical_city": canonical, "orders": n, "group_orders": total,
                      "spellings": len(members)} for c, n in members]
    assert_same_rows(rows_of(q.city_name_variants(spark, root)), expected, ["city"])
