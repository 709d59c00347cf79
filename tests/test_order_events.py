"""Streams and summaries that follow single orders, against plain row-by-row versions."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopstream.operators import offsets, ordered, parse, sessions, summaries
from shopstream.sources import tables
from shopstream.sources.topic import replay_topic_dump, topic_file_stream
from shopstream.streaming import bounded_dedup, headline, payment_alerts, per_customer
from tests import model
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
ORDER = {  # made up for these tests
    "order_id": "o", "order_timestamp": "2026-03-01T00:00:00", "customer_id": "c", "product_id": "p", "category": "k", "quantity": 1,
    "unit_price": 5.0, "discount": 0.0, "tax": 0.0, "shipping_cost": 3.0, "total_amount": 8.0, "payment_type": "cod",
    "payment_status": "success", "city": "Town", "country": "Land", "loyalty_tier": "gold", "order_status": "delivered",
}


def record(offset, minutes, **fields):
    """A topic record that arrives ``minutes`` after the start; its order was placed then unless stated."""
    placed = (START + timedelta(minutes=fields.pop("placed", minutes))).strftime("%Y-%m-%dT%H:%M:%S.%f")
    value = json.dumps(ORDER | {"order_id": f"o{offset}", "order_timestamp": placed} | fields).encode()
    return ("t", 0, offset, START + timedelta(minutes=minutes), bytearray(value))


def topic_of(spark, folder, *batches):
    """The batches as a stream, one micro-batch each in the order given."""
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.ORDER_MESSAGES).coalesce(1).write.parquet(f"{folder}/topic/part-{k}")
    return topic_file_stream(spark, f"{folder}/topic/*", max_files_per_trigger=1)


def root_of(scale):
    root = os.path.join(data_root(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    return root


def messages_of(spark, root):
    """Records in order of arrival as dictionaries; one fetched twice comes once."""
    rows = tables.order_messages(spark, root).dropDuplicates(["topic", "topic_partition", "topic_offset"]).collect()
    return sorted((r.asDict() for r in rows), key=lambda r: (r["broker_ts"], r["topic_partition"], r["topic_offset"]))


# --- as-of join and intervals -------------------------------------------------------------------

def test_as_of_join_takes_the_latest_known_row(spark):
    history = spark.createDataFrame(
        [("a", START, "x"), ("a", START + timedelta(days=3), None), ("b", START + timedelta(hours=1), "y")], "k string, since timestamp, v string")
    asks = [("a", START - timedelta(seconds=1)), ("a", START), ("a", START), ("a", START + timedelta(days=2)), ("a", START + timedelta(days=9)),
            ("b", START), ("b", START + timedelta(days=40)), ("c", START), ("a", None), (None, START)]
    rows = spark.createDataFrame([(n, *ask) for n, ask in enumerate(asks)], "n int, k string, at timestamp")
    got = {r.n: r.v for r in ordered.as_of_join(rows, history, "k", "at", "since", ["v"]).collect()}
    assert got == {0: None, 1: "x", 2: "x", 3: "x", 4: None, 5: None, 6: "y", 7: None, 8: None, 9: None}


def test_a_busy_customer_is_dealt_over_tasks(spark):
    rows = spark.range(4000).select(F.lit("busy").alias("k"), (F.lit(START) + F.make_dt_interval(mins=F.col("id") * 20)).alias("at"), F.col("id").alias("v"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ordered.last_known(rows, "k", "at", F.col("v"), "last", before=True)
        assert found.where("last IS DISTINCT FROM nullif(v - 1, -1)").count() == 0
        assert found.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_tier_history_follows_late_orders(spark, scratch):
    first = [record(1, 10, loyalty_tier="gold"), record(2, 3000, loyalty_tier="gold"), record(3, 5, customer_id="d")]
    late = [record(4, 3100, placed=1500, loyalty_tier="silver"), record(5, 3200, loyalty_tier="gold"), record(2, 3000, loyalty_tier="gold")]
    per_customer.start_tier_history(topic_of(spark, scratch, first, late), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    history = per_customer.read_tier_history(spark, f"{scratch}/out")
    at = {m: (START + timedelta(minutes=m)).replace(tzinfo=None) for m in (5, 10, 1500, 3000)}
    assert sorted(map(tuple, history.collect()), key=str) == sorted(
        [("c", "gold", at[10], at[1500]), ("c", "silver", at[1500], at[3000]), ("c", "gold", at[3000], None), ("d", "gold", at[5], None)], key=str)
    fact = parse.fact_orders(spark.createDataFrame(first + late, tables.ORDER_MESSAGES))
    tiers = sorted((r.order_id, r.loyalty_tier) for r in per_customer.orders_with_tier(fact, history).collect())
    assert tiers == [("o1", "gold"), ("o2", "gold"), ("o2", "gold"), ("o3", "gold"), ("o4", "silver"), ("o5", "gold")]


# --- sessions -----------------------------------------------------------------------------------

def test_sessions_are_the_same_however_the_stream_is_cut(spark, scratch):
    records = [
        record(1, 0), record(2, 29), record(3, 59), record(4, 88, product_id="q"), record(5, 1430), record(6, 1445, payment_status="failed"),
        record(7, 60, customer_id="d"), record(7, 61, customer_id="c", placed=40), record(8, 90, placed=44), record(9, 100, order_timestamp="never"),
    ]
    expected = rows_of(sessions.customer_sessions(sessions.timed_orders(parse.fact_orders_deduplicated(spark.createDataFrame(records, tables.ORDER_MESSAGES)))))
    assert sorted((r["customer_id"], r["orders"], r["products"], r["failed_payments"]) for r in expected) == [("c", 2, 1, 1), ("c", 5, 2, 0), ("d", 1, 1, 0)]
    for name, batches in (("forward", [records[:5], records[5:]]), ("backward", [records[7:], records[3:7], records[:3]])):
        out = f"{scratch}/{name}"
        per_customer.start_customer_sessions(topic_of(spark, out, *batches), f"{out}/tables", f"{out}/ck").awaitTermination()
        assert_same_rows(rows_of(per_customer.read_customer_sessions(spark, f"{out}/tables")), expected, ["customer_id", "session_start"])


def test_orders_exactly_the_gap_apart_are_two_sessions(spark):
    rows = spark.createDataFrame([record(1, 0), record(2, 30), record(3, 59.99)], tables.ORDER_MESSAGES)
    assert sorted(r.orders for r in sessions.customer_sessions(sessions.timed_orders(parse.fact_orders(rows))).collect()) == [1, 2]


# --- waiting times --------------------------------------------------------------------------------

def test_waits_with_rewinds_and_small_bins(spark):
    records = spark.createDataFrame([record(k, k) for k in range(100, 160)] + [record(100, 100)], tables.ORDER_MESSAGES)
    commits = [(1, 110, 5), (2, 130, 6), (3, 105, 7), (4, 130, 8), (5, 900, 9)]
    rows = spark.createDataFrame([(i, "g", "t", 0, o, START + timedelta(hours=h)) for i, o, h in commits] + [(9, "idle", "t", 1, 5, START)], tables.OFFSET_COMMITS)
    got = {(r.group_id, r.hour.hour): r for r in offsets.processing_delay(records, rows, bin_size=7).collect()}
    for hour in (1, 2):
        waits = sorted(next(h for _, o, h in commits if o > k) * 3600 - k * 60 for k in range(100, 160) if k // 60 == hour)
        row = got["g", hour]
        assert (row.records, row.processed, row.max_wait_seconds) == (len(waits), len(waits), waits[-1])
        assert row.p95_wait_seconds == waits[math.ceil(len(waits) * 0.95) - 1] and math.isclose(row.avg_wait_seconds, sum(waits) / len(waits))
        assert tuple(got["idle", hour])[2:] == (len(waits), 0, None, None, None)


# --- alerts ---------------------------------------------------------------------------------------

def expected_alerts(messages, failures=3, span=timedelta(hours=24)):
    known, open_, alerts = set(), defaultdict(list), []
    for order in model.classify(messages)[0]:
        if order["order_id"] in known:
            continue
        known.add(order["order_id"])
        if order["payment_status"] != "failed" or order["customer_id"] is None:
            continue
        mine = [o for o in open_[order["customer_id"]] if order["broker_ts"] - o["broker_ts"] <= span] + [order]
        if len(mine) == failures:
            alerts.append({"customer_id": order["customer_id"], "order_id": order["order_id"], "alert_at": order["broker_ts"],
                           "first_failed_at": mine[0]["broker_ts"], "order_ids": [o["order_id"] for o in mine],
                           "amount": math.fsum(o["total_amount"] or 0 for o in mine)})
            mine = []
        open_[order["customer_id"]] = mine
    return alerts


def test_alerts_match_a_walk_over_the_topic_through_cuts_and_restarts(spark, scratch):
    root = root_of("sf0.01")
    expected = expected_alerts(messages_of(spark, root))
    assert len(expected) > 5
    replay_topic_dump(tables.order_messages(spark, root), f"{scratch}/topic", 3)
    for _ in range(2):  # the second run starts from the checkpoint of the first
        topic = topic_file_stream(spark, f"{scratch}/topic/*", max_files_per_trigger=1)
        payment_alerts.start_payment_alerts(topic, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    assert_same_rows(rows_of(payment_alerts.read_payment_alerts(spark, f"{scratch}/alerts")), expected, ["order_id"])


def test_failures_count_until_a_day_has_passed(spark, scratch):
    failed = {"payment_status": "failed"}
    day = 24 * 60
    batches = [[record(1, 0, **failed), record(2, 10, **failed)], [record(3, day, **failed), record(4, day + 5, **failed)],
               [record(5, 2 * day + 6, **failed), record(6, 2 * day + 7, **failed), record(7, 2 * day + 8, total_amount=None, **failed)]]
    payment_alerts.start_payment_alerts(topic_of(spark, scratch, *batches), f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    got = sorted((r.order_ids, r.amount) for r in payment_alerts.read_payment_alerts(spark, f"{scratch}/alerts").collect())
    assert got == [(["o1", "o2", "o3"], 24.0), (["o5", "o6", "o7"], 16.0)]


# --- bounded deduplication --------------------------------------------------------------------------

def test_bounded_dedup_keeps_first_records_and_reports_readmitted_ones(spark, scratch):
    root = root_of("odd")
    replay_topic_dump(tables.order_messages(spark, root), f"{scratch}/topic", 4)
    for _ in range(2):
        topic = topic_file_stream(spark, f"{scratch}/topic/*", max_files_per_trigger=1)
        bounded_dedup.start_bounded_dedup(topic, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    kept = bounded_dedup.read_kept(spark, f"{scratch}/out").collect()
    firsts = parse.dedup_orders(tables.order_messages(spark, root)).select("order_id", "topic_partition", "topic_offset").collect()
    assert sorted(tuple(r)[:3] for r in kept if not r.readmitted) == sorted(map(tuple, firsts))


def test_orders_are_let_in_again_once_forgotten(spark, scratch):
    again = {"order_id": "same"}
    batches = [[record(1, 0, **again), record(2, 5, **again)], [record(3, 50, **again), record(4, 60, **again)], [record(5, 61, **again)], [record(6, 100, **again)]]
    bounded_dedup.start_bounded_dedup(topic_of(spark, scratch, *batches), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert sorted((r.topic_offset, r.readmitted) for r in bounded_dedup.read_kept(spark, f"{scratch}/out").collect()) == [(1, False), (5, True)]


# --- totals and summaries -----------------------------------------------------------------------------

def test_headline_totals_survive_cuts_and_earlier_records(spark, scratch):
    later = [record(2, 3, order_id="x", total_amount=50.0), record(3, 3, total_amount=None, city=None)]
    earlier = [record(1, 1, order_id="x", total_amount=1.0), record(4, 4, total_amount=5.0)]
    headline.start_headline_totals(topic_of(spark, scratch, later, earlier), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = [(r.minute.minute, r.total_orders, r.total_revenue, r.avg_order_value) for r in headline.read_headline_totals(spark, f"{scratch}/out").orderBy("minute").collect()]
    assert got == [(1, 1, 1.0, 1.0), (3, 2, 1.0, 1.0), (4, 3, 6.0, 3.0)]


@pytest.mark.parametrize("days", [(1, 31), (8, 21), (5, 5)])
def test_range_summaries_are_near_the_exact_figures(spark, days):
    clean = parse.clean_orders(tables.order_messages(spark, root_of("sf0.1")))
    first, last = (date(2026, 3, d) for d in days)
    groups = defaultdict(list)
    for r in clean.select("city", "customer_id", "total_amount", "order_timestamp").collect():
        time = model.read_time(r.order_timestamp)
        if time is not None and first <= time.date() <= last:
            groups[r.city].append((r.customer_id, r.total_amount))
    got = {r.city: r for r in summaries.city_range_summary(summaries.city_days(clean), first, last).collect()}
    assert got.keys() == groups.keys()
    for city, orders in groups.items():
        row, n, values = got[city], len(orders), sorted(v for _, v in orders)
        customers = len({c for c, _ in orders})
        assert row.orders == n and math.isclose(row.revenue, math.fsum(values), rel_tol=1e-9)
        assert abs(row.customers_estimate - customers) <= max(1, 0.05 * customers)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [k + 1 for k, v in enumerate(values) if v == value]
            assert ranks and ranks[0] - max(1, 0.02 * n) <= share * n <= ranks[-1] + max(1, 0.02 * n)
