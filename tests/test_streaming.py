"""Streaming jobs: batch equivalence, micro-batch independence, restart and replay."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators import parse, star, trends
from shopstream.operators.dashboard import city_panels
from shopstream.operators.kpi import kpi_city
from shopstream.sources import tables
from shopstream.sources.topic import replay_topic_dump, topic_file_stream
from shopstream.streaming import live_orders, revenue_trend, star_schema
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def topic_root():
    root = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(root):
        pytest.skip("no sf0.01 tables")
    return root


@pytest.fixture(scope="module")
def chunked(spark, topic_root, tmp_path_factory):
    """The topic dump replayed as four files, one micro-batch each."""
    folder = str(tmp_path_factory.mktemp("topic"))
    replay_topic_dump(tables.order_messages(spark, topic_root), folder, 4)
    return folder


def _stream(spark, folder):
    return topic_file_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def _batch_ids(spark, path):
    return sorted(r[0] for r in spark.read.parquet(path).select("batch_id").distinct().collect())


def test_star_schema_stream_equals_batch(spark, topic_root, chunked, scratch):
    out, ckpt = f"{scratch}/star", f"{scratch}/ckpt"
    star_schema.start_star_schema(_stream(spark, chunked), out, ckpt).awaitTermination()
    messages = tables.order_messages(spark, topic_root)
    assert _batch_ids(spark, f"{out}/fact_orders") == [0, 1, 2, 3]
    fact = star_schema.read_fact(spark, out)
    assert_same_rows(rows_of(fact), rows_of(parse.fact_orders(messages)), fact.columns)

    # per-batch KPI log merged over batches equals the KPIs over the whole topic
    log = star_schema.read_star_table(spark, out, "kpis")
    merged = log.groupBy("city").agg(
        F.sum("revenue").alias("revenue"),
        (F.sum("revenue") / F.sum("order_count")).alias("avg_order_value"),
        F.sum("failed_payments").alias("failed_payments"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )
    assert_same_rows(rows_of(merged), rows_of(kpi_city(parse.clean_orders(messages))), ["city"])

    # dimensions: distinct within a batch, and their union is the batch dimension
    dims = star_schema.read_star_table(spark, out, "dim_customers")
    per_batch = dims.groupBy("batch_id", "customer_id", "loyalty_tier").count()
    assert per_batch.filter("count > 1").count() == 0
    clean = parse.clean_orders(messages)
    assert dims.select("customer_id", "loyalty_tier").distinct().count() == \
        clean.select("customer_id", "loyalty_tier").distinct().count()

    # a restart from the checkpoint with no new files writes nothing new
    star_schema.start_star_schema(_stream(spark, chunked), out, ckpt).awaitTermination()
    assert _batch_ids(spark, f"{out}/fact_orders") == [0, 1, 2, 3]
    assert star_schema.read_fact(spark, out).count() == fact.count()


def test_star_batch_replay_replaces_its_output(spark, topic_root, scratch):
    messages = tables.order_messages(spark, topic_root)
    write = star_schema.star_batch_writer(scratch)
    write(messages, 7)
    first = {t: star_schema.read_star_table(spark, scratch, t).count() for t in star_schema.STAR_TABLES}
    write(messages, 7)
    again = {t: star_schema.read_star_table(spark, scratch, t).count() for t in star_schema.STAR_TABLES}
    assert first == again
    assert first["fact_orders"] == parse.fact_orders(messages).count()


def test_live_orders_stream_equals_batch(spark, topic_root, chunked, scratch):
    out, ckpt = f"{scratch}/live", f"{scratch}/ckpt"
    live_orders.start_live_orders(_stream(spark, chunked), out, ckpt).awaitTermination()
    messages = tables.order_messages(spark, topic_root)
    expected = rows_of(parse.dedup_orders(messages).drop("topic_partition", "topic_offset"))
    assert_same_rows(rows_of(live_orders.read_live(spark, out)), expected, ["order_id"])
    assert_same_rows(rows_of(live_orders.read_rejects(spark, out)), rows_of(parse.parse_rejects(messages)),
                     ["topic_partition", "topic_offset"])

    # restart: nothing re-read
    live_orders.start_live_orders(_stream(spark, chunked), out, ckpt).awaitTermination()
    assert _batch_ids(spark, f"{out}/live") == [0, 1, 2, 3]
    # a replayed batch replaces its output
    live_orders.live_batch_writer(out)(spark.read.parquet(f"{chunked}/chunk-00003"), 3)
    assert_same_rows(rows_of(live_orders.read_live(spark, out)), expected, ["order_id"])


def test_running_kpis_equal_batch(spark, topic_root, chunked, scratch):
    out, ckpt = f"{scratch}/kpis", f"{scratch}/ckpt"
    live_orders.start_running_kpis(_stream(spark, chunked), out, ckpt).awaitTermination()
    panels = rows_of(city_panels(parse.dedup_orders(tables.order_messages(spark, topic_root))))
    assert_same_rows(rows_of(live_orders.read_running_kpis(spark, out)), panels, ["city"])
    live_orders.start_running_kpis(_stream(spark, chunked), out, ckpt).awaitTermination()
    assert_same_rows(rows_of(live_orders.read_running_kpis(spark, out)), panels, ["city"])


def _records(*orders):
    """Topic records of made-up orders: (minute of arrival, order_id, city, amount)."""
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    return [("orders", 0, minute, start + timedelta(minutes=minute),
             json.dumps({"order_id": oid, "city": city, "total_amount": amount, "order_timestamp": f"2026-03-0{1 + minute % 3}T10:00:00"}).encode())
            for minute, oid, city, amount in orders]


def test_an_earlier_record_in_a_later_batch_wins(spark, scratch):
    first = _records((5, "a", "Rome", 10.0), (6, "b", "Rome", 1e30), (7, "c", "Oslo", 3.0))
    second = _records((1, "b", "Rome", 2.0), (2, "c", "Bern", 4.0), (8, "a", "Rome", 99.0), (9, "d", "Rome", None))
    for k, part in enumerate([first, second]):
        spark.createDataFrame(part, tables.ORDER_MESSAGES).coalesce(1).write.parquet(f"{scratch}/topic/part-{k}")
        stream = topic_file_stream(spark, f"{scratch}/topic/*", max_files_per_trigger=1)
        live_orders.start_live_orders(stream, f"{scratch}/live", f"{scratch}/ck-live").awaitTermination()
        live_orders.start_running_kpis(stream, f"{scratch}/kpis", f"{scratch}/ck-kpis").awaitTermination()
        if not k:
            live_orders.compact_live_orders(spark, f"{scratch}/live")
            found = {r["city"]: r["revenue"] for r in rows_of(live_orders.read_running_kpis(spark, f"{scratch}/kpis"))}
            assert found == {"Rome": 1e30, "Oslo": 3.0}
    expected = {"a": ("Rome", 10.0), "b": ("Rome", 2.0), "c": ("Bern", 4.0), "d": ("Rome", None)}
    assert {r["order_id"]: (r["city"], r["total_amount"]) for r in rows_of(live_orders.read_live(spark, f"{scratch}/live"))} == expected
    kpis = {r["city"]: (r["revenue"], r["avg_order_value"]) for r in rows_of(live_orders.read_running_kpis(spark, f"{scratch}/kpis"))}
    assert kpis == {"Rome": (12.0, 6.0), "Bern": (4.0, 4.0)}

    # compaction keeps the winners, on one date each, and changes nothing when run again
    compacted = live_orders.compact_live_orders(spark, f"{scratch}/live")
    assert {r["order_id"]: (r["city"], r["total_amount"]) for r in rows_of(compacted)} == expected
    assert all(r["order_date"] == r["event_time"].date() for r in rows_of(compacted))
    versions = sorted(os.listdir(f"{scratch}/live/compacted"))
    assert_same_rows(rows_of(live_orders.compact_live_orders(spark, f"{scratch}/live")), rows_of(compacted), ["order_id"])
    assert len(versions) == 2 and sorted(os.listdir(f"{scratch}/live/compacted")) == versions


def test_dimension_views_keep_the_row_count_of_the_fact(spark, topic_root):
    from shopstream import queries as q

    members = q.star_schema_views(spark, topic_root)
    clean = parse.clean_orders(tables.order_messages(spark, topic_root))
    found = {r["dimension"]: r["count"] for r in rows_of(members.groupBy("dimension").count())}
    assert found == {name: getattr(star, f"dim_{name}")(clean).count() for name in ("customers", "products", "time", "location", "payments")}
    joined = "SELECT count(*) AS n FROM fact_orders JOIN dim_time USING (order_timestamp) JOIN dim_location USING (city, country) JOIN dim_payments USING (payment_type, payment_status)"
    assert spark.sql(joined).first()["n"] == clean.count()


def test_city_trend_counts_every_order_in_time(spark, topic_root, chunked, scratch):
    revenue_trend.start_city_trend(_stream(spark, chunked), f"{scratch}/trend", f"{scratch}/ckpt").awaitTermination()
    streamed = {(r["city"], r["window_start"]): r for r in rows_of(spark.read.parquet(f"{scratch}/trend"))}
    assert len(streamed) == spark.read.parquet(f"{scratch}/trend").count()
    timed = parse.clean_orders_with_records(tables.order_messages(spark, topic_root)).withColumn("t", F.try_to_timestamp("order_timestamp")).filter("t is not null")
    # an order is in time if its hour ends later than an hour before the newest order time so far
    seen = timed.withColumn("newest", F.max("t").over(Window.orderBy("broker_ts")))
    hour = F.date_trunc("hour", "t")
    prompt = F.count_if(hour + F.expr("INTERVAL 1 HOUR") > F.col("newest") - F.expr("INTERVAL 1 HOUR"))
    expected = rows_of(seen.groupBy("city", hour.alias("start")).agg(prompt.alias("prompt"), F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")))
    newest = max(r["start"] for r in expected)
    assert streamed
    for e in expected:
        r = streamed.get((e["city"], e["start"]))
        if r is None:
            assert not e["prompt"] or e["start"] >= newest - timedelta(hours=1)
            continue
        assert e["prompt"] <= r["orders"] <= e["orders"]
        assert r["avg_order_value"] == pytest.approx(r["revenue"] / r["orders"])
        if r["orders"] == e["orders"]:
            assert r["revenue"] == pytest.approx(e["revenue"])


def test_revenue_trend_stream_within_bounds(spark, topic_root, chunked, scratch):
    out, ckpt = f"{scratch}/trend", f"{scratch}/ckpt"
    revenue_trend.start_revenue_trend(_stream(spark, chunked), out, ckpt).awaitTermination()
    streamed = {r["window_start"]: r for r in rows_of(revenue_trend.read_trend(spark, out))}
    _assert_within_lateness_bounds(spark, tables.order_messages(spark, topic_root), streamed)


def _assert_within_lateness_bounds(spark, messages, streamed):
    decoded = parse.clean_orders_with_records(messages)
    all_rows = {r["window_start"]: r for r in rows_of(trends.revenue_trend(decoded))}
    on_time = decoded.filter(
        F.col("broker_ts") <= F.try_to_timestamp(F.col("order_timestamp")) + F.expr("INTERVAL 30 MINUTES")
    )
    prompt = {r["window_start"]: r for r in rows_of(trends.revenue_trend(on_time))}
    newest = max(r["window_end"] for r in all_rows.values())
    for ws, r in streamed.items():
        lo, hi = prompt.get(ws), all_rows[ws]
        assert (lo["orders"] if lo else 0) <= r["orders"] <= hi["orders"]
    for ws, r in prompt.items():
        if r["window_end"] <= newest - timedelta(hours=2):
            assert ws in streamed


def test_kpi_log_merges_to_city_kpis(spark, topic_root):
    from shopstream import queries as q

    log = q.stream_kpi_log(spark, topic_root)
    assert log.columns == ["batch_id", "city", "revenue", "avg_order_value", "failed_payments",
                           "cancelled_orders", "order_count"]
    merged = log.groupBy("city").agg(
        F.sum("revenue").alias("revenue"),
        (F.sum("revenue") / F.sum("order_count")).alias("avg_order_value"),
        F.sum("failed_payments").alias("failed_payments"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )
    expected = kpi_city(parse.clean_orders(tables.order_messages(spark, topic_root)))
    assert_same_rows(rows_of(merged), rows_of(expected), ["city"])


def test_streams_resume_where_they_stopped(spark, topic_root, scratch):
    """Stop after half the topic, add the rest, restart from the checkpoints: same tables as one run."""
    messages = tables.order_messages(spark, topic_root)
    staged = f"{scratch}/staged"
    whole = f"{scratch}/whole"
    replay_topic_dump(messages, whole, 4)
    paths = sorted(os.listdir(whole))

    def stage(names):
        for name in names:
            spark.read.parquet(f"{whole}/{name}").coalesce(1).write.parquet(f"{staged}/{name}")

    def run_all():
        star_schema.start_star_schema(_stream(spark, staged), f"{scratch}/star", f"{scratch}/ck-star").awaitTermination()
        live_orders.start_live_orders(_stream(spark, staged), f"{scratch}/live", f"{scratch}/ck-live").awaitTermination()
        revenue_trend.start_revenue_trend(_stream(spark, staged), f"{scratch}/trend", f"{scratch}/ck-trend").awaitTermination()

    stage(paths[:2])
    run_all()
    stage(paths[2:])
    run_all()

    assert _batch_ids(spark, f"{scratch}/star/fact_orders") == [0, 1, 2, 3]
    fact = star_schema.read_fact(spark, f"{scratch}/star")
    assert_same_rows(rows_of(fact), rows_of(parse.fact_orders(messages)), fact.columns)
    live = live_orders.read_live(spark, f"{scratch}/live")
    assert_same_rows(rows_of(live), rows_of(parse.dedup_orders(messages).drop("topic_partition", "topic_offset")),
                     ["order_id"])

    # the trend across the restart emits the same buckets as one uninterrupted run, each once, and
    # stays within the lateness bounds (which late rows are dropped depends on watermark timing)
    revenue_trend.start_revenue_trend(_stream(spark, whole), f"{scratch}/trend1",
                                      f"{scratch}/ck-trend1").awaitTermination()
    once = {r["window_start"] for r in rows_of(revenue_trend.read_trend(spark, f"{scratch}/trend1"))}
    resumed = rows_of(revenue_trend.read_trend(spark, f"{scratch}/trend"))
    assert len(resumed) == len({r["window_start"] for r in resumed})
    assert once == {r["window_start"] for r in resumed}
    _assert_within_lateness_bounds(spark, messages, {r["window_start"]: r for r in resumed})


@pytest.fixture(scope="module")
def topic_in_files(spark, tmp_path_factory):
    """Eight made-up orders, an hour and a customer apart, as a topic table of four files."""
    root = str(tmp_path_factory.mktemp("files"))
    order = {"product_id": "p", "category": "k", "quantity": 1, "unit_price": 5.0, "discount": 0.0, "tax": 0.0, "shipping_cost": 3.0, "total_amount": 8.0,
             "payment_type": "cod", "payment_status": "success", "city": "Town", "country": "Land", "loyalty_tier": "gold", "order_status": "delivered"}
    rows = [("t", 0, hour, datetime(2026, 3, 1, hour, tzinfo=timezone.utc),
             json.dumps(order | {"order_id": f"o{hour}", "customer_id": f"c{hour}", "order_timestamp": f"2026-03-01T0{hour}:00:00"}).encode()) for hour in range(8)]
    spark.createDataFrame(rows, tables.ORDER_MESSAGES).repartition(4).write.parquet(f"{root}/order_messages.parquet")
    return root


@pytest.mark.parametrize(("job", "rows"), [
    ("stream_live_orders", 8),
    ("stream_running_kpis", 1),
    ("customer_tier_history", 8),
    ("kpi_city_batch", 1),
    ("kpi_city_stream_window", 6),  # the last two hours aren't final
    ("orders_with_tier", 8),
    ("stream_customer_sessions", 8),
    ("stream_headline_totals", 8),
    ("stream_kpi_log", 1),
    ("stream_revenue_trend", 6),
    ("stream_star_schema", 8),
    ("stream_dedup_bounded", 8),
])
def test_streams_read_a_topic_table_of_several_files(spark, topic_in_files, job, rows):
    from shopstream import queries as q

    assert getattr(q, job)(spark, topic_in_files).count() == rows


def test_each_part_of_a_replayed_topic_is_written_by_all_tasks_and_read_at_once(spark, topic_in_files, scratch):
    from shopstream import queries as q

    held = []

    def start(topic, out, checkpoint):
        def write(batch, batch_id):
            rows = batch.select("topic_offset", F.input_file_name()).collect()
            held.append((batch_id, sorted(r[0] for r in rows), len({r[1] for r in rows})))

        return topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    files = spark.read.parquet(f"{topic_in_files}/order_messages.parquet")
    more = files.unionByName(files.withColumn("topic_offset", F.col("topic_offset") + 8)).repartition(4)
    more.write.parquet(f"{scratch}/order_messages.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "134217728")  # a task for every file
    try:
        q._stream_in_parts(spark, scratch, scratch, start, 2)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [h[:2] for h in held] == [(0, [0, 1, 2, 3, 8, 9, 10, 11]), (1, [4, 5, 6, 7, 12, 13, 14, 15])]
    assert min(h[2] for h in held) > 1


def test_a_large_micro_batch_parts_its_dates(spark, scratch, monkeypatch):
    monkeypatch.setattr(live_orders, "SHARE", 10, raising=False)
    rows = _records(*((k % 60, f"o{k}", "Rome", 1.0) for k in range(0, 180, 3)))  # all of one date
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        live_orders.live_batch_writer(scratch)(spark.createDataFrame(rows, tables.ORDER_MESSAGES), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert live_orders.read_live(spark, scratch).count() == 60
    assert spark.read.parquet(f"{scratch}/live").select(F.input_file_name()).distinct().count() > 1
