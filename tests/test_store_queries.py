"""Live store, archive and consumer-offset jobs against the brute-force model."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shopstream import queries as q
from shopstream.plans import archive as archive_jobs
from shopstream.plans import resume as resume_job
from shopstream.plans import store as store_job
from shopstream.sources import tables
from tests import model
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root
from tests.test_topic_queries import Topic, fsum, group

ROOTS = ["sf0.01", "odd"]


class Store:
    def __init__(self, root):
        self.docs = pq.read_table(os.path.join(root, "live_store.parquet")).to_pylist()
        for d in self.docs:
            d["inserted_at"] = model.to_utc_naive(d["inserted_at"])
            order, obj = model.parse_object(d["doc"])
            for f in model.MONEY:
                if order[f] is not None and math.isnan(order[f]):
                    order[f] = None
            d["order"] = order
            d["obj"] = obj
            d["oid"] = obj.get("order_id") if isinstance(obj, dict) and isinstance(obj.get("order_id"), str) else None
        self.files = pq.read_table(os.path.join(root, "archive_files.parquet")).to_pylist()
        for f in self.files:
            try:
                arr = model.read_json(f["content"])
            except model.Malformed:
                arr = None
            f["docs"] = arr if isinstance(arr, list) else None
        self.commits = pq.read_table(os.path.join(root, "offset_commits.parquet")).to_pylist()
        for c in self.commits:
            c["committed_at"] = model.to_utc_naive(c["committed_at"])


_cache = {}


@pytest.fixture(params=ROOTS)
def store(request):
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    if root not in _cache:
        _cache[root] = Store(root)
    return root, _cache[root]


def _panel_rows(s):
    return [d["order"] for d in s.docs]


def test_parse_store_and_dashboard(spark, store):
    root, s = store
    expected = [{"doc_id": d["doc_id"], "inserted_at": d["inserted_at"], **d["order"],
                 "event_time": model.read_time(d["order"]["order_timestamp"])} for d in s.docs]
    assert_same_rows(rows_of(q.parse_store(spark, root)), expected, ["doc_id"])
    orders = _panel_rows(s)
    cols = ["city", "total_amount", "payment_status", "order_status"]
    assert_same_rows(rows_of(q.scan_live_projected(spark, root)), [{c: o[c] for c in cols} for o in orders], cols)
    by_city = {k[0]: rs for k, rs in group(orders, "city").items() if k[0] is not None}
    assert_same_rows(rows_of(q.revenue_by_city(spark, root)),
                     [{"city": c, "revenue": fsum(r["total_amount"] for r in rs) or 0.0} for c, rs in by_city.items()],
                     ["city"])
    exp_aov = []
    for c, rs in by_city.items():
        a = [r["total_amount"] for r in rs if r["total_amount"] is not None]
        exp_aov.append({"city": c, "avg_order_value": math.fsum(a) / len(a) if a else None})
    assert_same_rows(rows_of(q.aov_by_city(spark, root)), exp_aov, ["city"])
    exp_failed = [{"city": c, "failed_payments": sum(r["payment_status"] == "failed" for r in rs)}
                  for c, rs in by_city.items() if any(r["payment_status"] == "failed" for r in rs)]
    assert_same_rows(rows_of(q.failed_payments_by_city(spark, root)), exp_failed, ["city"])
    exp_canc = [{"city": c, "cancelled_orders": sum(r["order_status"] == "cancelled" for r in rs)}
                for c, rs in by_city.items() if any(r["order_status"] == "cancelled" for r in rs)]
    assert_same_rows(rows_of(q.cancelled_orders_by_city(spark, root)), exp_canc, ["city"])

    amounts = [o["total_amount"] for o in orders if o["total_amount"] is not None]
    head = rows_of(q.headline_kpis(spark, root))[0]
    assert head["total_orders"] == len(orders)
    assert math.isclose(head["total_revenue"], math.fsum(amounts), rel_tol=1e-12)
    assert math.isclose(head["avg_order_value"], math.fsum(amounts) / len(amounts), rel_tol=1e-12)
    assert head["orders_text"] == str(len(orders))
    from decimal import ROUND_HALF_UP, Decimal
    rev = sum(Decimal(repr(a)) for a in amounts)
    assert head["revenue_text"] == "$" + f"{rev.quantize(Decimal('0.01'), ROUND_HALF_UP):,}"
    aov = (rev / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert head["aov_text"] == "$" + f"{aov:,}"


def _day(d):
    t = model.read_time(d["order"]["order_timestamp"])
    return (t or d["inserted_at"]).date()


def _stamp(name):
    return datetime.strptime(re.search(r"archive_(\d{14})", name).group(1), "%Y%m%d%H%M%S")


def test_store_quality_report(spark, store):
    root, s = store
    ids = defaultdict(int)
    for d in s.docs:
        if d["oid"] is not None:
            ids[d["oid"]] += 1
    counts = defaultdict(int)
    for d in s.docs:
        obj = d["obj"]
        counts["not_json_object"] += obj is None
        counts["missing_order_id"] += d["oid"] is None
        counts["duplicate_order_id"] += d["oid"] is not None and ids[d["oid"]] > 1
        if obj is not None:
            counts["missing_field"] += any(f not in obj for f in model.ORDER_FIELDS)
            counts["mistyped_field"] += any(
                f in obj and obj[f] is not None and model.typed_field(f, obj[f]) is None for f in model.ORDER_FIELDS)
            ts = obj.get("order_timestamp")
            counts["unreadable_time"] += isinstance(ts, str) and model.read_time(ts) is None
    expected = [{"check": c, "documents": counts[c]} for c in
                ["not_json_object", "missing_order_id", "duplicate_order_id", "missing_field", "mistyped_field",
                 "unreadable_time"]]
    assert_same_rows(rows_of(q.store_quality_report(spark, root)), expected, ["check"])


def test_live_store_gaps_and_merge(spark, store, scratch):
    root, s = store
    t = Topic(root)
    topic_first = {}
    for r in t.lenient:
        cur = topic_first.get(r["order_id"])
        if cur is None or (r["broker_ts"], r["topic_partition"], r["topic_offset"]) < cur[0]:
            topic_first[r["order_id"]] = ((r["broker_ts"], r["topic_partition"], r["topic_offset"]), r)
    stored = {d["oid"]: d for d in s.docs if d["oid"] is not None}
    expected = [{"order_id": o, "side": "topic_only", "first_seen": v[1]["broker_ts"]}
                for o, v in topic_first.items() if o not in stored]
    expected += [{"order_id": o, "side": "store_only", "first_seen": d["inserted_at"]}
                 for o, d in stored.items() if o not in topic_first]
    assert_same_rows(rows_of(q.live_store_gaps(spark, root)), expected, ["order_id"])

    store_df = tables.live_store(spark, root)
    messages = tables.order_messages(spark, root)
    merged = rows_of(store_job.live_store_merge(store_df, messages, scratch + "/m1"))
    again = rows_of(store_job.live_store_merge(store_df, messages, scratch + "/m2"))
    exp = [{"doc_id": d["doc_id"], "order_id": d["oid"], "source": "store", "inserted_at": d["inserted_at"],
            "payload": d["doc"]} for d in s.docs]
    exp += [{"order_id": o, "source": "topic", "inserted_at": v[1]["broker_ts"], "payload": v[1]["payload"]}
            for o, v in topic_first.items() if o not in stored]
    assert_same_rows(merged, exp, ["source", "order_id", "payload"], columns=["order_id", "source", "inserted_at", "payload"])
    assert_same_rows(again, merged, ["doc_id"])
    new_ids = [r["doc_id"] for r in merged if r["source"] == "topic"]
    assert all(re.fullmatch(r"[0-9a-f]{24}", i) for i in new_ids)
    assert len(set(r["doc_id"] for r in merged)) == len(merged)


def test_offsets_and_resume(spark, store, scratch):
    root, s = store
    t = Topic(root)
    latest = {}
    for c in s.commits:
        k = (c["group_id"], c["topic"], c["topic_partition"])
        n = latest.get(k, (None, 0))[1] + 1
        best = latest.get(k, (None, 0))[0]
        if best is None or (c["committed_at"], c["commit_id"]) > (best["committed_at"], best["commit_id"]):
            best = c
        latest[k] = (best, n)
    expected = [{"group_id": k[0], "topic": k[1], "topic_partition": k[2],
                 "committed_offset": v[0]["committed_offset"], "committed_at": v[0]["committed_at"], "commits": v[1]}
                for k, v in latest.items()]
    assert_same_rows(rows_of(q.resume_positions(spark, root)), expected, ["group_id", "topic_partition"])

    parts = defaultdict(list)
    for m in t.messages:
        parts[(m["topic"], m["topic_partition"])].append(m["topic_offset"])
    groups = {c["group_id"] for c in s.commits}
    lag = []
    for g in groups:
        for (tp, p), offs in parts.items():
            pos = latest.get((g, tp, p))
            committed = pos[0]["committed_offset"] if pos else None
            end = max(offs) + 1
            lag.append({"group_id": g, "topic": tp, "topic_partition": p, "end_offset": end,
                        "committed_offset": committed, "lag": end - (committed if committed is not None else min(offs))})
    assert_same_rows(rows_of(q.consumer_lag(spark, root)), lag, ["group_id", "topic_partition"])

    group_id = "orders-live-consumer"
    stored = {d["oid"] for d in s.docs if d["oid"] is not None}
    seen = {}
    for r in t.lenient:
        pos = latest.get((group_id, "shop.orders.v1", r["topic_partition"]))
        start = pos[0]["committed_offset"] if pos else min(parts[("shop.orders.v1", r["topic_partition"])])
        if r["topic_offset"] < start or r["order_id"] in stored:
            continue
        key = (r["broker_ts"], r["topic_partition"], r["topic_offset"])
        if r["order_id"] not in seen or key < seen[r["order_id"]][0]:
            seen[r["order_id"]] = (key, r)
    expected = [{c: v[1][c] for c in ["order_id", "topic_partition", "topic_offset", "broker_ts", "payload"]}
                for v in seen.values()]
    store_df = tables.live_store(spark, root)
    messages = tables.order_messages(spark, root)
    commits = tables.offset_commits(spark, root)
    first = resume_job.stream_resume(messages, commits, store_df, scratch, group_id)
    assert_same_rows(rows_of(first), expected, ["order_id"])
    second = resume_job.stream_resume(messages, commits, store_df, scratch, group_id)
    assert second.count() == 0


def test_archive_jobs(spark, store, scratch):
    root, s = store
    store_df = tables.live_store(spark, root)
    when = datetime(2026, 4, 1, 12, 30, 5)
    row = rows_of(archive_jobs.archive_snapshot(store_df, scratch + "/snap", when))[0]
    assert row == {"name": "archive_20260401123005", "record_count": len(s.docs)}
    back = spark.read.text(scratch + "/snap/archive_20260401123005").collect()
    assert sorted(r.value for r in back) == sorted(d["doc"] for d in s.docs)

    size = sum(len(d["doc"].encode()) for d in s.docs)
    at = rows_of(archive_jobs.archive_if_oversize(store_df, scratch + "/gate1", size / 1048576, when))[0]
    assert at["archived"] is False and at["record_count"] == 0
    assert not os.path.exists(scratch + "/gate1/archive_20260401123005")
    above = rows_of(archive_jobs.archive_if_oversize(store_df, scratch + "/gate2", (size - 1) / 1048576, when))[0]
    assert above["archived"] is True and above["record_count"] == len(s.docs)

    # keep roughly the newest third of the bytes hot
    threshold = size / 3 / 1048576
    tiers = rows_of(archive_jobs.archive_partitioned(store_df, scratch + "/move", threshold, when))
    per_day = defaultdict(int)
    for d in s.docs:
        per_day[_day(d)] += len(d["doc"].encode())
    hot_days, running = set(), 0
    for i, day in enumerate(sorted(per_day, reverse=True)):
        running += per_day[day]
        if i == 0 or running <= threshold * 1048576:
            hot_days.add(day)
        else:
            break
    expected = [{"doc_id": d["doc_id"], "order_id": d["oid"], "day": _day(d),
                 "tier": "hot" if _day(d) in hot_days else "cold"} for d in s.docs]
    assert_same_rows(tiers, expected, ["doc_id"])
    cold = spark.read.text(scratch + "/move/cold").count()
    hot = archive_jobs.hot_documents(store_df, scratch + "/move")
    assert sorted(r["doc_id"] for r in hot.collect()) == sorted(r["doc_id"] for r in expected if r["tier"] == "hot")
    assert cold + hot.count() == len(s.docs)
    moved = {f for folder, _, files in os.walk(scratch + "/move") for f in [folder[len(scratch) + 6 :].split("/")[0]] if files}
    assert moved <= {"cold", "moved", "manifests"}  # what stays hot isn't written again
    assert cold == sum(r["tier"] == "cold" for r in expected)
    manifest = spark.read.json(scratch + "/move/manifests/*").first()
    assert manifest["record_count"] == cold


def test_archive_move_survives_stops_and_reruns(spark, store, scratch, monkeypatch):
    root, s = store
    store_df = tables.live_store(spark, root)
    docs = sorted(d["doc"] for d in s.docs)
    size_mib = sum(len(d["doc"].encode()) for d in s.docs) / 1048576

    def check(cold_expected):
        both = archive_jobs.hot_and_cold(store_df, scratch).collect()
        assert sorted(r["doc"] for r in both) == docs
        assert any(r["tier"] == "cold" for r in both) == cold_expected

    def stop(*_):
        raise InterruptedError

    check(False)  # nothing moved yet: the store is the hot side
    archive_jobs.archive_partitioned(store_df, scratch, size_mib * 2)
    check(False)  # all of it fits
    with monkeypatch.context() as m:
        m.setattr(archive_jobs, "_commit", stop)
        with pytest.raises(InterruptedError):
            archive_jobs.archive_partitioned(store_df, scratch, size_mib / 2)
    check(False)  # cold files without a manifest do not count
    with monkeypatch.context() as m:
        commit = archive_jobs._commit
        m.setattr(archive_jobs, "_commit", lambda *a: (commit(*a), stop()))
        with pytest.raises(InterruptedError):
            archive_jobs.archive_partitioned(store_df, scratch, size_mib / 2)
    check(True)  # committed, though the job did not end
    for share in (2, 2, 4):
        tiers = archive_jobs.archive_partitioned(store_df, scratch, size_mib / share)
        assert tiers.count() == len(docs)
        check(True)


def test_archive_move_keeps_documents_with_line_breaks_and_reads_by_day(spark, scratch):
    t = datetime(2026, 3, 1)
    made_up = [(f"d{i}", t + timedelta(days=i), '{\n "order_id": "%d"\n}' % i) for i in range(4)]
    store_df = spark.createDataFrame(made_up, "doc_id string, inserted_at timestamp, doc string")
    archive_jobs.archive_partitioned(store_df, scratch, 0)
    both = archive_jobs.hot_and_cold(store_df, scratch)
    assert sorted(r["tier"] for r in both.collect()) == ["cold", "cold", "cold", "hot"]
    one_day = both.filter("day = date'2026-03-02'")
    assert one_day.count() == 1
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().toString()

