"""Physical plan shape: one JSON parse per record, pruned scans, no Python in the plan."""

from __future__ import annotations

import os

import pytest

from shopstream import queries as q
from shopstream.operators import parse
from shopstream.plans import resume
from shopstream.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    path = os.path.join(data_root(), "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unconditional_parses(plan: str) -> int:
    """from_json calls that run for every row (not behind a CASE WHEN)."""
    count = 0
    for line in plan.split("\n"):
        for piece in line.split("from_json(")[:-1]:
            if "CASE WHEN" not in piece.split("inline(array(")[-1]:
                count += 1
    return count


def test_clean_orders_parses_each_payload_once(spark, root):
    # a second parse runs only for rows flagged as possible misfits
    plan = _plan(parse.clean_orders(tables.order_messages(spark, root)))
    assert _unconditional_parses(plan) == 1
    assert plan.count("from_json(") == 2


def test_kpi_scan_reads_only_the_payload(spark, root):
    df = q.kpi_city(spark, root)
    plan = _plan(df)
    assert "ReadSchema: struct<value:binary>" in plan


def test_dashboard_scan_reads_only_the_document(spark, root):
    plan = _plan(q.revenue_by_city(spark, root))
    assert "ReadSchema: struct<doc:string>" in plan


def test_offset_scans_are_pruned(spark, root):
    plan = _plan(q.consumer_lag(spark, root))
    assert "value:binary" not in plan
    assert "ReadSchema: struct<topic:string,topic_partition:int,topic_offset:bigint>" in plan


def test_resuming_pushes_the_positions_into_the_scan(spark, root):
    tail = resume.records_after_commits(tables.order_messages(spark, root), tables.offset_commits(spark, root), resume.DEFAULT_GROUP)
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "100000")  # shows all pushed filters
    try:
        plan = _plan(tail)
    finally:
        spark.conf.set(length, before)
    assert "GreaterThanOrEqual(topic_offset," in plan.split("PushedFilters:")[1]


def test_reconciliation_shuffles_no_payload(spark, root):
    exchanged = [line for line in _plan(q.branch_reconciliation(spark, root)).split("\n") if "HashAggregate(keys=" in line or "SortAggregate(key=" in line]
    assert exchanged and not any("payload" in line for line in exchanged)


# (the field census reads each payload twice on purpose: the typed reading decides acceptance,
# the key-map reading lists the fields)
@pytest.mark.parametrize("name", ["live_store_gaps",
                                   "dedup_orders",
                                  "revenue_by_city", "customer_summary"])
def test_each_document_is_parsed_once_per_scan(spark, root, name):
    plan = _plan(getattr(q, name)(spark, root))
    # an archive file is first split into its documents
    splits = sum("Scan parquet" in line and "archive_files.parquet" in line for line in plan.split("\n"))
    assert _unconditional_parses(plan) <= plan.count("Scan parquet") + splits


@pytest.mark.parametrize("name", ["processing_delay", "customer_sessions", "orders_with_tier", "city_range_summary"])
def test_last_step_of_writing_jobs_joins_by_keys_in_the_jvm(spark, root, name):
    plan = _plan(getattr(q, name)(spark, root))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert node not in plan
