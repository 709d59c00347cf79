"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from shopstream import queries as q
from shopstream.operators import affinity, anomalies, customers, dashboard, kpi, offsets, parse, products, quality, repair, sessions, star, trends
from shopstream.plans import archive as archive_jobs
from shopstream.plans import consolidation, resume, store
from shopstream.streaming import headline, live_orders, per_customer
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

TABLES = ["order_messages", "live_store", "archive_files", "offset_commits", "product_catalog"]

# query -> (reference SQL, sort key)
ORACLES = {
    "parse_orders": (parse.PARSED_ORDERS_SQL, None),
    "clean_orders": (parse.CLEAN_ORDERS_SQL, None),
    "fact_orders": (parse.FACT_ORDERS_SQL, None),
    "stream_star_schema": (parse.FACT_ORDERS_SQL, None),
    "parse_lenient": (parse.LENIENT_ORDERS_SQL, ["topic_partition", "topic_offset", "payload"]),
    "parse_rejects": (parse.REJECTED_RECORDS_SQL, ["topic_partition", "topic_offset", "reason"]),
    "dedup_orders": (parse.FIRST_VERSION_ORDERS_SQL, ["order_id"]),
    "fact_orders_deduplicated": (parse.FIRST_CLEAN_ORDERS_SQL, ["order_id"]),
    "parse_store": (parse.STORE_ORDERS_SQL, ["doc_id"]),
    "dim_customers": (star.CUSTOMER_DIMENSION_SQL, None),
    "dim_products": (star.PRODUCT_DIMENSION_SQL, None),
    "dim_location": (star.LOCATION_DIMENSION_SQL, None),
    "dim_payments": (star.PAYMENT_DIMENSION_SQL, None),
    "dim_time": (star.TIME_DIMENSION_SQL, ["order_timestamp"]),
    "latest_customer_tier": (star.LATEST_CUSTOMER_TIER_SQL, ["customer_id"]),
    "star_join": (star.WIDE_ORDERS_SQL, None),
    "price_orders": (star.REPRICED_ORDERS_SQL, None),
    "kpi_city": (kpi.CITY_KPIS_SQL, ["city"]),
    "kpi_city_batch": (kpi.CITY_KPIS_SQL, ["city"]),
    "kpi_city_daily": (kpi.CITY_DAILY_KPIS_SQL, ["city", "date"]),
    "order_status_matrix": (kpi.STATUS_PAIRS_SQL, ["payment_status", "order_status"]),
    "kpi_country": (kpi.COUNTRY_KPIS_SQL, ["country"]),
    "failure_analysis": (kpi.PAYMENT_FAILURES_SQL, ["payment_type"]),
    "tier_performance": (kpi.TIER_KPIS_SQL, ["loyalty_tier"]),
    "category_performance": (products.CATEGORY_TOTALS_SQL, ["category"]),
    "product_performance": (products.PRODUCT_TOTALS_SQL, ["product_id"]),
    "category_daily_trend": (products.CATEGORY_DAYS_SQL, ["category", "date"]),
    "category_mismatch": (products.CATEGORY_MISMATCHES_SQL, ["product_id", "order_category"]),
    "revenue_trend": (trends.HOURLY_BUCKETS_SQL, ["window_start"]),
    "hourly_revenue_profile": (trends.HOUR_OF_DAY_SQL, ["hour"]),
    "customer_activity": (trends.CUSTOMER_DAYS_SQL, ["customer_id", "date"]),
    "customer_summary": (trends.CUSTOMER_PROFILES_SQL, ["customer_id"]),
    "top_customers_by_revenue": (trends.TOP_CUSTOMERS_SQL, ["rank"]),
    "arrival_lag_profile": (trends.ARRIVAL_LAGS_SQL, ["day"]),
    "scan_live_projected": (dashboard.DASHBOARD_FIELDS_SQL, None),
    "revenue_by_city": (dashboard.CITY_REVENUE_SQL, ["city"]),
    "aov_by_city": (dashboard.CITY_ORDER_VALUE_SQL, ["city"]),
    "failed_payments_by_city": (dashboard.CITY_FAILED_PAYMENTS_SQL, ["city"]),
    "cancelled_orders_by_city": (dashboard.CITY_CANCELLED_ORDERS_SQL, ["city"]),
    "headline_kpis": (dashboard.HEADLINE_SQL, None),
    "stream_running_kpis": (dashboard.LIVE_CITY_KPIS_SQL, ["city"]),
    "redelivery_report": (quality.REDELIVERED_ORDERS_SQL, ["order_id"]),
    "reject_summary": (quality.REJECT_REASONS_SQL, ["reason"]),
    "payload_field_census": (quality.FIELD_CENSUS_SQL, ["field"]),
    "live_store_gaps": (quality.STORE_TOPIC_GAPS_SQL, ["order_id"]),
    "branch_reconciliation": (quality.BRANCH_GAPS_SQL, ["city"]),
    "resume_positions": (offsets.RESUME_POSITIONS_SQL, ["group_id", "topic_partition"]),
    "consumer_lag": (offsets.CONSUMER_LAG_SQL, ["group_id", "topic_partition"]),
    "store_quality_report": (quality.STORE_CHECKS_SQL, ["check"]),
    "archive_if_oversize": (archive_jobs.SIZE_GATE_SQL, None),
    "archive_partitioned": (archive_jobs.DOCUMENT_TIERS_SQL, ["doc_id"]),
    "stream_resume": (resume.RESUMED_INSERTS_SQL, ["order_id"]),
    "live_orders_compaction": (live_orders.COMPACTED_ORDERS_SQL, ["order_id"]),
    "sales_cube": (customers.SALES_CUBE_SQL, ["by_city", "by_category", "by_date", "city", "category", "date"]),
    "customer_retention": (customers.COHORT_WEEKS_SQL, ["cohort_week", "week_number"]),
    "live_store_restore": (store.RESTORED_ORDERS_SQL, None),
    "archive_range_read": (archive_jobs.ORDERS_BETWEEN_SQL, None),
    "processing_delay": (offsets.PROCESSING_DELAY_SQL, ["group_id", "hour"]),
    "customer_sessions": (sessions.CUSTOMER_SESSIONS_SQL, ["customer_id", "session_start"]),
    "stream_customer_sessions": (sessions.CUSTOMER_SESSIONS_SQL, ["customer_id", "session_start"]),
    "customer_tier_history": (per_customer.TIER_HISTORY_SQL, ["customer_id", "valid_from"]),
    "orders_with_tier": (per_customer.ORDERS_WITH_TIER_SQL, None),
    "category_revenue_anomalies": (anomalies.CATEGORY_ANOMALIES_SQL, ["category", "hour"]),
    "order_repair": (repair.REPAIRED_ORDERS_SQL, ["order_id"]),
    "product_affinity": (affinity.PRODUCT_PAIRS_SQL, ["product_a", "product_b"]),
    "archive_consolidation": (consolidation.CONSOLIDATED_DAYS_SQL, ["day"]),
    "stream_headline_totals": (headline.HEADLINE_MINUTES_SQL, ["minute"]),
    "stream_live_orders": (live_orders.LIVE_ORDERS_SQL, ["order_id"]),
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def run_sql(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        d = {}
        for c, v in zip(cols, row):
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(tz=None).replace(tzinfo=None)
            if isinstance(v, (bytes, bytearray)):
                v = bytes(v)
            d[c] = v
        out.append(d)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, scale, name):
    root = os.path.join(data_root(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    sql, key = ORACLES[name]
    expected = run_sql(duck(root), sql)
    df = getattr(q, name)(spark, root)
    actual = rows_of(df)
    assert sorted(expected[0].keys()) == sorted(df.columns) if expected else True
    assert_same_rows(actual, expected, key or df.columns, columns=df.columns)
