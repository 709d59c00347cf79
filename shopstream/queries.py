"""Every job of the library as a function of (spark, root).

``root`` is the folder holding the raw tables (``order_messages.parquet``,
``live_store.parquet``, ``archive_files.parquet``, ``offset_commits.parquet``,
``product_catalog.parquet``). Jobs that write put their output in a fresh
folder under the session's checkpoint directory and return what they wrote,
read back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.orders import ORDER_FIELDS
from shopstream.operators import affinity, anomalies, customers, dashboard, forecast, kpi, offsets, parse, products, quality, repair, sessions, star, summaries, trends
from shopstream.plans import archive as archive_jobs
from shopstream.plans import consolidation, kpi_batch, publish, resume, store
from shopstream.session import work_dir
from shopstream.sources import tables
from shopstream.sources.topic import topic_file_stream, topic_parts
from shopstream.streaming import bounded_dedup, headline, live_orders, payment_alerts as alert_stream, per_customer, revenue_trend as trend_stream, star_schema


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.order_messages(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return parse.clean_orders(_messages(spark, root))


def _store_orders(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_store(tables.live_store(spark, root))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.product_catalog(spark, root)


# --- parsing -----------------------------------------------------------------

def parse_orders(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_orders(_messages(spark, root))


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return parse.fact_orders(_messages(spark, root))


def parse_lenient(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_lenient(_messages(spark, root))


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_rejects(_messages(spark, root))


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    return parse.dedup_orders(_messages(spark, root))


def fact_orders_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return parse.fact_orders_deduplicated(_messages(spark, root))


def parse_store(spark: SparkSession, root: str) -> DataFrame:
    return _store_orders(spark, root)


# --- star schema ---------------------------------------------------------------

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_customers(_clean(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_products(_clean(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_location(_clean(spark, root))


def dim_payments(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_payments(_clean(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_time(_clean(spark, root))


def latest_customer_tier(spark: SparkSession, root: str) -> DataFrame:
    return star.latest_customer_tier(_clean(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return star.star_join(_clean(spark, root), _catalog(spark, root))


def encode_orders(spark: SparkSession, root: str) -> DataFrame:
    return star.encode_orders(_clean(spark, root))


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    return star.price_orders(_clean(spark, root))


def publish_orders(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "publish_orders")
    orders = parse.first_per_order(parse.parse_lenient(_messages(spark, root)), ORDER_FIELDS)
    return publish.publish_orders(orders, f"{out}/topic")


# --- KPIs ------------------------------------------------------------------------

def kpi_city(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_city(_clean(spark, root))


def order_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    return kpi.order_status_matrix(_clean(spark, root))


def kpi_city_daily(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_city_daily(_clean(spark, root))


def kpi_country(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_country(_clean(spark, root))


def failure_analysis(spark: SparkSession, root: str) -> DataFrame:
    return kpi.failure_analysis(_clean(spark, root))


def tier_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpi.tier_performance(_clean(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return products.category_performance(_clean(spark, root), _catalog(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return products.product_performance(_clean(spark, root), _catalog(spark, root))


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return products.category_daily_trend(_clean(spark, root), _catalog(spark, root))


def category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return products.category_mismatch(_clean(spark, root), _catalog(spark, root))


# --- trends and customers --------------------------------------------------------------

def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.revenue_trend(_clean(spark, root))


def hourly_revenue_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.hourly_revenue_profile(_clean(spark, root))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_activity(_clean(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_summary(_clean(spark, root))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_customers_by_revenue(_clean(spark, root))


def approx_distinct_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_distinct_customers_by_city(_clean(spark, root))


def order_value_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    return trends.order_value_quantiles_by_city(_clean(spark, root))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.arrival_lag_profile(parse.parse_lenient(_messages(spark, root)))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return customers.sales_cube(_clean(spark, root), _catalog(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(_clean(spark, root))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Buying sessions: orders of a customer less than 30 minutes apart."""
    return sessions.customer_sessions(sessions.timed_orders(parse.fact_orders_deduplicated(_messages(spark, root))))


def category_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a category's revenue is far from that of the same hour on earlier days."""
    return anomalies.category_revenue_anomalies(_clean(spark, root), _catalog(spark, root), _messages(spark, root))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same customers buy."""
    return affinity.product_affinity(_clean(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per category for the coming week, and how the past one was forecast."""
    messages = _messages(spark, root)
    return forecast.demand_forecast(parse.clean_orders_with_records(messages), _catalog(spark, root), messages)


def order_repair(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders with their gaps filled from catalog, city and customer history."""
    return repair.repair_orders(parse.dedup_orders(_messages(spark, root)), _clean(spark, root), _catalog(spark, root))


def city_range_summary(
    spark: SparkSession, root: str, first_day: date = date(2026, 3, 8), last_day: date = date(2026, 3, 21),
) -> DataFrame:
    """Customers and order values per city for a range of days, from stored daily summaries alone."""
    out = work_dir(spark, "city_range_summary")
    summaries.city_days(_clean(spark, root)).write.parquet(f"{out}/city_days")
    return summaries.city_range_summary(spark.read.parquet(f"{out}/city_days"), first_day, last_day)


# --- dashboard over the live store ------------------------------------------------------

def scan_live_projected(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.scan_live_projected(_store_orders(spark, root))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_by_city(_store_orders(spark, root))


def aov_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.aov_by_city(_store_orders(spark, root))


def failed_payments_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.failed_payments_by_city(_store_orders(spark, root))


def cancelled_orders_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.cancelled_orders_by_city(_store_orders(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.headline_kpis(_store_orders(spark, root))


# --- quality and reconciliation ------------------------------------------------------------

def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivery_report(parse.parse_lenient(_messages(spark, root)))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_summary(parse.parse_rejects(_messages(spark, root)))


def payload_field_census(spark: SparkSession, root: str) -> DataFrame:
    return quality.payload_field_census(parse.parse_lenient(_messages(spark, root)))


def store_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_quality_report(tables.live_store(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_name_variants(_clean(spark, root))


def live_store_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.live_store_gaps(parse.parse_lenient(_messages(spark, root)), tables.live_store(spark, root))


def branch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    messages = _messages(spark, root)
    live = parse.first_per_order(parse.parse_lenient(messages), ["city", "total_amount"])
    return quality.branch_reconciliation(parse.fact_orders(messages), live)


# --- consumer offsets ---------------------------------------------------------------------

def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    return offsets.resume_positions(tables.offset_commits(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return offsets.consumer_lag(tables.offset_commits(spark, root), _messages(spark, root))


def processing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long records waited for each consumer group, by hour of arrival."""
    return offsets.processing_delay(_messages(spark, root), tables.offset_commits(spark, root))


def stream_resume(spark: SparkSession, root: str) -> DataFrame:
    return resume.stream_resume(
        _messages(spark, root), tables.offset_commits(spark, root), tables.live_store(spark, root),
        work_dir(spark, "stream_resume"),
    )


# --- archive ----------------------------------------------------------------------------------


def archive_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return archive_jobs.archive_snapshot(tables.live_store(spark, root), work_dir(spark, "archive_snapshot"))


def archive_if_oversize(spark: SparkSession, root: str) -> DataFrame:
    return archive_jobs.archive_if_oversize(tables.live_store(spark, root), work_dir(spark, "archive_if_oversize"))


def archive_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return archive_jobs.archive_partitioned(tables.live_store(spark, root), work_dir(spark, "archive_partitioned"))


def live_store_merge(spark: SparkSession, root: str) -> DataFrame:
    return store.live_store_merge(
        tables.live_store(spark, root), _messages(spark, root), work_dir(spark, "live_store_merge")
    )


def live_store_restore(spark: SparkSession, root: str) -> DataFrame:
    return store.live_store_restore(
        tables.archive_files(spark, root), _messages(spark, root), work_dir(spark, "live_store_restore")
    )


def archive_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """The overlapping archive snapshots merged into one archive by order date; returns its manifest."""
    return consolidation.consolidate_archives(tables.archive_files(spark, root), work_dir(spark, "archive_consolidation"))


def archive_range_read(
    spark: SparkSession, root: str, first_day: date = date(2026, 3, 1), last_day: date = date(2026, 3, 7), threshold_mib: float = 0,
) -> DataFrame:
    """Orders of a date range after older days have moved to the cold archive."""
    documents, out = tables.live_store(spark, root), work_dir(spark, "archive_range_read")
    archive_jobs.archive_partitioned(documents, out, threshold_mib)
    return archive_jobs.orders_between(documents, out, first_day, last_day)


# --- streaming ------------------------------------------------------------------------------------

def _topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic table as a stream; the braces make its path a pattern, which may name one file or a folder of files."""
    return topic_file_stream(spark, f"{root.rstrip('/')}/order_messages.{{parquet}}", file_glob="*")


def stream_star_schema(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_star_schema")
    star_schema.start_star_schema(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return star_schema.read_fact(spark, f"{out}/tables")


def stream_kpi_log(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_kpi_log")
    star_schema.start_star_schema(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return star_schema.read_kpi_log(spark, f"{out}/tables")


def kpi_city_batch(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "kpi_city_batch")
    star_schema.start_star_schema(_topic(spark, root), f"{out}/star", f"{out}/_checkpoint").awaitTermination()
    return kpi_batch.kpi_city_batch(spark, f"{out}/star", f"{out}/serving")


def _stream_in_parts(spark: SparkSession, root: str, out: str, start: Callable[[DataFrame, str, str], StreamingQuery], parts: int = 4) -> None:
    """Run a stream into ``<out>/tables`` that takes the topic in ``parts`` micro-batches, each from the last one's checkpoint."""
    for _ in topic_parts(_messages(spark, root), f"{out}/topic", parts):
        start(topic_file_stream(spark, f"{out}/topic/*"), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()


def star_schema_views(spark: SparkSession, root: str) -> DataFrame:
    """Members of the five dimensions after streaming the topic in several micro-batches."""
    out = work_dir(spark, "star_schema_views")
    _stream_in_parts(spark, root, out, star_schema.start_star_schema)
    return star_schema.star_members(star_schema.create_star_views(spark, f"{out}/tables"))


def stream_live_orders(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_live_orders")
    live_orders.start_live_orders(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return live_orders.read_live(spark, f"{out}/tables")


def live_orders_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The live orders, streamed in several micro-batches and compacted by order date."""
    out = work_dir(spark, "live_orders_compaction")
    _stream_in_parts(spark, root, out, live_orders.start_live_orders)
    return live_orders.compact_live_orders(spark, f"{out}/tables")


def stream_running_kpis(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_running_kpis")
    live_orders.start_running_kpis(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return live_orders.read_running_kpis(spark, f"{out}/tables")


def kpi_city_stream_window(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "kpi_city_stream_window")
    trend_stream.start_city_trend(_topic(spark, root), f"{out}/trend", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/trend")


def stream_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_revenue_trend")
    trend_stream.start_revenue_trend(_topic(spark, root), f"{out}/trend", f"{out}/_checkpoint").awaitTermination()
    return trend_stream.read_trend(spark, f"{out}/trend")


def customer_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's loyalty tiers with start and end, kept current by a stream."""
    out = work_dir(spark, "customer_tier_history")
    per_customer.start_tier_history(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return per_customer.read_tier_history(spark, f"{out}/tables")


def orders_with_tier(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the loyalty tier that their customer had when they ordered."""
    return per_customer.orders_with_tier(parse.fact_orders(_messages(spark, root)), customer_tier_history(spark, root))


def stream_customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The buying sessions as a stream keeps them."""
    out = work_dir(spark, "stream_customer_sessions")
    per_customer.start_customer_sessions(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return per_customer.read_customer_sessions(spark, f"{out}/tables")


def payment_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert for every third failed payment of a customer within a day."""
    out = work_dir(spark, "payment_failure_alerts")
    alert_stream.start_payment_alerts(_topic(spark, root), f"{out}/alerts", f"{out}/_checkpoint").awaitTermination()
    return alert_stream.read_payment_alerts(spark, f"{out}/alerts")


def stream_dedup_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Order records after deduplication with a memory of one hour, in several micro-batches."""
    out = work_dir(spark, "stream_dedup_bounded")
    _stream_in_parts(spark, root, out, bounded_dedup.start_bounded_dedup)
    return bounded_dedup.read_kept(spark, f"{out}/tables")


def stream_headline_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, orders and average order value at the end of each minute."""
    out = work_dir(spark, "stream_headline_totals")
    headline.start_headline_totals(_topic(spark, root), f"{out}/tables", f"{out}/_checkpoint").awaitTermination()
    return headline.read_headline_totals(spark, f"{out}/tables")
