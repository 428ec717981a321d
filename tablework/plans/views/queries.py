"""Streaming and batch queries that count page views."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import views
from tablework.jobs.items.model import item_table
from tablework.session import new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.sources.keyed import KeyedTable
from tablework.streaming import views as streams
from tablework.streaming.base import read_archive_stream


def view_counter_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream page views into per-URL counters in the keyed table, without deduplication."""
    job = streams.ViewCounter(
        _clone_item_table(spark, dataset), new_work_folder(spark, "view_counter")
    )
    return job.catch_up(_read_view_stream(spark, dataset)).counters().drop("duplicates")


def unique_view_counter_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream page views into counters in the keyed table, deduplicating across all history."""
    job = streams.UniqueViewCounter(
        _clone_item_table(spark, dataset), new_work_folder(spark, "unique_views")
    )
    return job.catch_up(_read_view_stream(spark, dataset)).counters()


def expiring_view_counter_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Count streamed page views using deduplication markers with a TTL of exactly seven days."""
    job = streams.ExpiringViewCounter(spark, new_work_folder(spark, "expiring_views"))
    return job.replay(_read_deliveries(spark, dataset), "arrived_at").counters.read()


def lazy_expiry_view_counter(spark: SparkSession, dataset: str) -> DataFrame:
    """Count streamed page views, retaining deduplication markers for at least seven days."""
    job = streams.LazyExpiryViewCounter(
        spark, new_work_folder(spark, "lazy_expiry_views")
    )
    return (
        job.replay(_read_deliveries(spark, dataset), "arrived_at")
        .counters.read()
        .drop("duplicates")
    )


def daily_views_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream page views into deduplicated counts per URL and view date."""
    job = streams.DailyViews(spark, new_work_folder(spark, "daily_views"))
    return job.catch_up(_read_view_stream(spark, dataset)).counts.read()


def view_overcount_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each URL's raw count with its counts after seven-day and all-time deduplication."""
    return views.build_overcount_report(_read_deliveries(spark, dataset))


def approx_unique_views(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each URL's unique views and visitors in fixed memory."""
    return views.estimate_distinct_counts(_read_deliveries(spark, dataset))


def frequent_urls(spark: SparkSession, dataset: str) -> DataFrame:
    """Find URLs that account for at least 0.1% of all deliveries, using bounded memory."""
    return views.find_frequent_urls(_read_deliveries(spark, dataset))


def _read_deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "page_views")


def _clone_item_table(spark: SparkSession, dataset: str) -> KeyedTable:
    return item_table(
        spark, new_work_folder(spark, "items"), table_path(dataset, "keyed_items")
    )


def _read_view_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_archive_stream(
        spark, table_path(dataset, "page_views"), SCHEMAS["page_views"]
    )
