"""Queries that parse storage notifications and measure delivery latency."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import latency
from tablework.session import new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.sources.versioned import VersionedTable
from tablework.streaming.base import read_archive_stream
from tablework.streaming.measurements import HourlyRouteLatency, LatencyRecorder

PROBE_BUCKETS = ("probe-direct", "probe-topic")


def unwrap_notifications(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten direct and topic-wrapped notification envelopes into object events."""
    return latency.object_events(_read_notifications(spark, dataset)).drop(
        "received_at"
    )


def latency_measure_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream notifications into a table of each object's latest latencies."""
    job = LatencyRecorder(spark, new_work_folder(spark, "latency"))
    measurements = job.catch_up(_read_notification_stream(spark, dataset)).measurements
    return measurements.read().drop("delivery_id", "position", "route")


def hourly_route_latency_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the notification stream into hourly latency metrics for both routes."""
    job = HourlyRouteLatency(spark, new_work_folder(spark, "hourly_latency"))
    return job.catch_up(_read_notification_stream(spark, dataset)).figures.read()


def latency_summary_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize the stored latency measurements per bucket."""
    return latency.summarize(_build_measurements_table(spark, dataset).read())


def latency_percentiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate median and tail latency per bucket and route."""
    return latency.percentiles(
        latency.measure_latencies(_read_notifications(spark, dataset))
    )


def notification_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find missing, duplicate and orphaned object notifications."""
    measurements = latency.measure_latencies(_read_notifications(spark, dataset))
    return latency.notification_gaps(
        measurements, read_table(spark, dataset, "stored_objects")
    )


def clear_probe_buckets(spark: SparkSession, dataset: str) -> DataFrame:
    """Reset the latency experiment on the job's own tables and report deletions per bucket."""
    inventory = VersionedTable(spark, new_work_folder(spark, "inventory"))
    inventory.create_if_missing(
        SCHEMAS["stored_objects"], table_path(dataset, "stored_objects")
    )
    measurements = _build_measurements_table(spark, dataset)
    return latency.clear_experiment(
        measurements, inventory, PROBE_BUCKETS, lambda count: True
    )


def _read_notifications(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "notifications")


def _build_measurements_table(spark: SparkSession, dataset: str) -> VersionedTable:
    table = latency.measurement_table(spark, new_work_folder(spark, "measurements"))
    return latency.record_measurements(
        table, latency.measure_latencies(_read_notifications(spark, dataset))
    )


def _read_notification_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_archive_stream(
        spark, table_path(dataset, "notifications"), SCHEMAS["notifications"]
    )
