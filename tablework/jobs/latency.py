"""Measure the latency of S3 event notifications sent to a function directly or via an SNS topic."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    flatten,
    get,
    lit,
    mean,
    percentile_approx,
    posexplode,
    struct,
    transform,
    when,
)

from tablework.functions import json_text, times
from tablework.operators.ordering import get_last_per_key
from tablework.operators.placement import limit_sketch_partitions
from tablework.operators.skew import lookup_join
from tablework.session import materialize, run_concurrently
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import Batch, VersionedTable

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
EVENT_ORDER = ["received_at", "delivery_id", "position"]
HOPS = {
    "total": "store_to_function_ms",
    "to_topic": "store_to_topic_ms",
    "from_topic": "topic_to_function_ms",
}
MEASUREMENT_SCHEMA = """
    bucket_name string, object_key string, store_to_function_ms bigint, store_to_topic_ms bigint,
    topic_to_function_ms bigint, event_time string, topic_time string, received_at timestamp,
    delivery_id bigint, position int, route string"""

# Event source names used in notifications, and placeholders for the topic fields of direct events.
TOPIC_SOURCE = "aws:sns"
STORE_SOURCE = "aws:s3"
NO_LATENCY = -1
NO_TIME = "N/A"

_EVENT_FIELDS = ("s3", "eventTime")
_IS_COMPLETE = """bucket_name IS NOT NULL AND object_key IS NOT NULL AND stored_at IS NOT NULL
    AND (route = 'direct' OR published_at IS NOT NULL)"""
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 10_000


def object_events(notifications: DataFrame) -> DataFrame:
    """Explode batch or streaming payloads into one row per object event, even if incomplete.

    A record is either an S3 event (route ``direct``) or an SNS envelope with JSON-encoded records
    (route ``topic``). ``position`` numbers a delivery's events; other event fields are raw strings.
    """

    def build_event(
        route: str, topic_time: Column, s3: Column, event_time: Column
    ) -> Column:
        return struct(
            lit(route).alias("route"),
            json_text.string_at(s3, "bucket", "name").alias("bucket_name"),
            json_text.string_at(s3, "object", "key").alias("object_key"),
            json_text.string_at(event_time).alias("event_time"),
            json_text.string_at(topic_time).alias("topic_time"),
        )

    def parse_sns_message(message: Column, topic_time: Column) -> Column:
        return transform(
            _extract_records(json_text.parse(json_text.string_at(message))),
            lambda record: json_text.with_members(
                record, _EVENT_FIELDS, partial(build_event, "topic", topic_time)
            ),
        )

    def parse_by_source(
        envelope_source: Column, source: Column, sns: Column, *event_fields: Column
    ) -> Column:
        topic_events = json_text.with_members(
            sns, ("Message", "Timestamp"), parse_sns_message
        )
        direct_events = array(
            build_event("direct", lit(None).cast("string"), *event_fields)
        )
        is_from_topic = json_text.string_at(envelope_source) == TOPIC_SOURCE
        return when(is_from_topic, topic_events).when(
            json_text.string_at(source) == STORE_SOURCE, direct_events
        )

    def extract_events(record: Column) -> Column:
        field_names = ("EventSource", "eventSource", "Sns", *_EVENT_FIELDS)
        return json_text.with_members(record, field_names, parse_by_source)

    events_per_record = transform(
        _extract_records(json_text.parse(col("payload"))), extract_events
    )
    events = posexplode(flatten(array_compact(events_per_record)))
    return notifications.select("delivery_id", "received_at", events).selectExpr(
        "delivery_id", "pos + 1 AS position", "col.*", "received_at"
    )


def with_latencies(events: DataFrame) -> DataFrame:
    """Return complete events with their three latencies in milliseconds, which may be negative.

    An event is complete if it has a bucket, a key and the ISO timestamps its route requires.
    """

    def topic_hop_latency(start_col: str, end_col: str) -> Column:
        return coalesce(times.millis_between(start_col, end_col), lit(NO_LATENCY))

    latencies = {
        "store_to_function_ms": times.millis_between("stored_at", "received_at"),
        "store_to_topic_ms": topic_hop_latency("stored_at", "published_at"),
        "topic_to_function_ms": topic_hop_latency("published_at", "received_at"),
        "topic_time": coalesce("topic_time", lit(NO_TIME)),
    }
    complete_events = _parse_timestamps(events).filter(_IS_COMPLETE)
    return complete_events.withColumns(latencies).drop("stored_at", "published_at")


def measure_latencies(notifications: DataFrame) -> DataFrame:
    """Extract the complete object events from ``notifications`` and compute their latencies."""
    return with_latencies(object_events(notifications))


def unusable(notifications: DataFrame, events: DataFrame) -> DataFrame:
    """Return payloads with no records array and incomplete ``events``, each with a ``reason``."""
    malformed_payloads = notifications.filter(
        _extract_records(json_text.parse(col("payload"))).isNull()
    )
    incomplete_events = (
        _parse_timestamps(events)
        .filter(f"NOT ({_IS_COMPLETE})")
        .select(*events.columns)
    )
    return malformed_payloads.withColumn(
        "reason", lit("unreadable_payload")
    ).unionByName(
        incomplete_events.withColumn("reason", lit("incomplete_event")),
        allowMissingColumns=True,
    )


def measurement_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each object's latest measurement, creating an empty one if missing."""
    return KeyedTable(spark, path, OBJECT_KEY_COLUMNS).create_if_missing(
        MEASUREMENT_SCHEMA
    )


def record_measurements(
    table: KeyedTable, measurements: DataFrame, batch_id: Batch | None = None
) -> KeyedTable:
    """Upsert each object's latest event, unless the table already has a newer one."""
    order = struct(*EVENT_ORDER)
    existing = table.read(for_keys=measurements).select(
        *OBJECT_KEY_COLUMNS, order.alias("stored_order")
    )
    latest = get_last_per_key(measurements, OBJECT_KEY_COLUMNS, EVENT_ORDER).join(
        existing, OBJECT_KEY_COLUMNS, "left"
    )
    is_newer = coalesce(order > col("stored_order"), lit(True))
    return table.merge(latest.filter(is_newer), batch_id)


def summarize(measurements: DataFrame, keep_placeholders: bool = True) -> DataFrame:
    """Return the object count and each latency's mean, minimum and maximum per bucket.

    By default the statistics include the -1 placeholder for the topic hops of direct events, so a
    bucket with only direct events reports -1. Set ``keep_placeholders=False`` to exclude it.
    """
    aggregations = [count("*").alias("objects")]
    for hop, latency_col in HOPS.items():
        include_condition = (
            "true" if keep_placeholders or hop == "total" else "route = 'topic'"
        )
        aggregations += (
            expr(
                f"{statistic}(IF({include_condition}, {latency_col}, NULL)) AS {hop}_{statistic}"
            )
            for statistic in ("mean", "min", "max")
        )
    return measurements.groupBy("bucket_name").agg(*aggregations)


def hourly_by_route(measurements: DataFrame) -> DataFrame:
    """Return the count, mean, minimum and maximum of the total latency per route and UTC hour."""
    latency_col = HOPS["total"]
    hour = times.utc_hour(col("received_at")).alias("hour_start")
    return measurements.groupBy("route", hour).agg(
        count("*").alias("event_count"),
        mean(latency_col).alias("mean_ms"),
        F.min(latency_col).alias("min_ms"),
        F.max(latency_col).alias("max_ms"),
    )


def percentiles(measurements: DataFrame) -> DataFrame:
    """Return approximate median and tail latency per bucket and route, within 0.01% rank error."""
    estimates = percentile_approx(
        HOPS["total"], list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    groups = limit_sketch_partitions(measurements).groupBy("bucket_name", "route")
    groups = groups.agg(count("*").alias("event_count"), estimates.alias("estimates"))
    quantile_columns = {
        name: get("estimates", index) for index, name in enumerate(_QUANTILES)
    }
    return groups.withColumns(quantile_columns).drop("estimates")


def notification_gaps(measurements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the objects that were ``never_notified``, ``repeated`` or notified but ``not_stored``.

    Buckets with no events are assumed to have notifications disabled and are excluded.
    """
    event_counts = materialize(
        measurements.groupBy(*OBJECT_KEY_COLUMNS).agg(
            count("*").alias("events"), F.max("received_at").alias("last_received_at")
        )
    )
    buckets = event_counts.select("bucket_name").distinct()
    objects = inventory.selectExpr(*OBJECT_KEY_COLUMNS, "true AS stored")
    monitored_objects = lookup_join(objects, buckets, ["bucket_name"], "left_semi")
    findings = event_counts.join(
        monitored_objects, OBJECT_KEY_COLUMNS, "full"
    ).selectExpr(
        *OBJECT_KEY_COLUMNS,
        """CASE WHEN stored IS NULL THEN 'not_stored'
                WHEN events IS NULL THEN 'never_notified'
                WHEN events > 1 THEN 'repeated' END AS finding""",
        "coalesce(events, 0) AS event_count",
        "last_received_at",
    )
    return findings.filter("finding IS NOT NULL")


def clear_experiment(
    measurements: VersionedTable,
    inventory: VersionedTable,
    buckets: Collection[str],
    confirm: Callable[[int], bool],
) -> DataFrame:
    """Delete all measurements and the inventory rows for ``buckets``; return counts per bucket.

    ``confirm`` is called first with the measurement count, and nothing is deleted unless it returns
    True. The measurement table is truncated, not dropped.
    """

    def count_by_bucket(suffix: str) -> DataFrame:
        measurement_rows = measurements.read().selectExpr(
            "bucket_name", "true AS is_measurement"
        )
        inventory_rows = inventory.read().selectExpr(
            "bucket_name", "false AS is_measurement"
        )
        return (
            measurement_rows.unionByName(inventory_rows)
            .groupBy("bucket_name")
            .agg(
                expr(f"count_if(is_measurement) AS measurements_{suffix}"),
                expr(f"count_if(NOT is_measurement) AS objects_{suffix}"),
            )
        )

    counts_before = materialize(count_by_bucket("before"))
    if confirm(counts_before.agg(F.sum("measurements_before")).first()[0] or 0):
        remaining = inventory.read().filter(~col("bucket_name").isin(list(buckets)))
        run_concurrently(
            measurements.spark,
            lambda: measurements.replace(measurements.read().limit(0)),
            lambda: inventory.replace(remaining),
        )
    return (
        counts_before.join(count_by_bucket("left"), "bucket_name", "left")
        .fillna(0)
        .selectExpr(
            "bucket_name",
            "measurements_before - measurements_left AS measurements_deleted",
            "objects_before - objects_left AS objects_deleted",
            "objects_left",
        )
    )


def _extract_records(document: Column) -> Column:
    return json_text.elements_at(document, "Records")


def _parse_timestamps(events: DataFrame) -> DataFrame:
    source_columns = {"stored_at": "event_time", "published_at": "topic_time"}
    return events.withColumns(
        {
            name: times.parse_iso_instant(col(source))
            for name, source in source_columns.items()
        }
    )
