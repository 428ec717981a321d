import json
import math
import random

from tablework.jobs import latency
from tablework.plans.latency import queries
from tablework.sources.versioned import VersionedTable
from tablework.streaming.measurements import HourlyRouteLatency, LatencyRecorder
from tests.helpers import at, rows

MIDNIGHT = "2024-03-01T00:00:00Z"


def direct(name, time=MIDNIGHT, bucket="b"):
    location = {"bucket": {"name": bucket}, "object": {"key": name}}
    return {"eventSource": "aws:s3", "eventTime": time, "s3": location}


def topic(*records, time="2024-03-01T01:00:00.25+01:00", message=None):
    message = message or json.dumps({"Records": records})
    return {"EventSource": "aws:sns", "Sns": {"Timestamp": time, "Message": message}}


def make_delivery(delivery_id, offset_seconds, *records):
    return (delivery_id, at(offset_seconds), json.dumps({"Records": records}))


def test_malformed_message_does_not_affect_other_records(frame):
    # Synthetic inputs: truncated JSON, other event sources and field names in the wrong case.
    records = [
        topic(message='{"Records":[{"eventTime"'),
        direct("ignored") | topic(direct("first"), None),
        {"EventSource": "aws:s3"},
        5,
        direct(7),
    ]
    payloads = [
        make_delivery(1, 0, *records),
        (2, at(0), None),
        (3, at(0), '{"records":[]}'),
    ]
    events = latency.object_events(frame("notifications", payloads))
    assert rows(events, "position", "route", "bucket_name", "object_key") == [
        (1, "topic", "b", "first"),
        (2, "topic", None, None),
        (3, "direct", "b", None),
    ]


def test_older_event_does_not_overwrite_newer_event(
    spark, inbox, tmp_path, stop_before_commit
):
    source = inbox("notifications")
    job_dir = str(tmp_path / "job")
    future_event = direct("ahead", "2024-03-01T00:00:01.0034Z")
    first = [make_delivery(5, 1.0015, direct("a"), topic(direct("a")), future_event)]
    # Synthetic inputs: an event with an unparseable timestamp, and a truncated payload.
    late = [
        make_delivery(4, 1.0015, direct("a"), direct("timeless", "soon")),
        (6, at(9), '{"Rec'),
    ]
    LatencyRecorder(spark, job_dir).catch_up(source.land(first))
    with stop_before_commit("measurements"):
        LatencyRecorder(spark, job_dir).catch_up(source.land(late))
    job = LatencyRecorder(spark, job_dir).catch_up(source.stream)

    stored_df = job.measurements.read()
    assert rows(stored_df, "object_key", *latency.HOPS.values(), "topic_time") == [
        ("a", 1001, 250, 751, "2024-03-01T01:00:00.25+01:00"),
        ("ahead", -1, -1, -1, "N/A"),
    ]
    quarantined = rows(job.set_aside.read(), "delivery_id", "reason")
    assert quarantined == [(4, "incomplete_event"), (6, "unreadable_payload")]
    columns = "objects", "total_min", "to_topic_mean"
    assert rows(latency.summarize(stored_df), *columns) == [(2, -1, 124.5)]
    assert rows(latency.summarize(stored_df, keep_placeholders=False), *columns) == [
        (2, -1, 250.0)
    ]


def test_late_deliveries_update_their_hourly_window(
    spark, inbox, tmp_path, stop_before_commit
):
    source = inbox("notifications")
    job_dir = str(tmp_path / "job")
    first = [make_delivery(1, 1, direct("a")), make_delivery(2, 360_000, direct("a"))]
    HourlyRouteLatency(spark, job_dir).catch_up(source.land(first))
    with stop_before_commit("figures"):
        HourlyRouteLatency(spark, job_dir).catch_up(
            source.land([make_delivery(3, 2, direct("a"))])
        )
    assert rows(
        HourlyRouteLatency(spark, job_dir).catch_up(source.stream).figures.read()
    ) == [
        ("direct", at(0), 2, 1500.0, 1000, 2000),
        ("direct", at(360_000), 1, 3.6e8, 360_000_000, 360_000_000),
    ]


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, dataset
):
    rng = random.Random(10)
    sizes = {"one": 1, "few": 7, "many": 30_000}
    millis = {
        name: sorted(rng.sample(range(-500, 10**6), size))
        for name, size in sizes.items()
    }
    payloads = [
        make_delivery(0, value / 1000, direct("a", bucket=name))
        for name, values in millis.items()
        for value in rng.sample(values, len(values))
    ]
    estimates = rows(
        queries.latency_percentiles(spark, dataset(notifications=payloads))
    )
    assert {bucket: count for bucket, _, count, *_ in estimates} == sizes
    for bucket, _, count, *values in estimates:
        for q, value in zip((0.5, 0.9, 0.99), values, strict=True):
            rank = millis[bucket].index(value) + 1
            assert (
                math.floor((q - 0.001) * count)
                <= rank
                <= math.ceil((q + 0.001) * count)
            )


OBJECTS = [
    (bucket, name, 0, None, None)
    for bucket in ("b", "B")
    for name in ("a", "dir/", "c")
]


def test_notification_gaps_are_reported_only_for_buckets_with_events(frame):
    payloads = [
        make_delivery(1, 1, direct("a"), direct("c"), direct("?")),
        make_delivery(2, 2, direct("c")),
    ]
    measurements = latency.measure_latencies(frame("notifications", payloads))
    assert rows(
        latency.notification_gaps(measurements, frame("stored_objects", OBJECTS))
    ) == [
        ("b", "?", "not_stored", 1, at(1)),
        ("b", "c", "repeated", 2, at(2)),
        ("b", "dir/", "never_notified", 0, None),
    ]


def test_clear_experiment_requires_confirmation_and_is_idempotent(
    spark, frame, tmp_path
):
    payloads = frame(
        "notifications", [make_delivery(1, 0, direct("a"), direct("a", bucket="gone"))]
    )
    measurements = latency.measurement_table(spark, str(tmp_path / "measurements"))
    latency.record_measurements(measurements, latency.measure_latencies(payloads))
    objects = VersionedTable(spark, f"{tmp_path}/objects").replace(
        frame("stored_objects", OBJECTS)
    )

    def clear(confirm):
        return rows(latency.clear_experiment(measurements, objects, ["b"], confirm))

    confirm_calls = []
    assert clear(confirm_calls.append) == [
        ("B", 0, 0, 3),
        ("b", 0, 0, 3),
        ("gone", 0, 0, 0),
    ]
    assert confirm_calls == [2]
    assert clear(lambda _: True) == [("B", 0, 0, 3), ("b", 1, 3, 0), ("gone", 1, 0, 0)]
    assert clear(lambda _: True) == [("B", 0, 0, 3)]
    assert rows(measurements.read()) == []
