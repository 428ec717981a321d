"""Streaming jobs that store latency measurements and timing samples."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import latency, timings
from tablework.session import materialize, run_concurrently
from tablework.sources.dataset import SCHEMAS
from tablework.sources.versioned import Batch
from tablework.streaming.base import StreamJob

_HOURLY_SCHEMA = """route string, hour_start timestamp, event_count bigint, mean_ms double, min_ms bigint,
    max_ms bigint"""


class LatencyRecorder(StreamJob):
    """Stores each object's latest delivery latencies and quarantines unmeasurable records."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.measurements = latency.measurement_table(spark, f"{folder}/measurements")
        self.set_aside = self.table("set_aside")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        events_df = materialize(latency.object_events(batch_df))
        latencies_df = latency.with_latencies(events_df)
        run_concurrently(
            self.spark,
            lambda: latency.record_measurements(self.measurements, latencies_df, batch),
            lambda: self.set_aside.append(latency.unusable(batch_df, events_df), batch),
        )


class HourlyRouteLatency(StreamJob):
    """Maintains latency statistics per route and hour.

    State grows by only two rows an hour, so no watermark is needed and late data is never dropped.
    """

    output_mode = "update"
    stateful = True
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.figures = self.keyed_table("figures", ["route", "hour_start"], buckets=1)
        self.figures.create_if_missing(_HOURLY_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latency.hourly_by_route(latency.measure_latencies(stream))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.figures.merge(batch_df, batch)


class SampleCollector(StreamJob):
    """Collects a list of timing samples per configuration, keeping duplicates.

    Each sample is stored as a row, clustered by configuration and sample order. Appending never
    rewrites a list, and late samples are sorted into position on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        cluster_cols = [*timings.CONFIGURATION_KEY, *timings.SAMPLE_ORDER]
        self.elements = self.table("lists", cluster_by=cluster_cols)
        self.elements.create_if_missing(SCHEMAS["timing_samples"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("time_in_millis IS NOT NULL")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.elements.append(batch_df, batch)

    def lists(self) -> DataFrame:
        """Return all samples for each configuration in the array column ``values``."""
        return timings.collect_samples(self.elements.read())
