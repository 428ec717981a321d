"""Streaming page view counters with five strategies for handling duplicate events.

Each micro-batch deduplicates events in Spark's state store and appends count deltas to a log. It
reads no tables, so its cost does not grow with the history already counted. Write-back merges the
pending deltas into the counters in a single commit and is the only step that touches them.
"""

from abc import abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from tablework.functions import tagged, times
from tablework.jobs.items import model
from tablework.jobs.items.model import KEY
from tablework.jobs.items.recount import MARKER_PREFIX, STATISTICS, URL_PREFIX
from tablework.jobs.views import (
    EVENT_KEY_COLUMNS,
    EVENT_KEY_NOT_NULL,
    MARKER_TTL_SECONDS,
)
from tablework.session import run_concurrently, get_task_count
from tablework.sources.dataset import SCHEMAS
from tablework.sources.keyed import KeyedTable
from tablework.sources.storage import ManagedFolder, StoragePath
from tablework.sources.versioned import Batch
from tablework.staging import stage, temporary_stages
from tablework.streaming import markers
from tablework.streaming.base import (
    ROCKSDB_SETTINGS,
    StreamJob,
    merge_increments,
    read_stream,
)

# Key expressions for a URL's counter and deduplication markers in the keyed table.
_URL_KEY = f"concat('{URL_PREFIX}', url) AS pk"
_COUNTER_KEY = (_URL_KEY, f"'{STATISTICS}' AS sk")
_MARKER_EXPR = f"concat('{MARKER_PREFIX}', view_time, '#CID#', client_id) AS marker"

_GROUPS_PER_TASK = 32


class _ViewJob(StreamJob):
    """Base job that logs count deltas to ``tallies`` and quarantines bad rows in ``set_aside``."""

    output_mode = "update"
    stateful = True
    settings = ROCKSDB_SETTINGS
    tally_schema = "url string, views bigint, duplicates bigint"
    figures = ("views", "duplicates")

    def __init__(self, target: KeyedTable, folder: str):
        super().__init__(target.spark, folder)
        self._target = target
        self.set_aside = self.table("set_aside").create_if_missing(
            SCHEMAS["page_views"]
        )
        self.tallies = self.table("tallies").create_if_missing(
            f"{self.tally_schema}, step bigint"
        )

    def is_usable(self) -> Column:
        """Return a non-null predicate that is true for events that can be counted."""
        return expr(EVENT_KEY_NOT_NULL)

    @abstractmethod
    def count(self, events: DataFrame) -> DataFrame:
        """Convert a stream of valid events into deltas for the metric columns in ``figures``."""

    def add(self, deltas: DataFrame, batch_id: Batch) -> None:
        """Merge logged deltas into the counters."""
        merge_increments(self._target, self._summed(deltas), batch_id)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = self.is_usable()
        invalid_df = stream.filter(~is_valid).select(struct("*").alias("unusable"))
        return self.count(stream.filter(is_valid)).unionByName(
            invalid_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: Batch) -> None:
        deltas = self._summed(batch_df.filter("unusable IS NULL").drop("unusable"))
        versioned_deltas = deltas.withColumn(
            "step", lit(self.tallies.version().number + 1)
        )
        invalid_df = batch_df.filter("unusable IS NOT NULL").select("unusable.*")
        run_concurrently(
            self.spark,
            lambda: self.tallies.append(versioned_deltas, batch_id),
            lambda: self.set_aside.append(invalid_df, batch_id),
        )

    @temporary_stages()
    def write_back(self) -> Self:
        log = self.table("tallies")
        latest = log.version()
        last_applied = self._target.version().applied.get(latest.table_id, 0)
        if latest.folders and last_applied < latest.number:
            pending = log.read().filter(
                f"step > {last_applied} AND step <= {latest.number}"
            )
            self.add(pending.drop("step"), Batch(latest.table_id, latest.number))
        return self

    def _summed(self, deltas: DataFrame) -> DataFrame:
        group_keys = [name for name in deltas.columns if name not in self.figures]
        return deltas.groupBy(group_keys).agg(
            *(F.sum(name).alias(name) for name in self.figures)
        )


class _ItemCounterJob(_ViewJob):
    """Stores each URL's counter as an item in a keyed table.

    Stored counters that are not valid integers are left unchanged. Counters that this job has
    incremented past the 18-digit integer limit are tracked in ``outgrown`` and keep incrementing.
    """

    def __init__(self, items: KeyedTable, folder: str, counter: str = model.COUNTER):
        super().__init__(items, folder)
        self.items = items
        self.counter = counter
        self.outgrown = self.table("outgrown")

    def counters(self) -> DataFrame:
        """Return the views ``added``, ``duplicates`` skipped and stored ``views`` per URL seen."""
        counts = self._with_views(self._per_url(self.tallies.read()), self.items.read())
        return counts.select("url", "added", "duplicates", "views")

    def add(self, deltas: DataFrame, batch_id: Batch) -> None:
        self.items.merge(self._raised_counters(deltas, batch_id), batch_id)

    def _raised_counters(self, deltas: DataFrame, batch_id: Batch) -> DataFrame:
        totals = self._per_url(deltas.filter("views > 0"))
        updated = self._with_views(totals, self.items.read(for_keys=totals)).dropna(
            subset="views"
        )
        updated = stage(updated.withColumn("views", expr("views + added")))
        overflow_keys = updated.filter(f"views >= {10**18}").select(*KEY)
        if not overflow_keys.isEmpty():
            self.outgrown.append(overflow_keys, batch_id)
        attrs = model.with_counter("attrs", col("views"), self.counter)
        return updated.select(*KEY, attrs.alias("attrs"))

    def _per_url(self, deltas: DataFrame) -> DataFrame:
        totals = self._summed(deltas.select("url", *self.figures))
        return totals.selectExpr("url", "views AS added", "duplicates", *_COUNTER_KEY)

    def _with_views(self, totals: DataFrame, stored_items: DataFrame) -> DataFrame:
        joined = totals.join(stored_items.filter(col("sk") == STATISTICS), KEY, "left")
        views = model.counter_or_zero(counter=self.counter)
        if not self.outgrown.exists():
            return joined.withColumn("views", views)
        overflow_keys = self.outgrown.read().distinct().withColumn("is_own", lit(True))
        overflow_views = tagged.text(model.attribute(self.counter), "N").try_cast(
            "bigint"
        )
        views = coalesce(views, when(col("is_own"), overflow_views))
        return joined.join(overflow_keys, KEY, "left").withColumn("views", views)


class ViewCounter(_ItemCounterJob):
    """Counts every event per URL, including duplicates. Stateless, since deltas are additive."""

    stateful = False

    def is_usable(self) -> Column:
        return isnotnull("url")

    def count(self, events: DataFrame) -> DataFrame:
        return events.selectExpr("url", "1 AS views", "0 AS duplicates")


class UniqueViewCounter(_ItemCounterJob):
    """Counts each event exactly once, storing a permanent marker alongside the URL's counter.

    On the first run, the table's existing deduplication markers are loaded into state with the
    first batch. After that, no other job should count the same events into the table.
    """

    tally_schema = f"{_ViewJob.tally_schema}, marker string"

    def count(self, events: DataFrame) -> DataFrame:
        event_markers = events.selectExpr("url", _MARKER_EXPR)
        return _build_count_deltas(
            markers.deduplicate_stream(event_markers, self._stored_markers()), events
        )

    def add(self, deltas: DataFrame, batch_id: Batch) -> None:
        new_markers = deltas.dropna(subset="marker").selectExpr(
            _URL_KEY, "marker AS sk", "map() AS attrs"
        )
        self.items.merge(
            self._raised_counters(deltas, batch_id).unionByName(new_markers), batch_id
        )

    def _stored_markers(self) -> DataFrame:
        # Keep the snapshot in the checkpoint so a job that loses its state reloads from the table.
        path = f"{self.checkpoint}/stored_markers"
        if not StoragePath(self.spark, path).exists():
            items = self.write_back().items.read()
            is_marker = col("pk").startswith(URL_PREFIX) & col("sk").startswith(
                MARKER_PREFIX
            )
            url_expr = f"substring(pk, {len(URL_PREFIX) + 1}) AS url"
            temp_dir = ManagedFolder(self.spark, self.checkpoint, "draft")
            items.filter(is_marker).selectExpr(url_expr, "sk AS marker").write.parquet(
                temp_dir.path
            )
            temp_dir.move_to(StoragePath(self.spark, path))
        return read_stream(
            self.spark, path, "url string, marker string", bytes_per_batch=None
        )


class _ExpiryJob(_ViewJob):
    """Maintains ``counters`` with TTL-based deduplication. Events must be in arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, ttl_seconds: int = MARKER_TTL_SECONDS
    ):
        self.lifetime = ttl_seconds
        self.counters = KeyedTable(spark, f"{folder}/counters", ["url"])
        super().__init__(self.counters.create_if_missing(self.tally_schema), folder)


class ExpiringViewCounter(_ExpiryJob):
    """Counts an event again once its marker expires, after exactly ``ttl_seconds``.

    Markers are bucketed into ``groups`` state groups, a number fixed on the first run. The cost per
    event grows with the markers in its group, so use about one group per 1,000 events in one TTL.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: int = MARKER_TTL_SECONDS,
        groups: int | None = None,
    ):
        super().__init__(spark, folder, ttl_seconds)
        groups_file = StoragePath(spark, f"{self.checkpoint}/groups")
        if not groups_file.exists():
            groups_file.create_with_text(
                str(groups or _GROUPS_PER_TASK * get_task_count(spark))
            )
        self.groups = int(groups_file.read_text())

    def count(self, events: DataFrame) -> DataFrame:
        deduplicated = markers.deduplicate_views_with_ttl(
            events, self.lifetime, self.groups
        )
        return _build_count_deltas(deduplicated, events)


class LazyExpiryViewCounter(_ExpiryJob):
    """Counts an event again after it is absent for one to two TTLs. Needs no Python UDF."""

    def count(self, events: DataFrame) -> DataFrame:
        return _build_count_deltas(
            markers.deduplicate_views_by_window(events, self.lifetime), events
        )


class DailyViews(_ViewJob):
    """Counts distinct events per URL and UTC view date, correcting past dates as data arrives.

    An event is late if all its deliveries so far arrived after the view date. No watermark is used
    because events must never be dropped. Write-back overwrites only the changed date partitions.
    """

    tally_schema = "url string, view_date date, views bigint, late_views bigint"
    figures = ("views", "late_views")

    def __init__(self, spark: SparkSession, folder: str):
        keys = ["url", "view_date"]
        self.counts = KeyedTable(
            spark, f"{folder}/counts", keys, partition_by="view_date"
        )
        super().__init__(self.counts.create_if_missing(self.tally_schema), folder)

    def is_usable(self) -> Column:
        return (
            super().is_usable() & times.parse_iso_instant(col("view_time")).isNotNull()
        )

    def count(self, events: DataFrame) -> DataFrame:
        view_date = times.utc_date(times.parse_iso_instant(col("view_time")))
        on_time = times.utc_date(col("arrived_at")) <= view_date
        per_event = markers.with_batch_stamp(
            events.withColumn("on_time", on_time)
        ).groupBy(*EVENT_KEY_COLUMNS)
        per_event = per_event.agg(
            markers.aggregate_batch_stamps().alias("every"),
            markers.aggregate_batch_stamps(col("on_time")).alias("timely"),
        )
        is_new, is_newly_on_time = (
            markers.all_from_current_batch(name).cast("int")
            for name in ("every", "timely")
        )
        deltas = per_event.select("url", view_date, is_new, is_new - is_newly_on_time)
        return deltas.toDF("url", "view_date", *self.figures).filter(
            "views > 0 OR late_views != 0"
        )


def _build_count_deltas(deduplicated: DataFrame, events: DataFrame) -> DataFrame:
    """Count every event as a duplicate, then reclassify one as a view per deduplicated row."""
    view_deltas = deduplicated.selectExpr("*", "1 AS views", "-1 AS duplicates")
    duplicate_deltas = events.selectExpr("url", "0 AS views", "1 AS duplicates")
    return view_deltas.unionByName(duplicate_deltas, allowMissingColumns=True)
