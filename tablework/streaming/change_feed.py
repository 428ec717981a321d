"""Change data capture (CDC) consumers for keyed tables: handlers, replicas and derived views."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tablework.jobs import changes
from tablework.jobs.items import index, model, totals
from tablework.jobs.items.model import KEY
from tablework.operators.ordering import get_last_per_key
from tablework.operators.skew import lookup_join
from tablework.session import materialize, run_concurrently, create_literal_df
from tablework.sources.dataset import SCHEMAS
from tablework.sources.versioned import Batch
from tablework.streaming.base import StreamJob, merge_increments

Handler = Callable[[DataFrame], DataFrame]
"""A function that transforms change records into rows for its output table."""

HANDLERS: Mapping[str, Handler] = {
    "records": lambda df: df,
    "summaries": changes.summary_lines,
}

_RECORDS = SCHEMAS["change_records"]


class Watcher(StreamJob):
    """Fans out change records to all handlers, appending each result to that handler's table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        handlers: Mapping[str, Handler] | None = None,
    ):
        super().__init__(spark, folder)
        self.handlers = handlers or {"records": HANDLERS["records"]}
        empty_df = create_literal_df(spark, [], _RECORDS)
        self.outputs = {
            name: self.table(name).create_if_missing(handler(empty_df).schema)
            for name, handler in self.handlers.items()
        }

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        append_tasks = (
            partial(self.outputs[name].append, handler(batch_df), batch)
            for name, handler in self.handlers.items()
        )
        run_concurrently(self.spark, *append_tasks)


class LatestWatcher(Watcher):
    """A watcher that skips ``history_df``, the records already in the feed at its first start.

    Existing shards start after their latest record, and new shards start from their earliest.
    Start positions are persisted once, so a restart skips no additional records.
    """

    def __init__(
        self,
        history_df: DataFrame,
        folder: str,
        handlers: Mapping[str, Handler] | None = None,
    ):
        super().__init__(history_df.sparkSession, folder, handlers)
        self.positions = self.table("start_positions")
        if not self.positions.exists():
            max_rank = F.max(changes.sequence_rank()).alias("start_after")
            self.positions.replace(history_df.groupBy("shard_id").agg(max_rank))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_new = coalesce(changes.sequence_rank() > col("start_after"), lit(True))
        joined_df = lookup_join(batch_df, self.positions.read(), ["shard_id"])
        super().process(joined_df.filter(is_new).select(*batch_df.columns), batch)

    def deliveries_by_shard(self) -> DataFrame:
        """Return the start mode, delivery count and sequence range per shard in ``records``."""
        rank = changes.sequence_rank()
        shard_stats = self.outputs["records"].read().groupBy("shard_id")
        shard_stats = shard_stats.agg(
            count("*").alias("deliveries"),
            changes.format_sequence_rank(F.min(rank)).alias("first_sequence"),
            changes.format_sequence_rank(F.max(rank)).alias("last_sequence"),
        )
        start_mode_expr = "IF(start_after IS NULL, 'oldest', 'latest') AS start_mode"
        joined_df = shard_stats.join(self.positions.read(), "shard_id", "left")
        return joined_df.selectExpr(
            "shard_id", start_mode_expr, *shard_stats.columns[1:]
        )


class Replica(StreamJob):
    """Replicates a keyed table by merging its change feed into an initial Parquet ``snapshot``.

    Each item tracks its last applied record, and deletes are kept as tombstones with null attrs.
    Duplicate and late records therefore cannot overwrite newer state or restore a deleted item.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot: str | None = None):
        super().__init__(spark, folder)
        schema = f"{model.SCHEMA}, sequence_number string, event_id string"
        self.replica = self.keyed_table("replica", KEY).create_if_missing(
            schema, clone_of=snapshot
        )

    def items(self) -> DataFrame:
        """Return the non-deleted items, each with the ``sequence_number`` of its last change."""
        return self.replica.read().filter("attrs IS NOT NULL").drop("event_id")

    def transitions(self, df: DataFrame) -> DataFrame:
        """Return the new row for each item changed by ``df``, with its old attrs as ``before``."""
        keyed_df = changes.keyed_changes(df).select(
            *KEY, "attrs", "sequence_number", "event_id"
        )
        order = struct(*changes.feed_order())
        stored_df = self.replica.read(for_keys=keyed_df).select(
            *KEY, col("attrs").alias("before"), order.alias("stored_order")
        )
        latest_df = get_last_per_key(keyed_df, KEY, changes.feed_order()).join(
            stored_df, KEY, "left"
        )
        return latest_df.filter(coalesce(order > col("stored_order"), lit(True)))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.replica.merge(self.transitions(batch_df), batch)


class ClientTotals(Replica):
    """Incrementally maintains each client's transaction count and total from per-batch deltas.

    Deltas are computed against the replica rather than the records' old images, which give
    incorrect results if a record was lost.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot: str | None = None):
        super().__init__(spark, folder, snapshot)
        self.totals = self.keyed_table("totals", ["client_id"])
        if not self.totals.exists():
            self.totals.replace(totals.client_totals(self.replica.read()))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        changed_df = materialize(self.transitions(batch_df))
        retractions_df = totals.client_contributions(changed_df, "before").selectExpr(
            "client_id", *(f"-{name} AS {name}" for name in totals.METRICS)
        )
        deltas_df = totals.sum_contributions(
            totals.client_contributions(changed_df).unionByName(retractions_df)
        )
        merge_increments(self.totals, deltas_df, batch)
        self.replica.merge(changed_df, batch)


class IndexUpkeep(Replica):
    """Maintains the sparse index as items' index keys are added, updated or removed."""

    def __init__(self, spark: SparkSession, folder: str, snapshot: str | None = None):
        super().__init__(spark, folder, snapshot)
        self.index = self.keyed_table("index", KEY, cluster_by=index.INDEX_ORDER)
        if not self.index.exists():
            self.index.replace(index.index_entries(self.items()))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        changed_df = materialize(self.transitions(batch_df))
        is_indexed = index.is_indexed()
        affected_df = changed_df.filter(is_indexed | index.is_indexed("before"))
        self.index.merge(
            affected_df.select("*", *index.index_key_columns()), batch, ~is_indexed
        )
        self.replica.merge(changed_df, batch)
