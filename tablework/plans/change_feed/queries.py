"""Queries that consume and audit the change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablework.functions import tagged
from tablework.jobs import changes
from tablework.jobs.items.model import KEY, attribute, format_attrs
from tablework.session import new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.sources.versioned import VersionedTable
from tablework.streaming import change_feed as streams
from tablework.streaming.base import read_archive_stream

ATTACH_TIME = datetime(2024, 3, 15, 12, tzinfo=UTC)
RESTORE_POINT = datetime(2024, 3, 20, tzinfo=UTC)
VOLATILE_ATTRIBUTES = ("ServiceToken",)


def change_feed_watch(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the feed to a full-record handler and a summary handler, and return the summaries."""
    job = streams.Watcher(spark, new_work_folder(spark, "watch"), streams.HANDLERS)
    return job.catch_up(_read_change_stream(spark, dataset)).outputs["summaries"].read()


def change_feed_from_latest(spark: SparkSession, dataset: str) -> DataFrame:
    """Consume the feed from ``ATTACH_TIME``, skipping history, and return deliveries per shard."""
    records = _read_change_records(spark, dataset)
    is_historical = col("created_at") < lit(ATTACH_TIME)
    job = streams.LatestWatcher(
        records.filter(is_historical), new_work_folder(spark, "watch_latest")
    )
    return job.catch_up(
        _read_change_stream(spark, dataset).filter(~is_historical)
    ).deliveries_by_shard()


def change_feed_replica(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the feed into a replica of the keyed table, and return the replica."""
    job = streams.Replica(
        spark, new_work_folder(spark, "replica"), _get_snapshot_path(dataset)
    )
    items = job.catch_up(_read_change_stream(spark, dataset)).items()
    return items.select(*KEY, format_attrs(), "sequence_number")


def change_feed_client_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally update each client's transaction total from the feed."""
    job = streams.ClientTotals(
        spark, new_work_folder(spark, "client_totals"), _get_snapshot_path(dataset)
    )
    totals = job.catch_up(_read_change_stream(spark, dataset)).totals.read()
    return totals.select("client_id", "transactions", "total_sum")


def change_feed_index_upkeep(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally update the sparse secondary index from the feed."""
    job = streams.IndexUpkeep(
        spark, new_work_folder(spark, "index_upkeep"), _get_snapshot_path(dataset)
    )
    index = job.catch_up(_read_change_stream(spark, dataset)).index.read()
    return index.withColumn("title", tagged.text(attribute("Title"))).drop("attrs")


def changed_attributes(spark: SparkSession, dataset: str) -> DataFrame:
    """List the attributes that each modification added, removed or changed."""
    return changes.changed_attributes(
        _read_change_records(spark, dataset), VOLATILE_ATTRIBUTES
    )


def change_feed_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the records whose old image shows that earlier records were lost."""
    return changes.find_gaps(
        read_table(spark, dataset, "keyed_items"), _read_change_records(spark, dataset)
    )


def item_version_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return a history table with each item version's validity period (SCD Type 2)."""
    history = VersionedTable(spark, new_work_folder(spark, "history"))
    history.replace(changes.version_history(_read_change_records(spark, dataset)))
    return history.read().withColumn("attrs", format_attrs())


def items_as_of(spark: SparkSession, dataset: str) -> DataFrame:
    """Restore the keyed table to a point in time from its snapshot and the feed."""
    snapshot = read_table(spark, dataset, "keyed_items")
    restored = changes.items_as_of(
        snapshot, _read_change_records(spark, dataset), RESTORE_POINT
    )
    return restored.withColumn("attrs", format_attrs())


def shard_lineage(spark: SparkSession, dataset: str) -> DataFrame:
    """Trace each shard back to its oldest known ancestor, to replay parents before children."""
    return changes.shard_lineage(_read_change_records(spark, dataset))


def _read_change_records(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "change_records")


def _get_snapshot_path(dataset: str) -> str:
    return table_path(dataset, "keyed_items")


def _read_change_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_archive_stream(
        spark, table_path(dataset, "change_records"), SCHEMAS["change_records"]
    )
