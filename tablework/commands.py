"""Run the jobs on your own data.

A dataset is a folder with one <table>.parquet per table. Specify functions as module:function.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import (
    alt_text,
    inventory,
    latency,
    layout,
    messages,
    sales,
    timings,
    warehouse,
)
from tablework.jobs.items import entities, lookups, replay, totals, writes
from tablework.jobs.items.model import COUNTER, INDEX_KEYS, item_table
from tablework.jobs.schema_drift import CsvTable
from tablework.jobs.site import Site
from tablework.jobs.stored_sql import FAILED, ResultStore, ExecutionStatus
from tablework.operators.calls import DEFAULT_CONCURRENCY
from tablework.plans import all_queries
from tablework.session import create_literal_df
from tablework.sources import parquet_files
from tablework.sources.dataset import SCHEMAS, read_table
from tablework.sources.keyed import KeyedTable, open_table
from tablework.sources.versioned import Batch, VersionedTable
from tablework.streaming import change_feed, measurements, views
from tablework.streaming.base import StreamJob, read_stream
from tablework.streaming.leases import LeaseRequestProcessor
from tablework.streaming.messages import FilteredCounter, OutcomeRouter

COMMANDS: list[Callable] = []

_REPORTS = {"startup": timings.startup_report, "read": timings.read_report}
_FEED_VIEWS = {
    "replica": change_feed.Replica,
    "client-totals": change_feed.ClientTotals,
    "index": change_feed.IndexUpkeep,
}
_STREAM_JOBS = {
    "expiring-views": (views.ExpiringViewCounter, "page_views"),
    "lazy-expiry-views": (views.LazyExpiryViewCounter, "page_views"),
    "daily-views": (views.DailyViews, "page_views"),
    "outcomes": (OutcomeRouter, "queue_messages"),
    "leases": (LeaseRequestProcessor, "lease_requests"),
    "latency": (measurements.LatencyRecorder, "notifications"),
    "hourly-latency": (measurements.HourlyRouteLatency, "notifications"),
    "samples": (measurements.SampleCollector, "timing_samples"),
}


def command(function: Callable) -> Callable:
    """Register ``function`` as a CLI subcommand. Its first parameter must be the Spark session."""
    COMMANDS.append(function)
    return function


@command
def queries(spark: SparkSession) -> str:
    """List the named queries."""
    return "\n".join(
        f"{name:30}{query_fn.__doc__}" for name, query_fn in all_queries().items()
    )


@command
def query(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a named query on a dataset."""
    return _get_choice(all_queries(), name)(spark, dataset)


@command
def ingest(
    spark: SparkSession, source: str, target: str, database: str, drop_raw: bool = True
) -> DataFrame:
    """Convert the text folders under source into Parquet tables in a database."""
    return warehouse.summarize_partitions(
        warehouse.ingest(spark, source, target, database, drop_raw)
    )


@command
def load_days(
    spark: SparkSession,
    dataset: str,
    table: str,
    location: str,
    day: date,
    last: date | None = None,
) -> DataFrame:
    """Overwrite one day of the daily sales table, or a date range ending at --last."""
    target = sales.daily_table(spark, table, location)
    return sales.load_days(
        sales.SalesTables.of_dataset(spark, dataset), target, day, last
    )


@command
def load_month(
    spark: SparkSession, dataset: str, table: str, location: str, day: date
) -> DataFrame:
    """Overwrite the month containing the given day in the monthly sales table."""
    target = sales.monthly_table(spark, table, location)
    return sales.load_month(sales.SalesTables.of_dataset(spark, dataset), target, day)


@command
def run_sql(
    spark: SparkSession, sql: str, database: str, location: str
) -> ExecutionStatus:
    """Run SQL against a database, store the result, and print its status and execution id."""
    store = ResultStore(spark, location)
    status = store.status(store.run(sql, database))
    if status.state == FAILED:
        raise SystemExit(f"{status.execution_id} failed: {status.reason}")
    return status


@command
def sql_result(spark: SparkSession, location: str, execution_id: str) -> DataFrame:
    """Load the stored result of a SQL execution."""
    return ResultStore(spark, location).result(execution_id)


@command
def sql_costs(
    spark: SparkSession,
    location: str,
    run: dict | None = None,
    database: str = "default",
) -> DataFrame:
    """Report scan costs of stored executions, after any --run queries (JSON of name: SQL)."""
    store = ResultStore(spark, location)
    store.run_all(run or {}, database)
    return store.costs()


@command
def cluster(
    spark: SparkSession,
    source: str,
    target: str,
    sort_by: Sequence[str] = (),
    rows_per_group: int = parquet_files.ROWS_PER_GROUP,
) -> DataFrame:
    """Write a sorted copy of a Parquet table and report the copy's row group statistics."""
    parquet_files.write_clustered(
        spark.read.parquet(source), target, sort_by, rows_per_group
    )
    return parquet_files.row_group_stats(spark, target)


@command
def preview(
    spark: SparkSession, path: str, columns: Sequence[str] = ("*",), rows: int = 1
) -> DataFrame:
    """Preview a few rows of a Parquet table or a versioned table."""
    versioned_table = VersionedTable(spark, path)
    df = (
        versioned_table.read() if versioned_table.exists() else spark.read.parquet(path)
    )
    return layout.preview(df, columns, rows)


@command
def compact(spark: SparkSession, table: str, buckets: int = 0) -> str:
    """Compact a stored table into one folder and list the folders it no longer references.

    For a keyed table, ``buckets`` sets the bucket count (default: one per shuffle partition).
    """
    return "\n".join(open_table(spark, table, buckets).compact().unused_folders())


@command
def repair_partitions(
    spark: SparkSession,
    location: str,
    types: dict,
    catalog: str,
    partition_by: str = "supplier",
) -> DataFrame:
    """Crawl a CSV table and repair its partition schemas to match types (JSON of name: type)."""
    table = CsvTable(spark, location, types, catalog, partition_by)
    table.crawl()
    table.repair()
    return table.repair_report(table.read())


@command
def write_items(
    spark: SparkSession,
    table: str,
    requests: str,
    rejected: str,
    batch_name: str,
    clone_of: str | None = None,
    counter: str = COUNTER,
    index_keys: Sequence[str] = INDEX_KEYS,
) -> DataFrame | str:
    """Apply a Parquet log of write requests to a keyed table. Idempotent per batch name."""
    items = item_table(spark, table, clone_of)
    requests_df = spark.read.parquet(requests)
    planner = partial(replay.plan_replay, counter=counter, index_keys=index_keys)
    plan = writes.apply_writes(items, requests_df, planner, rejected, Batch(batch_name))
    return plan.receipts() if plan else f"batch {batch_name} has been applied before"


@command
def expire_items(spark: SparkSession, table: str, now: int) -> str:
    """Delete items from a keyed table whose TTL is earlier than ``now`` (epoch seconds)."""
    return f"{writes.delete_expired_items(KeyedTable(spark, table), now)} items expired"


@command
def client_totals(
    spark: SparkSession,
    table: str,
    clients: Sequence[str] = (),
    clone_of: str | None = None,
) -> DataFrame:
    """Store transaction totals for the given clients of a keyed table (default: all clients)."""
    clients_df = (
        create_literal_df(spark, zip(clients), "client_id string") if clients else None
    )
    return totals.store_client_totals(item_table(spark, table, clone_of), clients_df)


@command
def split_items(spark: SparkSession, items: str, shapes: dict, folder: str) -> str:
    """Split Parquet items into one table per entity in shapes (JSON of name: [pk, sk, columns])."""
    entity_shapes = [
        entities.EntityShape(name, *shape) for name, shape in shapes.items()
    ]
    tables = entities.split_single_table(
        spark.read.parquet(items), entity_shapes, folder
    )
    return "\n".join(table.path for table in tables.values())


@command
def store_for_lookups(
    spark: SparkSession, items: str, folder: str, index_keys: Sequence[str] = INDEX_KEYS
) -> str:
    """Build a lookup store from keyed Parquet items, with a secondary index on two attributes."""
    lookups.LookupStore(spark, folder).build(spark.read.parquet(items), index_keys)
    return f"the tables in {folder} are ready for lookups"


@command
def look_up(
    spark: SparkSession, folder: str, op: str, key: str, sort_key: str = ""
) -> DataFrame:
    """Run a single get, query, query_prefix or query_index against a lookup store."""
    lookup_row = _get_choice({name: name for name in lookups.OPS}, op), key, sort_key
    lookup_df = create_literal_df(
        spark, [lookup_row], "op string, key_value string, sort_value string"
    )
    return lookups.LookupStore(spark, folder).answer(lookup_df)


@command
def look_up_all(
    spark: SparkSession,
    folder: str,
    requests: str,
    index_keys: Sequence[str] = INDEX_KEYS,
) -> DataFrame:
    """Run the read requests in a Parquet table against a lookup store."""
    lookup_df = lookups.requests_to_lookups(spark.read.parquet(requests), index_keys)
    return lookups.LookupStore(spark, folder).answer(lookup_df)


@command
def list_folder(
    spark: SparkSession, dataset: str, bucket: str, folder: str = ""
) -> DataFrame:
    """List the contents of a folder in a bucket."""
    objects = read_table(spark, dataset, "stored_objects")
    return inventory.list_folder(objects, bucket, folder).orderBy("position")


@command
def latency_summary(
    spark: SparkSession, table: str, placeholders: bool = True
) -> DataFrame:
    """Summarize stored latency measurements by bucket."""
    return latency.summarize(VersionedTable(spark, table).read(), placeholders)


@command
def clear_experiment(
    spark: SparkSession,
    table: str,
    objects: str,
    buckets: Sequence[str],
    yes: bool = False,
) -> DataFrame:
    """On confirmation, truncate a measurement table and drop given buckets from an inventory."""

    def confirm(count: int) -> bool:
        return (
            yes or input(f"Delete {count} measurements? [y/N] ").strip().lower() == "y"
        )

    tables = open_table(spark, table), open_table(spark, objects)
    return latency.clear_experiment(*tables, buckets, confirm)


@command
def timing_report(
    spark: SparkSession, experiment: str, dataset: str, file: str
) -> DataFrame:
    """Publish the startup or read experiment's report as a single CSV file."""
    report = _get_choice(_REPORTS, experiment)(
        read_table(spark, dataset, "timing_samples")
    )
    return timings.publish(report, file)


@command
def system_test(
    spark: SparkSession,
    dataset: str,
    test: Callable,
    results: str,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Call a test function for every queued configuration, and store the results."""
    queue = read_table(spark, dataset, "queue_messages")
    configurations = messages.distinct_members(queue, messages.CONFIGURATION)
    return messages.run_system_tests(configurations, test, results, concurrency)


@command
def discover_links(
    spark: SparkSession,
    root: str,
    ledger: str,
    articles: str = "content",
    assets: Sequence[str] = ("static",),
    include_described: bool = False,
    greedy: bool = True,
) -> DataFrame:
    """Queue a site's image links in the ledger and report links to missing images."""
    site = Site.from_folder(
        spark, root, article_folder=articles, asset_folders=assets, greedy_links=greedy
    )
    return alt_text.discover(
        site, alt_text.open_ledger(spark, ledger), include_described
    )


@command
def describe_images(
    spark: SparkSession,
    root: str,
    ledger: str,
    model: Callable,
    articles: str = "content",
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Generate alt text for queued images with a model function and report those still pending."""
    site = Site.from_folder(spark, root, article_folder=articles)
    return alt_text.describe(
        site, alt_text.open_ledger(spark, ledger), model, concurrency
    )


@command
def rewrite_articles(
    spark: SparkSession,
    root: str,
    ledger: str,
    destination: str | None = None,
    articles: str = "content",
) -> DataFrame:
    """Write generated alt text into the articles, in place unless --destination is given."""
    site = Site.from_folder(spark, root, article_folder=articles)
    rewritten = alt_text.rewrite(site, alt_text.open_ledger(spark, ledger), destination)
    return rewritten.drop("new_text")


@command
def watch_feed(
    spark: SparkSession,
    inbox: str,
    folder: str,
    handlers: Sequence[str] = ("records",),
    from_latest: bool = False,
    every: str | None = None,
) -> str:
    """Dispatch change records from an inbox to the selected handlers (records, summaries)."""
    selected_handlers = {
        name: _get_choice(change_feed.HANDLERS, name) for name in handlers
    }
    if from_latest:
        reader = spark.read.schema(SCHEMAS["change_records"]).option(
            "recursiveFileLookup", True
        )
        job = change_feed.LatestWatcher(
            reader.parquet(inbox), folder, selected_handlers
        )
    else:
        job = change_feed.Watcher(spark, folder, selected_handlers)
    return _run_stream_job(job, inbox, "change_records", every)


@command
def follow_feed(
    spark: SparkSession,
    view: str,
    inbox: str,
    folder: str,
    snapshot: str | None = None,
    every: str | None = None,
) -> str:
    """Keep a replica, client-totals or an index current from a change feed."""
    job = _get_choice(_FEED_VIEWS, view)(spark, folder, snapshot)
    return _run_stream_job(job, inbox, "change_records", every)


@command
def count_views(
    spark: SparkSession,
    inbox: str,
    folder: str,
    table: str,
    unique: bool = True,
    every: str | None = None,
) -> str:
    """Maintain page view counters in a keyed table, deduplicating events unless --no-unique."""
    counter_class = views.UniqueViewCounter if unique else views.ViewCounter
    return _run_stream_job(
        counter_class(item_table(spark, table), folder), inbox, "page_views", every
    )


@command
def count_messages(
    spark: SparkSession,
    inbox: str,
    folder: str,
    pattern: dict,
    every: str | None = None,
) -> DataFrame:
    """Count the queued messages that match a JSON pattern of fields and allowed values."""
    job = FilteredCounter(spark, folder, pattern)
    _run_stream_job(job, inbox, "queue_messages", every)
    return job.counter()


@command
def stream(
    spark: SparkSession, job: str, inbox: str, folder: str, every: str | None = None
) -> str:
    """Run a named streaming job on an inbox, until caught up or on a trigger interval.

    Available jobs: expiring-views, lazy-expiry-views, daily-views, outcomes, leases, latency,
    hourly-latency and samples.
    """
    job_class, table = _get_choice(_STREAM_JOBS, job)
    return _run_stream_job(job_class(spark, folder), inbox, table, every)


def _run_stream_job(job: StreamJob, inbox: str, table: str, every: str | None) -> str:
    stream_df = read_stream(job.spark, inbox, SCHEMAS[table])
    if every:
        job.follow(stream_df, every)
    else:
        job.catch_up(stream_df)
    return f"the tables in {job.folder} are up to date"


def _get_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(
            f"unknown name {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]
