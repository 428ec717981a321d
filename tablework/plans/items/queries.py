"""Queries that read, write and index the keyed table. Writes are applied to a clone."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit

from tablework.functions import tagged
from tablework.jobs.items import (
    entities,
    index,
    lookups,
    reads,
    recount,
    replay,
    totals,
    writes,
)
from tablework.jobs.items.model import COUNTER, KEY, attribute, format_attrs, item_table
from tablework.session import new_work_folder
from tablework.sources.dataset import read_table, table_path
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import Batch

EXPIRY_REFERENCE_EPOCH = 1_709_510_400
AGE_DATE = date(2024, 4, 1)
PLANNED_INDEXES = {
    "isbn": {"GSI1PK": "S"},
    "author_title": {"Author": "S", "Title": "S"},
    "type_birthday": {"type": "S", "Birthday": "S"},
    "amount": {"total": "N"},
    "expiry": {"ttl": "N"},
}
ENTITIES = (
    ("author", "AUTHOR#{key_owner}", "METADATA", {"birthday": ("Birthday", "string")}),
    ("book", "AUTHOR#{key_owner}", "ISBN#{key_id}", {"title": ("Title", "string")}),
    (
        "transaction",
        "CLIENT#{key_owner}",
        "TX#{key_id}",
        {"total": ("total", "decimal(38,2)")},
    ),
    (
        "summary",
        "CLIENT#{key_owner}",
        "SUMMARY",
        {"total_sum": ("totalSum", "decimal(38,2)")},
    ),
    ("counter", "URL#{key_owner}", "STATISTICS", {"views": ("views", "bigint")}),
    (
        "marker",
        "URL#{key_owner}",
        "T#{key_time}#CID#{key_id}",
        {"ttl": ("ttl", "bigint")},
    ),
)

logger = logging.getLogger(__name__)


def single_table_build(spark: SparkSession, dataset: str) -> DataFrame:
    """Load customers and orders into a single keyed table, with index keys on the orders."""
    clients = entities.Entity(
        "CLIENT",
        read_table(spark, dataset, "customer"),
        keys={"pk": "CLIENT#{c_custkey}", "sk": "METADATA"},
        attributes={"name": col("c_name")},
    )
    order_key = "TX#{o_orderkey}"
    transactions = entities.Entity(
        "TX",
        read_table(spark, dataset, "orders"),
        keys={
            "pk": "CLIENT#{o_custkey}",
            "sk": order_key,
            "gsi1pk": order_key,
            "gsi1sk": order_key,
        },
        attributes={"total": col("o_totalprice").try_cast("decimal(12,2)")},
    )
    folder = new_work_folder(spark, "single_table")
    table = entities.build_single_table(
        [clients, transactions], f"{folder}/items", f"{folder}/unkeyed"
    )
    return table.read().select(*KEY, "item_type", "name", "total", *index.INDEX_COLUMNS)


def single_table_split(spark: SparkSession, dataset: str) -> DataFrame:
    """Split the keyed table into one typed table per entity and return their union."""
    entity_specs = [entities.EntityShape(*spec) for spec in ENTITIES]
    folder = new_work_folder(spark, "entities")
    tables = entities.split_single_table(
        _read_items(spark, dataset), entity_specs, folder
    )
    entity_dfs = (
        table.read().withColumn("entity", lit(name)) for name, table in tables.items()
    )
    attributes = (column for spec in entity_specs for column in spec.attributes)
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entity_dfs
    )
    return union_df.select(
        *KEY, "entity", "key_owner", "key_id", "key_time", *attributes
    )


def client_totals_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Sum each client's transactions and write the total to the client's summary item."""
    return totals.store_client_totals(_clone_item_table(spark, dataset))


def sparse_index_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill the secondary index from items with valid index key types and read it back."""
    index_table = index.build_index(
        _read_items(spark, dataset), new_work_folder(spark, "index")
    )
    return index_table.read().withColumn("attrs", format_attrs())


def validate_key_types(spark: SparkSession, dataset: str) -> DataFrame:
    """Validate the key types of incoming items and quarantine invalid requests."""
    folder = new_work_folder(spark, "validation")
    requests = _read_requests(spark, dataset)
    validation_results = index.quarantine_requests(
        requests, f"{folder}/valid", f"{folder}/quarantined"
    )
    return validation_results.drop("requested_at", "op", "item_key", "attrs")


def repair_index_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Repair or quarantine items excluded from the index because of invalid key types."""
    repair_results = index.repair_index_keys(
        _clone_item_table(spark, dataset), new_work_folder(spark, "quarantine")
    )
    bad_keys = array_join("bad_keys", ",").alias("bad_keys")
    return repair_results.select(*KEY, bad_keys, "outcome", "indexed", format_attrs())


def get_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Run all point lookups, defaulting missing counters to 0."""
    results = reads.get_items(
        _read_items(spark, dataset), _read_requests(spark, dataset)
    )
    return results.withColumn("attrs", format_attrs())


def query_item_collections(spark: SparkSession, dataset: str) -> DataFrame:
    """Fetch the items matching each requested partition key and sort key prefix, in order."""
    results = reads.query_collections(
        _read_items(spark, dataset), _read_requests(spark, dataset)
    )
    return results.select("pk", "prefix", "sk", "position", format_attrs())


def query_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the first match for each secondary index lookup."""
    return reads.query_index(
        _read_items(spark, dataset), _read_requests(spark, dataset)
    )


def author_age_in_days(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each author's age in days as of a fixed reference date."""
    return reads.author_ages(_read_items(spark, dataset), AGE_DATE)


def upsert_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply upserts and return the updated table with the request that last wrote each item."""
    items, plan = _apply_requests(spark, dataset, writes.plan_puts)
    return items.join(plan.receipts(), KEY, "left").select(
        *KEY, format_attrs(), "request_id"
    )


def insert_items_if_absent(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply conditional inserts and return the table with the request that created each item."""
    items, plan = _apply_requests(spark, dataset, writes.plan_inserts)
    return items.join(plan.receipts(), KEY, "left").select(
        *KEY, format_attrs(), "request_id"
    )


def update_item_attributes(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply partial updates and return the table with the number applied to each item."""
    items, plan = _apply_requests(spark, dataset, writes.plan_updates)
    return (
        items.join(plan.receipts(), KEY, "left")
        .select(*KEY, format_attrs(), "applied")
        .fillna(0)
    )


def increment_counters(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply increments and return each requested counter with its applied and rejected counts."""
    items, plan = _apply_requests(spark, dataset, writes.plan_counter_steps)
    counters = items.select(
        *KEY, tagged.decode_integer(attribute(COUNTER)).alias(COUNTER)
    )
    return (
        plan.receipts()
        .join(counters, KEY, "left")
        .select(*KEY, COUNTER, "applied", "rejected")
    )


def delete_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply deletes and return the remaining items with their rejected delete counts."""
    items, plan = _apply_requests(spark, dataset, writes.plan_deletes)
    logger.info("%d items deleted", plan.deleted_count())
    rejected_count = expr("coalesce(rejected, 0) AS refused")
    return items.join(plan.receipts(), KEY, "left").select(
        *KEY, format_attrs(), rejected_count
    )


def item_write_replay(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay write requests of all types in order and return the final table."""
    items, _ = _apply_requests(spark, dataset, replay.plan_replay)
    return items.select(*KEY, format_attrs())


def expire_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Delete expired items and return the remaining keys with their TTLs."""
    table = _clone_item_table(spark, dataset)
    writes.delete_expired_items(table, EXPIRY_REFERENCE_EPOCH)
    return table.read().select(*KEY, writes.time_to_live().alias("ttl"))


def stored_item_lookups(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the keyed table and its index once, then serve all four lookup types from them."""
    store = lookups.LookupStore(spark, new_work_folder(spark, "lookups")).build(
        _read_items(spark, dataset)
    )
    results = store.answer(lookups.requests_to_lookups(_read_requests(spark, dataset)))
    return results.withColumn("attrs", format_attrs())


def counter_marker_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile each URL's counter with its event markers and store the recount alongside it."""
    return recount.recount_markers(_clone_item_table(spark, dataset)).withColumn(
        "attrs", format_attrs()
    )


def index_design_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report coverage for the five planned indexes and save items with mismatched key types."""
    type_mismatch_path = new_work_folder(spark, "mistyped_items")
    return index.design_report(
        _read_items(spark, dataset), PLANNED_INDEXES, type_mismatch_path
    )


def _read_items(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "keyed_items")


def _read_requests(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "item_requests")


def _clone_item_table(spark: SparkSession, dataset: str) -> KeyedTable:
    return item_table(
        spark, new_work_folder(spark, "items"), table_path(dataset, "keyed_items")
    )


def _apply_requests(
    spark: SparkSession, dataset: str, planner: writes.Planner
) -> tuple[DataFrame, writes.WritePlan]:
    table = _clone_item_table(spark, dataset)
    rejected_path = new_work_folder(spark, "rejected_requests")
    requests = _read_requests(spark, dataset)
    plan = writes.apply_writes(
        table, requests, planner, rejected_path, Batch("item_requests")
    )
    return table.read(), plan
