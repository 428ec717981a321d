"""Queries that encode and decode type-tagged items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, when
from pyspark.sql.types import DecimalType, StringType

from tablework.functions import codec, tagged, times
from tablework.functions.codec import BinarySet, MixedList, OffsetTime, SetOf
from tablework.functions.times import utc_ntz_to_instant
from tablework.jobs.items import exchange
from tablework.jobs.items.model import KEY, attribute
from tablework.session import new_work_folder
from tablework.sources.dataset import read_table
from tablework.sources.versioned import VersionedTable

ITEM_COLUMNS = {
    "item_type": ("type", "string"),
    "title": ("Title", "string"),
    "total": ("total", "decimal(38,2)"),
    "settled": ("settled", "boolean"),
    "views": ("views", "bigint"),
    "ttl": ("ttl", "bigint"),
}
PAYLOAD_FIELDS = ("time", "action", "id")


def encode_tagged_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Encode each order and its line items as one tagged JSON item."""
    orders = read_table(spark, dataset, "orders").selectExpr(
        "o_orderkey AS id", "o_orderpriority AS priority", "o_orderstatus = 'O' AS open"
    )
    line_items = read_table(spark, dataset, "lineitem").selectExpr(
        "l_orderkey AS id", "l_linenumber AS number", "l_partkey AS product"
    )
    nested_orders = exchange.with_children(orders, line_items, "id", "lines")
    return exchange.encode_rows(nested_orders, keep=["id"]).withColumnRenamed(
        "id", "o_orderkey"
    )


def decode_tagged_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Decode all items into typed columns and count values that fail type conversion."""
    return exchange.decode_items(
        read_table(spark, dataset, "keyed_items"), ITEM_COLUMNS
    )


def decode_nested_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Explode the list payloads of large items into one row per element."""
    element_type = ", ".join(f"{name} string" for name in PAYLOAD_FIELDS)
    items = read_table(spark, dataset, "keyed_items")
    return exchange.explode_list(items, "payload", element_type).selectExpr(
        *KEY,
        "position",
        *(f"element.{name} AS entry_{name}" for name in PAYLOAD_FIELDS),
    )


def flatten_tagged_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Flatten items into leaf values with their paths and type tags, without requiring a schema."""
    return exchange.flatten_items(read_table(spark, dataset, "keyed_items"))


def encode_tagged_binary(spark: SparkSession, dataset: str) -> DataFrame:
    """Write event timestamps and values as prefixed binary, then read and decode them."""
    readings = read_table(spark, dataset, "events").select(
        "event_id",
        utc_ntz_to_instant(col("ts")).alias("instant"),
        col("value").alias("number"),
    )
    stored_items = _stored(exchange.encode_readings(readings), "readings")
    return exchange.decode_readings(stored_items).select(
        "event_id",
        tagged.text(attribute("instant"), "B").alias("ts_bytes"),
        tagged.text(attribute("number"), "B").alias("value_bytes"),
        "set_size",
        col("instant").alias("ts_back"),
        col("number").alias("value_back"),
    )


def decode_tagged_binary(spark: SparkSession, dataset: str) -> DataFrame:
    """Decode floats and timestamps from binary attributes, passing other bytes through."""
    return exchange.binary_values(read_table(spark, dataset, "keyed_items"))


def nested_item_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each event as binary plus a mixed list with a nested set; read back the leaf values."""
    events = read_table(spark, dataset, "events").withColumn(
        "ts", utc_ntz_to_instant(col("ts"))
    )
    nested_events = events.selectExpr(
        "event_id",
        "binary(props) AS raw",
        "struct(value, ts, event_type, user_id, struct(value, ts) AS pair) AS mixed",
    )
    *scalar_fields, pair_field = nested_events.schema["mixed"].dataType
    mixed_type = MixedList(scalar_fields).add(
        pair_field.name, BinarySet(pair_field.dataType.fields)
    )
    items = exchange.encode_attributes(
        nested_events,
        {"raw": nested_events.schema["raw"].dataType, "mixed": mixed_type},
    )
    return exchange.stored_leaves(
        _stored(items, "nested_items"), ["event_id"], plain_bytes=["raw"]
    )


def tagged_set_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each client's daily URLs and arrival times as two sets, then read them back."""
    visit_keys = ["client_id", "visit_date"]
    seconds_type = DecimalType(38, 6)
    page_views = read_table(spark, dataset, "page_views").filter(
        "client_id IS NOT NULL"
    )
    arrival_seconds = expr("unix_micros(arrived_at) * 0.000001BD").cast(seconds_type)
    visits = page_views.withColumn(
        "visit_date", times.utc_date(col("arrived_at"))
    ).groupBy(visit_keys)
    visit_sets = visits.agg(
        collect_set("url").alias("pages"),
        collect_set(arrival_seconds).alias("arrivals"),
    )
    attribute_types = {"pages": SetOf(StringType()), "arrivals": SetOf(seconds_type)}
    stored_items = _stored(
        exchange.encode_attributes(visit_sets, attribute_types), "visits"
    )
    decoded_number = when(
        col("tags") == "NS", codec.decode_set_member(col("stored"), seconds_type)
    )
    members = exchange.stored_leaves(stored_items, visit_keys).select(
        *visit_keys, "path", "tags", "stored", decoded_number
    )
    return members.toDF(*visit_keys, "attribute", "tag", "member", "number_back")


def offset_time_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each distinct view time with its UTC offset, then read back its components."""
    view_time = col("view_time")
    attribute_types = {"time": OffsetTime()}
    page_views = read_table(spark, dataset, "page_views")
    counts = page_views.groupBy(view_time).agg(count("*").alias("deliveries"))
    offset_time = OffsetTime.of(
        times.parse_iso_instant(view_time), times.parse_iso_offset(view_time)
    )
    stored_items = _stored(
        exchange.encode_attributes(
            counts.withColumn("time", offset_time), attribute_types
        ),
        "times",
    )
    instant = col("time.instant")
    offset = col("time.offset_minutes")
    return exchange.decode_attributes(stored_items, attribute_types).select(
        *counts.columns,
        tagged.text(attribute("time"), "B").alias("stored"),
        instant.alias("time_back"),
        offset,
        times.format_local_time(instant, microseconds=True, offset=offset).alias(
            "local_time"
        ),
    )


def item_size_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute item sizes using key-value store rules and flag items over the store's limits."""
    return exchange.audit_sizes(read_table(spark, dataset, "keyed_items"))


def _stored(items: DataFrame, label: str) -> DataFrame:
    spark = items.sparkSession
    return VersionedTable(spark, new_work_folder(spark, label)).replace(items).read()
