"""Shared data model for keyed item jobs: primary keys, index keys, counters and the item table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    sort_array,
    transform,
    try_element_at,
    when,
)

from tablework.functions import tagged
from tablework.sources.keyed import KeyedTable

SCHEMA = "pk string, sk string, attrs map<string,string>"
KEY = ["pk", "sk"]
TABLE_KEYS = ("PK", "SK")
INDEX_KEYS = ("GSI1PK", "GSI1SK")
COUNTER = "views"
REQUEST_ORDER = ["requested_at", "request_id"]

# Rejection reasons for write requests.
INVALID_KEY = "invalid_key"
MISTYPED_INDEX_KEY = "mistyped_index_key"
ITEM_EXISTS = "item_exists"
ITEM_ABSENT = "item_absent"
CONDITION_FAILED = "condition_failed"
STEP_NOT_WHOLE = "step_not_whole"
COUNTER_NOT_WHOLE = "counter_not_whole"
COUNTER_ABSENT = "counter_absent"


def item_table(
    spark: SparkSession, path: str, clone_of: str | None = None
) -> KeyedTable:
    """Open the keyed table at ``path``; if missing, create it empty or as a Parquet data copy."""
    return KeyedTable(spark, path, KEY).create_if_missing(SCHEMA, clone_of)


def attribute(name: str, attrs: Column | str = "attrs") -> Column:
    """Return an attribute's tagged value, or null if it is missing or the map is null."""
    return try_element_at(attrs, lit(name))


def attrs_or_empty(attrs: Column | str) -> Column:
    """Return ``attrs``, or an empty map if it is null."""
    return coalesce(attrs, expr("CAST(map() AS map<string,string>)"))


def merge_attrs(attrs: Column | str, patch: Column) -> Column:
    """Merge ``patch`` into ``attrs``, overwriting attributes with the same name."""
    retained = map_filter(
        attrs_or_empty(attrs), lambda name, _: ~map_contains_key(patch, name)
    )
    return map_concat(retained, patch)


def with_counter(attrs: Column | str, value: Column, counter: str = COUNTER) -> Column:
    """Return ``attrs`` with the ``counter`` attribute set to ``value``."""
    retained = map_filter(attrs_or_empty(attrs), lambda name, _: name != counter)
    return map_concat(retained, create_map(lit(counter), tagged.encode_number(value)))


def counter_or_zero(attrs: Column | str = "attrs", counter: str = COUNTER) -> Column:
    """Return the counter's value: 0 if it is missing, or null if it is not an integer."""
    value = attribute(counter, attrs)
    return when(value.isNull(), 0).otherwise(tagged.decode_integer(value))


def mistyped_index_keys(index_keys: Sequence[str] = INDEX_KEYS) -> Column:
    """Return the sorted names of the index keys that are present but are not strings."""

    def is_mistyped(name: Column) -> Column:
        value = try_element_at("attrs", name)
        return value.isNotNull() & tagged.text(value).isNull()

    return F.filter(lit(sorted(index_keys)).cast("array<string>"), is_mistyped)


def with_key(df: DataFrame) -> DataFrame:
    """Add ``pk`` and ``sk`` from the ``item_key`` map; each is null unless it is tagged S."""
    key_values = (tagged.text(attribute(name, "item_key")) for name in TABLE_KEYS)
    return df.withColumns(dict(zip(KEY, key_values, strict=True)))


def format_attrs(attrs: Column | str = "attrs") -> Column:
    """Format attributes as ``;``-separated ``name=value`` pairs sorted by name, for flat output."""
    entries = sort_array(map_entries(attrs))
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return array_join(pairs, ";").alias("attrs")
