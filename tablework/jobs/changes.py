"""Read and audit the change data capture (CDC) feed of a keyed table."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    countDistinct,
    expr,
    format_string,
    length,
    lit,
    lpad,
    map_entries,
    map_keys,
    raise_error,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    unhex,
    when,
)

from tablework.functions import json_text, tagged, times
from tablework.jobs.items.model import KEY, TABLE_KEYS, with_key
from tablework.operators.chains import trace_roots
from tablework.operators.ordering import with_window_columns, get_last_per_key
from tablework.staging import stage

SEQUENCE_DIGITS = 40


def sequence_rank(sequence_number: Column | str = "sequence_number") -> Column:
    """Zero-pad a sequence number so it sorts numerically; no Spark numeric type can hold it."""
    length_error = raise_error(
        f"a sequence number has more than {SEQUENCE_DIGITS} digits"
    )
    rank = lpad(sequence_number, SEQUENCE_DIGITS, "0")
    return when(length(sequence_number) > SEQUENCE_DIGITS, length_error).otherwise(rank)


def format_sequence_rank(rank: Column) -> Column:
    """Strip the leading zeros from a :func:`sequence_rank` value."""
    return regexp_replace(rank, r"\A0+(?=\d)", "")


def feed_order() -> list[Column]:
    """Return the sort columns that put change records in event order."""
    return [sequence_rank().alias("rank"), col("event_id")]


def image_attrs(image_col: str) -> Column:
    """Return the non-key attributes of an old or new item image."""
    return expr(f"map_filter({image_col}, (name, value) -> name NOT IN {TABLE_KEYS})")


def keyed_changes(records: DataFrame) -> DataFrame:
    """Keep records with a valid key and add the post-change ``attrs``; null marks a delete."""
    attrs = when(expr("event_name != 'REMOVE'"), image_attrs("new_image"))
    return with_key(records).dropna(subset=KEY).withColumn("attrs", attrs)


def summary_lines(records: DataFrame) -> DataFrame:
    """Format each record as a line like ``[2024-03-01T08:05:09+00:00] - INSERT - PK=a, SK=b``."""

    def format_key_part(name: Column) -> Column:
        value = json_text.string_at(tagged.get_content(try_element_at("parsed", name)))
        return concat_ws("", name, lit("="), value)

    parsed = transform_values("item_key", lambda _, value: json_text.parse(value))
    keys = array_join(
        transform(sort_array(map_keys("item_key")), format_key_part), ", "
    )
    created_at = times.format_iso_instant(col("created_at"))
    line = format_string("[%s] - %s - %s", created_at, "event_name", keys)
    return records.withColumn("parsed", parsed).select(
        "event_id", line.alias("summary")
    )


def changed_attributes(
    records: DataFrame, volatile_attrs: Collection[str] = ()
) -> DataFrame:
    """Return each attribute a MODIFY added, removed or changed, with its old and new tagged values.

    Value changes to ``volatile_attrs`` are ignored, but additions and removals are still reported.
    """
    modified = records.filter("event_name = 'MODIFY'")
    pairs_sql = (
        "map_zip_with(old_image, new_image, (name, old, new) -> struct(old, new))"
    )
    differences = (
        modified.selectExpr("event_id", f"explode({pairs_sql}) AS (attribute, pair)")
        .filter("pair.old IS DISTINCT FROM pair.new")
        .selectExpr(
            "event_id",
            "attribute",
            """CASE WHEN pair.old IS NULL THEN 'added'
                    WHEN pair.new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "pair.old AS old_value",
            "pair.new AS new_value",
        )
    )
    is_ignored = expr("change = 'changed'") & col("attribute").isin(
        list(volatile_attrs)
    )
    # Duplicate records are identical, so deduplicate last to shuffle only the differences.
    return differences.filter(~is_ignored).distinct()


def find_gaps(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Find records whose old image differs from the state after the snapshot and earlier records.

    Each gap indicates lost records: a ``missed_insert``, ``missed_remove`` or ``missed_modify``.
    States are compared by SHA-256 digest to avoid shuffling full images.
    """
    states = keyed_changes(records).select(
        *KEY,
        *feed_order(),
        _hash_attrs(image_attrs("old_image")).alias("found"),
        _hash_attrs(image_attrs("new_image")).alias("state"),
    )
    states = stage(states.distinct())
    # Treat the snapshot row as a record with a null sequence number, which sorts first.
    baseline = snapshot.join(states.select(*KEY).distinct(), KEY, "left_semi")
    baseline = baseline.select(*KEY, _hash_attrs(image_attrs("attrs")).alias("state"))
    windowed = with_window_columns(
        states.unionByName(stage(baseline), allowMissingColumns=True),
        KEY,
        ["rank", "event_id"],
        previous={"expected": struct("event_id", "state")},
    )
    gaps = windowed.filter(
        "event_id IS NOT NULL AND expected.state IS DISTINCT FROM found"
    )
    return gaps.selectExpr(
        "event_id",
        *KEY,
        """CASE WHEN expected.state IS NULL THEN 'missed_insert'
                WHEN found IS NULL THEN 'missed_remove'
                ELSE 'missed_modify' END AS problem""",
        "expected.event_id AS previous_event_id",
    )


def version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each item version's number, validity range and closing event."""
    changes = keyed_changes(records.dropDuplicates(["event_id"]))
    windowed = with_window_columns(
        stage(changes.select(*KEY, *feed_order(), "created_at", "event_name", "attrs")),
        KEY,
        ["rank", "event_id"],
        sums={"version": expr("int(attrs IS NOT NULL)")},
        following={"successor": struct("created_at", "event_name")},
    )
    return windowed.filter("attrs IS NOT NULL").selectExpr(
        *KEY,
        "version",
        "created_at AS valid_from",
        "successor.created_at AS valid_to",
        "successor.event_name AS ended_by",
        "attrs",
    )


def items_as_of(snapshot: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the table at ``as_of``, with each item's last change time (null if unchanged)."""
    changes = keyed_changes(records.filter(col("created_at") <= lit(as_of)))
    changes = changes.select(
        *KEY, *feed_order(), "attrs", col("created_at").alias("changed_at")
    )
    latest = get_last_per_key(changes, KEY, ["rank", "event_id"]).drop(
        "rank", "event_id"
    )
    unchanged = snapshot.join(latest, KEY, "left_anti")
    return unchanged.unionByName(
        latest.filter("attrs IS NOT NULL"), allowMissingColumns=True
    )


def shard_lineage(records: DataFrame) -> DataFrame:
    """Return each shard's root, its depth, and the number of ancestor records to replay first.

    The root is the oldest known ancestor, and the lineage is ``complete`` if it references no
    parent. Shards whose ancestry contains a cycle have no root.
    """
    shards = records.groupBy(col("shard_id").alias("node")).agg(
        F.min("parent_shard_id").alias("parent"),
        countDistinct("event_id").alias("weight"),
    )
    return trace_roots(shards).selectExpr(
        "node AS shard_id",
        "weight AS record_count",
        "root AS root_shard_id",
        "int(depth) AS depth",
        "weight_above AS records_before",
        "root IS NOT NULL AND root_parent IS NULL AS complete",
    )


def _hash_attrs(attrs: Column) -> Column:
    return unhex(sha2(to_json(sort_array(map_entries(attrs))), 256))
