"""Jobs for three paginated listings: map pins, named locations and database instances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, explode

from tablework.operators.matching import fuzzy_match_names
from tablework.operators.ordering import get_last_per_key
from tablework.operators.skew import lookup_join
from tablework.session import materialize
from tablework.sources.json_pages import explode_page_entries, parse_feed

# Listing values that identify edge caches, regions and instances to stop.
REGIONAL_TAG_SUFFIX = "#regional-edge-caches"
REGION_TYPE = "AWS Region"
SLEEP_TAG = ("PUT_ME_TO_SLEEP", "YES")
RUNNING = "available"

NAME_CUTOFF = 0.4
DESCRIPTION_CUTOFF = 0.3

_PINS_SCHEMA = """struct<items: array<struct<
    item: struct<
        id: string, additionalFields: struct<pinName: string, pinDescription: string, y: double>>,
    tags: array<struct<id: string>>>>>"""
_LOCATIONS_SCHEMA = "map<string, struct<name: string, code: string, type: string>>"
_INSTANCES_SCHEMA = """struct<DBInstances: array<struct<
    DBInstanceIdentifier: string,
    DBInstanceStatus: string,
    TagList: array<struct<Key: string, Value: string>>>>>"""


def pins(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per pin, with sorted ``tag_ids`` and a ``regional`` cache flag."""
    pins_df = explode_page_entries(
        parse_feed(pages, "pins", _PINS_SCHEMA), "items"
    ).selectExpr(
        "page_id",
        "position",
        "entry.item.id AS pin_id",
        "entry.item.additionalFields.pinName AS pin_name",
        "entry.item.additionalFields.pinDescription AS pin_description",
        "entry.item.additionalFields.y AS y",
        "sort_array(array_compact(coalesce(entry.tags.id, array()))) AS tag_ids",
    )
    is_regional = exists("tag_ids", lambda tag: tag.endswith(REGIONAL_TAG_SUFFIX))
    return pins_df.withColumn("regional", is_regional)


def unreadable_pin_pages(pages: DataFrame) -> DataFrame:
    """Return pin pages whose body is null, truncated, or JSON that does not match the schema."""
    return (
        parse_feed(pages, "pins", _PINS_SCHEMA)
        .filter("page.items IS NULL")
        .drop("page")
    )


def regions(pages: DataFrame) -> DataFrame:
    """Return the ``name`` and ``code`` of each region on the latest locations page."""
    latest_page = get_last_per_key(
        pages.filter("feed = 'locations'"), ["feed"], ["fetched_at", "page_id"]
    )
    locations = parse_feed(latest_page, "locations", _LOCATIONS_SCHEMA).select(
        explode("page")
    )
    regions_df = locations.filter(col("value.type") == REGION_TYPE)
    return regions_df.selectExpr("key AS name", "value.code")


def match_edge_caches(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Fuzzy-match each regional edge cache to a region by name, falling back to its description.

    Each distinct text is scored once, however many pins share it. An unmatched pin gets null match
    columns, or raises LookupError if ``strict`` is set.
    """
    caches = pins(pages).filter("regional")
    caches = materialize(
        caches.select("page_id", "position", "pin_name", "pin_description")
    )
    candidates = materialize(regions(pages))
    texts = caches.selectExpr("explode(array(pin_name, pin_description)) AS text")
    scored = fuzzy_match_names(texts, candidates, min(NAME_CUTOFF, DESCRIPTION_CUTOFF))
    scored = scored.join(candidates, "name")

    for field, cutoff in (("name", NAME_CUTOFF), ("description", DESCRIPTION_CUTOFF)):
        best_matches = scored.filter(col("score") >= cutoff).selectExpr(
            f"text AS pin_{field}",
            f"""struct('{field}' AS matched_on, name AS region_name, code AS region_code, score)
                AS by_{field}""",
        )
        caches = lookup_join(caches, best_matches, [f"pin_{field}"])
    matched = caches.withColumn("winner", coalesce("by_name", "by_description"))
    matched = matched.select("page_id", "position", "pin_name", "winner.*")

    if strict and (pin := matched.filter("matched_on IS NULL").first()):
        raise LookupError(
            f"no region for pin {pin.position} of page {pin.page_id}: {pin.pin_name}"
        )
    return matched


def instances_to_stop(pages: DataFrame, tag: tuple[str, str] = SLEEP_TAG) -> DataFrame:
    """Return instances whose latest record shows them running with the (key, value) ``tag``."""
    key, value = tag
    has_tag = exists(
        "entry.TagList", lambda t: (t["Key"] == key) & (t["Value"] == value)
    )
    entries = explode_page_entries(
        parse_feed(pages, "instances", _INSTANCES_SCHEMA), "DBInstances"
    ).select(
        col("entry.DBInstanceIdentifier").alias("instance_id"),
        "page_id",
        "fetched_at",
        "position",
        ((col("entry.DBInstanceStatus") == RUNNING) & has_tag).alias("should_stop"),
    )
    valid_entries = entries.dropna(subset="instance_id")
    latest = get_last_per_key(
        valid_entries, ["instance_id"], ["fetched_at", "page_id", "position"]
    )
    return latest.filter("should_stop").select("instance_id", "page_id", "fetched_at")
