"""Count page views from events that may be delivered more than once.

An event is identified by url, view_time and client_id, compared as exact strings. A delivery is
one arrival of an event.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from tablework.operators.placement import limit_sketch_partitions
from tablework.operators.skew import lookup_join, split_by_hot_keys
from tablework.session import materialize
from tablework.staging import stage, staged_result

EVENT_KEY_COLUMNS = ["url", "view_time", "client_id"]
EVENT_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY_COLUMNS)
MARKER_TTL_SECONDS = 7 * 24 * 3600

# A sketch of 2 ** 14 buckets has a standard error of 0.8% and is exact for small counts.
_SKETCH_BITS = 14


def count_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Count ``deliveries`` per URL, including redeliveries."""
    return (
        deliveries_df.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(count("*").alias("deliveries"))
    )


def count_views_with_ttl(
    deliveries_df: DataFrame,
    markers_df: DataFrame | None = None,
    lifetime: int = MARKER_TTL_SECONDS,
) -> DataFrame:
    """Count ``deliveries`` and TTL-deduplicated ``views`` per event.

    A delivery counts as a view if it arrives more than ``lifetime`` seconds after the last counted
    one; duplicates do not extend the TTL. ``counted_at`` is the epoch second of the last counted
    delivery, and ``markers_df`` supplies its previous values.
    """
    arrivals_df = deliveries_df.selectExpr(
        *EVENT_KEY_COLUMNS,
        "unix_seconds(arrived_at) AS second",
        "CAST(NULL AS bigint) AS counted_at",
    )
    if markers_df is not None:
        arrivals_df = arrivals_df.unionByName(
            markers_df.select(*EVENT_KEY_COLUMNS, "counted_at"),
            allowMissingColumns=True,
        )
    regular_df, hot_df = split_by_hot_keys(arrivals_df, EVENT_KEY_COLUMNS)
    view_count_sql = f"""aggregate(
        sort_array(collect_set(second)),
        named_struct('views', 0L, 'counted_at', max(counted_at)),
        (so_far, now) -> IF(
            now <= so_far.counted_at + {lifetime},
            so_far,
            named_struct('views', so_far.views + 1, 'counted_at', now)))"""
    counts_df = regular_df.groupBy(*EVENT_KEY_COLUMNS).agg(
        count("second").alias("deliveries"), expr(view_count_sql).alias("tally")
    )
    counts_df = counts_df.select(*EVENT_KEY_COLUMNS, "deliveries", "tally.*")
    return (
        counts_df
        if hot_df is None
        else counts_df.unionByName(_count_hot_events(hot_df, lifetime))
    )


@staged_result
def _count_hot_events(rows: DataFrame, lifetime: int) -> DataFrame:
    """Compute the TTL counts for hot keys with too many deliveries to collect in one task.

    Each pass finds every event's next counted delivery with a min aggregation, so there is one
    pass per ``lifetime`` that the deliveries span.
    """
    rows = stage(rows.groupBy(*rows.columns).count())
    cursors_df = rows.groupBy(*EVENT_KEY_COLUMNS).agg(
        expr("sum(IF(second IS NULL, 0, count)) AS deliveries"),
        expr("0L AS views"),
        F.max("counted_at").alias("counted_at"),
    )
    arrivals_df = rows.filter("second IS NOT NULL").select(*EVENT_KEY_COLUMNS, "second")
    partial_counts = []
    while not cursors_df.isEmpty():
        partial_counts.append(cursors_df)
        remaining_df = lookup_join(arrivals_df, cursors_df, EVENT_KEY_COLUMNS, "inner")
        remaining_df = remaining_df.filter(
            f"counted_at IS NULL OR second > counted_at + {lifetime}"
        )
        next_views_df = remaining_df.groupBy(*EVENT_KEY_COLUMNS).agg(
            F.min("second").alias("counted_at")
        )
        cursors_df = stage(
            next_views_df.selectExpr(
                *EVENT_KEY_COLUMNS, "0L AS deliveries", "1L AS views", "counted_at"
            )
        )
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("views").alias("views"),
            F.max("counted_at").alias("counted_at"),
        )
    )


def build_overcount_report(deliveries_df: DataFrame) -> DataFrame:
    """Compare counts per URL with no deduplication, full deduplication and a one-week TTL."""
    events_df = count_views_with_ttl(deliveries_df.filter(EVENT_KEY_NOT_NULL))
    null_key_counts_df = count_deliveries(
        deliveries_df.filter(f"NOT ({EVENT_KEY_NOT_NULL})")
    )
    return (
        events_df.unionByName(null_key_counts_df, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            expr("sum(IF(views IS NULL, deliveries, 0)) AS unidentified"),
            count("views").alias("unique_views"),
            expr("coalesce(sum(views), 0) AS expiring_views"),
        )
    )


def estimate_distinct_counts(deliveries_df: DataFrame) -> DataFrame:
    """Count deliveries per URL and estimate distinct events and visitors with HyperLogLog.

    Each URL needs at most two 16 KB sketches, regardless of its event count.
    """

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        limit_sketch_partitions(deliveries_df.filter(EVENT_KEY_NOT_NULL))
        .groupBy("url")
        .agg(
            count("*").alias("deliveries"),
            estimate_distinct("view_time", "client_id").alias("views_estimate"),
            estimate_distinct("client_id").alias("visitors_estimate"),
        )
    )


def find_frequent_urls(deliveries_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the URLs with at least ``min_share`` of all deliveries, without shuffling the rest.

    The first pass finds candidates using a fixed number of counters per task, with no false
    negatives. The second pass counts the candidates exactly and drops false positives.
    """
    urls_df = deliveries_df.select("url").filter("url IS NOT NULL")
    sketch_df = limit_sketch_partitions(urls_df).freqItems(["url"], min_share / 2)
    candidates_df = sketch_df.selectExpr("explode(url_freqItems) AS nominee")
    # Safe to broadcast: there are at most 2 / min_share candidates, regardless of table size.
    joined_df = urls_df.join(
        broadcast(materialize(candidates_df)), expr("url = nominee"), "left"
    )
    counts_df = materialize(joined_df.groupBy("nominee").count())
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    return counts_df.filter(
        f"nominee IS NOT NULL AND count >= {total} * {min_share}BD"
    ).selectExpr(
        "nominee AS url",
        "count AS deliveries_estimate",
        f"{total}L AS total_deliveries",
    )
