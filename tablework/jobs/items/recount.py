"""Reconcile each URL's stored view counter with the event markers under the same partition key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tablework.functions import tagged
from tablework.jobs.items.model import (
    COUNTER,
    KEY,
    attribute,
    counter_or_zero,
    with_counter,
)
from tablework.sources.keyed import KeyedTable
from tablework.staging import stage

URL_PREFIX = "URL#"
MARKER_PREFIX = "T#"
STATISTICS = "STATISTICS"


def recount_markers(
    table: KeyedTable, counter: str = COUNTER, recount_attr: str = "counter"
) -> DataFrame:
    """Count each URL's ``markers`` and store the count in ``recount_attr`` of its statistics item.

    Returns one row per URL with the ``live`` value of ``counter``, the item's ``attrs`` after the
    write, and a ``verdict`` comparing the counter with the marker count: ``behind``, ``equal``,
    ``ahead`` (expected once markers expire) or ``unreadable``. Only changed counts are written.
    """
    if counter == recount_attr:
        raise ValueError("the recount must not replace the live counter")
    is_url_item = col("pk").startswith(URL_PREFIX)

    def read_statistics() -> DataFrame:
        return table.read().filter(is_url_item & (col("sk") == STATISTICS)).drop("sk")

    marker_count = count_if(col("sk").startswith(MARKER_PREFIX)).alias("markers")
    counts = (
        table.read()
        .filter(is_url_item)
        .groupBy("pk")
        .agg(marker_count)
        .join(read_statistics(), "pk", "left")
    )
    live_count = counter_or_zero("attrs", counter)
    counts = stage(counts.withColumns({"sk": lit(STATISTICS), "live": live_count}))
    stale_items = counts.filter(
        ~attribute(recount_attr).eqNullSafe(tagged.encode_number(col("markers")))
    )
    if not stale_items.isEmpty():
        attrs = with_counter("attrs", col("markers"), recount_attr).alias("attrs")
        table.merge(stale_items.select(*KEY, attrs))

    verdict_sql = """CASE WHEN live IS NULL THEN 'unreadable' WHEN live < markers THEN 'behind'
        WHEN live = markers THEN 'equal' ELSE 'ahead' END AS verdict"""
    url_sql = f"substring(pk, {len(URL_PREFIX) + 1}) AS url"
    recounted = counts.drop("attrs").join(read_statistics(), "pk")
    return recounted.selectExpr(url_sql, "markers", "live", verdict_sql, "attrs")
