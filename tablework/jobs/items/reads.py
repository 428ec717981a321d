"""Batch lookups on the items table and typed views of specific item types."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    length,
    lit,
    struct,
    substr,
)

from tablework.functions import tagged, times
from tablework.jobs.items.index import INDEX_COLUMNS, index_entries, index_key_columns
from tablework.jobs.items.model import COUNTER, KEY, attribute, with_key
from tablework.operators.ordering import with_row_number
from tablework.operators.placement import filter_by_keys
from tablework.operators.skew import detect_hot_keys, lookup_join, salted_join
from tablework.session import materialize, run_concurrently
from tablework.staging import stage

_AUTHOR_PREFIX = "AUTHOR#"
_RAISE_ITEM_NOT_FOUND = "raise_error(concat('no item for request ', request_id))"


def get_items(
    items: DataFrame, requests: DataFrame, strict: bool = False, counter: str = COUNTER
) -> DataFrame:
    """Return a ``found`` flag, the item's attrs and its counter for each ``get`` request.

    A missing counter defaults to 0. With ``strict``, a missing item fails the job.
    """
    get_requests = with_key(requests.filter("op = 'get'")).select("request_id", *KEY)
    matched_items, hot_keys = run_concurrently(
        items.sparkSession,
        lambda: filter_by_keys(items, get_requests, KEY),
        lambda: detect_hot_keys(get_requests, KEY),
    )
    return salted_join(get_requests, matched_items, KEY, hot_keys).select(
        "request_id",
        expr(
            f"IF(attrs IS NULL, {_RAISE_ITEM_NOT_FOUND if strict else False}, true) AS found"
        ),
        "attrs",
        coalesce(tagged.decode_integer(attribute(counter)), lit(0)).alias(counter),
    )


def query_collections(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate and run ``query`` and ``query_prefix`` requests.

    Returns, per pk and ``prefix``, the items whose sk starts with the prefix, with their
    ``position`` in sk order.
    """
    query_requests = with_key(requests.filter("op IN ('query', 'query_prefix')"))
    queries = (
        query_requests.selectExpr("pk", "IF(op = 'query', '', sk) AS prefix")
        .dropna()
        .distinct()
    )
    results = query_by_prefix(items, materialize(queries))
    return with_row_number(stage(results), ["pk", "prefix"], ["sk"])


def query_by_prefix(items: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the items matching each query's pk and sk prefix. ``queries`` must be distinct."""
    # Comparing every query with every item of the same pk would be quadratic. Instead, explode
    # each sk into its prefixes of the requested lengths and use an equi-join.
    prefix_lengths = queries.groupBy("pk").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    matched_items = filter_by_keys(items, queries, ["pk"])
    prefixes_sql = (
        "transform(filter(lengths, n -> n <= length(sk)), n -> substring(sk, 1, n))"
    )
    item_prefixes = lookup_join(
        matched_items, prefix_lengths, ["pk"], "inner"
    ).selectExpr("pk", f"explode({prefixes_sql}) AS prefix", "sk", "attrs")
    return lookup_join(stage(item_prefixes), queries, ["pk", "prefix"], "left_semi")


def query_index(
    items: DataFrame, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the number of ``hits`` and the first match by key for each ``query_index`` request.

    With ``strict``, a request with no match fails the job.
    """
    lookups = requests.filter("op = 'query_index'").select(
        "request_id", *index_key_columns("item_key")
    )
    hit = struct(*KEY, tagged.text(attribute("Title")).alias("title"))
    entries = filter_by_keys(index_entries(items), lookups, INDEX_COLUMNS)
    hits = entries.groupBy(*INDEX_COLUMNS).agg(
        count("*").alias("hits"), F.min(hit).alias("hit")
    )
    return lookup_join(lookups, hits, INDEX_COLUMNS).selectExpr(
        "request_id",
        f"coalesce(hits, {_RAISE_ITEM_NOT_FOUND if strict else 0}) AS hits",
        "hit.*",
    )


def author_ages(items: DataFrame, today: date) -> DataFrame:
    """Return each author's birthday and signed age in days on ``today``; null if no valid date."""
    authors = items.filter(col("pk").startswith(_AUTHOR_PREFIX)).filter(
        "sk = 'METADATA'"
    )
    birthdays = authors.select(
        substr("pk", lit(len(_AUTHOR_PREFIX) + 1)).alias("author"),
        times.parse_iso_date(tagged.text(attribute("Birthday"))).alias("birthday"),
    )
    as_of = lit(today.isoformat()).cast("date")
    return birthdays.withColumn("age_in_days", datediff(as_of, "birthday"))
