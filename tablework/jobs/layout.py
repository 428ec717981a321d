"""Selective scans and data-skipping metrics for comparing table sort orders."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tablework.operators.ordering import with_global_row_number
from tablework.session import run_concurrently, create_literal_df
from tablework.sources.metering import VECTORED_READS, metered

Condition = tuple[str, str, object]
"""A (column, operator, literal) predicate. The operator is ``==``, ``in`` or ``<=``."""

Scans = Mapping[str, Sequence[Condition]]
"""Conditions keyed by scan name. A row must satisfy all of them; null values never match."""

_COST_SCHEMA = """layout string, scan string, bytes_read bigint, rows_read bigint, row_count bigint,
    checksum string"""


def scan(
    df: DataFrame, conditions: Sequence[Condition], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the matching rows, using predicate pushdown and column pruning."""
    return df.filter(_and_all(_matches(*condition) for condition in conditions)).select(
        *columns
    )


def run_scans(df: DataFrame, scans: Scans, columns: Sequence[str]) -> DataFrame:
    """Union the results of ``scans``, labelled in column ``scan``. Pushdown applies per scan."""
    results = (
        scan(df, conditions, columns).withColumn("scan", lit(name))
        for name, conditions in scans.items()
    )
    return reduce(DataFrame.unionByName, results)


def summarize_scans(df: DataFrame, scans: Scans) -> DataFrame:
    """Aggregate a (category, number, timestamp) table to one row per scan, even with no matches."""
    by_category = (
        run_scans(df, scans, ["category", "number", "timestamp"])
        .groupBy("scan", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("number").alias("number_sum"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    placeholders = create_literal_df(
        df.sparkSession, [(name, 0) for name in scans], "scan string, row_count bigint"
    )
    return (
        by_category.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("scan")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("category").alias("categories"),
            F.sum("number_sum").cast("decimal(38,2)").alias("number_sum"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def in_global_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a global row number, ``position``, then ``columns``, ranked ascending, nulls last."""
    sort_order = [asc_nulls_last(name) for name in columns]
    return with_global_row_number(df.select(*columns), sort_order).select(
        "position", *columns
    )


def preview(
    df: DataFrame, columns: Sequence[str] = ("*",), count: int = 1
) -> DataFrame:
    """Return up to ``count`` arbitrary rows. Spark scans one partition, then more if needed."""
    return df.select(*columns).limit(count)


def estimate_data_skipping(
    df: DataFrame, sort_columns: Sequence[str], scans: Scans, num_row_groups: int = 10
) -> DataFrame:
    """Estimate the row groups and rows each scan reads with ``df`` sorted by ``sort_columns``.

    The sorted rows are split into ``num_row_groups`` equal groups. A scan skips a group if its
    min/max statistics rule out a match. Use this to compare layouts before rewriting a table.
    """
    filter_columns = sorted(
        {column for conditions in scans.values() for column, _, _ in conditions}
    )
    columns = list(dict.fromkeys([*sort_columns, *filter_columns]))
    row_group_id = expr(f"(position - 1) * {num_row_groups} DIV {max(df.count(), 1)}")
    group_stats = (
        in_global_order(df, columns)
        .groupBy(row_group_id)
        .agg(
            F.count("*").alias("size"),
            struct(*(F.min(name).alias(name) for name in filter_columns)).alias("low"),
            struct(*(F.max(name).alias(name) for name in filter_columns)).alias("high"),
        )
    )
    matching_scans = array(
        *(
            when(_and_all(_may_match(*condition) for condition in conditions), name)
            for name, conditions in scans.items()
        )
    )
    reads = group_stats.select(
        explode(array_compact(matching_scans)).alias("scan"), "size"
    )
    placeholders = create_literal_df(
        df.sparkSession, [(name,) for name in scans], "scan string"
    )
    return (
        reads.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("scan")
        .agg(
            F.count("size").alias("groups_read"),
            expr("coalesce(sum(size), 0) AS rows_read"),
        )
    )


def compare_scan_costs(
    spark: SparkSession,
    layouts: Mapping[str, str],
    scans: Scans,
    columns: Sequence[str],
) -> DataFrame:
    """Measure ``bytes_read`` and ``rows_read`` for each scan across several layouts of one table.

    ``layouts`` maps names to Parquet directories. ``same_rows`` is true if a scan returned the same
    rows from every layout, based on ``row_count`` and an order-independent checksum.
    """
    reader = spark.read.option(VECTORED_READS, False)
    layout_dfs = {layout: reader.parquet(path) for layout, path in layouts.items()}
    digest = F.count("*"), F.sum(xxhash64(*columns).cast("decimal(20,0)")).cast(
        "string"
    )

    def measure_scan(layout: str, name: str) -> tuple:
        totals_df = scan(layout_dfs[layout], scans[name], columns).agg(*digest)
        totals, metrics = metered(spark, totals_df.first)
        return layout, name, metrics.bytes_read, metrics.rows_read, *totals

    results = run_concurrently(
        spark, *(partial(measure_scan, *pair) for pair in product(layouts, scans))
    )
    distinct_digests = (
        "collect_set(struct(row_count, checksum)) OVER (PARTITION BY scan)"
    )
    costs = create_literal_df(spark, results, _COST_SCHEMA)
    return costs.selectExpr("*", f"size({distinct_digests}) = 1 AS same_rows").drop(
        "checksum"
    )


def _matches(column: str, comparison: str, value) -> Column:
    if comparison == "in":
        return col(column).isin(*map(_literal, value))
    compare = {"==": operator.eq, "<=": operator.le}[comparison]
    return compare(col(column), _literal(value))


def _may_match(column: str, comparison: str, value) -> Column:
    min_value = col("low")[column]
    max_value = col("high")[column]
    if comparison == "<=":
        return min_value <= _literal(value)
    values = {"in": value, "==": [value]}[comparison]
    return reduce(
        operator.or_, (_literal(item).between(min_value, max_value) for item in values)
    )


def _literal(value) -> Column:
    # PySpark would otherwise interpret a naive datetime in the system time zone.
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def _and_all(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, lit(True))
