"""Predicate pushdown, data skipping and partitioning helpers."""

import heapq
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import IntegralType, StringType

from tablework.session import IN_FILTER_THRESHOLD_SETTING, get_task_count

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
"""Write options for sorted data. With Parquet's page index, a key lookup then reads 500 rows."""

MAX_COLLECTED_KEYS = 10_000
MAX_PUSHDOWN_VALUES = 200
MAX_PUSHDOWN_LISTS = 40
MAX_PUSHDOWN_RANGES = 16

# By default Spark pushes IN lists of up to ten values down to Parquet as equality predicates.
# Longer lists are pushed as a set, for which the page index checks only the min and max.
_VALUES_PER_LIST = 10
# Approximate minimum size of a 500-row page. With fewer bytes per key, no page can be skipped.
_PAGE_BYTES = 4096


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose ``keys`` appear in ``keys_df``; nulls never match.

    Unlike an outer join, this semi-join lets Spark broadcast a small ``keys_df`` and avoid
    shuffling the table. If the table is sorted by the keys, the scan also skips non-matching pages.
    """
    keys_df = keys_df.select(*keys)
    candidates = table.filter(build_pushdown_filter(keys_df, table))
    return candidates.join(distinct_keys(keys_df), list(keys), "left_semi")


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` for a join with a filtered table.

    Catalyst propagates the table's filter to this side of the join. The generator blocks pushdown,
    so expensive key expressions are not re-evaluated for each comparison in the filter.
    """
    return keys.select(inline(array(struct("*")))).distinct()


def build_pushdown_filter(keys: DataFrame, table: DataFrame | None = None) -> Column:
    """Build a bounded-size pushdown predicate that matches every null-free row of ``keys``.

    Up to ``MAX_PUSHDOWN_VALUES`` values per column are listed explicitly; more are covered by
    ranges that exclude the widest gaps. If the scanned ``table`` has more pages than the first
    column has values, that column uses up to ``MAX_PUSHDOWN_LISTS`` IN lists, each as long as the
    session allows. Above ``MAX_COLLECTED_KEYS`` rows, it falls back to each column's min/max range.
    """
    columns = [
        field.name
        for field in keys.schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    if not columns:
        return lit(True)
    key_rows = keys.select(columns).take(MAX_COLLECTED_KEYS + 1)
    if len(key_rows) > MAX_COLLECTED_KEYS:
        bounds = keys.agg(
            *(array(F.min(name), F.max(name)).alias(name) for name in columns)
        ).first()
        return reduce(
            operator.and_, (col(name).between(*bounds[name]) for name in columns)
        )
    values = [
        sorted({row[i] for row in key_rows} - {None}) for i in range(len(columns))
    ]
    conditions = list(map(_build_range_filter, map(col, columns), values))
    list_size = int(keys.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING))
    num_values = len(values[0])
    fits_in_lists = (
        table is not None
        and MAX_PUSHDOWN_VALUES < num_values <= MAX_PUSHDOWN_LISTS * list_size
    )
    if fits_in_lists and num_values * _PAGE_BYTES < _estimate_size_bytes(table):
        conditions[0] = _build_in_list_filter(columns[0], values[0], list_size)
    return reduce(operator.and_, conditions)


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count, since one task merges every partition's sketch for a hot key."""
    return rows.coalesce(4 * get_task_count(rows.sparkSession))


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions produce one file and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _build_in_list_filter(
    name: str, values: list[str] | list[int], length: int
) -> Column:
    """Build a predicate that matches the sorted ``values``, in IN lists of up to ``length``.

    Each list is guarded by a range check, so a row group can rule it out in a single step.
    """
    is_string = isinstance(values[0], str)

    def to_sql_literal(value: str | int) -> str:
        return f"CAST(X'{value.encode().hex()}' AS STRING)" if is_string else str(value)

    # A SQL string needs one JVM call, whereas the Column API would need several per value.
    clauses = (
        f"`{name}` >= {chunk[0]} AND `{name}` <= {chunk[-1]} AND `{name}` IN ({', '.join(chunk)})"
        for chunk in batched(map(to_sql_literal, values), length)
    )
    return expr(" OR ".join(clauses))


def _build_range_filter(key: Column, values: list[str] | list[int]) -> Column:
    def gap_before(index: int) -> int:
        low, high = values[index - 1], values[index]
        return -len(commonprefix([low, high])) if isinstance(low, str) else high - low

    if len(values) <= _VALUES_PER_LIST:
        return key.isin(values)
    if len(values) <= MAX_PUSHDOWN_VALUES:
        # Check the full set first, so non-matching rows that are still read fail in one lookup.
        in_filters = [key.isin(*chunk) for chunk in batched(values, _VALUES_PER_LIST)]
        return key.isin(values) & reduce(operator.or_, in_filters)
    splits = sorted(
        heapq.nlargest(MAX_PUSHDOWN_RANGES - 1, range(1, len(values)), gap_before)
    )
    ranges = pairwise([0, *splits, len(values)])
    return reduce(
        operator.or_,
        (key.between(values[start], values[end - 1]) for start, end in ranges),
    )
