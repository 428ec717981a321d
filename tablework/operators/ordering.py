"""Skew-aware row numbering, window functions and ordered list aggregation.

Regular keys use a standard window. Hot keys are range-partitioned by sort order into slices, so no
single task processes a whole hot key. Each slice is windowed independently, and values that cross
slice boundaries come from a summary with one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tablework.operators.skew import null_safe_join, split_by_hot_keys
from tablework.session import materialize, get_task_count

SLICE_COLUMN = "_slice"
_SEQUENCE_COLUMN = "_sequence"
# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def get_last_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key in ascending ``order``, using map-side aggregation."""
    return _deduplicate_by_key(df, keys, order, max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row per key in ascending ``order``, using map-side aggregation."""
    return _deduplicate_by_key(df, keys, order, min_by)


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` by ``order`` into roughly equal slices, numbered in ``_slice``.

    Range bounds are sampled, so the result is checkpointed to keep them stable for all readers.
    """
    # The source partition ID breaks ties, which lets a large group of equal rows span slices.
    partitioned = df.withColumn(SLICE_COLUMN, spark_partition_id()).repartitionByRange(
        get_task_count(df.sparkSession), *order, SLICE_COLUMN
    )
    id_columns = {
        SLICE_COLUMN: spark_partition_id(),
        _SEQUENCE_COLUMN: monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(id_columns))


def with_global_row_number(
    df: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order``, using a single range shuffle."""
    slices = assign_range_slices(df, order)
    sizes = dict(slices.groupBy(SLICE_COLUMN).count().collect())
    ordered_sizes = (
        sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=1))
    row_number = expr(
        f"array({offsets})[{SLICE_COLUMN}] + ({_SEQUENCE_COLUMN} & {_ROW_OFFSET_MASK})"
    )
    return slices.withColumn(name, row_number).drop(SLICE_COLUMN, _SEQUENCE_COLUMN)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by ``order``."""
    return with_window_columns(df, keys, order, sums={name: lit(1)})


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``.

    ``sums`` are running totals of non-null integers, including the current row. ``previous`` and
    ``following`` take the nearest non-null value before (lag) and after (lead) the current row.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}
    columns = {**sums, **previous, **following}

    def build_window_exprs(
        partition_by: Sequence[str], order_by: SortOrder
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{name: F.sum(name).over(running_window) for name in sums},
            **{
                name: expr(f"lag(`{name}`) IGNORE NULLS").over(window)
                for name in previous
            },
            **{
                name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in following
            },
        }

    regular_df, hot_df = split_by_hot_keys(df.withColumns(columns), keys)
    result = regular_df.withColumns(build_window_exprs(keys, order))
    if hot_df is None:
        return result

    def sequence_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col(_SEQUENCE_COLUMN))

    slices = assign_range_slices(hot_df, [*keys, *order])
    summaries = slices.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(max_by(name, sequence_if_not_null(name)).alias(name) for name in previous),
        *(min_by(name, sequence_if_not_null(name)).alias(name) for name in following),
    )
    carry_exprs = build_window_exprs(keys, [SLICE_COLUMN])
    carry_exprs.update({name: carry_exprs[name] - col(name) for name in sums})
    carry_df = summaries.withColumns(carry_exprs).select(
        *keys, SLICE_COLUMN, struct(*columns).alias("_carry")
    )

    partial_df = _repartition_by_slice(slices).withColumns(
        build_window_exprs([*keys, SLICE_COLUMN], [_SEQUENCE_COLUMN])
    )
    carry = col("_carry")
    hot_result = null_safe_join(
        partial_df, carry_df, [*keys, SLICE_COLUMN], "inner"
    ).withColumns(
        {
            name: (
                col(name) + carry[name] if name in sums else coalesce(name, carry[name])
            )
            for name in columns
        }
    )
    return result.unionByName(hot_result.select(*result.columns))


def collect_ordered_lists(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Collect a ``values`` array per key, sorted ascending by ``order``, or by value if it is empty.

    Use this when the output requires the whole list in one row. A hot key's values are sorted per
    slice, and only the final concatenation of the sorted slices runs in a single task.
    """
    entry = struct(*order, value.alias("_value")) if order else value
    sorted_entries = sort_array(collect_list("_entry"))
    values = (sorted_entries["_value"] if order else sorted_entries).alias("values")

    regular_df, hot_df = split_by_hot_keys(
        df.select(*keys, entry.alias("_entry")), keys
    )
    # Partial aggregation does not reduce data size here, so shuffle rows instead of partial lists.
    lists = regular_df.repartition(*keys).groupBy(*keys).agg(values)
    if hot_df is None:
        return lists
    slice_lists = (
        _repartition_by_slice(assign_range_slices(hot_df, [*keys, "_entry"]))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(values)
    )
    concatenated = flatten(
        sort_array(collect_list(struct(SLICE_COLUMN, "values")))["values"]
    )
    return lists.unionByName(
        slice_lists.groupBy(*keys).agg(concatenated.alias("values"))
    )


def collect_ordered_chunks(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, chunk_size: int
) -> DataFrame:
    """Collect each key's ordered values into chunks of at most ``chunk_size``, one per row.

    Chunks are numbered from 1 in ``part``. Row and task sizes do not grow with the size of a key,
    so use this for unbounded lists.
    """
    part = expr(f"(position - 1) DIV {chunk_size:d} + 1 AS part")
    sorted_entries = sort_array(collect_list(struct("position", value.alias("value"))))
    numbered = with_row_number(df, keys, order)
    return numbered.groupBy(*keys, part).agg(sorted_entries["value"].alias("values"))


def _repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Partition directly by slice ID, since hash collisions would distribute slices unevenly."""
    return slices.repartitionById(get_task_count(slices.sparkSession), SLICE_COLUMN)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, agg_fn: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*value_columns), struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")
