"""Write sorted Parquet files and inspect their footer metadata."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import parquet as arrow_parquet
from pyspark.sql import DataFrame, SparkSession

from tablework.session import to_arrow_batch, arrow_schema, with_settings
from tablework.sources.storage import StoragePath, resolve_arrow_filesystem

ROWS_PER_GROUP = 200_000

_STATS_SCHEMA = """
    file_name string, row_group int, column_name string, physical_type string, logical_type string,
    row_count bigint, group_bytes bigint, min_value string, max_value string"""


def write_clustered(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_GROUP,
) -> None:
    """Write ``df`` to a new Parquet folder, globally sorted by ``sort_by`` if given.

    Sorting narrows each row group's min/max range, so selective scans can skip most row groups.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    # Spark's default INT96 timestamps have no statistics, so time filters cannot prune row groups.
    df = with_settings(
        df, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )
    df.write.option("parquet.block.row.count.limit", rows_per_group).parquet(path)


def row_group_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return types, sizes and min/max values per row group and column, reading only footers."""

    def read_footer_stats(source: pa.NativeFile) -> Iterator[tuple]:
        footer = arrow_parquet.read_metadata(source)
        for group_index in range(footer.num_row_groups):
            group = footer.row_group(group_index)
            for column_index in range(group.num_columns):
                column = footer.schema.column(column_index)
                types = column.physical_type, str(column.logical_type)
                bounds = _get_min_max(group.column(column_index).statistics)
                yield group_index, column.path, *types, group.num_rows, group.total_byte_size, *bounds

    return _inspect_files(spark, path, read_footer_stats, _STATS_SCHEMA)


def _inspect_files(
    spark: SparkSession,
    path: str,
    inspect: Callable[[pa.NativeFile], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``inspect`` to each data file, prepending the relative file name to each output row."""
    root = StoragePath(spark, path)
    uri = root.uri()
    prefix = root.qualified()
    batch_schema = arrow_schema(schema)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_filesystem(uri)
        for batch in batches:
            for full_path in batch["path"].to_pylist():
                relative_path = full_path.removeprefix(prefix)
                name = relative_path.removeprefix("/") or full_path.rpartition("/")[2]
                with fs.open_input_file(base_path + relative_path) as source:
                    yield to_arrow_batch(
                        ((name, *row) for row in inspect(source)), batch_schema
                    )

    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing_df.select("path").mapInArrow(inspect_partition, schema)


def _get_min_max(
    statistics: arrow_parquet.Statistics | None,
) -> tuple[str | None, str | None]:
    if statistics is None or not statistics.has_min_max:
        return None, None
    if statistics.logical_type.type == "DECIMAL":
        return str(statistics.min), str(statistics.max)
    min_value, max_value = (
        (
            bound.decode(errors="backslashreplace")
            if isinstance(bound, bytes)
            else str(bound)
        )
        for bound in (statistics.min_raw, statistics.max_raw)
    )
    return min_value, max_value
