"""Semicolon-delimited CSV with headers, in Hive-style ``<column>=<value>`` partition folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from tablework.functions.fields import split_csv_line
from tablework.operators.placement import repartition_for_write
from tablework.operators.skew import lookup_join
from tablework.session import session_setting, get_shared_folder, get_task_count
from tablework.sources.file_tree import write_files
from tablework.sources.storage import ManagedFolder, StoragePath
from tablework.staging import stage

LINES_PER_FILE = 100_000

# Spark's sentinel for a null partition value. Colliding values are escaped with an extra underscore.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_partitioned(df: DataFrame, root: str, partition_by: str) -> None:
    """Write ``df`` as partitioned CSV with all values quoted, overwriting any previous export.

    Large partitions are split across multiple files. Raises ``FileExistsError`` if ``root``
    contains anything other than a previous export.
    """
    folder = StoragePath(df.sparkSession, root)
    export_entry_count = folder.count_children(
        f"{{{partition_by}=*,_SUCCESS,_temporary}}"
    )
    if folder.count_children("*") > export_entry_count:
        raise FileExistsError(f"{root} holds something other than an earlier export")
    escaped_value = regexp_replace(partition_by, rf"\A{_NULL_FOLDER}_*\z", "$0_")
    df = df.withColumn(partition_by, escaped_value)
    writer = repartition_for_write(df, [partition_by]).write.mode("overwrite")
    writer = writer.options(
        **_CSV_OPTIONS, quoteAll="true", partitionOverwriteMode="static"
    )
    writer.partitionBy(partition_by).csv(root)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: str | None = None,
) -> DataFrame:
    """Read a CSV export or report. Empty strings become null; other values round-trip unchanged."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    df = reader.csv(path).select(*schema.names)
    if partition_by is None:
        return df
    unescaped_value = regexp_replace(partition_by, rf"\A({_NULL_FOLDER}_*)_\z", "$1")
    return df.withColumn(
        partition_by, unescaped_value.cast(schema[partition_by].dataType)
    )


def publish_report(report_df: DataFrame, path: str) -> None:
    """Write an aggregated result as a single CSV file at ``path``, replacing any previous report.

    Nulls are written as empty fields. The previous report is kept until the new one is computed.
    """
    spark = report_df.sparkSession
    staging_folder = ManagedFolder(spark, get_shared_folder(spark), "report")
    sorted_df = report_df.repartition(1).sortWithinPartitions(report_df.columns[0])
    sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        staging_folder.path
    )
    (part_file,) = (name for name in staging_folder.children() if name.endswith(".csv"))
    StoragePath(spark, f"{staging_folder.path}/{part_file}").copy_to(
        StoragePath(spark, path)
    )
    staging_folder.remove()


def read_with_file_headers(
    spark: SparkSession, root: str, partition_by: str
) -> DataFrame:
    """Return each non-empty line's partition (as a string), ``is_header``, ``names`` and ``fields``.

    Spark's CSV reader maps all files to one schema by position, which misaligns columns when
    headers differ. This reader joins each line to its own file's header instead. Files are read
    as splittable text, so multiline values are not supported.
    """
    # Stage the lines so the files are scanned only once and the generated IDs stay stable.
    lines_df = stage(_read_numbered_lines(spark, root, partition_by))
    headers_df = lines_df.groupBy("file").agg(
        F.min("id").alias("header_id"),
        split_csv_line(min_by("line", "id")).alias("names"),
    )
    return lookup_join(
        lines_df.filter("line != ''"), headers_df, ["file"], "inner"
    ).select(
        partition_by,
        expr("id <=> header_id AS is_header"),
        "names",
        split_csv_line(col("line")).alias("fields"),
    )


def _read_numbered_lines(
    spark: SparkSession, root: str, partition_by: str
) -> DataFrame:
    """Read lines with their file path, adding an increasing ``id`` in each file's first split."""
    # By default Spark would start one listing task for every folder.
    parallelism_setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session_setting(spark, parallelism_setting, str(get_task_count(spark))):
        lines_df = spark.read.schema("line string").text(root, recursiveFileLookup=True)

    def percent_decode(encoded: Column) -> Column:
        sanitized = regexp_replace(encoded, r"%(?!\p{XDigit}{2})", "%25")
        return url_decode(replace(sanitized, lit("+"), lit("%2B")))

    # Spark's partition discovery fails on empty values, so extract the value from the file URI.
    # Decode twice because the URI percent-encodes the already escaped folder name.
    path = col("_metadata.file_path")
    pattern = rf"/\Q{partition_by}\E=([^/]*+)/[^/]*+\z"
    partition_value = percent_decode(percent_decode(regexp_extract(path, pattern, 1)))
    return (
        lines_df.filter(path.rlike(pattern))
        .withColumn(partition_by, partition_value)
        .selectExpr(
            "*",
            "_metadata.file_path AS file",
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS id",
        )
    )


def restore_csv_files(
    lines_df: DataFrame,
    root: str,
    partition_by: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Restore CSV files from their archived (file_path, line_no, line) rows.

    Large files are split into chunks, each with the header, so no task writes an entire large file.
    """
    lines_df = lines_df.withColumn("piece", expr(f"(line_no - 1) DIV {lines_per_file}"))
    extra_chunks_df = (
        lines_df.filter("piece > 0").select("file_path", "piece").distinct()
    )
    headers_df = (
        lines_df.filter("line_no = 1").drop("piece").join(extra_chunks_df, "file_path")
    )
    chunks = lines_df.unionByName(headers_df).groupBy(
        partition_by, "file_path", "piece"
    )
    sorted_lines = "sort_array(collect_list(struct(line_no, line))).line"
    # Spark unescapes partition values in folder names, and Hadoop does not allow colons in them.
    escaped_value = f"replace(replace(`{partition_by}`, '%', '%25'), ':', '%3A')"
    files_df = chunks.agg(
        expr(f"binary(concat_ws('\\n', {sorted_lines}, '')) AS body")
    ).selectExpr(
        f"concat('{partition_by}=', {escaped_value}, '/', md5(file_path), '-', piece, '.csv') AS path",
        "body",
    )
    write_files(files_df, root)
