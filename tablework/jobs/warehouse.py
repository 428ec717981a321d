"""Load folders of pipe-delimited text into a database of Parquet tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract

from tablework.functions.fields import typed_field_sql
from tablework.operators.placement import repartition_for_write
from tablework.session import run_concurrently, get_shared_folder, create_literal_df
from tablework.sources.delimited import Layout, parse_lines, split_lines
from tablework.sources.partitioned import (
    CatalogTable,
    create_database,
    quote_identifier,
    quote_path,
)
from tablework.sources.storage import ManagedFolder, StoragePath
from tablework.sources.versioned import VersionedTable

MONEY_TYPE = "decimal(12,2)"


@dataclass(frozen=True)
class TableSpec:
    """A source table's folder name, schema and optional date column for monthly partitioning."""

    name: str
    columns: str
    partition_date: str | None = None
    partition_by: Sequence[str] = ()

    @property
    def layout(self) -> Layout:
        """A mapping of column names to data types, in field order."""
        return dict(
            column.split() for column in re.split(r",\s+", self.columns.strip())
        )


# The eight tables of the TPC-H schema.
REGION = TableSpec("region", "r_regionkey int, r_name string, r_comment string")
NATION = TableSpec(
    "nation", "n_nationkey int, n_name string, n_regionkey int, n_comment string"
)
CUSTOMER = TableSpec(
    "customer",
    f"""c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string,
        c_acctbal {MONEY_TYPE}, c_mktsegment string, c_comment string""",
)
SUPPLIER = TableSpec(
    "supplier",
    f"""s_suppkey int, s_name string, s_address string, s_nationkey int, s_phone string,
        s_acctbal {MONEY_TYPE}, s_comment string""",
)
PART = TableSpec(
    "part",
    f"""p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
        p_container string, p_retailprice {MONEY_TYPE}, p_comment string""",
)
PARTSUPP = TableSpec(
    "partsupp",
    f"ps_partkey bigint, ps_suppkey int, ps_availqty int, ps_supplycost {MONEY_TYPE}, ps_comment string",
)
ORDERS = TableSpec(
    "orders",
    f"""o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice {MONEY_TYPE},
        o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int,
        o_comment string""",
    partition_date="o_orderdate",
    partition_by=("year", "month"),
)
LINEITEM = TableSpec(
    "lineitem",
    f"""l_orderkey bigint, l_partkey bigint, l_suppkey int, l_linenumber int, l_quantity {MONEY_TYPE},
        l_extendedprice {MONEY_TYPE}, l_discount {MONEY_TYPE}, l_tax {MONEY_TYPE}, l_returnflag string,
        l_linestatus string, l_shipdate date, l_commitdate date, l_receiptdate date,
        l_shipinstruct string, l_shipmode string, l_comment string""",
    partition_date="l_shipdate",
    partition_by=("ship_year", "ship_month"),
)
TABLES = (REGION, NATION, CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)

_TABLE_FILE_PATTERN = r"\Awarehouse/([^/]*)/[^/]*\.tbl\z"
_DATA_LOSS_FINDINGS = ("missing", "empty", "unreadable")


def get_table_lines(archive_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter an archive of (file_path, line_no, line) rows to the lines of one table's files."""
    path = col("file_path")
    return archive_df.filter(
        path.startswith(f"warehouse/{spec.name}/") & path.rlike(_TABLE_FILE_PATTERN)
    )


def parse_table(
    archive_df: DataFrame, spec: TableSpec, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse one table's archived lines into typed rows, passing through ``keep_columns``."""
    return parse_lines(
        get_table_lines(archive_df, spec), spec.layout, keep=keep_columns
    )


def unpack_table(archive_df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write one table's archived lines as text files into the new ``folder``."""
    get_table_lines(archive_df, spec).select("line").write.text(folder)


def ingest(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    database: str,
    drop_raw: bool = True,
    specs: Sequence[TableSpec] = TABLES,
) -> dict[str, DataFrame]:
    """Convert text tables to Parquet tables in ``database`` under ``target``, and return them.

    ``source`` is either a folder with one subfolder per table, read in place and never modified,
    or an archive of lines, first unpacked to a staging folder. Each table's text is registered as
    ``<table>_raw``; ``drop_raw`` removes that catalog entry and the staged copy afterwards.

    The load is idempotent: completed tables are skipped, so rerunning after an interruption
    converts only the missing ones. Tables are converted concurrently.
    """
    create_database(spark, database, target)
    loader = _TableLoader(spark, source, target, database, drop_raw)
    tables = run_concurrently(spark, *(partial(loader.load, spec) for spec in specs))
    return {spec.name: table for spec, table in zip(specs, tables, strict=True)}


@dataclass(frozen=True)
class _TableLoader:
    spark: SparkSession
    source: str | DataFrame
    target: str
    database: str
    drop_raw: bool

    def load(self, spec: TableSpec) -> DataFrame:
        table_name = f"{self.database}.{spec.name}"
        if not self.spark.catalog.tableExists(quote_identifier(table_name)):
            location = self._finished_attempt(spec) or self._convert(spec)
            schema = ", ".join(
                [spec.columns, *(f"{column} bigint" for column in spec.partition_by)]
            )
            CatalogTable(
                self.spark, table_name, location, schema, spec.partition_by
            ).create_if_missing()
        return self.spark.table(quote_identifier(table_name))

    def _finished_attempt(self, spec: TableSpec) -> str | None:
        """Return the path of a completed load attempt, if any. Each attempt has its own folder."""
        table_path = f"{self.target}/{spec.name}"
        for attempt in StoragePath(self.spark, table_path).children():
            if StoragePath(self.spark, f"{table_path}/{attempt}/_SUCCESS").exists():
                return f"{table_path}/{attempt}"
        return None

    def _convert(self, spec: TableSpec) -> str:
        staging_folder = ManagedFolder(
            self.spark, get_shared_folder(self.spark), f"{spec.name}_text"
        )
        raw_table = quote_identifier(f"{self.database}.{spec.name}_raw")
        if isinstance(self.source, DataFrame):
            unpack_table(self.source, spec, staging_folder.path)
            self._register_text(raw_table, staging_folder.path)
        else:
            self._register_text(raw_table, f"{self.source}/{spec.name}")

        parsed_df = parse_lines(self.spark.table(raw_table), spec.layout)
        if spec.partition_date:
            year, month = spec.partition_by
            partition_columns = {
                year: F.year(spec.partition_date),
                month: F.month(spec.partition_date),
            }
            parsed_df = repartition_for_write(
                parsed_df.withColumns(partition_columns), spec.partition_by
            )
        attempt_folder = ManagedFolder(self.spark, f"{self.target}/{spec.name}", "load")
        parsed_df.write.partitionBy(*spec.partition_by).parquet(attempt_folder.path)

        if self.drop_raw:
            self.spark.sql(f"DROP TABLE {raw_table}")
            staging_folder.remove()
        return attempt_folder.path

    def _register_text(self, raw_table: str, folder: str) -> None:
        if not StoragePath(self.spark, folder).exists():
            raise FileNotFoundError(folder)
        location = quote_path(self.spark, folder)
        if not self.spark.catalog.tableExists(raw_table):
            self.spark.sql(
                f"CREATE TABLE {raw_table} (line string) USING text LOCATION {location}"
            )
        elif self.spark.catalog.getTable(raw_table).tableType == "EXTERNAL":
            self.spark.sql(f"ALTER TABLE {raw_table} SET LOCATION {location}")
        else:
            raise ValueError(
                f"{raw_table} is a managed table, and dropping it would delete files"
            )


def summarize_partitions(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Compute control totals per table and partition: rows, nulls and the first money column."""

    def select_measures(spec: TableSpec) -> DataFrame:
        year, month = spec.partition_by or ("NULL", "NULL")
        amount = next(
            (name for name, dtype in spec.layout.items() if dtype == MONEY_TYPE), "NULL"
        )
        return tables[spec.name].selectExpr(
            f"'{spec.name}' AS table_name",
            f"bigint({year}) AS year",
            f"bigint({month}) AS month",
            " + ".join(f"int({name} IS NULL)" for name in spec.layout)
            + " AS null_fields",
            f"CAST({amount} AS {MONEY_TYPE}) AS amount",
        )

    return (
        reduce(DataFrame.unionByName, map(select_measures, specs))
        .groupBy("table_name", "year", "month")
        .agg(
            count("*").alias("row_count"),
            F.sum("null_fields").alias("null_fields"),
            F.sum("amount").cast("decimal(38,2)").alias("amount"),
        )
    )


def inspect_fields(
    archive_df: DataFrame, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Validate fields in a single archive scan, returning one row per non-empty line and column.

    ``finding`` is the field's parse status on load: missing, empty, unreadable or valid.
    """

    def build_columns_sql(spec: TableSpec) -> str:
        columns = spec.layout.items()
        return ", ".join(
            f"struct('{name}' AS name, '{dtype}' AS kind)" for name, dtype in columns
        )

    layout_cases = " ".join(
        f"WHEN '{spec.name}' THEN array({build_columns_sql(spec)})" for spec in specs
    )
    dtypes = sorted({dtype for spec in specs for dtype in spec.layout.values()})
    cast_failure_cases = " ".join(
        f"WHEN '{dtype}' THEN {typed_field_sql('field', dtype)} IS NULL"
        for dtype in dtypes
    )
    lines_df = archive_df.filter("startswith(file_path, 'warehouse/')")
    return (
        split_lines(
            lines_df.withColumn(
                "table_name", regexp_extract("file_path", _TABLE_FILE_PATTERN, 1)
            )
        )
        .selectExpr(
            "*", f"posexplode(CASE table_name {layout_cases} END) AS (place, declared)"
        )
        .selectExpr("*", "get(fields, place) AS field")
        .selectExpr(
            "table_name",
            "declared.name AS column_name",
            f"""CASE WHEN field IS NULL THEN 'missing'
                     WHEN field = '' THEN 'empty'
                     WHEN CASE declared.kind {cast_failure_cases} END THEN 'unreadable'
                     ELSE 'valid' END AS finding""",
            *archive_df.columns,
        )
    )


def audit_field_quality(archive_df: DataFrame, violations_path: str) -> DataFrame:
    """Count findings per column; store each invalid field with its file, line number and line."""
    spark = archive_df.sparkSession
    is_invalid = col("finding") != "valid"
    violations = VersionedTable(spark, violations_path).replace(
        inspect_fields(archive_df).filter(is_invalid)
    )
    count_columns = [f"{name}_count" for name in _DATA_LOSS_FINDINGS]
    count_exprs = (
        count_if(col("finding") == name).alias(f"{name}_count")
        for name in _DATA_LOSS_FINDINGS
    )
    invalid_counts_df = (
        violations.read().groupBy("table_name", "column_name").agg(*count_exprs)
    )

    table_name = regexp_extract("file_path", _TABLE_FILE_PATTERN, 1).alias("table_name")
    row_counts_df = (
        archive_df.filter("line != ''")
        .groupBy(table_name)
        .agg(count("*").alias("row_count"))
    )
    declared_columns = [
        (spec.name, column) for spec in TABLES for column in spec.layout
    ]
    columns_df = create_literal_df(
        spark, declared_columns, "table_name string, column_name string"
    )
    report_df = (
        columns_df.join(row_counts_df, "table_name")
        .join(invalid_counts_df, columns_df.columns, "left")
        .fillna(0)
    )
    return report_df.selectExpr(
        "*", f"row_count - {' - '.join(count_columns)} AS valid_count"
    )
