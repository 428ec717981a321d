"""Queries that ingest, read and validate the warehouse's text files."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs import key_audit, warehouse
from tablework.jobs.stored_sql import ResultStore
from tablework.session import generate_unique_name, new_work_folder
from tablework.sources.dataset import SCHEMAS, read_table, table_path
from tablework.sources.delimited import read_delimited
from tablework.sources.partitioned import CatalogTable, create_database

SHIPMENTS_BY_YEAR = """
    SELECT l_returnflag, l_linestatus, year(l_shipdate) AS ship_year,
           count(*) AS line_count,
           count(DISTINCT l_orderkey) AS order_count,
           CAST(max(l_shipdate) AS date) AS last_shipped
    FROM lineitem
    GROUP BY ALL"""
COMPARED_QUERIES = {
    "all_columns": "SELECT * FROM lineitem",
    "one_column": "SELECT l_discount FROM lineitem",
    "no_match": "SELECT * FROM lineitem WHERE l_orderkey IS NULL",
    "broken": "SELECT l_missing FROM lineitem",
}


def warehouse_ingest(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the eight text tables into a Parquet database; return control totals per partition."""
    lines_df = read_table(spark, dataset, "landing_lines")
    target_path = new_work_folder(spark, "warehouse")
    database = generate_unique_name("warehouse")
    return warehouse.summarize_partitions(
        warehouse.ingest(spark, lines_df, target_path, database)
    )


def read_delimited_lineitem(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the line item text files in place as a typed table, including malformed lines."""
    folder = new_work_folder(spark, "lineitem_text")
    warehouse.unpack_table(
        read_table(spark, dataset, "landing_lines"), warehouse.LINEITEM, folder
    )
    return read_delimited(spark, folder, warehouse.LINEITEM.layout)


def warehouse_field_quality(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the fields in each column that would load as null, and save the affected lines."""
    lines_df = read_table(spark, dataset, "landing_lines")
    return warehouse.audit_field_quality(
        lines_df, new_work_folder(spark, "offending_lines")
    )


def warehouse_key_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find and save the null, duplicate and orphaned keys in the eight text tables."""
    lines_df = read_table(spark, dataset, "landing_lines")
    tables = {
        spec.name: warehouse.parse_table(lines_df, spec) for spec in warehouse.TABLES
    }
    return key_audit.audit_keys(tables, new_work_folder(spark, "offending_keys"))


def stored_sql_query(spark: SparkSession, dataset: str) -> DataFrame:
    """Run a line item summary as stored SQL and fetch its result by execution ID."""
    store = ResultStore(spark, new_work_folder(spark, "results"))
    return store.result(
        store.run(SHIPMENTS_BY_YEAR, _create_shipping_database(spark, dataset))
    )


def stored_query_costs(spark: SparkSession, dataset: str) -> DataFrame:
    """Run four stored queries on the line items and report the actual scan metrics for each."""
    store = ResultStore(spark, new_work_folder(spark, "results"))
    store.run_all(COMPARED_QUERIES, _create_shipping_database(spark, dataset))
    return store.costs()


def _create_shipping_database(spark: SparkSession, dataset: str) -> str:
    """Register ``lineitem`` as an external table in a new database; return the database name."""
    database = generate_unique_name("shipping")
    create_database(spark, database, new_work_folder(spark, "database"))
    location = table_path(dataset, "lineitem")
    CatalogTable(
        spark, f"{database}.lineitem", location, SCHEMAS["lineitem"]
    ).create_if_missing()
    return database
