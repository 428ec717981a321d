"""Queries that crawl, repair and export supplier product files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tablework.jobs.schema_drift import CsvTable
from tablework.session import materialize, new_work_folder
from tablework.sources import csv_folders
from tablework.sources.dataset import read_table
from tablework.sources.versioned import VersionedTable

DECLARED_TYPES = {
    "supplier_name": "string",
    "product_name": "string",
    "price": "double",
    "quantity": "bigint",
    "weight": "bigint",
}

_PRODUCT_FILE_PATTERN = r"\Aproducts/supplier=([^/]*)/[^/]*\.csv\z"


def product_catalog_crawl(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer each supplier partition's schema and report drift from the table schema."""
    table = _create_product_table(spark, dataset)
    table.crawl()
    return table.drift().select(
        "supplier",
        "column_name",
        "value_count",
        "inferred_type",
        "table_type",
        "drifts",
    )


def product_partition_repair(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply the table schema to drifted supplier partitions and read all products with it."""
    table = _create_product_table(spark, dataset)
    table.repair()
    products = materialize(table.read())
    report_table = VersionedTable(spark, new_work_folder(spark, "repaired_partitions"))
    report_table.replace(table.repair_report(products))
    return products


def write_supplier_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the part table as CSV partitioned by supplier and read the export back."""
    products = read_table(spark, dataset, "part").selectExpr(
        "p_brand AS supplier",
        "p_partkey AS product_id",
        "p_name AS product_name",
        "p_retailprice AS price",
        "p_size AS weight",
    )
    output_path = new_work_folder(spark, "supplier_export")
    csv_folders.export_partitioned(products, output_path, "supplier")
    return csv_folders.read_export(spark, output_path, products.schema, "supplier")


def _create_product_table(spark: SparkSession, dataset: str) -> CsvTable:
    path = col("file_path")
    lines = read_table(spark, dataset, "landing_lines")
    lines = lines.filter(
        path.startswith("products/") & path.rlike(_PRODUCT_FILE_PATTERN)
    )
    lines = lines.withColumn("supplier", regexp_extract(path, _PRODUCT_FILE_PATTERN, 1))
    folder = new_work_folder(spark, "products")
    csv_folders.restore_csv_files(lines, f"{folder}/files", "supplier")
    return CsvTable(spark, f"{folder}/files", DECLARED_TYPES, f"{folder}/catalog")
