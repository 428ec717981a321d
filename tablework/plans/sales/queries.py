"""Queries that load, reload and reconcile the sales tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablework.functions.paths import file_name
from tablework.jobs import sales, warehouse
from tablework.session import materialize, generate_unique_name, new_work_folder
from tablework.sources.dataset import read_table
from tablework.sources.partitioned import create_database
from tablework.staging import stage

SALES_DAY = date(1995, 6, 19)
BACKFILL_DAYS = (date(1995, 4, 1), date(1995, 6, 30))
LATE_FILE_PREFIX = "late-"

_SOURCES = (warehouse.ORDERS, warehouse.CUSTOMER, warehouse.NATION, warehouse.REGION)


def daily_sales_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Load one day's revenue by segment, nation and region, and return the written rows."""
    table = sales.daily_table(spark, *_prepare_table_location(spark, "daily_sales"))
    return sales.load_days(
        sales.SalesTables.of_dataset(spark, dataset), table, SALES_DAY
    )


def daily_sales_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill one calendar quarter of daily sales in a single job and return the written rows."""
    table = sales.daily_table(spark, *_prepare_table_location(spark, "daily_sales"))
    return sales.load_days(
        sales.SalesTables.of_dataset(spark, dataset), table, *BACKFILL_DAYS
    )


def monthly_sales_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Load one month's revenue by segment, nation and region, and return the written rows."""
    table = sales.monthly_table(spark, *_prepare_table_location(spark, "monthly_sales"))
    return sales.load_month(
        sales.SalesTables.of_dataset(spark, dataset), table, SALES_DAY
    )


def text_to_monthly_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Ingest raw text into Parquet tables, then load monthly sales for the full history."""
    folder = new_work_folder(spark, "sales")
    database = generate_unique_name("sales")
    lines = read_table(spark, dataset, "landing_lines")
    source_tables = sales.SalesTables(
        **warehouse.ingest(spark, lines, folder, database, specs=_SOURCES)
    )
    target_table = sales.monthly_table(
        spark, f"{database}.monthly_sales", f"{folder}/monthly_sales"
    )
    return sales.load_all_months(source_tables, target_table)


def late_orders_reload(spark: SparkSession, dataset: str) -> DataFrame:
    """Load sales without late-arriving orders, reload the affected months and compare totals."""
    lines = read_table(spark, dataset, "landing_lines")
    is_late = file_name(col("file_path")).startswith(LATE_FILE_PREFIX)
    orders = warehouse.parse_table(
        lines.withColumn("late", is_late), warehouse.ORDERS, ["late"]
    )
    orders = stage(orders.select("o_custkey", "o_totalprice", "o_orderdate", "late"))
    on_time_orders = orders.filter("NOT late")
    late_orders = orders.filter("late")
    source_tables = replace(_parse_sales_tables(lines), orders=orders)
    target_table = sales.monthly_table(
        spark, *_prepare_table_location(spark, "monthly_sales")
    )

    initial_load = sales.load_all_months(
        replace(source_tables, orders=on_time_orders), target_table
    )
    initial_totals = materialize(sales.month_totals(initial_load))
    sales.reload_late_months(source_tables, target_table, late_orders)
    return sales.reload_report(
        source_tables.orders,
        late_orders,
        initial_totals,
        sales.month_totals(target_table.read()),
    )


def sales_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile raw order revenue with the rollup and break down the difference by month."""
    return sales.reconcile(
        _parse_sales_tables(read_table(spark, dataset, "landing_lines"))
    )


def _parse_sales_tables(lines: DataFrame) -> sales.SalesTables:
    return sales.SalesTables(
        **{spec.name: warehouse.parse_table(lines, spec) for spec in _SOURCES}
    )


def _prepare_table_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """Create a database and return the qualified name and location for a table in it."""
    folder = new_work_folder(spark, "sales")
    database = generate_unique_name("sales")
    create_database(spark, database, folder)
    return f"{database}.{name}", f"{folder}/{name}"
