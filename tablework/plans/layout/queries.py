"""Queries on sort order, storage layout and their effect on scan cost."""

from datetime import UTC, datetime
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablework.functions.times import utc_ntz_to_instant
from tablework.jobs import layout, sample_data
from tablework.session import run_concurrently, new_work_folder
from tablework.sources import parquet_files
from tablework.sources.dataset import read_table, table_path

NUMBER_BOUND = Decimal("8.24")
TIME_BOUND = datetime.fromisoformat("2024-01-15T17:00:00+12:00")
SAMPLE_SEED = 42

_SORT_ORDER = ("category", "timestamp", "number")


def sorted_parquet_scans(
    spark: SparkSession, dataset: str, sort: bool = True
) -> DataFrame:
    """Write events as Parquet, sorted by default, and summarize six scans of the files."""
    path = _store_events(
        spark, dataset, _SORT_ORDER if sort else (), parquet_files.ROWS_PER_GROUP
    )
    return layout.summarize_scans(
        spark.read.parquet(path), _build_scan_filters(NUMBER_BOUND, TIME_BOUND)
    )


def scan_cost_report(
    spark: SparkSession,
    dataset: str,
    rows_per_group: int = parquet_files.ROWS_PER_GROUP,
) -> DataFrame:
    """Compare the bytes read by the six scans on sorted and unsorted Parquet."""
    layout_paths = {
        "sorted": _store_events(spark, dataset, _SORT_ORDER, rows_per_group),
        "unsorted": _store_events(spark, dataset, (), rows_per_group),
    }
    scan_filters = _build_scan_filters(NUMBER_BOUND, TIME_BOUND.astimezone(UTC))
    return layout.compare_scan_costs(spark, layout_paths, scan_filters, _SORT_ORDER)


def layout_skipping_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the row groups the six scans would read under sorted and unsorted layouts."""
    events = read_table(spark, dataset, "events").selectExpr(
        "event_type AS category", "ts AS timestamp", "value AS number", "event_id"
    )
    scan_filters = _build_scan_filters(
        float(NUMBER_BOUND), TIME_BOUND.astimezone(UTC).replace(tzinfo=None)
    )

    def estimate_skipping(layout_name: str, sort_by: tuple[str, ...]) -> DataFrame:
        return layout.estimate_data_skipping(events, sort_by, scan_filters).selectExpr(
            f"'{layout_name}' AS layout", "*"
        )

    sort_orders = {"sorted": _SORT_ORDER, "unsorted": ("event_id", *_SORT_ORDER)}
    estimates = run_concurrently(
        spark, *(partial(estimate_skipping, *entry) for entry in sort_orders.items())
    )
    return reduce(DataFrame.unionByName, estimates)


def row_group_stats(spark: SparkSession, dataset: str) -> DataFrame:
    """Read row group and column statistics from the page view files' Parquet footers."""
    return parquet_files.row_group_stats(spark, table_path(dataset, "page_views"))


def sort_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign global row numbers to events, ordered by type, timestamp, value and ID."""
    sort_by = ["event_type", "ts", "value", "event_id"]
    return layout.in_global_order(read_table(spark, dataset, "events"), sort_by)


def preview_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one page view without a full table scan."""
    columns = ["url", "view_time", "client_id", "arrived_at"]
    return layout.preview(read_table(spark, dataset, "page_views"), columns, count=1)


def generate_sample_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Generate as many test products as there are line items, using nations as templates."""
    nations = read_table(spark, dataset, "nation")
    templates = nations.selectExpr("n_nationkey AS template_key", "n_name AS category")
    row_count = read_table(spark, dataset, "lineitem").count()
    return sample_data.sample_products(templates, row_count, SAMPLE_SEED)


def _build_scan_filters(
    number_bound: Decimal | float, time_bound: datetime
) -> layout.Scans:
    view_filter = ("category", "==", "view")
    time_filter = ("timestamp", "<=", time_bound)
    return {
        "all": [],
        "equals": [view_filter],
        "in_list": [("category", "in", ["error", "signup"])],
        "at_most": [("number", "<=", number_bound)],
        "until": [time_filter],
        "until_and_equals": [time_filter, view_filter],
    }


def _store_events(
    spark: SparkSession, dataset: str, sort_by: tuple[str, ...], rows_per_group: int
) -> str:
    events = read_table(spark, dataset, "events").select(
        col("event_type").alias("category"),
        col("value").try_cast("decimal(9,2)").alias("number"),
        utc_ntz_to_instant(col("ts")).alias("timestamp"),
        "event_id",
    )
    path = new_work_folder(spark, "events")
    parquet_files.write_clustered(events, path, sort_by, rows_per_group)
    return path
