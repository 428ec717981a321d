"""Revenue by market segment, nation and region, in tables that are reloaded by day or month."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablework.functions.times import calendar_columns
from tablework.operators.skew import lookup_join
from tablework.sources.dataset import read_table
from tablework.sources.partitioned import CatalogTable

Month = tuple[int, int]

_GROUP_KEYS = ("c_mktsegment", "n_name", "n_nationkey", "r_name", "r_regionkey")
_GROUP_COLUMNS = """
    c_mktsegment string, n_name string, n_nationkey int, r_name string, r_regionkey int"""
_DAILY_COLUMNS = f"""{_GROUP_COLUMNS}, o_orderdate date, total_revenue decimal(38,2),
    day_of_week bigint, year bigint, month bigint, day_of_month bigint"""
_MONTHLY_COLUMNS = (
    f"{_GROUP_COLUMNS}, total_revenue decimal(38,2), year bigint, month bigint"
)


@dataclass(frozen=True)
class SalesTables:
    """Rollup input tables. ``unique_customers`` assumes one row per key to avoid a shuffle."""

    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    unique_customers: bool = False

    @classmethod
    def of_dataset(cls, spark: SparkSession, dataset: str) -> "SalesTables":
        """Load the four tables from a dataset directory, assuming unique customer keys."""
        names = ("orders", "customer", "nation", "region")
        return cls(
            *(read_table(spark, dataset, name) for name in names), unique_customers=True
        )

    def geography(self) -> DataFrame:
        """Join each nation to its region."""
        return self.nation.join(self.region, expr("n_regionkey = r_regionkey"))

    def counted_customers(self) -> DataFrame:
        """Deduplicate customers to avoid join fan-out, keeping the row count in ``copies``."""
        customers = self.customer.selectExpr(
            "c_custkey AS o_custkey", "c_mktsegment", "c_nationkey"
        )
        if self.unique_customers:
            return customers.withColumn("copies", lit(1))
        return customers.groupBy(*customers.columns).agg(count("*").alias("copies"))

    def between(self, start: date, end: date) -> "SalesTables":
        """Return a copy with orders filtered to the days from ``start`` to ``end``, inclusive."""
        # A half-open range in the column's own type is pushed down to Parquet; year() would not be.
        date_type = self.orders.schema["o_orderdate"].dataType.simpleString()
        orders = self.orders.filter(
            f"o_orderdate >= CAST(DATE '{start}' AS {date_type}) "
            f"AND o_orderdate < CAST(DATE '{end}' + 1 AS {date_type})"
        )
        if self._partitioned_by_month:
            orders = orders.filter(
                f"year * 100 + month BETWEEN {start:%Y%m} AND {end:%Y%m}"
            )
        return replace(self, orders=orders)

    def in_months(self, months: Collection[Month]) -> "SalesTables":
        """Return a copy with orders filtered to ``months``, which need not be contiguous."""
        month_keys = ", ".join(str(year * 100 + month) for year, month in months)
        month_key_sql = "year(o_orderdate) * 100 + month(o_orderdate)"
        if self._partitioned_by_month:
            month_key_sql = "year * 100 + month"
        in_range = self.between(date(*min(months), 1), _last_day(*max(months)))
        return replace(
            self, orders=in_range.orders.filter(f"{month_key_sql} IN ({month_keys})")
        )

    @property
    def _partitioned_by_month(self) -> bool:
        return {"year", "month"} <= set(self.orders.columns)


def daily_revenue(tables: SalesTables) -> DataFrame:
    """Aggregate revenue by day, segment and nation, and add calendar columns."""
    revenue = _aggregate_revenue(
        tables, {"o_orderdate": col("o_orderdate").cast("date")}
    )
    return revenue.withColumns(calendar_columns(col("o_orderdate")))


def monthly_revenue(tables: SalesTables) -> DataFrame:
    """Aggregate revenue by year, month, segment and nation."""
    return _aggregate_revenue(tables, _month_columns())


def daily_table(spark: SparkSession, name: str, location: str) -> CatalogTable:
    """Return the daily sales table, partitioned by year, month and day of month."""
    return CatalogTable(
        spark, name, location, _DAILY_COLUMNS, ("year", "month", "day_of_month")
    )


def monthly_table(spark: SparkSession, name: str, location: str) -> CatalogTable:
    """Return the monthly sales table, partitioned by year and month."""
    return CatalogTable(spark, name, location, _MONTHLY_COLUMNS, ("year", "month"))


def load_days(
    tables: SalesTables, target: CatalogTable, start: date, end: date | None = None
) -> DataFrame:
    """Overwrite the daily partitions from ``start`` through ``end`` and return the stored rows.

    ``end`` defaults to ``start``. Days without orders are emptied. Other partitions are unchanged.
    """
    end = end or start
    if end < start:
        raise ValueError(f"the last day, {end}, is before the first, {start}")
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    partitions = [(day.year, day.month, day.day) for day in days]
    target.replace_partitions(daily_revenue(tables.between(start, end)), partitions)
    date_key_sql = "year * 10000 + month * 100 + day_of_month"
    return target.read().filter(
        f"{date_key_sql} BETWEEN {start:%Y%m%d} AND {end:%Y%m%d}"
    )


def load_month(tables: SalesTables, target: CatalogTable, day: date) -> DataFrame:
    """Overwrite the partition for the month containing ``day`` and return the stored rows."""
    months = [(day.year, day.month)]
    target.replace_partitions(monthly_revenue(tables.in_months(months)), months)
    return target.read().filter(f"year = {day.year} AND month = {day.month}")


def load_all_months(tables: SalesTables, target: CatalogTable) -> DataFrame:
    """Overwrite the entire monthly table and return the stored rows."""
    target.replace_partitions(monthly_revenue(tables))
    return target.read()


def reload_late_months(
    tables: SalesTables, target: CatalogTable, late_orders: DataFrame
) -> list[Month]:
    """Reload only the months that have late-arriving orders, and return those months.

    ``tables`` must contain all orders, including the late ones. Each month is fully recomputed
    rather than incremented, so reprocessing the same ``late_orders`` is idempotent.
    """
    months = sorted(map(tuple, _order_months(late_orders).distinct().collect()))
    if months:
        target.replace_partitions(monthly_revenue(tables.in_months(months)), months)
    return months


def month_totals(monthly_sales: DataFrame) -> DataFrame:
    """Return the total ``revenue`` for each year and month in a sales table."""
    return monthly_sales.groupBy("year", "month").agg(
        F.sum("total_revenue").alias("revenue")
    )


def reload_report(
    orders: DataFrame,
    late_orders: DataFrame,
    totals_before: DataFrame,
    totals_after: DataFrame,
) -> DataFrame:
    """Report each order month's late order count and :func:`month_totals` before and after reload."""
    join_keys = ["year", "month"]
    return (
        _order_months(orders)
        .distinct()
        .join(_order_months(late_orders).groupBy(*join_keys).count(), join_keys, "left")
        .join(totals_before.withColumnRenamed("revenue", "before"), join_keys, "left")
        .join(totals_after.withColumnRenamed("revenue", "after"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(count, 0) AS late_orders",
            "count IS NOT NULL AS reloaded",
            "CAST(coalesce(before, 0) AS decimal(38,2)) AS revenue_before",
            "CAST(coalesce(after, 0) AS decimal(38,2)) AS revenue_after",
        )
    )


def reconcile(tables: SalesTables) -> DataFrame:
    """Reconcile raw order revenue against rollup revenue by month and status (``fate``).

    The status is ``undated``, ``no_customer`` or ``no_geography`` if the order is excluded,
    ``multiplied`` if duplicate dimension rows cause join fan-out, and otherwise ``counted``.
    """
    nation_counts = (
        tables.geography().groupBy(col("n_nationkey").alias("c_nationkey")).count()
    )
    match_counts = (
        lookup_join(
            tables.customer.select("c_custkey", "c_nationkey"),
            nation_counts,
            ["c_nationkey"],
        )
        .groupBy(col("c_custkey").alias("o_custkey"))
        .agg(expr("coalesce(sum(count), 0) AS matches"))
    )
    orders = _priced_orders(tables.orders, _month_columns())
    status_sql = """CASE WHEN year IS NULL THEN 'undated'
                   WHEN matches IS NULL THEN 'no_customer'
                   WHEN matches = 0 THEN 'no_geography'
                   WHEN matches > 1 THEN 'multiplied'
                   ELSE 'counted' END AS fate"""
    revenue_sql = "IF(year IS NULL, NULL, price * matches)"
    return (
        lookup_join(orders, match_counts, ["o_custkey"])
        .selectExpr("*", status_sql)
        .groupBy("year", "month", "fate")
        .agg(
            count("*").alias("order_count"),
            expr("CAST(coalesce(sum(price), 0) AS decimal(38,2)) AS raw_revenue"),
            expr(
                f"CAST(coalesce(sum({revenue_sql}), 0) AS decimal(38,2)) AS rollup_revenue"
            ),
        )
    )


def _aggregate_revenue(tables: SalesTables, period: dict[str, Column]) -> DataFrame:
    """Sum revenue exactly to the cent, excluding orders with no date, customer, nation or region."""
    valid_orders = tables.orders.filter(
        "o_orderdate IS NOT NULL AND o_custkey IS NOT NULL"
    )
    orders = _priced_orders(valid_orders, period)
    # Pre-aggregate orders by nation before joining the nation and region names.
    by_nation = (
        lookup_join(orders, tables.counted_customers(), ["o_custkey"], "inner")
        .groupBy(*period, "c_mktsegment", col("c_nationkey").alias("n_nationkey"))
        .agg(expr("sum(price * copies) AS revenue"))
    )
    total = F.sum("revenue").cast("decimal(38,2)").alias("total_revenue")
    return (
        by_nation.join(tables.geography(), "n_nationkey")
        .groupBy(*_GROUP_KEYS, *period)
        .agg(total)
    )


def _priced_orders(orders: DataFrame, period: dict[str, Column]) -> DataFrame:
    price = col("o_totalprice").try_cast("decimal(12,2)").alias("price")
    return orders.select("o_custkey", price, *_alias_columns(period))


def _order_months(orders: DataFrame) -> DataFrame:
    return orders.filter("o_orderdate IS NOT NULL").select(
        *_alias_columns(_month_columns())
    )


def _month_columns() -> dict[str, Column]:
    return {part: expr(f"bigint({part}(o_orderdate))") for part in ("year", "month")}


def _alias_columns(columns: dict[str, Column]) -> Sequence[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _last_day(year: int, month: int) -> date:
    return (
        date(year, 12, 31) if month == 12 else date(year, month + 1, 1) - timedelta(1)
    )
