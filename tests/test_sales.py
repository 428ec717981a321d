import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tablework.jobs import sales
from tablework.plans.sales import queries
from tablework.session import generate_unique_name
from tests.helpers import get_executed_plan, rows

MONDAY = date(1995, 6, 19)
TUESDAY = date(1995, 6, 20)
JULY = date(1995, 7, 1)
ORDER_SCHEMA = "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"


@pytest.fixture
def tables(frame):
    monday = datetime(1995, 6, 19)
    orders = [
        (1, 1.005, monday),
        (1, 2.0, datetime(1995, 6, 19, 23, 59, 59, 999_999)),
        *((2, price, monday) for price in (math.nan, math.inf, 1e10, None)),
        *((customer_key, 50.0, monday) for customer_key in (3, 4, None)),
        (1, 10.0, datetime(1995, 6, 20)),
        (1, 100.0, datetime(1995, 7, 1)),
        (1, 50.0, None),
    ]
    customers = [
        (1, "", 1, 0.0, "AUTO"),
        (2, "", 1, 0.0, None),
        (3, "", 99, 0.0, "AUTO"),
    ]
    return sales.SalesTables(
        frame(ORDER_SCHEMA, orders),
        frame("customer", customers),
        frame("nation", [(1, "PERU", 5)]),
        frame("region", [(5, "AMERICA")]),
    )


def test_daily_load_overwrites_only_requested_partitions_even_with_no_rows(
    spark, tables, tmp_path
):
    location = tmp_path / "daily sales"
    table = sales.daily_table(spark, generate_unique_name("daily"), str(location))
    backfilled_df = sales.load_days(tables, table, MONDAY, JULY)
    columns = ["o_orderdate", "c_mktsegment", "total_revenue", "day_of_week"]
    expected = [
        (MONDAY, None, None, 1),
        (MONDAY, "AUTO", Decimal("3.01"), 1),
        (TUESDAY, "AUTO", Decimal(10), 2),
        (JULY, "AUTO", Decimal(100), 6),
    ]
    assert rows(backfilled_df, *columns) == expected
    assert (location / "year=1995/month=7/day_of_month=1").is_dir()
    assert rows(sales.load_days(tables, table, MONDAY), *columns) == expected[:2]
    assert rows(table.read(), *columns) == expected

    reregistered_table = sales.daily_table(
        spark, generate_unique_name("daily"), str(location)
    )
    tables_without_monday = replace(
        tables, orders=tables.orders.filter("day(o_orderdate) != 19")
    )
    sales.load_days(tables_without_monday, reregistered_table, MONDAY, TUESDAY)
    assert rows(reregistered_table.read(), *columns) == expected[2:]
    assert (
        rows(sales.load_days(tables_without_monday, reregistered_table, MONDAY)) == []
    )


def test_daily_partitions_can_be_bulk_cleared_and_reloaded(
    spark, frame, tables, tmp_path
):
    days = [datetime(1995, 6, day) for day in range(1, 31)]
    june_tables = replace(
        tables, orders=frame(ORDER_SCHEMA, [(1, 1.0, day) for day in days])
    )
    first_date, *_, last_date = dates = [day.date() for day in days]
    table = sales.daily_table(
        spark, generate_unique_name("daily"), str(tmp_path / "100% daily")
    )
    sales.load_days(june_tables, table, first_date, last_date)
    sales.load_days(
        replace(june_tables, orders=frame(ORDER_SCHEMA, [])),
        table,
        first_date,
        dates[-2],
    )
    assert rows(table.read(), "o_orderdate") == [(last_date,)]
    assert rows(spark.read.parquet(table.location), "o_orderdate") == [(last_date,)]
    sales.load_days(june_tables, table, first_date)
    assert rows(table.read(), "o_orderdate") == [(first_date,), (last_date,)]


def test_monthly_revenue_equals_sum_of_daily_revenue(spark, tables, tmp_path):
    table = sales.monthly_table(spark, generate_unique_name("monthly"), str(tmp_path))
    monthly_df = sales.load_month(tables, table, date(1995, 6, 30))
    revenue = rows(monthly_df, "c_mktsegment", "total_revenue")
    assert revenue == [(None, None), ("AUTO", Decimal("13.01"))]


def test_table_location_mismatch_raises_error(spark, tables, tmp_path):
    name = generate_unique_name("monthly")
    sales.monthly_table(spark, name, str(tmp_path / "one")).create_if_missing()
    with pytest.raises(ValueError, match="is stored at"):
        sales.load_month(
            tables, sales.monthly_table(spark, name, str(tmp_path / "two")), MONDAY
        )


def test_late_arriving_orders_reload_only_affected_partitions(
    spark, frame, tables, tmp_path
):
    table = sales.monthly_table(spark, generate_unique_name("monthly"), str(tmp_path))
    sales.load_all_months(tables, table)
    june_files = set((tmp_path / "year=1995/month=6").iterdir())
    late_orders_df = frame(
        ORDER_SCHEMA, [(1, 5.0, datetime(1995, 7, 31)), (1, 5.0, None)]
    )
    updated_tables = replace(tables, orders=tables.orders.union(late_orders_df))
    for _ in range(2):
        assert sales.reload_late_months(updated_tables, table, late_orders_df) == [
            (1995, 7)
        ]
        totals = rows(sales.month_totals(table.read()))
        assert totals == [(1995, 6, Decimal("13.01")), (1995, 7, Decimal(105))]
    assert set((tmp_path / "year=1995/month=6").iterdir()) == june_files


def test_reconciliation_accounts_for_every_order(tables, either_path):
    tables_with_duplicate = replace(
        tables, customer=tables.customer.union(tables.customer.limit(1))
    )
    assert rows(sales.reconcile(tables_with_duplicate).drop("year")) == [
        (None, "undated", 1, Decimal(50), Decimal(0)),
        (6, "counted", 4, Decimal(0), Decimal(0)),
        (6, "multiplied", 3, Decimal("13.01"), Decimal("26.02")),
        (6, "no_customer", 2, Decimal(100), Decimal(0)),
        (6, "no_geography", 1, Decimal(50), Decimal(0)),
        (7, "multiplied", 1, Decimal(100), Decimal(200)),
    ]
    totals = rows(
        sales.month_totals(sales.monthly_revenue(tables_with_duplicate)), "revenue"
    )
    assert totals == [(Decimal("26.02"),), (Decimal(200),)]


def test_month_filter_is_pushed_down_to_parquet_scan(spark, data_root):
    tables = sales.SalesTables.of_dataset(spark, str(data_root / "sf0.001"))
    plan = get_executed_plan(sales.monthly_revenue(tables.in_months([(1995, 12)])))
    assert "GreaterThanOrEqual(o_orderdate,1995-12-01" in plan
    assert "LessThan(o_orderdate,1996-01-01" in plan
    assert "o_orderpriority" not in plan


def test_daily_revenue_matches_known_total(spark, data_root):
    revenue_rows = rows(
        queries.daily_sales_load(spark, str(data_root / "sf0.001")), "total_revenue"
    )
    assert sum(revenue for (revenue,) in revenue_rows) == Decimal("1430317.79")
