"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from tablework.plans import all_queries
from tests.helpers import at, key, landing_lines, rows

QUERIES = all_queries()
SALES_FILES = {
    "region/a.tbl": "1|ASIA",
    "nation/a.tbl": "7|JAPAN|1",
    "customer/a.tbl": "1|||7|||AUTO\n2|||7|||TOYS\n2|||7|||TOYS\n3|||8|||AUTO",
    "orders/a.tbl": "1|1||10|1995-01-31\n2|2||1.50|1995-02-01\n3|3||99|1995-03-01\n4|1||99|x",
    "orders/late-1.tbl": "5|1||0.25|1995-01-01\n5|1||0.25|1995-01-01",
}


def test_monthly_sales_from_text_includes_duplicate_lines(spark, dataset):
    data_dir = dataset(landing_lines=landing_lines(SALES_FILES))
    sales_df = QUERIES["text_to_monthly_sales"](spark, data_dir)
    assert rows(
        sales_df, "month", "c_mktsegment", "n_name", "r_name", "total_revenue"
    ) == [
        (1, "AUTO", "JAPAN", "ASIA", Decimal("10.50")),
        (2, "TOYS", "JAPAN", "ASIA", Decimal("3.00")),
    ]


def test_late_orders_change_only_their_month(spark, dataset):
    report = QUERIES["late_orders_reload"](
        spark, dataset(landing_lines=landing_lines(SALES_FILES))
    )
    assert rows(report) == [
        (1995, 1, 2, True, 10, Decimal("10.50")),
        (1995, 2, 0, False, 3, 3),
        (1995, 3, 0, False, 0, 0),
    ]


def test_sorting_halves_row_groups_scanned_for_event_type_filter(spark, dataset):
    # Twenty rows form ten row groups of two; ordered by ID, each contains a click and a view.
    events = [
        (day, datetime(2024, 1, day), 0, "view" if day % 2 else "click", float(day), "")
        for day in range(1, 21)
    ]
    report = rows(QUERIES["layout_skipping_report"](spark, dataset(events=events)))
    scans = ("all", "at_most", "equals", "in_list", "until", "until_and_equals")
    expected_group_counts = {
        "sorted": (10, 4, 5, 0, 8, 4),
        "unsorted": (10, 4, 10, 10, 8, 8),
    }
    assert report == [
        (layout, scan, count, 2 * count)
        for layout, counts in expected_group_counts.items()
        for scan, count in zip(scans, counts, strict=True)
    ]


def test_shard_lineage_uses_min_parent_id_and_deduplicates_records(spark, dataset):
    shards = [
        ("1", "a", None),
        ("1", "a", None),
        ("2", "b", "z"),
        ("3", "b", "a"),
        ("4", "c", "b"),
    ]
    shards += [("5", "lost", "gone"), ("6", "loop", "loop")]
    records = [
        (seq, "INSERT", *ids, seq, at(0), key("p"), None, None, 1)
        for seq, *ids in shards
    ]
    assert rows(QUERIES["shard_lineage"](spark, dataset(change_records=records))) == [
        ("a", 1, "a", 0, 0, True),
        ("b", 2, "a", 1, 1, True),
        ("c", 1, "a", 2, 3, True),
        ("loop", 1, None, None, None, False),
        ("lost", 1, "lost", 0, 0, False),
    ]


def test_links_by_status_orders_links_by_image_path(spark, dataset):
    links = [
        ("a.md", "b", "UPDATED"),
        ("a.md", "B", "UPDATED"),
        ("a.md", "c", "READY_TO_UPDATE"),
    ]
    ledger = [
        (page, img, None, None, "", f"![]({img})", None, status)
        for page, img, status in links
    ]
    assert rows(QUERIES["links_by_status"](spark, dataset(link_ledger=ledger))) == [
        ("READY_TO_UPDATE", "a.md", 1, "c", "![](c)"),
        ("UPDATED", "a.md", 2, "B\nb", "![](B)\n![](b)"),
    ]
