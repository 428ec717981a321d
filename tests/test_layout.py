import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyarrow import parquet

from tablework.jobs import layout, sample_data
from tablework.plans.layout import queries
from tablework.session import session_setting
from tablework.sources import parquet_files
from tests.helpers import DAY, at, in_order, get_executed_plan, rows

COLUMNS = ("category", "timestamp", "number")
UNTIL = ("timestamp", "<=", at(2 * DAY))
SCANS = {
    "all": [],
    "equals": [("category", "==", "blue")],
    "in_list": [("category", "in", ["red", "gray"])],
    "at_most": [("number", "<=", Decimal("8.24"))],
    "until": [UNTIL],
    "both": [UNTIL, ("category", "==", "blue")],
    "none": [("category", "==", "Blue")],
}
TEMPLATES = [
    ("blue", at(0), Decimal("3.33")),
    ("blue", at(DAY), Decimal("7.00")),
    ("gray", at(2 * DAY), Decimal("8.25")),
    ("gray", at(3 * DAY), Decimal("7.30")),
    ("red", at(4 * DAY), Decimal("20000.65")),
    ("blue", at(5 * DAY), Decimal("3000000.00")),
    (None, None, None),
]
MATCHING_TEMPLATES = dict(zip(SCANS, (7, 3, 3, 3, 3, 2, 0), strict=True))


@pytest.fixture
def layouts(frame, tmp_path):
    df = frame(
        "category string, timestamp timestamp, number decimal(9,2)", TEMPLATES * 1000
    )
    padding = "concat_ws('', transform(sequence(1, 20), _ -> uuid())) AS padding"
    df = df.selectExpr("*", padding).coalesce(1)
    paths = {name: str(tmp_path / name) for name in ("sorted", "unsorted")}
    parquet_files.write_clustered(df, paths["sorted"], COLUMNS, rows_per_group=1000)
    parquet_files.write_clustered(df, paths["unsorted"], rows_per_group=1000)
    return paths


def test_sorted_layout_prunes_all_non_matching_row_groups(spark, layouts):
    for name, predicates in SCANS.items():
        scan_df = layout.scan(
            spark.read.parquet(layouts["sorted"]), predicates, COLUMNS
        )
        match_count = len(scan_df.collect())
        scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_read = scan_node.metrics().apply("numOutputRows").value()
        assert match_count == rows_read == 1000 * MATCHING_TEMPLATES[name]
        assert "padding" not in get_executed_plan(scan_df)


def test_sorted_layout_reduces_scan_cost_and_returns_same_rows(spark, layouts):
    report = layout.compare_scan_costs(spark, layouts, SCANS, COLUMNS).collect()
    costs = {(row.layout, row.scan): row for row in report}
    assert len(costs) == 14 and all(row.same_rows for row in report)
    for name, template_count in MATCHING_TEMPLATES.items():
        assert costs["sorted", name].rows_read == 1000 * template_count
        assert costs["unsorted", name].row_count == 1000 * template_count
    assert costs["sorted", "both"].bytes_read < costs["sorted", "all"].bytes_read
    assert (
        costs["unsorted", "both"].rows_read
        == costs["unsorted", "all"].rows_read
        == 7000
    )
    file_bytes = sum(
        file.stat().st_size for file in Path(layouts["unsorted"]).glob("*.parquet")
    )
    assert 0 < costs["unsorted", "all"].bytes_read < file_bytes / 2

    layout_dfs = map(spark.read.parquet, layouts.values())
    summaries = [rows(layout.summarize_scans(df, SCANS)) for df in layout_dfs]
    assert summaries[0] == summaries[1]
    assert ("none", 0, 0, None, None, None) in summaries[0]


def test_scan_costs_report_full_scan_when_pushdown_is_disabled(spark, layouts):
    with session_setting(spark, "spark.sql.parquet.filterPushdown", "false"):
        report_df = layout.compare_scan_costs(
            spark, layouts, {"both": SCANS["both"]}, COLUMNS
        )
    assert rows(report_df, "rows_read", "row_count") == [(7000, 2000)] * 2


def test_row_group_stats_match_actual_min_and_max(spark, layouts, dataset):
    stats = parquet_files.row_group_stats(spark, layouts["sorted"]).collect()
    assert sum(row.row_count for row in stats) == 4 * 7000
    for row in (row for row in stats if row.column_name in ("category", "number")):
        file = parquet.ParquetFile(f"{layouts['sorted']}/{row.file_name}")
        values = (
            file.read_row_group(row.row_group)[row.column_name].drop_null().to_pylist()
        )
        bounds = (str(min(values)), str(max(values))) if values else (None, None)
        assert (row.min_value, row.max_value) == bounds

    dataset_path = dataset(page_views=[("é", None, "", at(0)), ("a", None, "", at(1))])
    stats_df = queries.row_group_stats(spark, dataset_path)
    assert rows(stats_df, "column_name", "file_name", "min_value", "max_value") == [
        ("arrived_at", "page_views.parquet", "1709251200000000", "1709251201000000"),
        ("client_id", "page_views.parquet", "", ""),
        ("url", "page_views.parquet", "a", "é"),
        ("view_time", "page_views.parquet", None, None),
    ]


def test_global_sort_orders_nulls_last_and_nan_after_numbers(spark, dataset):
    noon = datetime(2024, 1, 1, 12)
    sort_keys = [
        ("Z", noon, 1.0),
        ("a", noon, math.inf),
        ("a", noon, math.nan),
        ("a", noon, None),
    ]
    sort_keys += [("a", None, 0.0), ("é", noon, 0.0), (None, noon, 0.0)]
    ranked = enumerate(sort_keys, start=1)
    events = [
        (-rank, ts, 0, event_type, value, "")
        for rank, (event_type, ts, value) in ranked
    ]
    sorted_df = queries.sort_events(spark, dataset(events=events[::-1]))
    assert rows(sorted_df, "position", "event_id") == [
        (rank, -rank) for rank in range(1, 8)
    ]


def test_preview_returns_source_rows_without_full_scan(spark, dataset):
    views = [("a", None, "c", at(0)), (None, "t", None, at(1))]
    (row,) = in_order(queries.preview_rows(spark, dataset(page_views=views)))
    assert row in views
    numbers_df = spark.range(0, 40, numPartitions=4)
    fails_after_first_partition_df = numbers_df.selectExpr(
        "IF(id < 10, id, raise_error('read')) AS id"
    )
    assert len(layout.preview(fails_after_first_partition_df, ["id"], 3).collect()) == 3
    assert layout.preview(numbers_df, count=99).count() == 40


def test_generated_rows_are_uniform_unique_and_deterministic(frame, monkeypatch):
    count = 20_000
    templates = [(0, "a"), (1, None), (2, "c"), (-3, "c")]
    schema = "template_key int, category string"
    generated = rows(
        sample_data.sample_products(frame(schema, templates), count, seed=42)
    )
    row_ids, keys, _, ids, prices, quantities, weights = zip(*generated, strict=True)

    assert row_ids == tuple(range(count))
    assert len(set(ids)) == count and all(
        f"{int(hex_id, 16):032x}" == hex_id for hex_id in ids
    )
    frequencies = Counter(row[1:3] for row in generated)
    assert all(
        abs(frequencies[row] - count / 4) < 6 * math.sqrt(count / 4)
        for row in templates
    )
    for values in (prices, quantities):
        assert min(values) >= 1 and max(values) <= 10_000
        assert abs(float(sum(values)) / count - 5000.5) < 18_000 / math.sqrt(count)
    assert set(weights) == {None, *range(1, 51)}
    assert [weight is None for weight in weights] == [key % 2 == 1 for key in keys]

    monkeypatch.setattr(sample_data, "_ROWS_PER_TASK", 1500)
    regenerated_df = sample_data.sample_products(
        frame(schema, templates[::-1]), count, seed=42
    )
    assert rows(regenerated_df) == generated
