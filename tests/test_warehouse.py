from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql.functions import expr

from tablework.jobs import stored_sql, warehouse
from tablework.jobs.schema_drift import CsvTable
from tablework.plans.products.queries import product_catalog_crawl
from tablework.plans.warehouse.queries import stored_query_costs
from tablework.session import session_setting, get_shared_folder, generate_unique_name
from tablework.sources import csv_folders
from tablework.sources.versioned import VersionedTable
from tests.helpers import landing_lines, rows, write_tree

TABLE_SPECS = (warehouse.REGION, warehouse.ORDERS)

# Synthetic test data, including intentionally malformed lines.
TBL_FILES = {
    "region/a.tbl": '1| "North\\ |x|\n\n1| "North\\ |x|\n \n',
    "orders/a.tbl": "1|2|O| 1.005 |1995-06-19|p|c|0|note|extra|\n2|x||n/a|1995-02-30\n",
}


@pytest.fixture
def archive(frame):
    unrelated_lines = [
        ("warehouse/orders/notes.txt", 1, "9"),
        ("warehouse/other/a.tbl", 1, "9"),
    ]
    return frame("landing_lines", landing_lines(TBL_FILES) + unrelated_lines)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_ingest_keeps_malformed_lines_and_resumes_after_failure(spark, tmp_path):
    source = tmp_path / "text"
    target = tmp_path / "the target"
    database = generate_unique_name("db")
    write_tree(source, {"region/a.tbl": TBL_FILES["region/a.tbl"]})
    write_tree(target, {"orders/load_stopped/year=1/month=1/half.parquet": "cut"})
    with pytest.raises(FileNotFoundError):
        warehouse.ingest(spark, str(source), str(target), database, specs=TABLE_SPECS)
    region_mtimes = get_file_mtimes(target / "region")

    tables = warehouse.ingest(
        spark, write_tree(source, TBL_FILES), str(target), database, specs=TABLE_SPECS
    )
    assert get_file_mtimes(target / "region") == region_mtimes
    assert rows(tables["region"]) == [(None, None, None), *[(1, ' "North\\ ', "x")] * 2]
    summary = rows(warehouse.summarize_partitions(tables, TABLE_SPECS))
    assert summary == [
        ("orders", None, None, 1, 8, None),
        ("orders", 1995, 6, 1, 0, Decimal("1.01")),
        ("region", None, None, 3, 3, None),
    ]

    all_mtimes = get_file_mtimes(tmp_path)
    reregistered_tables = warehouse.ingest(
        spark, "nowhere", str(target), f"{database}2", specs=TABLE_SPECS
    )
    assert (
        rows(warehouse.summarize_partitions(reregistered_tables, TABLE_SPECS))
        == summary
    )
    assert get_file_mtimes(tmp_path) == all_mtimes
    assert len(get_file_mtimes(source)) == 2


@pytest.mark.parametrize("drop_raw", [True, False])
def test_drop_raw_controls_cleanup_of_raw_tables_and_staged_files(
    spark, archive, tmp_path, drop_raw
):
    shared_dir = Path(get_shared_folder(spark))
    database = generate_unique_name("db")
    folders_before = set(shared_dir.glob("region_text_*"))
    warehouse.ingest(
        spark, archive, str(tmp_path), database, drop_raw, [warehouse.REGION]
    )
    assert spark.catalog.tableExists(f"{database}.region_raw") != drop_raw
    assert (set(shared_dir.glob("region_text_*")) == folders_before) == drop_raw


def test_ingest_refuses_to_replace_managed_table_with_raw_table(spark, tmp_path):
    source = write_tree(tmp_path / "text", TBL_FILES)
    database = generate_unique_name("db")
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.region_raw")
    with pytest.raises(ValueError, match="managed"):
        warehouse.ingest(
            spark, source, str(tmp_path / "target"), database, specs=TABLE_SPECS[:1]
        )
    assert spark.table(f"{database}.region_raw").count() == 3


def test_field_quality_audit_reports_invalid_lines(spark, archive, tmp_path):
    counts = {
        row[1]: row[2:]
        for row in rows(warehouse.audit_field_quality(archive, str(tmp_path)))
    }
    assert len(counts) == 12
    assert counts["o_orderstatus"] == (2, 0, 1, 0, 1)
    assert counts["o_orderdate"] == (2, 0, 0, 1, 1)
    assert counts["o_comment"] == (2, 1, 0, 0, 1)
    violations_df = (
        VersionedTable(spark, str(tmp_path))
        .read()
        .filter("column_name = 'r_regionkey'")
    )
    violations = rows(violations_df, "finding", "file_path", "line_no", "line")
    assert violations == [("unreadable", "warehouse/region/a.tbl", 4, " ")]


def test_result_store_retrieves_results_by_id_and_records_failures(
    spark, archive, tmp_path
):
    database = generate_unique_name("db")
    results_dir = str(tmp_path / "it's here")
    warehouse.ingest(
        spark, archive, str(tmp_path / "db"), database, specs=[warehouse.ORDERS]
    )
    store = stored_sql.ResultStore(spark, results_dir)
    query = "SELECT o_orderdate AS x, o_totalprice AS x FROM orders WHERE year = :year"
    pruned_scan_id = store.run(query, database, {"year": 1995})
    full_scan_id = store.run("SELECT count(*), max(o_clerk) FROM orders", database)
    empty_result_id = store.run(
        "SELECT o_clerk FROM orders WHERE o_orderkey < 0", database
    )
    missing_table_id = store.run("SELECT * FROM nowhere", database)
    runtime_error_id = store.run(
        "SELECT int(raise_error(string(o_orderkey))) FROM orders", database
    )

    reopened_store = stored_sql.ResultStore(spark, results_dir)
    assert reopened_store.result(pruned_scan_id).collect() == [
        (date(1995, 6, 19), Decimal("1.01"))
    ]
    assert rows(reopened_store.result(full_scan_id)) == [(2, "c")]
    assert rows(reopened_store.result(empty_result_id)) == []
    assert (
        0
        < reopened_store.status(pruned_scan_id).bytes_scanned
        < reopened_store.status(full_scan_id).bytes_scanned
    )
    assert "nowhere" in reopened_store.status(missing_table_id).reason
    assert reopened_store.status(runtime_error_id).state == stored_sql.FAILED
    with pytest.raises(LookupError):
        reopened_store.result(runtime_error_id)
    assert spark.catalog.currentDatabase() == "default"


def test_bytes_scanned_reflects_column_and_row_group_pruning(
    spark, data_root, tmp_path
):
    dataset_path = data_root / "sf0.1"
    footer = parquet.read_metadata(dataset_path / "lineitem.parquet")
    column_chunks = [
        chunk
        for row_group in footer.to_dict()["row_groups"]
        for chunk in row_group["columns"]
    ]
    chunk_sizes = [
        (chunk["path_in_schema"], chunk["total_compressed_size"])
        for chunk in column_chunks
    ]
    expected_scans = {
        "all_columns": (footer.num_rows, sum(size for _, size in chunk_sizes)),
        "one_column": (
            footer.num_rows,
            sum(size for name, size in chunk_sizes if name == "l_discount"),
        ),
        "no_match": (0, 0),
    }
    costs = {
        row.query_name: row
        for row in stored_query_costs(spark, str(dataset_path)).collect()
    }
    for name, (row_count, min_bytes) in expected_scans.items():
        assert costs[name][2:5] == (stored_sql.SUCCEEDED, None, row_count)
        assert min_bytes <= costs[name].bytes_scanned <= 1.5 * min_bytes + 512 * 1024
    assert (costs["broken"].state, *costs["broken"][4:6]) == (
        stored_sql.FAILED,
        None,
        0,
    )
    assert "l_missing" in costs["broken"].reason
    assert rows(stored_sql.ResultStore(spark, str(tmp_path)).costs()) == []


PRODUCT_FILES = {
    "supplier=007/a.csv": 'name;price;weight\n"a;b";" 3 ";\n\nc;4\n',
    "supplier=007/b.csv": "finish;price\nmatt;5\n",
    "supplier=fine/a.csv": '"weight";"price";"name"\n1;2.5;""\n2;' + "9" * 20 + ";d\n",
    "supplier=empty/a.csv": "name;price\n",
    "supplier=words/a.csv": "price;weight\nask;12.5\nprice;weight\n",
}
DECLARED_COLUMN_TYPES = {"name": "string", "price": "double", "weight": "bigint"}


def test_partition_schema_drift_is_detected_and_repaired_once(spark, tmp_path):
    location = write_tree(tmp_path / "products", PRODUCT_FILES)
    table = CsvTable(spark, location, DECLARED_COLUMN_TYPES, str(tmp_path / "catalog"))
    table.crawl()
    columns = ["supplier", "column_name", "value_count", "inferred_type", "drifts"]
    assert rows(table.drift().filter("supplier != 'words'"), *columns) == [
        ("007", "finish", 1, "string", False),
        ("007", "name", 2, "string", False),
        ("007", "price", 3, "bigint", True),
        ("007", "weight", 0, None, False),
        ("empty", "name", 0, None, False),
        ("empty", "price", 0, None, False),
        ("fine", "name", 1, "string", False),
        ("fine", "price", 2, "double", False),
        ("fine", "weight", 2, "bigint", False),
    ]
    column_positions = rows(table.drift(), "supplier", "column_name", "position")

    assert rows(table.repair()) == [("007",), ("words",)]
    assert rows(table.read()) == [
        ("007", None, 5.0, None, 0, True),
        ("007", "a;b", 3.0, None, 0, True),
        ("007", "c", 4.0, None, 0, True),
        ("fine", None, 2.5, 1, 0, False),
        ("fine", "d", 1e20, 2, 0, False),
        *[("words", None, None, None, 2, True)] * 2,
    ]
    assert rows(table.repair_report(table.read())) == [("007", 3, 0), ("words", 2, 4)]
    assert (
        rows(table.drift(), "supplier", "column_name", "position") == column_positions
    )
    table.crawl()
    assert rows(table.repair()) == []


def test_csv_table_without_partitions_is_empty(spark, tmp_path):
    (tmp_path / "products").mkdir()
    table = CsvTable(
        spark,
        str(tmp_path / "products"),
        DECLARED_COLUMN_TYPES,
        str(tmp_path / "catalog"),
    )
    assert rows(table.repair()) == rows(table.read()) == []


def test_csv_header_applies_to_every_part_file_and_input_split(spark, frame, tmp_path):
    lines = [
        ("a%41:b", "f", 1, "price"),
        *(("a%41:b", "f", line_no, str(line_no)) for line_no in range(2, 200)),
    ]
    schema = "supplier string, file_path string, line_no bigint, line string"
    csv_folders.restore_csv_files(
        frame(schema, lines), str(tmp_path), "supplier", lines_per_file=80
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 3
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        parsed_df = csv_folders.read_with_file_headers(spark, str(tmp_path), "supplier")
    data_rows = rows(
        parsed_df.filter("NOT is_header"), "supplier", "names", expr("int(fields[0])")
    )
    assert data_rows == [("a%41:b", ["price"], line_no) for line_no in range(2, 200)]


def test_crawl_preserves_empty_and_special_supplier_partition_values(spark, dataset):
    suppliers = ["", "100% a+b", "__HIVE_DEFAULT_PARTITION__", "é"]
    lines = landing_lines(
        {f"supplier={name}/a.csv": "price\n1" for name in suppliers}, "products"
    )
    catalog_df = product_catalog_crawl(spark, dataset(landing_lines=lines))
    assert rows(catalog_df, "supplier", "value_count") == [
        (name, 1) for name in suppliers
    ]
