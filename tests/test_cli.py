import json
import re

import pytest

from tablework import cli
from tablework.session import generate_unique_name
from tablework.sources.versioned import VersionedTable
from tests.helpers import at, key, n, rows, write_rows, write_tree


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_named_query_writes_parquet_output(run, spark, data_root, tmp_path):
    assert "preview_rows" in run("queries")
    run("query", "preview_rows", data_root / "sf0.001", "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    with pytest.raises(SystemExit, match="choose from"):
        run("query", "unknown", data_root)


def test_queries_loaded_sales_and_fetches_result_by_execution_id(
    run, data_root, tmp_path
):
    daily_table = generate_unique_name("daily")
    monthly_table = generate_unique_name("monthly")
    dataset_dir = data_root / "sf0.001"
    run(
        "load-days",
        dataset_dir,
        daily_table,
        tmp_path / "daily",
        "1995-06-01",
        "--last",
        "1995-06-30",
    )
    run("load-month", dataset_dir, monthly_table, tmp_path / "monthly", "1995-06-19")
    totals_match_sql = " = ".join(
        f"(SELECT sum(total_revenue) FROM {table})"
        for table in (daily_table, monthly_table)
    )
    status = run(
        "run-sql",
        f"SELECT {totals_match_sql} AS agree",
        "default",
        tmp_path / "results",
    )
    execution_id = re.search(r"execution_id='(\w+)'", status)[1]
    assert "true" in run("sql-result", tmp_path / "results", execution_id)
    with pytest.raises(SystemExit, match="nowhere"):
        run("run-sql", "SELECT * FROM nowhere", "default", tmp_path / "results")


def test_alt_text_pipeline_end_to_end(run, tmp_path):
    files = {"posts/a.md": "![old](i.png)\n![](no.png)", "img/i.png": "i"}
    common_args = write_tree(tmp_path / "site", files), tmp_path / "ledger"
    options = "--articles", "posts"
    broken_links = run(
        "discover-links",
        *common_args,
        *options,
        "--assets",
        "img",
        "--include-described",
    )
    assert "no.png" in broken_links
    run(
        "describe-images",
        *common_args,
        "tablework.plans.stand_ins:image_model",
        *options,
    )
    run("rewrite-articles", *common_args, *options)
    assert (tmp_path / "site/posts/a.md").read_text().startswith("![Image ")


def test_commands_share_a_keyed_table(run, spark, tmp_path):
    table_path = tmp_path / "items"
    put_request = (
        1,
        at(0),
        "put",
        key("CLIENT#1", "TX#1"),
        {"total": n(3), "ttl": n(5)},
    )
    requests = write_rows(tmp_path / "requests.parquet", "item_requests", [put_request])
    run("write-items", table_path, requests, tmp_path / "rejected", "monday")
    assert "applied before" in run(
        "write-items", table_path, requests, tmp_path / "rejected", "monday"
    )
    assert "3.00" in run("client-totals", table_path, "--clients", "1")
    assert "1 items expired" in run("expire-items", table_path, 6)
    write_rows(tmp_path / "inbox/0.parquet", "page_views", [("a", "t", "c", at(0))] * 2)
    run("count-views", tmp_path / "inbox", tmp_path / "job", table_path, "--no-unique")
    assert str(table_path) in run("compact", table_path)
    run("compact", table_path, "--buckets", 11)
    assert VersionedTable(spark, str(table_path)).version().buckets == 11
    assert 'views -> {"N":"2"}' in run("preview", table_path, "--rows", 5)
    assert rows(VersionedTable(spark, str(table_path)).read(), "sk") == [
        ("STATISTICS",),
        ("SUMMARY",),
    ]


def test_report_and_listing_commands(run, data_root, tmp_path):
    dataset_dir = data_root / "sf0.001"
    run("timing-report", "startup", dataset_dir, tmp_path / "startup.csv")
    assert (
        (tmp_path / "startup.csv")
        .read_text()
        .startswith("memorySize;client;resource\n")
    )
    assert "content/" in run("list-folder", dataset_dir, "site-source")
    location = write_tree(tmp_path / "products", {"supplier=whole/a.csv": "price\n1\n"})
    column_types = json.dumps({"price": "double"})
    assert "whole" in run(
        "repair-partitions", location, column_types, tmp_path / "catalog"
    )
