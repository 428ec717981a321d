import math
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql.functions import isnull

from tablework.session import run_concurrently, get_shared_folder, new_work_folder
from tablework.sources import csv_folders, file_tree, versioned
from tablework.sources.keyed import KeyedTable
from tablework.sources.versioned import Batch, VersionedTable
from tablework.staging import stage, staged_result
from tests.helpers import to_multiset, rows, list_staged_folders, write_tree

PAIR_SCHEMA = "name string, value int"


def test_work_folder_is_under_configured_shared_folder(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "it's a table"), ["name"]
    ).create_if_missing(PAIR_SCHEMA)


def test_merge_upserts_and_deletes_rows(spark, frame, table):
    assert rows(table.read()) == []
    table.replace(frame(PAIR_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    table.merge(
        frame(PAIR_SCHEMA, [("b", None), ("c", 4), (None, 5)]),
        delete_when=isnull("value"),
    )
    assert rows(table.read()) == [(None, 5), ("a", 1), ("c", 4)]
    table.merge(frame(PAIR_SCHEMA, [("b", 6), ("c", 7)]))
    reopened_table = VersionedTable(spark, table.path)
    assert rows(reopened_table.read()) == [(None, 5), ("a", 1), ("b", 6), ("c", 7)]


def test_merge_is_idempotent_per_writer_and_batch(frame, table):
    for value, batch_id in enumerate(
        [Batch("x", 0), Batch("x", 0), Batch("y", 0), Batch("x", 1)]
    ):
        table.merge(frame(PAIR_SCHEMA, [(str(value), value)]), batch_id)
    assert rows(table.read(), "value") == [(0,), (2,), (3,)]


def test_failed_write_preserves_previous_version(spark, frame, table):
    table.replace(frame(PAIR_SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) name", "IF(id = 7, raise_error('x'), 1) value"
    )
    with pytest.raises(SparkRuntimeException):
        table.merge(failing_df, Batch("job"))
    assert rows(table.read()) == [("a", 1)]
    assert not table.has_applied(Batch("job"))


def test_cleanup_deletes_only_files_written_by_same_instance(spark, frame, tmp_path):
    source_path = tmp_path / "original"
    clone_path = tmp_path / "clone"
    frame(PAIR_SCHEMA, [("a", 0), ("z", 0)]).write.parquet(str(source_path))
    previous_instance = KeyedTable(spark, str(clone_path), ["name"]).create_if_missing(
        PAIR_SCHEMA, str(source_path)
    )
    (previous_write,) = previous_instance.version().writes

    table = KeyedTable(spark, str(clone_path))
    for value in range(2, 7):
        table.merge(frame(PAIR_SCHEMA, [("a", value)]))
    assert rows(table.compact().read()) == [("a", 6), ("z", 0)]
    assert len(table.version().writes) == 1
    assert f"{clone_path}/{previous_write}" in table.unused_folders()
    assert len(table.unused_folders()) == 2
    assert rows(spark.read.parquet(str(source_path))) == [("a", 0), ("z", 0)]
    assert rows(
        spark.read.parquet(f"{clone_path}/{previous_write}"), "name", "value"
    ) == [("a", 0), ("z", 0)]


def test_merge_rewrites_only_affected_buckets_and_bounds_storage(
    spark, frame, tmp_path
):
    names = [str(i) for i in range(200)]
    table = KeyedTable(spark, str(tmp_path), ["name"], buckets=8)
    initial_version = table.replace(
        frame(PAIR_SCHEMA, [(name, 0) for name in names])
    ).version()
    stale_df = table.read()
    for value in range(4):
        previous_df = table.read()
        table.merge(frame(PAIR_SCHEMA, [("7", value)]))
    assert len(set(initial_version.folders) - set(table.version().folders)) == 1
    assert len(list(tmp_path.glob("*/key_bucket=*"))) == 8 + 1
    assert dict(rows(table.read())) == dict.fromkeys(names, 0) | {"7": 3}
    assert rows(
        table.read(for_keys=frame(PAIR_SCHEMA, [("7", 1), ("gone", 1), (None, 1)]))
    ) == [("7", 3)]
    assert dict(rows(previous_df))["7"] == 2
    with pytest.raises(AnalysisException):
        stale_df.count()


def test_merge_rewrites_only_affected_partitions(spark, frame, tmp_path):
    schema = "day int, name string, value int"
    table = KeyedTable(spark, str(tmp_path), ["day", "name"], partition_by="day")
    table.replace(frame(schema, [(1, "a", 1), (2, "a", 2), (2, "b", 3), (3, "a", 4)]))
    unchanged_partition = table.version().folders[0]
    table.merge(
        frame(schema, [(2, "a", 5), (3, "a", None)]), delete_when=isnull("value")
    )
    expected = [(1, "a", 1), (2, "a", 5), (2, "b", 3)]
    assert (
        rows(table.read()) == rows(VersionedTable(spark, table.path).read()) == expected
    )
    assert (
        table.version().folders[0] == unchanged_partition
        and len(table.version().folders) == 2
    )


def test_staged_result_cleans_up_intermediate_data(spark):
    @staged_result
    def double_three_times(df):
        for _ in range(3):
            (df,) = run_concurrently(
                spark, partial(stage, df.selectExpr("2 * id AS id"))
            )
        return df

    folders_before = list_staged_folders(spark)
    assert rows(double_three_times(spark.range(2))) == [(0,), (8,)]
    assert len(list_staged_folders(spark) - folders_before) == 1


def test_appends_are_compacted_without_rewriting_compacted_data(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ADDITIONS_PER_PACK", 2)
    log_table = VersionedTable(spark, str(tmp_path))
    first_folders = []
    for batch_number in (0, 1, 1, 2, 3, 4):
        log_table.append(
            frame(PAIR_SCHEMA, [("a", batch_number)] * 2), Batch("job", batch_number)
        )
        first_folders.append(log_table.version().folders[0])
    assert rows(log_table.read(), "value") == [(i // 2,) for i in range(10)]
    assert len(log_table.version().folders) == 3
    assert len(set(first_folders[1:])) == 1


def test_partitioned_csv_export_round_trips(spark, frame, tmp_path):
    schema = "supplier string, name string, price double"
    edge_cases = [
        ("007", ' a;"b" ', 1e300),
        ("1.50", "line\nbreak\r\nand\rmore", math.nan),
        ("a/b#c%20 é", 'back\\slash\\"', -math.inf),
        (" Case ", "﻿#null", 0.1),
        (" case ", '"', None),
        (None, None, None),
        ("__HIVE_DEFAULT_PARTITION__", "not null", 1.0),
        ("__HIVE_DEFAULT_PARTITION___", "nor this", 1.0),
    ]
    root = str(tmp_path / "export")
    csv_folders.export_partitioned(
        frame(schema, [("old", "old", 1.0)]), root, "supplier"
    )
    csv_folders.export_partitioned(
        frame(schema, [*edge_cases, ("", "", 2.0)]), root, "supplier"
    )
    expected_df = frame(schema, [*edge_cases, (None, None, 2.0)])
    assert to_multiset(
        csv_folders.read_export(spark, root, schema, "supplier")
    ) == to_multiset(expected_df)
    (csv_file,) = Path(root, "supplier=007").glob("*.csv")
    assert csv_file.read_text().startswith('"name";"price"\n')


def test_export_refuses_to_overwrite_unrelated_files(frame, tmp_path):
    root = write_tree(tmp_path, {"notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        csv_folders.export_partitioned(frame(PAIR_SCHEMA, [("a", 1)]), root, "name")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_file_tree_preserves_hidden_files_empty_files_and_special_characters(
    spark, frame, tmp_path
):
    files = {
        "_index.md": b"",
        ".git/.keep": b"x",
        "a b/100% ü#?.gz": b"\xff",
        "c:d/[e]": b"yz",
    }
    files |= {f"wide/{i}/deep/er/file": b"1" for i in range(12)}
    root = str(tmp_path / "my site%41")
    assert (
        file_tree.write_files(frame("path string, body binary", files.items()), root)
        == 16
    )
    listing_df = file_tree.list_files(spark, root)
    assert rows(listing_df) == sorted((path, len(body)) for path, body in files.items())
    assert dict(rows(file_tree.read_files(spark, root), "path", "body")) == files


def test_file_listing_is_parallelized_across_top_level_directories(spark, tmp_path):
    root = write_tree(tmp_path, {f"{i}/inner/file": "" for i in range(40)})
    task_output_files = file_tree.list_files(spark, root).inputFiles()
    row_counts = [spark.read.parquet(path).count() for path in task_output_files]
    assert len(row_counts) > 4 and sorted(row_counts)[-2] < 20


def test_remote_and_local_filesystem_listings_match(tmp_path):
    root = write_tree(tmp_path, {"é.md": "abc", "empty": "", "a/b": ""})
    local_fs = fs.LocalFileSystem()
    expected = {"é.md": 3, "empty": 0, "a": None}
    assert dict(file_tree._list_children(local_fs, root)) == expected
    assert (
        dict(file_tree._list_children(fs.SubTreeFileSystem(root, local_fs), ""))
        == expected
    )


@pytest.mark.parametrize("path", ["../outside", "/absolute"])
def test_write_files_rejects_paths_outside_root(frame, tmp_path, path):
    with pytest.raises(PythonException, match="not a plain relative file path"):
        file_tree.write_files(
            frame("path string, body binary", [(path, b"")]), f"{tmp_path}/root"
        )


def test_staging_config_overrides_do_not_leak_to_other_jobs(spark):
    conf_key = "spark.sql.session.timeZone"
    original_tz = spark.conf.get(conf_key)
    timezone_df = spark.range(1).selectExpr("current_timezone() AS zone")
    staged_df = stage(timezone_df, settings={conf_key: "Asia/Tokyo"})
    assert rows(staged_df.union(timezone_df)) == [(original_tz,), ("Asia/Tokyo",)]
    assert (
        staged_df.sparkSession.conf.get(conf_key)
        == spark.active().conf.get(conf_key)
        == original_tz
    )
