"""List, read and write whole files in a folder tree, distributed across executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers
generate their own file names. A website needs every file, with its original name.
"""

import os
import posixpath
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, xxhash64

from tablework.session import (
    to_arrow_batch,
    arrow_schema,
    create_literal_df,
    get_task_count,
)
from tablework.sources.storage import StoragePath, resolve_arrow_filesystem
from tablework.staging import stage

_ENTRY_SCHEMA = "path string, size_bytes bigint, is_folder boolean"
_LISTING_LIMIT_GROWTH_FACTOR = 32
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path`` and ``size_bytes`` of each file under ``root`` without opening it.

    Each task traverses a limited number of subfolders and returns the unvisited ones. The first
    pass lists only the root. Each later pass repartitions the unvisited folders and raises the
    limit, so listing is parallel from the first level and deep trees need few passes.
    """
    walk = partial(_walk, StoragePath(spark, root).uri(), arrow_schema(_ENTRY_SCHEMA))
    folders_df = create_literal_df(spark, [("",)], "path string")
    allowance, listing_df = 0, None
    while True:
        entries_df = stage(
            folders_df.mapInArrow(partial(walk, allowance), _ENTRY_SCHEMA)
        )
        files_df = entries_df.where("NOT is_folder").drop("is_folder")
        listing_df = (
            files_df if listing_df is None else listing_df.unionByName(files_df)
        )
        folders_df = entries_df.where("is_folder").select("path")
        if folders_df.isEmpty():
            return listing_df
        folders_df = _repartition_by_path(folders_df)
        allowance = (allowance + 1) * _LISTING_LIMIT_GROWTH_FACTOR


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root``, with each file's contents in a binary ``body`` column.

    A file is opened only if its row passes the filters on ``path`` and the query uses ``body``.
    """
    uri = StoragePath(spark, root).uri()

    @pandas_udf("binary")
    def read_contents(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fs, base_path = resolve_arrow_filesystem(uri)
        for paths in batches:
            for chunk in batched(paths, _FILES_PER_BATCH):
                yield pd.Series(
                    [_read_bytes(fs, f"{base_path}/{path}") for path in chunk]
                )

    return _repartition_by_path(list_files(spark, root)).withColumn(
        "body", read_contents("path")
    )


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each ``body`` to its relative ``path`` under ``root`` and return the file count.

    Folders are created as needed. Task retries are idempotent.
    """
    destination = StoragePath(files_df.sparkSession, root)
    destination.make_folder()
    repartitioned_df = _repartition_by_path(files_df.select("path", "body"))
    counts_df = repartitioned_df.mapInArrow(
        partial(_write, destination.uri()), "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _repartition_by_path(df: DataFrame) -> DataFrame:
    return df.repartition(get_task_count(df.sparkSession), xxhash64("path"))


def _walk(
    uri: str, schema: pa.Schema, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_filesystem(uri)

    def iter_entries(folders: list[str]) -> Iterator[tuple]:
        queue = deque(folders)
        remaining_visits = allowance
        while queue:
            folder = queue.popleft()
            for name, size in _list_children(fs, f"{base_path}/{folder}"):
                if size is not None:
                    yield f"{folder}{name}", size, False
                elif remaining_visits:
                    remaining_visits -= 1
                    queue.append(f"{folder}{name}/")
                else:
                    yield f"{folder}{name}/", None, True

    for batch in batches:
        for entries in batched(
            iter_entries(batch["path"].to_pylist()), _ENTRIES_PER_BATCH
        ):
            yield to_arrow_batch(entries, schema)


def _list_children(
    fs: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each entry in ``folder``. The size is None for subfolders."""
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        entries = fs.get_file_info(arrow_fs.FileSelector(folder))
        yield from (
            (entry.base_name, entry.size if entry.is_file else None)
            for entry in entries
        )
        return
    # Mounted storage can be listed lazily, so memory use stays constant even for huge folders.
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            if entry.is_dir():
                yield entry.name.decode(), None
            elif entry.is_file():
                yield entry.name.decode(), entry.stat().st_size


def _read_bytes(fs: arrow_fs.FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_filesystem(uri)
    for batch in batches:
        paths = batch["path"].to_pylist()
        for path in paths:
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative file path: {path!r}")
        for folder in set(map(posixpath.dirname, paths)):
            fs.create_dir(f"{base_path}/{folder}")
        for path, body in zip(paths, batch["body"], strict=True):
            with fs.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                stream.write(body.as_buffer())
        yield pa.record_batch({"files": [len(paths)]})
