"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new folder and is committed by a small, numbered JSON manifest listing the
table's folders. Readers therefore never see a partial write, and an interrupted job leaves the
previous version readable. A table supports only one writer at a time.
"""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablework.operators.placement import SMALL_PAGE_OPTIONS, repartition_for_write
from tablework.session import generate_unique_name
from tablework.sources.storage import ManagedFolder, StoragePath

ADDITIONS_PER_PACK = 32


@dataclass(frozen=True)
class Batch:
    """An idempotency key that lets a table skip a repeated write. Numbers increase per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """The manifest of a committed table version.

    The last ``additions`` folders are not yet compacted. ``keys`` and ``buckets`` apply to
    a :class:`tablework.sources.keyed.KeyedTable`.
    """

    table_id: str
    partition_by: Sequence[str]
    cluster_by: Sequence[str]
    keys: Sequence[str] = ()
    buckets: int = 0
    number: int = 0
    schema: Mapping | None = None
    folders: Sequence[str] = ()
    additions: int = 0
    applied: Mapping[str, int] = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        """The table's top-level folders that contain data for this version."""
        return {folder.partition("/")[0] for folder in self.folders}


class VersionedTable:
    """A versioned table at ``path``. The layout arguments apply only when it is first created.

    ``partition_by`` sets the partition folders. ``cluster_by`` sorts the rows and keeps Parquet
    pages small, so that a lookup on those columns reads only a few hundred rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._known = Version(generate_unique_name("table"), partition_by, cluster_by)
        self._log = StoragePath(spark, f"{path}/_versions")
        self._written: list[ManagedFolder] = []

    def version(self) -> Version:
        """Return the latest version, whose number is 0 if the table does not exist yet."""
        latest_number = self._known.number or self._log.count_children("*.json")
        while self._log_entry(latest_number + 1).exists():
            latest_number += 1
        if latest_number != self._known.number:
            self._known = Version(
                **json.loads(self._log_entry(latest_number).read_text())
            )
        return self._known

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return (
            batch is not None
            and self.version().applied.get(batch.writer, -1) >= batch.number
        )

    def create_if_missing(
        self, schema: StructType | str, clone_of: str | None = None
    ) -> Self:
        """Create the table if missing, either empty or as a shallow clone of Parquet data.

        A clone references the source files until it is overwritten, and never modifies them.
        Columns missing from the source are read as null.
        """
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            folders = (
                [StoragePath(self.spark, clone_of).qualified()] if clone_of else []
            )
            self._publish(self._known, None, schema=schema.jsonValue(), folders=folders)
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version."""
        return self._scan(self.version().folders)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> Self:
        """Overwrite the table with ``rows``, creating it if necessary.

        The previous version stays readable. Older folders are deleted only if this instance
        wrote them, which bounds the storage used by a long-running stream.
        """
        version = self._without_keys()
        if not self.has_applied(batch):
            if version.cluster_by:
                rows = rows.repartitionByRange(*version.cluster_by)
            updates = {"folders": [self._write(rows)], "additions": 0}
            self._publish(version, batch, schema=rows.schema.jsonValue(), **updates)
            self._remove_own_folders(spare=version)
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> Self:
        """Append ``rows``, creating the table if necessary.

        Recent appends are periodically compacted into one folder, so each row is rewritten only
        once and a long-running stream leaves few small files.
        """
        version = self._without_keys()
        if self.has_applied(batch):
            return self
        schema = version.schema or rows.schema.jsonValue()
        append_count = version.additions + 1
        folders = [
            *version.folders,
            self._write(rows.selectExpr(*build_cast_expressions(schema))),
        ]
        self._publish(
            version, batch, schema=schema, folders=folders, additions=append_count
        )
        if append_count >= ADDITIONS_PER_PACK:
            self._pack_additions()
        return self

    def compact(self) -> Self:
        """Rewrite all data into a single folder owned by the table."""
        return self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List folders from older versions and uncommitted writes, for retention cleanup."""
        names = (
            set(StoragePath(self.spark, self.path).children()) - self.version().writes
        )
        return [
            f"{self.path}/{name}" for name in sorted(names) if not name.startswith("_")
        ]

    def _without_keys(self) -> Version:
        if self.version().keys:
            raise ValueError(
                f"the table at {self.path} has keys; merge into it as a KeyedTable"
            )
        return self._known

    def _schema(self) -> StructType:
        if self._known.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(self._known.schema)

    def _pack_additions(self) -> None:
        version = self._known
        compacted = self._write(
            self._scan(version.folders[-version.additions :]).hint("rebalance")
        )
        folders = [*version.folders[: -version.additions], compacted]
        self._publish(version, None, folders=folders, additions=0)
        self._remove_own_folders(spare=version)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [name if ":/" in name else f"{self.path}/{name}" for name in folders]
        schema = self._schema()
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        if not self._known.partition_by:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one base path per read.
        by_root = groupby(paths, posixpath.dirname if self._known.keys else None)
        dfs = (
            reader.option("basePath", root).parquet(*group) for root, group in by_root
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _new_folder(self) -> ManagedFolder:
        self._written.append(
            ManagedFolder(self.spark, self.path, f"v{self._known.number + 1:08d}")
        )
        return self._written[-1]

    def _write(self, rows: DataFrame) -> str:
        version, folder = self._known, self._new_folder()
        if version.partition_by:
            rows = repartition_for_write(rows, version.partition_by)
        if version.cluster_by:
            rows = rows.sortWithinPartitions(*version.partition_by, *version.cluster_by)
        writer = rows.write.options(
            **(SMALL_PAGE_OPTIONS if version.cluster_by else {})
        )
        writer.partitionBy(*version.partition_by).parquet(folder.path)
        return folder.name

    def _remove_own_folders(self, spare: Version) -> None:
        referenced = spare.writes | self._known.writes
        for folder in self._written:
            if folder.name not in referenced:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced
        ]

    def _publish(self, previous: Version, batch: Batch | None, **updates) -> None:
        applied = {
            **previous.applied,
            **({batch.writer: batch.number} if batch else {}),
        }
        version = replace(
            previous, number=previous.number + 1, applied=applied, **updates
        )
        self._log_entry(version.number).create_with_text(json.dumps(asdict(version)))
        self._known = version

    def _log_entry(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_versions/{number:08d}.json")


def build_cast_expressions(schema: Mapping) -> list[str]:
    """Build SQL expressions that select and cast columns to match a stored schema."""
    return [
        f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in StructType.fromJson(schema)
    ]
