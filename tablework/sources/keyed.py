"""Tables with one row per key, stored as native Spark bucketed and partitioned tables.

Rows are bucketed by key, with one partition per bucket. Each version is an external catalog table
whose partitions point to the folders where they were last written. As a result:

- small key lookups scan only the matching partitions and Parquet pages;
- joins on the key shuffle only the other side, never the table;
- writes replace only the affected partitions (copy-on-write), so reads need no merge step.

Changes that touch every bucket rewrite the whole table, though without shuffling it. Streams that
produce such batches should buffer them first, as the view counters do.
"""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, pmod, struct
from pyspark.sql.types import StructType

from tablework.operators.placement import (
    SMALL_PAGE_OPTIONS,
    repartition_for_write,
    build_pushdown_filter,
    distinct_keys,
)
from tablework.operators.skew import null_safe_join
from tablework.session import run_concurrently, get_shared_folder, get_task_count
from tablework.sources.partitioned import create_database, quote_path
from tablework.sources.versioned import (
    Batch,
    Version,
    VersionedTable,
    build_cast_expressions,
)
from tablework.staging import stage, temporary_stages

DATABASE = "tablework"
BUCKET_COLUMN = "key_bucket"


class KeyedTable(VersionedTable):
    """Writer for the keyed table at ``path``. Readers can open it as a :class:`VersionedTable`.

    ``keys`` uniquely identify a row, using null-safe equality. Each bucket is sorted by
    ``cluster_by``, which defaults to the keys. A full overwrite sets the bucket count to
    ``buckets``, by default one per shuffle partition. If ``partition_by`` is set, the table is
    partitioned by that column instead of bucketed; it must be a non-null date or integer key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        buckets: int | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(
            spark, path, [partition_by] if partition_by else [], cluster_by or keys
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self._buckets = buckets or min(get_task_count(spark), max_buckets)
        self._known = replace(self._known, keys=keys, buckets=self._buckets)
        self._superseded: Version | None = None
        self._entered: set[tuple[int, str]] = set()

    def create_if_missing(
        self, schema: StructType | str, clone_of: str | None = None
    ) -> Self:
        """Create the table if needed, empty or copied from Parquet with missing columns as null."""
        if clone_of and not self.exists():
            return self.replace(self.spark.read.schema(schema).parquet(clone_of))
        return super().create_if_missing(schema)

    def read(self, for_keys: DataFrame | None = None) -> DataFrame:
        """Read the latest version of the table as of this call.

        If ``for_keys`` is given, read only the rows whose key appears in it. Keys that contain a
        null never match.
        """
        keys = list(self.version().keys)
        if for_keys is None or not self._known.folders:
            return self._partitions(self._known.folders)
        keys_df = for_keys.select(keys).to(self._scan([]).select(keys).schema)
        partitions, key_filter = run_concurrently(
            self.spark,
            keys_df.dropna()
            .select(self._partition_of_row().cast("string"))
            .distinct()
            .collect,
            # Every bucket spans the full key range, so one is enough to assess page pruning.
            lambda: build_pushdown_filter(keys_df, self._scan(self._known.folders[:1])),
        )
        pruned_df = self._partitions(
            self._folders_of({value for (value,) in partitions})
        ).filter(key_filter)
        return pruned_df.join(self._bucketed(distinct_keys(keys_df)), keys, "left_semi")

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> Self:
        """Create or overwrite the table with ``rows``, which must be unique by key."""
        keys = self.version().keys
        if not keys:
            raise ValueError(f"the table at {self.path} has no keys")
        if not self.has_applied(batch):
            self._commit(
                rows.repartition(self._buckets, *keys), self._buckets, [], batch
            )
        return self

    @temporary_stages()
    def merge(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        delete_when: Column | None = None,
    ) -> Self:
        """Upsert ``rows`` (one per key), treating those that match ``delete_when`` as deletes."""
        version = self.version()
        keys = list(version.keys)
        if not keys or version.schema is None:
            raise ValueError(f"there is no table with keys at {self.path}")
        if self.has_applied(batch):
            return self
        is_deleted = (
            lit(False) if delete_when is None else coalesce(delete_when, lit(False))
        )
        flagged_df = rows.withColumn("_deleted", is_deleted)
        changes_df = stage(
            flagged_df.selectExpr(*build_cast_expressions(version.schema), "_deleted")
        )
        has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        by_partition = changes_df.groupBy(self._partition_of_row().cast("string"))
        affected_partitions = dict(by_partition.agg(bool_or(has_null_key)).collect())
        if not affected_partitions:
            self._publish(version, batch)
            self._retire_before(version)
            return self

        affected_folders = self._folders_of(affected_partitions)
        target_df = self._partitions(affected_folders)
        if any(affected_partitions.values()):
            # A null-safe join cannot use bucketing, so apply it only to keys that contain nulls.
            target_df = null_safe_join(
                target_df,
                changes_df.filter(has_null_key).select(keys),
                keys,
                "left_anti",
            )
        source_df = self._bucketed(changes_df.select(*keys, struct("*").alias("_new")))
        merged_df = target_df.join(source_df, keys, "full").filter(
            "_new._deleted IS NOT TRUE"
        )
        select_exprs = (
            f"IF(_new IS NULL, `{name}`, _new.`{name}`) `{name}`"
            for name in target_df.columns
        )
        unchanged_folders = set(version.folders) - set(affected_folders)
        self._commit(
            merged_df.selectExpr(*select_exprs),
            version.buckets,
            unchanged_folders,
            batch,
        )
        return self

    @property
    def _partition_column(self) -> str:
        return (*self._known.partition_by, BUCKET_COLUMN)[0]

    def _partition_of_row(self, buckets: int | None = None) -> Column:
        if self._known.partition_by:
            return col(self._partition_column)
        return pmod(F.hash(*self._known.keys), lit(buckets or self._known.buckets))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._known.buckets, *self._known.keys)

    def _folders_of(self, values: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self._known.folders
            if _parse_partition_value(folder) in values
        ]

    def _catalog_name(self, version_number: int) -> str:
        # A copy of the table's folder has the same table ID, so include a path hash in the name.
        path_hash = zlib.crc32(self._log.qualified().encode())
        return f"{DATABASE}.{self._known.table_id}_{path_hash:08x}_v{version_number}"

    def _partitions(self, folders: Collection[str]) -> DataFrame:
        """Scan ``folders`` through the catalog, Spark's only source of bucketing metadata."""
        if not folders:
            return self._scan([])
        version_number = self._known.number
        if unregistered := [
            folder
            for folder in folders
            if (version_number, folder) not in self._entered
        ]:
            self._enter(unregistered)
        values = ", ".join(f"'{_parse_partition_value(folder)}'" for folder in folders)
        partition_filter = f"string(`{self._partition_column}`) IN ({values})"
        table_df = self.spark.table(self._catalog_name(version_number))
        return table_df.filter(partition_filter).select(self._schema().names)

    def _enter(self, folders: Collection[str]) -> None:
        version = self._known
        partition_col = self._partition_column
        table_name = self._catalog_name(version.number)
        quoted_root = quote_path(self.spark, self.path)
        columns = [
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self._schema()
        ]
        layout = f"PARTITIONED BY (`{partition_col}`)"
        if not version.partition_by:
            columns.append(f"{BUCKET_COLUMN} int")
            layout += f" CLUSTERED BY ({_format_column_list(version.keys)})"
            layout += f" SORTED BY ({_format_column_list(version.cluster_by)}) INTO {version.buckets} BUCKETS"
        partition_specs = (
            f"PARTITION (`{partition_col}` = '{_parse_partition_value(folder)}') LOCATION {quoted_root[:-1]}/{folder}'"
            for folder in folders
        )
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({', '.join(columns)}) USING parquet {layout} "
            f"LOCATION {quoted_root}"
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        self._entered |= {(version.number, folder) for folder in folders}

    def _commit(
        self,
        rows: DataFrame,
        buckets: int,
        unchanged_folders: Collection[str],
        batch: Batch | None,
    ) -> None:
        """Write ``rows`` and publish a version with the new partitions and ``unchanged_folders``."""
        base_version = self._known
        partition_col = self._partition_column
        folder = self._new_folder()
        if base_version.partition_by:
            repartitioned_df = repartition_for_write(rows, [partition_col])
            writer = repartitioned_df.sortWithinPartitions(
                partition_col, *base_version.cluster_by
            ).write
        else:
            writer = rows.withColumn(
                BUCKET_COLUMN, self._partition_of_row(buckets)
            ).write
            writer = writer.bucketBy(buckets, *base_version.keys).sortBy(
                *base_version.cluster_by
            )
        table_name = self._catalog_name(base_version.number + 1)
        self._create_database()
        # A write that failed before publishing may have left a stale catalog entry.
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        writer = writer.partitionBy(partition_col).options(
            path=folder.qualified(), **SMALL_PAGE_OPTIONS
        )
        writer.saveAsTable(table_name, "parquet")

        new_folders = [
            f"{folder.name}/{child}" for child in folder.children() if "=" in child
        ]
        metadata = {
            "folders": sorted([*unchanged_folders, *new_folders]),
            "buckets": buckets,
        }
        self._publish(base_version, batch, schema=rows.schema.jsonValue(), **metadata)
        self._entered = {(self._known.number, partition) for partition in new_folders}
        self._retire_before(base_version)

    def _retire_before(self, retained_version: Version) -> None:
        """Unregister the version before ``retained_version``; delete this writer's stale folders."""
        expired_version, self._superseded = self._superseded, retained_version
        if expired_version is None:
            return
        self.spark.sql(
            f"DROP TABLE IF EXISTS {self._catalog_name(expired_version.number)}"
        )
        self._remove_own_folders(spare=retained_version)
        owned_folders = {folder.name: folder for folder in self._written}
        for folder in set(expired_version.folders) - set(retained_version.folders):
            parent_folder, _, partition = folder.partition("/")
            if parent_folder in owned_folders:
                owned_folders[parent_folder].remove_child(partition)

    def _create_database(self) -> None:
        create_database(
            self.spark, DATABASE, f"{get_shared_folder(self.spark)}/{DATABASE}.db"
        )


def open_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> VersionedTable:
    """Open the table at ``path`` for writing, as a :class:`KeyedTable` if it has keys."""
    table = VersionedTable(spark, path)
    return KeyedTable(spark, path, buckets=buckets) if table.version().keys else table


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
