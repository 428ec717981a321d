"""Parquet catalog tables that support partition-level overwrites."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.placement import repartition_for_write
from tablework.session import run_concurrently
from tablework.sources.storage import StoragePath
from tablework.staging import stage

Partition = tuple[int, ...]

_TRUNCATE_BATCH_SIZE = 16


def quote_identifier(name: str) -> str:
    """Quote a database or table name, optionally dot-qualified, for use in SQL."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name.split("."))


def quote_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a SQL string literal, fully qualified as the catalog requires."""
    path = StoragePath(spark, folder).qualified()
    return "'{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database in ``folder`` if it does not already exist in the catalog."""
    location = quote_path(spark, folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {location}"
    )


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the session catalog, optionally partitioned by integer columns."""

    spark: SparkSession
    name: str
    location: str
    columns: str
    partition_by: Sequence[str] = ()

    def create_if_missing(self) -> None:
        """Register the table if it is missing, recovering any partitions already in storage."""
        if self.spark.catalog.tableExists(self._sql_name):
            return
        partitioning = f"PARTITIONED BY ({', '.join(self.partition_by)})"
        location_exists = StoragePath(self.spark, self.location).exists()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({self.columns}) USING parquet "
            f"{partitioning if self.partition_by else ''} "
            f"LOCATION {quote_path(self.spark, self.location)}"
        )
        if self.partition_by and location_exists:
            self.spark.catalog.recoverPartitions(self._sql_name)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self._sql_name)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        return {
            tuple(int(part.partition("=")[2]) for part in row.partition.split("/"))
            for row in partition_rows
        }

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Overwrite ``partitions`` (all by default) with ``df``, leaving the others unchanged.

        Dynamic overwrite alone would leave stale rows in partitions with no new data, so those
        partitions are truncated concurrently. Both steps are safe to retry after an interruption.
        """
        self.create_if_missing()
        self._check_location()
        df = stage(df.to(self.read().schema))
        incoming = {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }
        existing = self.partitions()
        targets = existing | incoming if partitions is None else set(partitions)
        if incoming - targets:
            raise ValueError(
                f"rows outside the partitions to replace: {incoming - targets}"
            )

        if incoming:
            writer = repartition_for_write(df, self.partition_by).write.mode(
                "overwrite"
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partition_by).parquet(self.location)
        if incoming - existing:
            partition_specs = " ".join(map(self._partition_clause, incoming - existing))
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {partition_specs}"
            )
        empty_df = df.drop(*self.partition_by).limit(0)
        for batch in batched((targets & existing) - incoming, _TRUNCATE_BATCH_SIZE):
            run_concurrently(
                self.spark, *(partial(self._overwrite, p, empty_df) for p in batch)
            )
        self.spark.catalog.refreshTable(self._sql_name)

    @property
    def _sql_name(self) -> str:
        return quote_identifier(self.name)

    def _partition_clause(self, partition: Partition) -> str:
        spec = zip(self.partition_by, partition, strict=True)
        return "PARTITION ({})".format(
            ", ".join(f"{name} = {value:d}" for name, value in spec)
        )

    def _overwrite(self, partition: Partition, df: DataFrame) -> None:
        # Write by path: writes through the table share a temp folder and cannot run concurrently.
        spec = zip(self.partition_by, partition, strict=True)
        folders = (f"{name}={value:d}" for name, value in spec)
        df.write.parquet("/".join([self.location, *folders]), mode="overwrite")

    def _check_location(self) -> None:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._sql_name}").collect()
        actual = [row.data_type for row in metadata if row.col_name == "Location"][-1]
        if (
            len(
                {
                    StoragePath(self.spark, path).qualified()
                    for path in (actual, self.location)
                }
            )
            > 1
        ):
            raise ValueError(
                f"table {self.name} is stored at {actual}, not at {self.location}"
            )
