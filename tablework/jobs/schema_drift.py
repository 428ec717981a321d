"""Detect and repair schema drift in CSV partitions whose column types differ from the table's.

CSV is untyped, so partition schemas are stored in a separate catalog table. A repair updates the
catalog entries of drifted partitions without rewriting any data files.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    try_element_at,
)

from tablework.functions.fields import typed_field_sql
from tablework.operators.skew import lookup_join
from tablework.session import materialize
from tablework.sources.csv_folders import read_with_file_headers
from tablework.sources.keyed import KeyedTable

# From narrowest to widest: each type accepts every value that the previous one accepts.
INFERRED_TYPES = ("bigint", "double", "string")


class CsvTable:
    """A table's current CSV files in ``<partition_by>=<value>`` directories, with their catalog.

    The catalog has one row per partition and column: ``position``, ``value_count``, the
    ``inferred_type`` of the values, and the ``column_type`` registered for the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        declared_types: Mapping[str, str],
        catalog_path: str,
        partition_by: str = "supplier",
    ):
        self.spark = spark
        self.location = location
        self.declared_types = declared_types
        self.partition_by = partition_by
        self.catalog = KeyedTable(spark, catalog_path, [partition_by, "column_name"])

    def crawl(self) -> None:
        """Infer every partition's column types from all its values and store them in the catalog.

        A column keeps its repaired type as long as its inferred type is unchanged.
        """
        entries = self._infer()
        join_keys = [self.partition_by, "column_name", "inferred_type"]
        if self.catalog.exists():
            existing_entries = self.catalog.read().select(*join_keys, "column_type")
            entries = entries.join(existing_entries, join_keys, "left")
            entries = entries.withColumn(
                "column_type", coalesce("column_type", "inferred_type")
            )
        else:
            entries = entries.withColumn("column_type", col("inferred_type"))
        self.catalog.replace(
            entries.select(*join_keys, "column_type", "position", "value_count")
        )

    def drift(self) -> DataFrame:
        """Return the catalog with each column's ``table_type`` and a ``drifts`` mismatch flag."""
        has_drift = expr("coalesce(column_type != table_type, false)")
        entries = self.catalog.read().withColumn("table_type", self._table_type())
        return entries.withColumn("drifts", has_drift)

    def repair(self) -> DataFrame:
        """Set drifted columns to the table's type, and return the partitions this run updated.

        Other partitions, columns not in the table schema and column order are unchanged.
        """
        if not self.catalog.exists():
            self.crawl()
        drifted = materialize(self.drift().filter("drifts"))
        if not drifted.isEmpty():
            self.catalog.merge(drifted.withColumn("column_type", col("table_type")))
        return drifted.select(self.partition_by).distinct()

    def read(self) -> DataFrame:
        """Read all rows, matching columns by header name and casting them to the declared types.

        A value that cannot be cast becomes null and is counted in ``failed_values``.
        ``partition_updated`` indicates whether a repair has changed the row's partition.
        """
        aliases = {
            name: f"_field_{index}" for index, name in enumerate(self.declared_types)
        }
        raw_df = self._lines.filter("NOT is_header").select(
            self.partition_by,
            *(_get_field_by_name(name).alias(aliases[name]) for name in aliases),
        )
        typed_df = raw_df.withColumns(
            {
                name: expr(typed_field_sql(aliases[name], data_type))
                for name, data_type in self.declared_types.items()
            }
        )
        failure_count_sql = " + ".join(
            f"int({aliases[name]} IS NOT NULL AND `{name}` IS NULL)" for name in aliases
        )
        df = typed_df.withColumn("failed_values", expr(failure_count_sql)).drop(
            *aliases.values()
        )
        repaired = self.catalog.read().filter("column_type != inferred_type")
        updated_partitions = repaired.select(
            self.partition_by, lit(True).alias("partition_updated")
        )
        flagged_df = lookup_join(df, updated_partitions.distinct(), [self.partition_by])
        return flagged_df.fillna({"partition_updated": False})

    def repair_report(self, df: DataFrame) -> DataFrame:
        """Count rows and cast failures per updated partition in the output of :meth:`read`."""
        by_partition = df.filter("partition_updated").groupBy(self.partition_by)
        failure_count = F.sum("failed_values").alias("failed_values")
        return by_partition.agg(count("*").alias("row_count"), failure_count)

    @cached_property
    def _lines(self) -> DataFrame:
        lines = read_with_file_headers(self.spark, self.location, self.partition_by)
        return lines.fillna({self.partition_by: ""})

    def _infer(self) -> DataFrame:
        exploded = self._lines.selectExpr(
            "*", "posexplode(names) AS (place, column_name)"
        )
        values = exploded.selectExpr(
            "*", "IF(is_header, NULL, get(fields, place)) AS value"
        )
        when_clauses = " ".join(
            f"WHEN {typed_field_sql('value', data_type)} IS NOT NULL THEN {type_index}"
            for type_index, data_type in enumerate(INFERRED_TYPES)
        )
        widest_type = get(
            lit(list(INFERRED_TYPES)), expr(f"max(CASE {when_clauses} END)")
        )
        return (
            values.filter("column_name IS NOT NULL")
            .groupBy(self.partition_by, "column_name")
            .agg(
                expr("min(place) + 1 AS position"),
                count("value").alias("value_count"),
                widest_type.alias("inferred_type"),
            )
        )

    def _table_type(self) -> Column:
        names, types = zip(*self.declared_types.items(), strict=True)
        type_map = map_from_arrays(lit(list(names)), lit(list(types)))
        return try_element_at(type_map, "column_name")


def _get_field_by_name(name: str) -> Column:
    return get("fields", array_position("names", name).cast("int") - 1)
