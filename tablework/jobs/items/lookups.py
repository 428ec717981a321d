"""A keyed table and its index, written once and clustered by key for efficient lookups."""

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablework.jobs.items.index import (
    INDEX_COLUMNS,
    index_entries,
    index_key_columns,
    index_table,
)
from tablework.jobs.items.model import INDEX_KEYS, KEY, with_key
from tablework.jobs.items.reads import query_by_prefix
from tablework.operators.placement import filter_by_keys
from tablework.session import run_concurrently
from tablework.sources.versioned import VersionedTable
from tablework.staging import stage

OPS = ("get", "query", "query_prefix", "query_index")
LOOKUP_COLUMNS = ["op", "key_value", "sort_value"]


class LookupStore:
    """The item and index tables under ``folder``. Lookups read them without rebuilding."""

    def __init__(self, spark: SparkSession, folder: str):
        self.items = VersionedTable(spark, f"{folder}/items", cluster_by=KEY)
        self.index = index_table(spark, f"{folder}/index")

    def build(self, items: DataFrame, index_keys: Sequence[str] = INDEX_KEYS) -> Self:
        """Write ``items`` and their index on the two ``index_keys``, overwriting both tables."""
        run_concurrently(
            items.sparkSession,
            lambda: self.items.replace(items),
            lambda: self.index.replace(index_entries(items, index_keys)),
        )
        return self

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Left join each distinct lookup to the pk, sk and attrs of its matching items.

        ``get`` matches by primary key, ``query`` and ``query_prefix`` by pk and sk prefix, and
        ``query_index`` by index key. A small batch of lookups reads only the pages that can match.
        """
        lookups = stage(
            lookups.select(*LOOKUP_COLUMNS).filter(col("op").isin(*OPS)).distinct()
        )
        ops = [op for (op,) in lookups.select("op").distinct().collect()] or OPS[:1]
        matches = stage(
            reduce(DataFrame.union, (self._matches(op, lookups) for op in ops))
        )
        unmatched = lookups.join(
            matches.select(*LOOKUP_COLUMNS).distinct(), LOOKUP_COLUMNS, "left_anti"
        )
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def _matches(self, op: str, lookups: DataFrame) -> DataFrame:
        key_values = lookups.filter(col("op") == op).drop("op")
        if op in ("query", "query_prefix"):
            keys = ["pk", "prefix"]
            matches = query_by_prefix(self.items.read(), key_values.toDF(*keys))
        else:
            table, keys = (
                (self.items, KEY) if op == "get" else (self.index, INDEX_COLUMNS)
            )
            matches = filter_by_keys(table.read(), key_values.toDF(*keys), keys)
        return matches.select(lit(op), *keys, *KEY, "attrs").toDF(
            *LOOKUP_COLUMNS, *KEY, "attrs"
        )


def requests_to_lookups(
    requests: DataFrame, index_keys: Sequence[str] = INDEX_KEYS
) -> DataFrame:
    """Convert read requests to lookups, dropping those whose keys are missing or not tagged S."""
    index_pk, index_sk = index_key_columns("item_key", index_keys)
    uses_index = col("op") == "query_index"
    sort_value = when(uses_index, index_sk).when(col("op") == "query", "")
    reads = with_key(requests.filter(col("op").isin(*OPS))).select(
        "op",
        when(uses_index, index_pk).otherwise(col("pk")),
        sort_value.otherwise(col("sk")),
    )
    return reads.toDF(*LOOKUP_COLUMNS).dropna()
