"""Validate the primary and foreign keys of related tables before they are joined."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, map_from_arrays

from tablework.session import create_literal_df
from tablework.sources.versioned import VersionedTable
from tablework.staging import stage, staged_result

Checks = Mapping[str, Mapping[str, Sequence[str]]]
"""Maps each table and target table to the integer columns that reference the target's key. The
entry whose target is the table itself defines its primary key."""

# The primary and foreign keys of the TPC-H schema.
WAREHOUSE_KEYS: Checks = {
    "region": {"region": ["r_regionkey"]},
    "nation": {"nation": ["n_nationkey"], "region": ["n_regionkey"]},
    "customer": {"customer": ["c_custkey"], "nation": ["c_nationkey"]},
    "supplier": {"supplier": ["s_suppkey"], "nation": ["s_nationkey"]},
    "part": {"part": ["p_partkey"]},
    "partsupp": {
        "partsupp": ["ps_partkey", "ps_suppkey"],
        "part": ["ps_partkey"],
        "supplier": ["ps_suppkey"],
    },
    "orders": {"orders": ["o_orderkey"], "customer": ["o_custkey"]},
    "lineitem": {
        "lineitem": ["l_orderkey", "l_linenumber"],
        "orders": ["l_orderkey"],
        "partsupp": ["l_partkey", "l_suppkey"],
    },
}

_CHECK_KEY = ["table_name", "target"]


@staged_result
def audit_keys(
    tables: Mapping[str, DataFrame], offences_path: str, checks: Checks = WAREHOUSE_KEYS
) -> DataFrame:
    """Return counts of total rows, null-key rows, and violating rows and keys for each check.

    A violation is a duplicate ``primary`` key or a ``foreign`` key missing from its target table.
    Violations are written to ``offences_path`` with their row counts. Each table is read once and
    aggregated by key before the only join, so hot keys and duplicate target rows cause no fan-out.
    """

    def extract_keys(table_name: str) -> DataFrame:
        keys = (
            array(*columns).cast("array<bigint>")
            for columns in checks[table_name].values()
        )
        keys_by_target = explode(
            map_from_arrays(lit(list(checks[table_name])), array(*keys))
        )
        return (
            tables[table_name]
            .select(lit(table_name), keys_by_target)
            .toDF(*_CHECK_KEY, "key")
        )

    key_or_null = expr("IF(exists(key, part -> part IS NULL), NULL, key) AS key")
    keys = reduce(DataFrame.union, map(extract_keys, checks))
    counts = stage(
        keys.groupBy(*_CHECK_KEY, key_or_null).agg(count("*").alias("row_count"))
    )

    primary_keys = counts.filter("key IS NOT NULL AND table_name = target")
    foreign_keys = counts.filter("key IS NOT NULL AND table_name != target")
    orphan_keys = foreign_keys.join(primary_keys, ["target", "key"], "left_anti")
    violations = VersionedTable(counts.sparkSession, offences_path)
    violations.replace(primary_keys.filter("row_count > 1").unionByName(orphan_keys))

    all_checks = [
        (name, target) for name, targets in checks.items() for target in targets
    ]
    metric_dfs = (
        create_literal_df(
            counts.sparkSession, all_checks, "table_name string, target string"
        ),
        counts.selectExpr(
            *_CHECK_KEY, "row_count", "IF(key IS NULL, row_count, 0) AS null_keys"
        ),
        violations.read().selectExpr(
            *_CHECK_KEY, "row_count AS bad_rows", "1L AS bad_keys"
        ),
    )
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    kind = expr("IF(table_name = target, 'primary', 'foreign') AS kind")
    totals = (
        F.sum(name).alias(name) for name in metrics.columns if name not in _CHECK_KEY
    )
    return metrics.fillna(0).groupBy("table_name", kind, "target").agg(*totals)
