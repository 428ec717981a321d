"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
it never splits a window or a grouped aggregation. These operators handle all of those cases. The
choice of hot keys affects only how work is distributed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import NumericType, StringType, TimestampType

from tablework.session import create_literal_df, get_task_count
from tablework.staging import stage

HOT_KEY_SETTING = "spark.tablework.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_KEYS = 100_000

_SAMPLES_PER_HOT_KEY = 50
# Salts collide under hash partitioning, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, each with the salt count needed to distribute it evenly.

    ``hottest`` has at most ``BROADCAST_KEYS`` rows and is broadcast. ``every`` holds all hot keys
    and is set only when that limit is reached. It is shuffle-joined to the remaining rows, where
    no key accounts for more than 1/100,000 of the table.
    """

    keys: Sequence[str]
    hottest: DataFrame
    every: DataFrame | None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into regular-key rows and hot-key rows."""
        regular_df, hot_df = (
            self._join(rows, self.hottest, how) for how in ("anti", "semi")
        )
        if self.every is None:
            return regular_df, hot_df
        regular_df, overflow_df = (
            self._join(regular_df, self.every, how) for how in ("anti", "semi")
        )
        return regular_df, hot_df.unionByName(overflow_df)

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salts`` column with each key's salt count, which is 1 unless the key is hot."""
        joined_df = self._join(rows, self.hottest, "left")
        if self.every is not None:
            remaining_df = self._join(
                self._join(rows, self.hottest, "anti"), self.every, "left"
            )
            joined_df = joined_df.filter("_salts > 1").unionByName(remaining_df)
        return joined_df.withColumn("_salts", coalesce("_salts", lit(1))).drop(
            "_key_hash"
        )

    def _join(self, rows: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
        return rows.join(hashes, _key_hash(self.keys) == col("_key_hash"), how)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], tolerance: float = 1
) -> HotKeys | None:
    """Estimate the hot keys of ``rows`` from a small sample, or return None if there are none.

    ``tolerance`` scales the threshold. Raise it for operations that are expensive to split, and
    lower it for those whose cost is superlinear in a key's row count.
    """
    spark = rows.sparkSession
    threshold = max(get_hot_key_threshold(spark) * tolerance, 1)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        rows.sample(fraction, seed=0)
        .groupBy(_key_hash(keys).alias("_key_hash"))
        .count()
    )
    hot_counts = counts.filter(f"count > {threshold * fraction}")
    num_tasks_sql = (
        f"least(ceil(count / {threshold * fraction}D), {get_task_count(spark)})"
    )
    columns = ("_key_hash", f"int({num_tasks_sql}) * {_SALTS_PER_TASK} AS _salts")

    top_keys = (
        hot_counts.orderBy(desc("count")).selectExpr(*columns).take(BROADCAST_KEYS)
    )
    if not top_keys:
        return None
    all_hot_keys = (
        stage(hot_counts.selectExpr(*columns))
        if len(top_keys) == BROADCAST_KEYS
        else None
    )
    top_keys = create_literal_df(spark, top_keys, "_key_hash bigint, _salts int")
    return HotKeys(keys, broadcast(top_keys), all_hot_keys)


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], tolerance: float = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key and hot-key rows; the latter is None if no key is hot."""
    hot_keys = detect_hot_keys(rows, keys, tolerance)
    return hot_keys.split(rows) if hot_keys else (rows, None)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    Hot keys are salted, and only their lookup rows are replicated for each salt.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``strategy`` is a join hint,
    for cases where the planner would misestimate the size of ``lookup``.
    """
    return salted_join(rows, lookup, keys, detect_hot_keys(rows, keys), how, strategy)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "left",
    strategy: str | None = None,
) -> DataFrame:
    """Perform a :func:`lookup_join` using precomputed ``hot_keys`` for ``rows``."""
    if hot_keys:
        # Use a row hash instead of a random salt so that task retries are deterministic.
        salt = pmod(_row_hash(rows), "_salts")
        all_salts = expr("explode(sequence(0, _salts - 1))")
        rows = hot_keys.with_salts(rows).withColumn("_salt", salt).drop("_salts")
        lookup = (
            hot_keys.with_salts(lookup).withColumn("_salt", all_salts).drop("_salts")
        )
        keys = [*keys, "_salt"]
    joined_df = rows.join(
        lookup.hint(strategy) if strategy else lookup, list(keys), how
    )
    return joined_df.drop("_salt") if hot_keys else joined_df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal keys of different integer widths get the same hash.
    return expr(
        "xxhash64({})".format(", ".join(f"CAST(`{key}` AS STRING)" for key in keys))
    )


def _row_hash(rows: DataFrame) -> Column:
    scalar_types = (NumericType, StringType, TimestampType)
    columns = [
        field.name for field in rows.schema if isinstance(field.dataType, scalar_types)
    ]
    return F.hash(spark_partition_id(), *columns)
