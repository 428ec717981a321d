"""Generate large, deterministic test tables by sampling template rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, lower, lpad, pmod, when, xxhash64

from tablework.operators.ordering import with_global_row_number

_ROWS_PER_TASK = 5_000_000


def sample_rows(templates: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample ``count`` template rows uniformly with replacement, adding a zero-based ``row_id``.

    Sampling uses a hash of the seed and the row id, so the result is reproducible on any cluster.
    """
    spark = templates.sparkSession
    numbered = with_global_row_number(templates, templates.columns, "_template")
    num_templates = numbered.count()
    if not num_templates:
        raise ValueError("there are no template rows to draw from")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    row_ids = spark.range(0, count, numPartitions=num_partitions).toDF("row_id")
    sampled = row_ids.withColumn(
        "_template", uniform(seed, "template", 1, num_templates)
    )
    return sampled.join(numbered, "_template", "left").drop("_template")


def uniform(seed: int, name: str, low: int, high: int) -> Column:
    """Generate a uniform integer in ``[low, high]`` per ``row_id``, independently per ``name``."""
    return pmod(_seeded_row_hash(seed, name), lit(high - low + 1)) + low


def unique_hex_id(seed: int) -> Column:
    """Generate a 32-digit lowercase hex ID for each ``row_id``.

    IDs never collide, because xxHash64 is a bijection on 64-bit integers.
    """
    halves = (
        lpad(F.hex(_seeded_row_hash(seed, half)), 16, "0")
        for half in ("id_high", "id_low")
    )
    return lower(concat(*halves))


def sample_products(templates: DataFrame, count: int, seed: int) -> DataFrame:
    """Generate products from (template_key, category) rows; only even keys have a weight."""
    price_cents = uniform(seed, "price", 100, 1_000_000).cast("decimal(7,0)")
    has_weight = expr("template_key % 2 = 0")
    return sample_rows(templates, count, seed).select(
        "row_id",
        "template_key",
        "category",
        unique_hex_id(seed).alias("uuid"),
        (price_cents * expr("0.01")).cast("decimal(9,2)").alias("price"),
        uniform(seed, "quantity", 1, 10_000).cast("int").alias("quantity"),
        when(has_weight, uniform(seed, "weight", 1, 50)).cast("int").alias("weight"),
    )


def _seeded_row_hash(seed: int, name: str) -> Column:
    return xxhash64(lit(f"{seed}/{name}"), "row_id")
