"""Report function startup and read latency by memory size, and model the read latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from tablework.operators.ordering import collect_ordered_lists, collect_ordered_chunks
from tablework.session import materialize
from tablework.sources.csv_folders import publish_report, read_export

CONFIGURATION_KEY = ["experiment", "test_method", "memory_size", "item_size"]
SAMPLE_ORDER = ["recorded_at", "sample_id"]
SAMPLES_PER_PART = 10_000

# The measured item sizes in KB, the item shapes, and the access methods with their column suffixes.
ITEM_SIZES = (4, 64, 128, 256, 400)
SHAPES = ("FLAT", "NESTED")
METHODS = {"client": "C", "resource": "R"}

_MODEL_KEY_COLUMNS = ["test_method", "shape"]


def startup_report(samples: DataFrame) -> DataFrame:
    """Return the mean startup time per memory size, with one column per access method."""
    pivot_conditions = {method: f"test_method = '{method}'" for method in METHODS}
    return _pivot_means(samples.filter("experiment = 'startup'"), pivot_conditions)


def read_report(samples: DataFrame) -> DataFrame:
    """Return the mean read time per memory size, pivoted by item size, shape and method."""
    pivot_conditions = {
        f"{size}KB_{shape}_{suffix}": f"item_size = '{size}KB_{shape}' AND test_method = '{method}'"
        for size in ITEM_SIZES
        for shape in SHAPES
        for method, suffix in METHODS.items()
    }
    for shape in SHAPES:
        is_deserialize = (
            f"item_size = 'DESERIALIZED_{shape}' AND test_method = 'deserialize'"
        )
        pivot_conditions[f"DESERIALIZE_{shape}"] = is_deserialize
    return _pivot_means(samples.filter("experiment = 'read'"), pivot_conditions)


def publish(report_df: DataFrame, path: str) -> DataFrame:
    """Publish a report as a CSV file at ``path`` and read it back as a DataFrame."""
    publish_report(report_df, path)
    return read_export(report_df.sparkSession, path, report_df.schema).fillna(
        {"memorySize": ""}
    )


def _pivot_means(samples: DataFrame, pivot_conditions: Mapping[str, str]) -> DataFrame:
    """Pivot the exact mean times per memory size, truncated toward zero.

    ``pivot_conditions`` maps output columns to SQL predicates. Cells without samples are null.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in pivot_conditions.items()
    )
    labelled_df = samples.selectExpr(
        "memory_size AS memorySize",
        f"CASE {when_clauses} END AS cell",
        "time_in_millis",
    )
    mean = expr("sum(CAST(time_in_millis AS decimal(20,0))) DIV count(time_in_millis)")
    return (
        labelled_df.dropna()
        .groupBy("memorySize")
        .pivot("cell", list(pivot_conditions))
        .agg(mean)
    )


def collect_samples(samples: DataFrame) -> DataFrame:
    """Collect each configuration's timings into a ``values`` array, in recording order."""
    timed_df = samples.filter("time_in_millis IS NOT NULL")
    return collect_ordered_lists(
        timed_df, CONFIGURATION_KEY, SAMPLE_ORDER, col("time_in_millis")
    )


def collect_sample_chunks(
    samples: DataFrame, chunk_size: int = SAMPLES_PER_PART
) -> DataFrame:
    """Collect each configuration's ordered timings into numbered chunks to bound the array size."""
    timed_df = samples.filter("time_in_millis IS NOT NULL")
    return collect_ordered_chunks(
        timed_df, CONFIGURATION_KEY, SAMPLE_ORDER, col("time_in_millis"), chunk_size
    )


def fit_read_times(samples: DataFrame) -> DataFrame:
    """Fit a linear regression of read time on item KB per MB of memory, by method and shape.

    A function's CPU allocation scales with its memory, so read time tracks that ratio.
    ``intercept``, ``slope`` and ``rmse`` are null if all samples have the same ratio.
    """
    size_pattern = r"r'\A(\d{1,9})KB_(FLAT|NESTED)\z'"
    points_df = (
        samples.filter("experiment = 'read'")
        .filter(col("test_method").isin(*METHODS))
        .selectExpr(
            "test_method",
            f"regexp_extract(item_size, {size_pattern}, 2) AS shape",
            rf"""try_divide(
                try_cast(regexp_extract(item_size, {size_pattern}, 1) AS int),
                try_cast(regexp_extract(memory_size, r'\A\d{{1,9}}\z', 0) AS int)) AS x""",
            "double(time_in_millis) AS y",
        )
        .dropna()
    )
    models_df = points_df.groupBy(*_MODEL_KEY_COLUMNS).agg(
        count("*").alias("sample_count"),
        expr("IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
    )
    # Compute residuals in a second pass, as the one-pass formula suffers catastrophic cancellation
    # for a close fit. There are at most four models to broadcast.
    fitted_df = points_df.join(broadcast(materialize(models_df)), _MODEL_KEY_COLUMNS)
    rmse = expr("sqrt(mean(pow(y - intercept - slope * x, 2))) AS rmse")
    return fitted_df.groupBy(*models_df.columns).agg(rmse)


def predict_read_time(
    models_df: DataFrame, item_kb: float, memory_mb: float
) -> DataFrame:
    """Add each model's ``predicted_ms`` for the given item size and memory size."""
    ratio = item_kb / memory_mb
    return models_df.withColumn("predicted_ms", col("intercept") + col("slope") * ratio)
