"""Spark session configuration and the shared folder for intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

CHARACTERS_PER_BATCH = 250_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint on every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch can exceed the default cache of 100 generated classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # At the default threshold of 10, a lookup can push only 400 keys down to Parquet's page index.
    IN_FILTER_THRESHOLD_SETTING: "250",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Jobs also run unchanged in any caller-provided session."""
    settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``settings`` without affecting concurrent jobs."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session, for an action that needs different settings."""
    session = clone_session(df.sparkSession, settings)
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when a job partitions its work explicitly."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which all executors can access and which survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session falls back to a
    temporary folder when that setting is missing.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="tablework-"))
    return (configured_path or sc.getCheckpointDir()).rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a folder name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert ``rows`` to an Arrow batch. Values must follow the field order of ``schema``."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_python_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Lazily convert Arrow ``columns`` to Python tuples, one row at a time.

    Python uses up to four bytes per character, so converting a whole batch can multiply its size.
    """
    return (tuple(value.as_py() for value in row) for row in zip(*columns, strict=True))


def iter_text_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` as Arrow batches, flushing once the text reaches ``CHARACTERS_PER_BATCH``."""
    buffer, char_count = [], 0
    for row in rows:
        buffer.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        if char_count >= CHARACTERS_PER_BATCH:
            yield to_arrow_batch(buffer, schema)
            buffer, char_count = [], 0
    if buffer:
        yield to_arrow_batch(buffer, schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics for the query planner."""
    batch = to_arrow_batch(rows, arrow_schema(schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
