"""Staging and cleanup of intermediate results as Parquet files in the shared folder."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame

from tablework.session import get_shared_folder, with_settings
from tablework.sources.storage import ManagedFolder

_temporary_folders: ContextVar[list[ManagedFolder]] = ContextVar("temporary_stages")


def stage(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` to Parquet files that survive executor loss.

    A checkpoint inherits the planner's size estimate, whereas files have a known size. Use this
    in loops and after steps whose output is far larger than their input, so that later joins
    never broadcast based on a bad estimate. Session ``settings`` apply only to this computation.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "stage")
    _temporary_folders.get([]).append(folder)
    writer = (with_settings(rows, settings) if settings else rows).write
    writer.partitionBy(*partition_by).parquet(folder.path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete all data staged inside the ``with`` block when it exits."""
    folders: list[ManagedFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def staged_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to stage its result and delete its intermediate staged data."""

    @wraps(job)
    def wrapper(*args: P.args, **settings: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_stages():
            return caller_context.run(stage, job(*args, **settings))

    return wrapper
