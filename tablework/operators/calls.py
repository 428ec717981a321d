"""Calling a remote service once per row, many calls at a time."""

import asyncio
import inspect
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablework.session import to_arrow_batch, arrow_schema, get_task_count
from tablework.sources.storage import resolve_arrow_filesystem

DEFAULT_CONCURRENCY = 64
CALLS_PER_FLUSH = 200


class TransientError(Exception):
    """Raised by a call whose failure may pass, so that it is worth making again.

    Any exception with a true ``transient`` attribute counts, so a call need not import this one.
    """

    transient = True


@dataclass(frozen=True)
class Journal:
    """A folder to which each task adds a Parquet file after every ``calls_per_save`` calls."""

    uri: str
    calls_per_save: int = CALLS_PER_FLUSH

    def saved_by_this_task(self, columns: Sequence[str]) -> set[tuple]:
        """The values of ``columns`` in what earlier attempts of the running task have saved."""
        files, folder = self._task_folder()
        listed = files.get_file_info(arrow_fs.FileSelector(folder))
        paths = (entry.path for entry in listed if entry.extension == "parquet")
        tables = (
            parquet.read_table(path, columns=columns, filesystem=files)
            for path in paths
        )
        return {row for table in tables for row in _iter_rows(table)}

    def save(self, outcomes: pa.RecordBatch) -> None:
        """Add a file, which readers see only once it is complete."""
        (files, folder), name = self._task_folder(), uuid.uuid4().hex
        parquet.write_table(pa.table(outcomes), f"{folder}/_{name}", filesystem=files)
        files.move(f"{folder}/_{name}", f"{folder}/{name}.parquet")

    def _task_folder(self) -> tuple[arrow_fs.FileSystem, str]:
        files, base = resolve_arrow_filesystem(self.uri)
        folder = f"{base}/task-{TaskContext.get().partitionId()}"
        files.create_dir(folder)
        return files, folder


def call_per_row(
    rows: DataFrame,
    call: Callable,
    *,
    arguments: Sequence[str],
    keep: Sequence[str],
    reply_type: str | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
    journal: Journal | None = None,
) -> DataFrame:
    """Pass the ``arguments`` columns of every row to ``call``, a plain or an async function.

    Returns the ``keep`` columns with ``error``, the message of whatever the call raised;
    ``transient``, whether that was a :class:`TransientError`; and, given a ``reply_type``, the
    ``reply``. An error affects only its own row. At most ``concurrency`` calls are under way in the
    whole cluster. Every action calls again, so store the result first; so does a retried task.

    With a ``journal``, tasks save the outcomes there as they go, and skip the rows that they have
    saved before. The ``keep`` columns must then identify a row.
    """
    tasks = min(concurrency, get_task_count(rows.sparkSession))
    threads = concurrency // tasks
    outcome_columns = f"reply {reply_type or 'string'}, error string, transient boolean"
    outcome_schema = StructType.fromDDL(outcome_columns)
    outcome_fields = arrow_schema(outcome_schema)

    def attempt(*values) -> tuple:
        try:
            reply = call(*values)
            if inspect.iscoroutine(reply):
                reply = asyncio.run(reply)
            checked = pa.scalar(
                reply if reply_type else None, outcome_fields.field("reply").type
            )
            return checked.as_py(), None, False
        except Exception as error:
            message = str(error) or type(error).__name__
            return None, message, bool(getattr(error, "transient", False))

    def call_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                outcomes = pool.map(
                    attempt, *(batch[name].to_pylist() for name in arguments)
                )
                columns = (
                    batch.select(keep).columns
                    + to_arrow_batch(outcomes, outcome_fields).columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, [*keep, *outcome_fields.names]
                )

    def call_and_save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = journal.saved_by_this_task(list(keep))
        size = max(journal.calls_per_save, threads)
        new = (
            one.filter([row not in saved for row in _iter_rows(one.select(keep))])
            for one in batches
        )
        portions = (
            one.slice(start, size) for one in new for start in range(0, len(one), size)
        )
        for outcomes in call_batches(portions):
            journal.save(outcomes)
            yield outcomes

    inputs = rows.select(*dict.fromkeys([*keep, *arguments])).repartition(tasks)
    schema = StructType([*(inputs.schema[name] for name in keep), *outcome_schema])
    outcomes = inputs.mapInArrow(call_and_save if journal else call_batches, schema)
    return outcomes if reply_type else outcomes.drop("reply")


def _iter_rows(columns: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*columns.to_pydict().values(), strict=True)
