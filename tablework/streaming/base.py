"""Base class and helpers for streaming jobs: storage layout, checkpointing and run modes."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, size, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablework.session import SHUFFLE_PARTITIONS, session_setting, new_work_folder
from tablework.sources.keyed import KeyedTable
from tablework.sources.storage import ManagedFolder, StoragePath
from tablework.sources.versioned import Batch, VersionedTable
from tablework.staging import temporary_stages

MIN_BATCHES = 3
BYTES_PER_BATCH = 64 * 1024**3
ROWS_PER_BATCH = 1_000_000_000
WRITE_BACK_SECONDS = 3600

ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
"""Settings for large state: store it on executor disks and checkpoint only each batch's changes."""


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files recursively from ``folder``, oldest first, using an explicit schema.

    Each batch reads one or more whole files, up to ``bytes_per_batch``; None disables the limit.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.option("recursiveFileLookup", True).load(folder)


def read_archive_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Stream the Parquet table at ``path`` in size-limited batches, with no ordering guarantee.

    Files are read in place. A batch cannot read a partial file, so a table with fewer than
    ``min_batches`` files is first split into smaller files in a work folder.
    """

    def get_file_stats(folder: str) -> tuple[int, int]:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        return files_df.selectExpr("count(*)", "coalesce(max(length), 0)").first()

    file_count, max_file_size = get_file_stats(path)
    if file_count < min_batches:
        archive_df = spark.read.schema(schema).parquet(path)
        path = new_work_folder(spark, "split")
        if rows_per_file := math.ceil(archive_df.count() / min_batches):
            archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        else:
            StoragePath(spark, path).make_folder()
        file_count, max_file_size = get_file_stats(path)
    target_bytes = math.ceil(file_count / min_batches) * max_file_size
    return read_stream(
        spark, path, schema, bytes_per_batch=min(bytes_per_batch, target_bytes)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    On restart, Spark retries the unfinished micro-batch with the same batch number, and each table
    skips batches it has already committed. A job that derives tables from a state table commits
    the state table last, so a retried batch sees the same state as the first attempt.
    """

    output_mode = "append"
    stateful = False
    """Whether :meth:`prepare` keeps state in Spark's state store."""
    state_partitions: int | None = None
    """State store partition count, fixed on first start. Defaults to the shuffle partitions."""
    settings: Mapping[str, str] = {}
    """Session settings that apply only to this job's query."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    def table(self, name: str, **layout) -> VersionedTable:
        """Return the versioned table ``name`` in the job's folder."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", **layout)

    def keyed_table(self, name: str, keys: Sequence[str], **layout) -> KeyedTable:
        """Return the keyed table ``name`` (one row per key) in the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, **layout)

    def write_back(self) -> Self:
        """Refresh any tables that the micro-batches do not update directly."""
        return self

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or else run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", self.checkpoint)
        num_partitions = self.state_partitions or self.spark.conf.get(
            SHUFFLE_PARTITIONS
        )
        with ExitStack() as stack:
            for name, value in {
                **self.settings,
                SHUFFLE_PARTITIONS: str(num_partitions),
            }.items():
                stack.enter_context(session_setting(self.spark, name, value))
            return writer.foreachBatch(self._process_once).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all new data since the last run, call :meth:`write_back`, and stop."""
        self.start(stream).awaitTermination()
        return self.write_back()

    def follow(
        self,
        stream: DataFrame,
        interval: str,
        write_back_seconds: int = WRITE_BACK_SECONDS,
    ) -> Self:
        """Trigger every ``interval`` until stopped, calling :meth:`write_back` periodically."""
        query = self.start(stream, interval)
        while not query.awaitTermination(write_back_seconds):
            # Pause the stream so that compaction cannot delete log files that write-back is reading.
            if query.lastProgress:
                query.stop()
                query = self.write_back().start(stream, interval)
        return self.write_back()

    def replay(
        self,
        df: DataFrame,
        time_col: str,
        rows_per_batch: int = ROWS_PER_BATCH,
        min_batches: int = MIN_BATCHES,
    ) -> Self:
        """Backfill a job that needs time-ordered input, streaming ``df`` in ``time_col`` periods.

        There are at least ``min_batches`` periods, each with at most about ``rows_per_batch`` rows.
        A period can span many files, which move to the job's inbox together while the stream is
        stopped, so periods are processed in order regardless of file modification times. The
        input is partitioned only once per job, so calling this again resumes the same backfill.
        """
        pending = f"{self.folder}/waiting"
        inbox = f"{self.folder}/inbox"
        if not StoragePath(self.spark, pending).exists():
            num_batches = max(min_batches, math.ceil(df.count() / rows_per_batch))
            staging = ManagedFolder(self.spark, self.folder, "periods")
            _with_period(df, time_col, num_batches).write.partitionBy("period").parquet(
                staging.path
            )
            staging.move_to(StoragePath(self.spark, pending))

        StoragePath(self.spark, inbox).make_folder()
        stream = read_stream(self.spark, inbox, df.schema, bytes_per_batch=None)
        if StoragePath(self.spark, inbox).children():
            self.catch_up(stream)
        specs = (
            name.partition("=") for name in StoragePath(self.spark, pending).children()
        )
        for period in sorted(
            int(value) for column, _, value in specs if column == "period"
        ):
            period_folder = StoragePath(self.spark, f"{pending}/period={period}")
            period_folder.move_to(StoragePath(self.spark, f"{inbox}/{period}"))
            self.catch_up(stream)
        return self

    @cached_property
    def _stream_id(self) -> str:
        """The checkpoint's query ID, which scopes batch numbers as a new checkpoint resets them."""
        metadata = StoragePath(self.spark, f"{self.checkpoint}/metadata")
        return json.loads(metadata.read_text())["id"]

    @temporary_stages()
    def _process_once(self, batch_df: DataFrame, batch_number: int) -> None:
        batch = Batch(self._stream_id, batch_number)
        if not self.stateful:
            self.process(batch_df, batch)
            return
        # Persist and count so the state store updates exactly once, even if the batch is reused
        # or skipped.
        batch_df.persist()
        try:
            if batch_df.count():
                self.process(batch_df, batch)
        finally:
            batch_df.unpersist()


def merge_increments(table: KeyedTable, deltas_df: DataFrame, batch: Batch) -> None:
    """Add ``deltas_df`` (one row per key) to the metrics in ``table``. New keys start from 0."""
    keys = table.version().keys
    metric_cols = [name for name in deltas_df.columns if name not in keys]
    stored_df = table.read(for_keys=deltas_df).select(
        *keys, struct(*metric_cols).alias("stored")
    )
    sum_exprs = (
        f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in metric_cols
    )
    table.merge(
        deltas_df.join(stored_df, list(keys), "left").selectExpr(*keys, *sum_exprs),
        batch,
    )


def _with_period(df: DataFrame, time_col: str, num_periods: int) -> DataFrame:
    """Add a zero-based ``period`` that splits ``time_col`` into ranges with similar row counts."""
    quantiles = [i / num_periods for i in range(1, num_periods + 1)]
    micros = unix_micros(time_col)
    bounds = df.agg(percentile_approx(micros, quantiles, 30 * num_periods)).first()[
        0
    ] or [0]
    bounds_array = expr("array({})".format(", ".join(f"{bound}L" for bound in bounds)))
    return df.withColumn(
        "period", size(F.filter(bounds_array, lambda bound: bound < micros))
    )
