"""Streaming deduplication using Spark's state store, so batches never rescan earlier data.

Each deduplication function pre-aggregates a batch's deliveries before the shuffle. A hot key that
makes up a third of the stream therefore reaches the state store as only a few rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    current_timestamp,
    lit,
    pmod,
    sha2,
    timestamp_seconds,
    to_json,
    unhex,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablework.jobs.views import EVENT_KEY_COLUMNS

_MARKER_DTYPE = np.dtype([("event", "V32"), ("counted_at", "<i8")])
_DEDUP_BUFFER_ROWS = 500_000
_GRACE_PERIOD = "1 day"


def with_batch_stamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``stamp``. It is a batch identifier, not an event time."""
    return stream.withColumn("stamp", current_timestamp())


def aggregate_batch_stamps(condition: Column | None = None) -> Column:
    """Aggregate the min and max ``stamp``, optionally over only the rows matching ``condition``.

    Apply this after :func:`with_batch_stamp` and check it with :func:`all_from_current_batch`.
    """
    stamp = col("stamp") if condition is None else when(condition, col("stamp"))
    return array(F.min(stamp), F.max(stamp))


def all_from_current_batch(stamps_col: str) -> Column:
    """Return whether ``stamps_col`` covers one or more rows, all from the current batch."""
    return col(stamps_col).eqNullSafe(array_repeat(current_timestamp(), 2))


def deduplicate_stream(stream: DataFrame, seen_stream: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream`` once, unless it arrived in ``seen_stream`` by then."""
    combined_df = with_batch_stamp(stream).unionByName(
        seen_stream.withColumn("stamp", timestamp_seconds(lit(0)))
    )
    stamps_df = combined_df.groupBy(stream.columns).agg(
        aggregate_batch_stamps().alias("stamps")
    )
    return stamps_df.where(all_from_current_batch("stamps")).drop("stamps")


def deduplicate_views_by_window(deliveries_df: DataFrame, lifetime: int) -> DataFrame:
    """Emit the URL of each event with no delivery in the previous full ``lifetime`` period.

    Each delivery falls into two sliding windows, and is counted if it is the event's first in a
    window and arrives in its second half. Spark evicts a window's state soon after it ends.
    """
    window = F.window("arrived_at", f"{2 * lifetime} seconds", f"{lifetime} seconds")
    grouped = (
        with_batch_stamp(deliveries_df)
        .withWatermark("arrived_at", _GRACE_PERIOD)
        .groupBy(*EVENT_KEY_COLUMNS, window)
    )
    windows_df = grouped.agg(
        aggregate_batch_stamps().alias("stamps"),
        F.min("arrived_at").alias("first_arrival"),
    )
    in_second_half = (
        unix_seconds("first_arrival") - unix_seconds("window.start") >= lifetime
    )
    return windows_df.where(all_from_current_batch("stamps") & in_second_half).select(
        "url"
    )


def deduplicate_views_with_ttl(
    deliveries_df: DataFrame, lifetime: int, num_groups: int
) -> DataFrame:
    """Emit the URL of each delivery over ``lifetime`` seconds after its event was last counted.

    This depends on which earlier deliveries were counted, so it cannot be an aggregation. Events
    are hashed into ``num_groups`` groups with one state each, to avoid a Python call per event.
    A group evicts its expired markers whenever it receives data.
    """
    arrivals_df = deliveries_df.select(
        pmod(xxhash64(*EVENT_KEY_COLUMNS), lit(num_groups)).alias("group"),
        unhex(sha2(to_json(array(*EVENT_KEY_COLUMNS)), 256)).alias("event"),
        unix_seconds("arrived_at").alias("second"),
        "url",
    )
    # Spark disallows aggregation before applyInPandasWithState, so deduplicate within each task.
    shuffled_df = arrivals_df.mapInArrow(
        _pre_deduplicate_batches, arrivals_df.schema
    ).repartition("event", "second")
    deduplicated_df = shuffled_df.mapInArrow(
        _pre_deduplicate_batches, arrivals_df.schema
    )
    return deduplicated_df.groupBy("group").applyInPandasWithState(
        partial(_count_group, lifetime),
        outputStructType="url string",
        stateStructType="markers binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _pre_deduplicate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def deduplicate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        return (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _DEDUP_BUFFER_ROWS:
            yield from deduplicate(buffer)
            buffer = []
    if buffer:
        yield from deduplicate(buffer)


def _count_group(
    lifetime: int, group: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    markers = dict(
        np.frombuffer(state.get[0] if state.exists else b"", _MARKER_DTYPE).tolist()
    )
    chunks = (
        (pdf[name].tolist() for name in ("second", "event", "url")) for pdf in parts
    )
    arrivals = sorted({row for columns in chunks for row in zip(*columns, strict=True)})
    urls = []
    for arrived_at, event_hash, url in arrivals:
        if arrived_at - markers.get(event_hash, -math.inf) > lifetime:
            markers[event_hash] = arrived_at
            urls.append(url)
    marker_array = np.array(list(markers.items()), _MARKER_DTYPE)
    latest_arrival = arrivals[-1][0]
    state.update(
        (
            marker_array[
                marker_array["counted_at"] >= latest_arrival - lifetime
            ].tobytes(),
        )
    )
    yield pd.DataFrame({"url": pd.Series(urls, dtype=object)})
