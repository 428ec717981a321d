"""Process Arrow batches in slices of bounded size to limit memory use per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 * 1024 * 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``slice_bytes`` of ``column`` data, plus one value."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in _get_slice_ranges(batch[column], slice_bytes)
        )


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF whose first input column contains text.

    ``func`` receives slices of the columns as Arrow arrays and must return an array or list of the
    same length. Only the input columns are transferred to Python.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = (
            pa.array(func(*(column[start:end] for column in columns)), arrow_type)
            for start, end in _get_slice_ranges(columns[0], SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return arrow_udf(apply_to_slices, data_type)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_slice_ranges(values: pa.Array, slice_bytes: int) -> Iterable[tuple[int, int]]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )
