"""Compute the document frequency of each id pair and aggregate those counts per document.

A corpus has about as many (pair, document) records as tokens, too many to shuffle as rows. They are
counted with an external merge sort instead:

1. Each task buffers links up to a fixed limit and spills them. The records are sorted by left id,
   right id and document, radix-partitioned on the low bits of the left id (the digit), and
   compressed into one run per digit. A run stores each pair once, with its record count.
2. A heap merges the runs of each digit and sums the counts. No merge reads more than about
   ``fan_in`` runs, so even a pair present in every document is spread across tasks without skew,
   and a larger corpus needs more merge levels but no more memory.
3. Pairs with the same left id are contiguous in the merged run, so that id's maximum count comes
   from the same pass. Records are looked up in the merged run, and their contributions are summed
   per document.

A task holds either one spill, or ``fan_in`` runs plus one digit's counts, which are bounded by the
vocabulary sizes.
"""

import heapq
import io
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from tablework.session import to_arrow_batch, arrow_schema, get_task_count

LINKS_PER_SPILL = 2_000_000
RADIX_BITS = 6
FAN_IN = 64
ID_BITS = 20

RUN_SCHEMA = (
    "spill bigint, n_docs bigint, digit bigint, pairs binary, docs binary, links binary"
)
"""A spill's id is its first document's row number. The last three columns are zstd frames."""

_DOC_BITS = 64 - 2 * ID_BITS
_ENTRY_DTYPE = np.dtype([("pair", "<i8"), ("count", "<i8")])
_ENTRIES_PER_BLOCK = 2048
_CONTRIBUTION_COLUMNS = ("n_best", "count_sum")
_TOTAL_SCHEMA = "left bigint, right bigint, count bigint, share double, is_best boolean"


class Spiller:
    """Buffers the links of documents with consecutive row numbers and spills sorted runs."""

    def __init__(
        self, links_per_spill: int = LINKS_PER_SPILL, radix_bits: int = RADIX_BITS
    ):
        if not (
            0 < links_per_spill < 2 ** (_DOC_BITS - 1) and 0 <= radix_bits <= ID_BITS
        ):
            raise ValueError("links_per_spill or radix_bits is out of range")
        self._links_per_spill = links_per_spill
        self._radix_bits = radix_bits
        self._schema = arrow_schema(RUN_SCHEMA)
        self._keys: list[np.ndarray] = []
        self._first_row = self._docs = 0

    def add(
        self, first_row: int, n_links: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        """Buffer the next documents; ``n_links`` is the number of (left, right) pairs in each."""
        if not self._docs:
            self._first_row = first_row
        # Rotate the low bits to the front so that one sort both partitions and orders the left ids.
        low_bits = left & (1 << self._radix_bits) - 1
        rotated_left = (
            low_bits << ID_BITS - self._radix_bits | left >> self._radix_bits
        ).astype(np.uint64)
        doc_indices = np.arange(self._docs, self._docs + len(n_links), dtype=np.uint64)
        self._keys.append(
            (rotated_left << ID_BITS | right) << _DOC_BITS
            | np.repeat(doc_indices, n_links)
        )
        self._docs += len(n_links)

    def is_full(self) -> bool:
        """Return whether the buffer has reached the spill threshold."""
        return self._docs + sum(map(len, self._keys)) >= self._links_per_spill

    def spill(self) -> pa.RecordBatch:
        """Flush the buffer and return its contents as sorted runs."""
        keys = np.concatenate([np.empty(0, np.uint64), *self._keys])
        n_docs = self._docs
        self._keys, self._docs = [], 0
        keys.sort()
        boundaries = (
            np.arange(1, 1 << self._radix_bits, dtype=np.uint64)
            << 64 - self._radix_bits
        )
        runs = (
            (self._first_row, n_docs, digit, *_encode_run(partition, n_docs))
            for digit, partition in enumerate(
                np.split(keys, np.searchsorted(keys, boundaries))
            )
            if len(partition)
        )
        return to_arrow_batch(runs, self._schema)


def compute_contributions(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Compute ``count_sum`` and ``n_best`` over the links of each ``row`` that has any.

    A link's count is the number of rows that contain its pair. A link is best if no pair with the
    same left id has a higher count. ``runs`` is read several times, so it should be materialized.
    """
    runs, n_slabs = _assign_slabs(runs, fan_in)
    counts = _distribute_global_counts(
        runs.select("digit", "slab", "pairs"), n_slabs, fan_in
    )
    contributions = _group_by_digit(
        runs.unionByName(counts, allowMissingColumns=True), n_slabs
    ).applyInArrow(
        _compute_digit_contributions, "spill bigint, n_best binary, count_sum binary"
    )
    return contributions.groupBy("spill").applyInArrow(
        _sum_contributions, "row bigint, n_best bigint, count_sum bigint"
    )


def totals(
    runs: DataFrame, radix_bits: int = RADIX_BITS, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each (``left``, ``right``) id pair with its ``count`` and ``is_best`` flag.

    ``share`` is the pair's fraction of the total count for its left id. ``radix_bits`` must match
    the value used for the spills.
    """
    runs, n_slabs = _assign_slabs(runs, fan_in)
    merged = _merge_runs_by_slab(runs.select("digit", "slab", "pairs"), n_slabs)
    while n_slabs > 1:
        n_slabs = math.ceil(n_slabs / fan_in)
        merged = _merge_runs_by_slab(
            merged.withColumn("slab", expr(f"slab DIV {fan_in:d}")), n_slabs
        )
    return merged.mapInArrow(partial(_decode_pair_totals, radix_bits), _TOTAL_SCHEMA)


def _assign_slabs(runs: DataFrame, fan_in: int) -> tuple[DataFrame, int]:
    """Add a ``slab`` column (a hash bucket of about ``fan_in`` spills); also return the slab count."""
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    n_slabs = max(math.ceil(runs.select("spill").distinct().count() / fan_in), 1)
    return runs.withColumn("slab", pmod(xxhash64("spill"), lit(n_slabs))), n_slabs


def _merge_runs_by_slab(runs: DataFrame, n_slabs: int) -> DataFrame:
    return _group_by_digit(runs, n_slabs).applyInArrow(
        _merge_runs, "digit bigint, slab bigint, pairs binary"
    )


def _distribute_global_counts(runs: DataFrame, n_slabs: int, fan_in: int) -> DataFrame:
    """Compute each digit's global pair counts and replicate them to every slab.

    Runs are merged in a tree reduction, and the result is fanned back out through the same levels.
    """
    merged = _merge_runs_by_slab(runs, n_slabs)
    if n_slabs == 1:
        return merged
    parent_runs = merged.withColumn("slab", expr(f"slab DIV {fan_in:d}"))
    global_counts = _distribute_global_counts(
        parent_runs, math.ceil(n_slabs / fan_in), fan_in
    )
    child_slabs_sql = (
        f"sequence(slab * {fan_in}, least((slab + 1) * {fan_in}, {n_slabs}) - 1)"
    )
    repartitioned = global_counts.repartition(
        get_task_count(runs.sparkSession), "digit", "slab"
    )
    return repartitioned.withColumn("slab", explode(expr(child_slabs_sql)))


def _group_by_digit(runs: DataFrame, n_slabs: int) -> GroupedData:
    """Group runs by (digit, slab), partitioning the groups round-robin to avoid hash collisions."""
    keyed_runs = runs.withColumn("group", expr(f"int(digit * {n_slabs} + slab)"))
    return keyed_runs.repartitionById(
        get_task_count(runs.sparkSession), "group"
    ).groupBy("group")


def _encode_run(keys: np.ndarray, n_docs: int) -> tuple[bytes, bytes, bytes]:
    """Encode sorted links as per-pair record counts and per-record doc deltas and link counts."""
    records, link_counts = _run_length_encode(keys)
    pairs, counts = _run_length_encode(records >> _DOC_BITS)
    entries = np.rec.fromarrays([pairs, counts], _ENTRY_DTYPE)
    doc_deltas = np.diff(records, prepend=np.uint64(0)) & _get_delta_mask(n_docs)
    return (
        zstandard.compress(entries.tobytes()),
        _pack_integers(doc_deltas),
        _pack_integers(link_counts),
    )


def _merge_runs(runs: pa.Table) -> pa.Table:
    sorted_entries = heapq.merge(*map(_iter_entries, runs["pairs"].to_pylist()))
    by_pair = groupby(sorted_entries, itemgetter(0))
    totals = ((pair, sum(count for _, count in entries)) for pair, entries in by_pair)
    return runs.select(["digit", "slab"])[:1].append_column(
        "pairs", [[_compress_entries(totals)]]
    )


def _iter_entries(frame: bytes) -> Iterator[tuple[int, int]]:
    reader = io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(frame))
    while block := reader.read(_ENTRIES_PER_BLOCK * _ENTRY_DTYPE.itemsize):
        yield from np.frombuffer(block, _ENTRY_DTYPE).tolist()


def _decompress_entries(frame: bytes) -> np.ndarray:
    return np.frombuffer(
        zstandard.ZstdDecompressor().stream_reader(frame).readall(), _ENTRY_DTYPE
    )


def _compress_entries(entries: Iterable[tuple[int, int]]) -> bytes:
    compressor = zstandard.ZstdCompressor().compressobj()
    blocks = (
        np.array(list(block), _ENTRY_DTYPE)
        for block in batched(entries, _ENTRIES_PER_BLOCK)
    )
    return b"".join(
        [
            *(compressor.compress(block.tobytes()) for block in blocks),
            compressor.flush(),
        ]
    )


def _aggregate_by_left_id(combine: np.ufunc, merged: np.ndarray) -> np.ndarray:
    """Aggregate a merged run's counts by left id and repeat the result for each entry."""
    _, group_sizes = _run_length_encode(merged["pair"] >> ID_BITS)
    return np.repeat(
        combine.reduceat(merged["count"], np.cumsum(group_sizes) - group_sizes),
        group_sizes,
    )


def _decode_pair_totals(
    radix_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch["pairs"]):
        merged = _decompress_entries(frame.as_py())
        counts = np.ascontiguousarray(merged["count"])
        rotated_left, right = np.divmod(merged["pair"], 1 << ID_BITS)
        low_bits, high_bits = np.divmod(rotated_left, 1 << ID_BITS - radix_bits)
        yield pa.record_batch(
            {
                "left": high_bits << radix_bits | low_bits,
                "right": right,
                "count": counts,
                "share": counts / _aggregate_by_left_id(np.add, merged),
                "is_best": counts == _aggregate_by_left_id(np.maximum, merged),
            }
        )


def _compute_digit_contributions(group: pa.Table) -> pa.Table:
    """Compute one digit's contributions to the documents of each spill.

    The row with a null ``spill`` holds the global counts.
    """
    is_counts_row = group["spill"].is_null()
    merged = _decompress_entries(group.filter(is_counts_row)["pairs"][0].as_py())
    pairs = np.ascontiguousarray(merged["pair"])
    counts = merged["count"]
    is_best = counts == _aggregate_by_left_id(np.maximum, merged)
    weights = dict(zip(_CONTRIBUTION_COLUMNS, (is_best, counts), strict=True))

    def compute_run_contributions(run: dict) -> dict:
        entries = _decompress_entries(run["pairs"])
        link_counts = _unpack_integers(run["links"])
        pair_indices = np.searchsorted(pairs, entries["pair"])
        doc_indices = np.cumsum(_unpack_integers(run["docs"])) & _get_delta_mask(
            run["n_docs"]
        )
        sums = {name: np.zeros(run["n_docs"], np.int64) for name in weights}
        for name, values in weights.items():
            np.add.at(
                sums[name],
                doc_indices,
                np.repeat(values[pair_indices], entries["count"]) * link_counts,
            )
        return {
            "spill": run["spill"],
            **{name: _pack_integers(sums[name]) for name in sums},
        }

    return pa.Table.from_pylist(
        list(map(compute_run_contributions, group.drop_null().to_pylist()))
    )


def _sum_contributions(shares: pa.Table) -> pa.Table:
    sums = {
        name: sum(map(_unpack_integers, shares[name].to_pylist()))
        for name in _CONTRIBUTION_COLUMNS
    }
    docs_with_links = np.flatnonzero(sums["count_sum"])
    row_numbers = shares["spill"][0].as_py() + docs_with_links
    return pa.table(
        {"row": row_numbers, **{name: sums[name][docs_with_links] for name in sums}}
    )


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(starts, append=len(values))


def _get_delta_mask(n_docs: int) -> int:
    """Return the bit mask that wraps document deltas around where a new pair begins."""
    return (1 << n_docs.bit_length()) - 1


def _pack_integers(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = values.astype(np.min_scalar_type(values.max()).newbyteorder("<"))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return zstandard.compress(
        bytes([downcast.itemsize]) + np.ascontiguousarray(planes).tobytes(), 1
    )


def _unpack_integers(frame: bytes) -> np.ndarray:
    data = zstandard.decompress(frame)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )
