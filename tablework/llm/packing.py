"""Pack documents into training sequences with little padding and no unnecessary splits.

Packing uses only the chunk lengths. Chunks are ranked by length and assigned to groups round-robin,
so every group has a bounded size and the same length distribution as the whole corpus. Each group
is packed by :mod:`tablework.llm.bin_search`, which costs about one extra sequence per group
compared with packing globally.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tablework.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    slice_batches,
)
from tablework.llm.bin_search import pack_best_fit_decreasing, improve_packing
from tablework.llm.tokenizing import TOKEN_ID_TYPE, EncodeFn, broadcast_encoder
from tablework.operators.ordering import with_global_row_number
from tablework.session import get_task_count
from tablework.staging import stage

SEQUENCE_CAPACITY = 1024
PIECES_PER_GROUP = 30_000

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append ``eos_id``, and split those longer than ``capacity``.

    Returns doc_id, the zero-based chunk index ``piece``, its ``start`` and ``length`` in tokens,
    and its ``ids`` as little-endian 32-bit integers. Every chunk except a document's first fills a
    whole sequence.

    Null or empty text yields one chunk containing only the EOS token. Rows are chunked
    independently, so duplicate rows yield duplicate chunks and a null id stays null. Other columns
    are ignored, and an empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    chunk_fn = partial(
        _chunk_batches,
        broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id),
        capacity,
    )
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        chunk_fn, _PIECE_SCHEMA
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0 and hold at most ``capacity`` tokens. Sequence
    ids are unique but not consecutive. Duplicate rows are each placed, and ties in length are
    broken by input order. Existing columns with the two output names are overwritten. Rows whose
    length is null or outside 1 to ``capacity`` cannot be placed and get nulls.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    valid_length = when(col("length").between(1, capacity), col("length")).cast("int")
    # Staging makes the row ids stable and ensures the upstream plan runs only once.
    staged = stage(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            valid_length.alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    is_short = col("length") < capacity
    short_chunks = staged.filter(is_short)
    n_groups = short_chunks.count() // pieces_per_group + 1
    ranked = with_global_row_number(
        short_chunks.select("row", "length"), ["length", "row"]
    )
    placements = (
        ranked.selectExpr("row", "length", f"int(position % {n_groups}) AS group")
        .repartitionById(min(n_groups, get_task_count(chunks.sparkSession)), "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    packed = short_chunks.join(placements.hint("shuffle_hash"), "row")
    # A full-length chunk is its own sequence, so it skips the shuffle.
    full_or_invalid = staged.filter(~is_short | isnull("length")).selectExpr(
        "piece",
        "IF(length > 0, row, NULL) AS sequence_id",
        "IF(length > 0, 0L, NULL) AS offset",
    )
    return full_or_invalid.union(packed.select(*full_or_invalid.columns)).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.dropna(subset="sequence_id").repartition("sequence_id")
    return (
        sequences.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _chunk_batches(
    encode: EncodeFn, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text"):
        data, offsets = to_bytes_and_offsets(encode(docs["text"]))
        token_counts = np.diff(offsets) // TOKEN_ID_TYPE.itemsize
        chunk_counts = (token_counts - 1) // capacity + 1
        doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        ends = (token_counts[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        byte_offsets = (
            np.cumulative_sum(lengths, include_initial=True) * TOKEN_ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": from_bytes_and_offsets(data, byte_offsets).cast(pa.binary()),
            }
        )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group, using the row id of each sequence's first chunk as its sequence id."""
    group = group.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = improve_packing(
        pack_best_fit_decreasing(group["length"].to_pylist(), capacity), capacity
    )
    lengths = np.array([length for bin_lengths in bins for length in bin_lengths])
    chunk_counts = np.array([len(bin_lengths) for bin_lengths in bins])

    # Chunks of equal length are interchangeable, so rows are assigned to slots only after packing.
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = group["row"].to_numpy()
    first_slots = np.repeat(np.cumsum(chunk_counts) - chunk_counts, chunk_counts)
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "row": row_ids,
            "sequence_id": row_ids[first_slots],
            "offset": starts - starts[first_slots],
        }
    )
