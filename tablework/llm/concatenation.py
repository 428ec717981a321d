"""Pack without padding by concatenating all documents and splitting them into fixed-length windows.

The first pass tokenizes each partition and stages every document's token ids with their offset in
the partition. Prefix sums over the partition totals convert these to global offsets, and the second
pass splits each document at window boundaries. No tokens are shuffled, and because the second pass
reads the staged output of the first, a task retry cannot change a document's position.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tablework.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    slice_batches,
)
from tablework.llm.tokenizing import (
    TOKEN_ID_TYPE,
    EncodeFn,
    get_max_token_id,
    broadcast_encoder,
)
from tablework.staging import stage

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = "part int, doc_id bigint, place bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,
    sequence_id bigint, offset bigint"""


def concatenate_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append ``end_id`` to each, and split every ``window`` tokens.

    Returns one boundary record per document chunk: doc_id, the chunk's ``start`` and ``length``
    within the document's ``doc_tokens``, its ``ids`` packed as little-endian 32-bit integers, its
    ``sequence_id`` and its ``offset`` in that sequence. Sequences are numbered from 0, and all but
    the last are full.

    Documents are concatenated in input order, so sort or shuffle ``docs`` first to change it.
    A null or empty text produces only the end id, and a long text spans as many sequences as it
    needs. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored. Empty input returns no chunks.
    """
    if window < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs.sparkSession
    stored_type = np.min_scalar_type(
        max(get_max_token_id(tokenizer_path), end_id)
    ).newbyteorder("<")
    encode = partial(
        _encode_batches, broadcast_encoder(spark, tokenizer_path, end_id), stored_type
    )
    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    encoded = stage(input_df.mapInArrow(encode, _ENCODED_SCHEMA))
    # This takes eight bytes per first-pass task, far less than Spark's own per-task overhead.
    part_starts = spark.sparkContext.broadcast(_compute_partition_offsets(encoded))
    return encoded.mapInArrow(
        partial(_chunk_batches, part_starts, stored_type, window), _PIECE_SCHEMA
    )


def assemble_windows(
    chunks: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    The boundaries list each chunk's offset, length, doc_id, start and doc_tokens, from which a
    trainer builds attention masks and position ids. A short sequence is padded to ``window`` with
    ``pad_id``, unless its length is a power of two.
    """
    boundary = struct("offset", "length", "doc_id", "start", "doc_tokens")
    sequences = (
        chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(boundary)).alias("boundaries"),
        )
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens"))
    n_bytes = (
        length.otherwise(greatest("n_tokens", lit(window))) * TOKEN_ID_TYPE.itemsize
    ).cast("int")
    return sequences.withColumn(
        "ids", rpad("ids", n_bytes, lit(TOKEN_ID_TYPE.type(pad_id).tobytes()))
    )


def _encode_batches(
    encode: EncodeFn, stored_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for docs in slice_batches(batches, "text"):
        data, byte_offsets = to_bytes_and_offsets(encode(docs["text"]))
        token_offsets = byte_offsets // TOKEN_ID_TYPE.itemsize
        ids = from_bytes_and_offsets(
            data.view(TOKEN_ID_TYPE).astype(stored_type),
            token_offsets * stored_type.itemsize,
        )
        yield pa.record_batch(
            {
                "part": np.full(len(docs), partition_id, np.int32),
                "doc_id": docs["doc_id"],
                "place": batch_offset + token_offsets[:-1],
                "doc_tokens": np.diff(token_offsets),
                "ids": ids.cast(pa.binary()),
            }
        )
        batch_offset += token_offsets[-1]


def _compute_partition_offsets(encoded: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, indexed by partition id."""
    totals = encoded.groupBy("part").sum("doc_tokens").toArrow()
    partition_ids, token_counts = (column.to_numpy() for column in totals.columns)
    tokens_by_partition = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    tokens_by_partition[partition_ids] = token_counts
    return np.cumsum(tokens_by_partition) - tokens_by_partition


def _chunk_batches(
    part_starts: Broadcast,
    stored_type: np.dtype,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "ids"):
        doc_starts = (
            part_starts.value[docs["part"].to_numpy()] + docs["place"].to_numpy()
        )
        doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
        chunk_counts = (doc_ends - 1) // window - doc_starts // window + 1
        doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        sequence_ids = doc_starts[doc_indices] // window + chunk_indices
        chunk_starts = np.maximum(sequence_ids * window, doc_starts[doc_indices])
        lengths = (
            np.minimum((sequence_ids + 1) * window, doc_ends[doc_indices])
            - chunk_starts
        )

        ids = (
            to_bytes_and_offsets(docs["ids"])[0].view(stored_type).astype(TOKEN_ID_TYPE)
        )
        byte_offsets = (
            np.cumulative_sum(lengths, include_initial=True) * TOKEN_ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": chunk_starts - doc_starts[doc_indices],
                "length": lengths,
                "ids": from_bytes_and_offsets(ids, byte_offsets).cast(pa.binary()),
                "doc_tokens": docs["doc_tokens"].take(doc_indices),
                "sequence_id": sequence_ids,
                "offset": chunk_starts % window,
            }
        )
