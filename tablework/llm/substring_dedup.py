"""Exact substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash among its
word n-grams. Identical windows share a minimiser, as do most adjacent windows. Consecutive windows
with the same minimiser are therefore shuffled to its bucket as a single string, a super-k-mer, so
each word is shuffled about three times instead of once per window. Each bucket unpacks its windows,
sorts them by their exact words and marks all but the first occurrence as duplicates.

Tasks process buckets in slices of bounded size, and hot minimisers are salted. When this splits a
bucket, the first occurrences from each part are reconciled in a final aggregation.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from tablework.llm.batches import SLICE_BYTES, make_arrow_udf, slice_batches
from tablework.llm.documents import DOC_KEY_COLUMNS, build_key_columns, join_findings
from tablework.llm.words import Words, merge_ranges, build_translation_table
from tablework.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    detect_hot_keys,
    lookup_join,
)
from tablework.staging import stage, staged_result

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
NUM_PASSES = 2

_CASE_SENSITIVE_TABLE = build_translation_table()
_MAX_SPAN_LENGTH = 1024
_SAMPLES_PER_HOT_MINIMISER = 500
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A span of words in a document. ``words`` is null once the span is a confirmed duplicate.
_SPAN_SCHEMA = (
    "id bigint, text_hash bigint, start int, length int, minimiser bigint, words binary"
)
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, kept_text: string>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed`` and ``kept_text`` to each document.

    Words are split on ASCII whitespace. A word is removed if it falls in a ``window`` that also
    occurs earlier, either in a document with a smaller id or in the same document. Windows are
    matched against the original input. Whitespace in the retained text is preserved.

    Buckets are processed in ``passes``, each of which reads the texts and deletes its shuffle files
    on completion. More passes use less disk. Neither ``passes`` nor ``minimiser_words`` affects the
    result.

    Null text has zero words and stays null. Texts shorter than a window are unchanged, and long
    texts are checked in full. Duplicate rows are treated as one document and do not match each
    other; see :mod:`tablework.llm.documents`. Empty input produces empty output.
    """
    if min(window, minimiser_words, passes) < 1:
        raise ValueError("window, minimiser_words and passes must be at least 1")
    keyed_docs = docs.select(*build_key_columns(), "text")
    repeats_by_doc = _find_repeats_by_document(
        keyed_docs, window, min(minimiser_words, window), passes
    )
    remove_spans_udf = make_arrow_udf(_remove_spans, _RESULT_SCHEMA)
    return join_findings(
        docs,
        repeats_by_doc,
        lambda findings: remove_spans_udf("text", findings["repeats"]),
    )


@staged_result
def _find_repeats_by_document(
    docs: DataFrame, window: int, gram: int, passes: int
) -> DataFrame:
    def extract_super_kmers(df: DataFrame, number: int, num_passes: int) -> DataFrame:
        return df.mapInArrow(
            partial(_build_super_kmers, window, gram, number, num_passes), _SPAN_SCHEMA
        )

    sample_rate = min(
        1.0, _SAMPLES_PER_HOT_MINIMISER / get_hot_key_threshold(docs.sparkSession)
    )
    hot_keys = detect_hot_keys(
        extract_super_kmers(docs.sample(sample_rate, seed=1), 0, 1),
        ["minimiser"],
        tolerance=sample_rate,
    )

    find_duplicates = partial(_find_bucket_duplicates, window, SLICE_BYTES)
    pass_inputs = (
        _partition_by_minimiser(extract_super_kmers(docs, number, passes), hot_keys)
        for number in range(passes)
    )
    pass_results = (df.mapInArrow(find_duplicates, _SPAN_SCHEMA) for df in pass_inputs)
    spans = reduce(
        DataFrame.union,
        (stage(df, settings=_SHUFFLE_CLEANUP_CONF) for df in pass_results),
    )

    unresolved = spans.filter("words IS NOT NULL")
    position = struct(*_POSITION_COLUMNS)
    first_occurrences = unresolved.groupBy("words").agg(
        F.min(position).alias("earliest")
    )
    later_occurrences = lookup_join(
        unresolved, first_occurrences, ["words"], "inner"
    ).filter(position > col("earliest"))
    repeats = spans.filter("words IS NULL").union(
        later_occurrences.select(*spans.columns)
    )
    return repeats.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("collect_set(array(start, start + length)) AS repeats")
    )


def _partition_by_minimiser(spans: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    salted = (
        hot_keys.with_salts(spans) if hot_keys else spans.withColumn("_salts", lit(1))
    )
    partitioned = salted.repartition(
        "minimiser", pmod(F.hash(*_POSITION_COLUMNS), "_salts")
    )
    return partitioned.sortWithinPartitions("minimiser")


def _build_super_kmers(
    window: int, gram: int, number: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the super-k-mers for pass ``number``, with null ``words`` for duplicates in a slice."""
    for docs in slice_batches(batches, "text"):
        words = Words.of(docs["text"], _CASE_SENSITIVE_TABLE)
        starts = words.run_starts(window)
        minimisers = _sliding_minimum(words.run_hashes(gram), window - gram + 1)[starts]
        positions = starts - words.firsts[words.owners[starts]]
        is_span_start = positions % _MAX_SPAN_LENGTH == 0
        is_span_start[1:] |= minimisers[1:] != minimisers[:-1]
        span_offsets = np.flatnonzero(is_span_start)
        lengths = np.diff(span_offsets, append=len(starts)) + window - 1

        in_pass = minimisers[span_offsets] % passes == number
        span_offsets = span_offsets[in_pass]
        lengths = lengths[in_pass]
        spans = _build_span_batch(
            docs.select(DOC_KEY_COLUMNS).take(words.owners[starts[span_offsets]]),
            positions[span_offsets],
            lengths,
            minimisers[span_offsets].view(np.int64),
            words.runs(starts[span_offsets], starts[span_offsets] + lengths),
        )
        deduplicated_words = pc.if_else(
            _has_earlier_duplicate(spans), None, spans["words"]
        )
        yield spans.drop_columns("words").append_column("words", deduplicated_words)


def _find_bucket_duplicates(
    window: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from sorted buckets, plus unresolved windows from partial buckets."""
    for spans in slice_batches(batches, "words", slice_bytes):
        minimisers = spans["minimiser"].to_numpy()
        in_partial_bucket = np.isin(minimisers, minimisers[[0, -1]]) | (
            spans["_salts"].to_numpy() > 1
        )
        duplicates = spans.filter(spans["words"].is_null())
        yield _build_span_batch(
            duplicates,
            duplicates["start"],
            duplicates["length"],
            duplicates["minimiser"],
            duplicates["words"],
        )

        words = Words.of(spans["words"], _CASE_SENSITIVE_TABLE)
        starts = words.run_starts(window)
        hashes = words.run_hashes(window)[starts]
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        # In a complete bucket, a window with a unique hash has no duplicate, so skip unpacking it.
        starts = starts[
            (counts[group_ids] > 1) | in_partial_bucket[words.owners[starts]]
        ]
        span_indices = words.owners[starts]
        windows = _build_span_batch(
            spans.select(DOC_KEY_COLUMNS).take(span_indices),
            spans["start"].to_numpy()[span_indices]
            + starts
            - words.firsts[span_indices],
            np.full(len(starts), window),
            minimisers[span_indices],
            words.runs(starts, starts + window),
        )
        is_duplicate = _has_earlier_duplicate(windows)
        yield windows.filter(in_partial_bucket[span_indices] & ~is_duplicate)
        yield _merge_consecutive_windows(windows.filter(is_duplicate), window)


def _has_earlier_duplicate(spans: pa.RecordBatch) -> np.ndarray:
    """Flag each span for which a span with identical words exists at an earlier position."""
    position_columns = [spans[name].to_numpy() for name in _POSITION_COLUMNS]
    group_ids = pc.dictionary_encode(spans["words"]).indices.to_numpy()
    order = np.lexsort([*reversed(position_columns), group_ids])
    first_indices = order[np.diff(group_ids[order], prepend=-1) > 0][group_ids]
    return np.any(
        [column != column[first_indices] for column in position_columns], axis=0
    )


def _merge_consecutive_windows(repeats: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge consecutive duplicate windows into spans."""
    ids, text_hashes, starts = (repeats[name].to_numpy() for name in _POSITION_COLUMNS)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (
        (np.diff(ids) != 0) | (np.diff(text_hashes) != 0) | (np.diff(starts) != 1)
    )
    span_offsets = np.flatnonzero(is_span_start)
    lengths = np.diff(span_offsets, append=len(starts)) + window - 1
    nulls = pa.nulls(len(span_offsets))
    return _build_span_batch(
        repeats.select(DOC_KEY_COLUMNS).take(span_offsets),
        starts[span_offsets],
        lengths,
        nulls,
        nulls,
    )


def _build_span_batch(
    keys: pa.RecordBatch, starts, lengths, minimisers, words
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: keys[name] for name in DOC_KEY_COLUMNS},
            "start": pa.array(starts, pa.int32()),
            "length": pa.array(lengths, pa.int32()),
            "minimiser": pa.array(minimisers, pa.int64()),
            "words": pa.array(words, pa.binary()),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> list[tuple]:
    words = Words.of(texts, _CASE_SENSITIVE_TABLE)
    results = []
    columns = (
        texts.cast(pa.large_binary()).to_pylist(),
        repeats.to_pylist(),
        words.counts.tolist(),
    )
    for text, ranges, num_words, word_offset in zip(
        *columns, words.firsts[:-1].tolist(), strict=True
    ):
        kept_segments, byte_offset, num_removed = [], 0, 0
        for start, end in merge_ranges(ranges or []):
            kept_segments.append(text[byte_offset : words.origins[word_offset + start]])
            byte_offset = (
                words.origins[word_offset + end] if end < num_words else len(text)
            )
            num_removed += end - start
        results.append(
            (
                num_words,
                num_removed,
                (
                    b"".join([*kept_segments, text[byte_offset:]])
                    if kept_segments
                    else text
                ),
            )
        )
    return results
