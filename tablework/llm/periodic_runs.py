"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run of period q matches itself, shifted by q words, over its length minus q. That overlap has a
guaranteed minimum k, so every run contains two equal k-grams q words apart. Such a pair is a seed.
Each seed is extended along its diagonal in both directions, and the covered range is tracked per
lag so that other seeds of the same run are not extended again.

Pairing all occurrences of a k-gram would be quadratic on exactly the repetitive texts being
targeted. Periods are therefore processed in bands, each indexed by the k that its shortest period
guarantees and covering periods up to k. By the Fine-Wilf theorem, a k-gram inside such a run next
occurs exactly one period later. Pairing each occurrence with only the next one thus misses no run,
and a seed's lag is always the smallest period of its extension.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.llm.batches import (
    make_arrow_udf,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
)
from tablework.llm.documents import with_struct_fields
from tablework.llm.words import Words, merge_ranges, build_translation_table

MIN_LENGTH = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_removed bigint, kept_text string"""
_INITIAL_STRIDE = 64


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the periodic ``runs`` found in ``text``, and ``kept_text`` with the repeats removed.

    A run is a word span that is maximal for its smallest ``period`` and has at least ``min_length``
    words and ``min_repeats`` periods. Runs may overlap and nest; they are sorted by ``start``, a
    zero-based word index, and then by period. Every word in a run after its first period is
    removed, along with the preceding whitespace. ``n_words`` and ``n_removed`` are word counts.
    Words are compared exactly, and no shuffle is needed.

    Null or empty text has no runs and is unchanged. Each text, however long, is searched in full by
    one task in about O(n log n). Rows are processed independently, so ids may be null or
    duplicated. Other columns pass through unless they share a name with an output column. An empty
    input yields an empty result.
    """
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be at least 3, or the bands of periods would not widen"
        )
    collapse_fn = partial(
        _collapse_texts, build_translation_table(), min_length, min_repeats
    )
    return with_struct_fields(docs, make_arrow_udf(collapse_fn, _RESULT_SCHEMA)("text"))


class _RepeatedNgramIndex:
    """An exact index of the n-grams of a given ``length`` that occur more than once.

    ``places`` holds their positions, grouped by n-gram and then in text order, and ``grams`` holds
    the matching n-gram ids. A longer n-gram is keyed by two shorter ones that cover it, so keys
    never collide.
    """

    def __init__(self, symbols: np.ndarray):
        self.length, self._size = 1, len(symbols)
        self._index(np.arange(self._size), symbols)

    def lengthen(self, length: int) -> None:
        while self.length < length:
            step = min(self.length, length - self.length)
            ngram_ids = np.full(self._size + step, -1)
            ngram_ids[self.places] = self.grams
            positions = np.flatnonzero(
                (ngram_ids[:-step] >= 0) & (ngram_ids[step:] >= 0)
            )
            self._index(
                positions,
                ngram_ids[positions] * self._size + ngram_ids[positions + step],
            )
            self.length += step

    def successive_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's positions except its last, and the lag to the next occurrence."""
        is_same_ngram = self.grams[1:] == self.grams[:-1]
        return self.places[:-1][is_same_ngram], np.diff(self.places)[is_same_ngram]

    def _index(self, positions: np.ndarray, keys: np.ndarray) -> None:
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        entries = np.sort(ngram_ids[is_repeated] << 32 | positions[is_repeated])
        self.grams, self.places = entries >> 32, entries & 0xFFFFFFFF


def _find_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, end) for every run."""

    def get_min_run_length(period: int) -> int:
        return max(min_length, min_repeats * period)

    index = _RepeatedNgramIndex(symbols)
    min_period = 1
    while len(index.places):
        # While min_length is the stricter constraint, the overlap shrinks as the period grows.
        periods = range(min_period, max(min_period, min_length) + 1)
        overlap = min(get_min_run_length(period) - period for period in periods)
        index.lengthen(overlap)
        positions, lags = index.successive_pairs()
        seeds = np.flatnonzero((min_period <= lags) & (lags <= overlap))
        seeds = seeds[np.argsort(positions[seeds])]

        covered_until: dict[int, int] = {}
        for pos, lag in zip(
            positions[seeds].tolist(), lags[seeds].tolist(), strict=True
        ):
            if pos < covered_until.get(lag, 0):
                continue
            start = pos - _common_prefix_length(
                symbols[:pos][::-1], symbols[: pos + lag][::-1]
            )
            covered_until[lag] = pos + _common_prefix_length(
                symbols[pos:], symbols[pos + lag :]
            )
            if covered_until[lag] + lag - start >= get_min_run_length(lag):
                yield start, lag, covered_until[lag] + lag
        min_period = overlap + 1


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    limit = min(len(left), len(right))
    start = 0
    stride = _INITIAL_STRIDE
    while start < limit:
        end = min(start + stride, limit)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start, stride = end, 2 * stride
    return limit


def _collapse_texts(
    table: bytes, min_length: int, min_repeats: int, texts: pa.Array
) -> pa.Array:
    words = Words.of(texts, table)
    encoded = from_bytes_and_offsets(
        np.frombuffer(words.spaced, np.uint8), words.bounds
    ).dictionary_encode()
    # Each text gets a disjoint symbol range, so seeds and runs never cross text boundaries.
    symbols = words.owners * len(encoded.dictionary) + encoded.indices.to_numpy()
    sorted_runs = sorted(_find_runs(symbols, min_length, min_repeats))

    starts, periods, ends = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    relative_starts = starts - words.firsts[words.owners[starts]]
    runs = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.firsts),
        pa.StructArray.from_arrays(
            [relative_starts, ends - starts, periods], _RUN_FIELDS
        ),
    )
    repeat_ranges = merge_ranges(
        [(start + period, end) for start, period, end in sorted_runs]
    )
    return pa.StructArray.from_arrays(
        [words.counts, runs, *_remove_word_ranges(texts, words, repeat_ranges)],
        ("n_words", "runs", "n_removed", "kept_text"),
    )


def _remove_word_ranges(
    texts: pa.Array, words: Words, ranges: list[tuple[int, int]]
) -> tuple[np.ndarray, pa.Array]:
    """Remove the words in ``ranges`` and return each text's removed word count and remaining text.

    No range may start at the first word of a text.
    """
    data, offsets = to_bytes_and_offsets(texts)
    keep_mask = np.ones(len(data), bool)
    removed_words, removed_bytes = np.zeros((2, len(texts)), np.int64)
    for start, end in ranges:
        text_idx = words.owners[start]
        _, byte_start = words.original_range(start - 1, start)
        _, byte_end = words.original_range(start, end)
        keep_mask[offsets[text_idx] + byte_start : offsets[text_idx] + byte_end] = False
        removed_words[text_idx] += end - start
        removed_bytes[text_idx] += byte_end - byte_start
    remaining = from_bytes_and_offsets(
        data[keep_mask],
        offsets - np.cumulative_sum(removed_bytes, include_initial=True),
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return removed_words, remaining.take(nullable_indices).cast(pa.binary()).view(
        pa.string()
    )
