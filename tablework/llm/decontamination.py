"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Texts are normalised to words of lower-case letters, digits and non-ASCII characters. The automaton
indexes every word n-gram of every question and answer. Each word is encoded as its id in the
benchmark vocabulary, so matches are exact. Each document is scanned once, without a shuffle, and
each match is mapped back to its offsets in the original text.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_count,
)

from tablework.llm.automaton import UNKNOWN, Automaton
from tablework.llm.batches import make_arrow_udf, from_bytes_and_offsets
from tablework.llm.documents import (
    DOC_KEY_COLUMNS,
    build_key_columns,
    with_struct_fields,
    join_findings,
)
from tablework.llm.words import Words, merge_ranges, build_translation_table
from tablework.staging import stage

WINDOW_WORDS = 10
WORDS_PER_AUTOMATON = 5_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = build_translation_table(_WORD_PATTERN, lower_case=True)
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_MATCH_FIELD_TYPES = {"item_ids": "array<string>", "spans": _SPANS_TYPE}
_RESULT_SCHEMA = f"""struct<
    n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_TYPE},
    contaminated: boolean>"""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``text_columns`` of ``benchmark``.

    An n-gram is ``window`` consecutive words of a benchmark text, or the whole text if shorter.
    Adds ``n_words``; ``n_hit``, the number of words covered by a match; the sorted ``item_ids`` of
    the matched items, as strings; the matched ``spans``, as half-open ranges in both code points of
    the original text and words; and a ``contaminated`` flag.

    The automaton uses up to 150 bytes per benchmark word in every Python worker. Because it is
    broadcast, its size is capped at ``words_per_automaton`` plus one text. Only larger benchmarks
    need additional automata and scans, which produce the same result.

    A null text in either table has no words. An item with a null ``item_id`` still matches but is
    not listed, and item ids are deduplicated. Each row of ``docs`` is scanned independently and in
    full, regardless of length; see :mod:`tablework.llm.documents` for how other columns are
    handled. An empty ``docs`` returns no rows, and an empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = _iter_benchmark_blocks(benchmark, text_columns, words_per_automaton)
    sc = docs.sparkSession.sparkContext
    indexes = (
        sc.broadcast(_PickleByValue(_BenchmarkIndex(items, window))) for items in blocks
    )
    index, match_dfs = next(indexes), []
    for next_index in indexes:
        scanned = with_struct_fields(
            docs.select(*build_key_columns(), "text"), _scan_text(index)
        )
        match_dfs.append(
            stage(
                scanned.filter("contaminated").select(
                    *DOC_KEY_COLUMNS, *_MATCH_FIELD_TYPES
                )
            )
        )
        index.destroy()
        index = next_index
    if not match_dfs:
        return with_struct_fields(docs, _scan_text(index))
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in _MATCH_FIELD_TYPES)
    prior_matches = (
        reduce(DataFrame.union, match_dfs).groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs)
    )
    return join_findings(docs, prior_matches, partial(_scan_text, index))


def _scan_text(index: Broadcast, earlier: Column | None = None) -> Column:
    """Scan ``text`` with one automaton and merge in the ``earlier`` matches of other automata."""
    prior_columns = (
        lit(None).cast(data_type) if earlier is None else earlier[name]
        for name, data_type in _MATCH_FIELD_TYPES.items()
    )
    return make_arrow_udf(partial(_scan, index), _RESULT_SCHEMA)("text", *prior_columns)


def _iter_benchmark_blocks(
    benchmark: DataFrame, text_columns: Sequence[str], word_limit: int
) -> Iterator[list]:
    """Yield blocks of (item id, text) pairs of about ``word_limit`` words, or one empty block."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    texts_with_counts = texts.withColumn(
        "words", regexp_count("text", lit(_WORD_PATTERN))
    ).filter("words > 0")
    block, block_words = [], 0
    for item_id, text, n_words in texts_with_counts.toLocalIterator():
        if block_words >= word_limit:
            yield block
            block, block_words = [], 0
        block.append((item_id, text))
        block_words += n_words
    yield block


class _BenchmarkIndex:
    """An automaton over a block of benchmark items, with a mapping from final states to items."""

    def __init__(self, items: list, window: int):
        words = Words.of(
            pa.array([text for _, text in items], pa.large_string()),
            _NORMALISATION_TABLE,
        )
        encoded, (starts, ends) = _words_to_arrow(
            words
        ).dictionary_encode(), words.shingles(window)
        self._vocabulary = encoded.dictionary
        self._automaton = Automaton(encoded.indices.to_numpy(), starts, ends)
        order = np.argsort(self._automaton.finals)
        self._finals = self._automaton.finals[order]
        self._owners = words.owners[starts[order]]
        self._item_ids = np.array([item_id for item_id, _ in items], object)

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield each match's text index, start and end word in that text, and final state."""
        symbols = (
            pc.index_in(_words_to_arrow(words), self._vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        delimited_symbols = np.insert(symbols, words.firsts[1:], UNKNOWN)
        text_starts = words.firsts + np.arange(len(words.firsts))
        for starts, ends, states in self._automaton.matches(delimited_symbols):
            text_indices = np.searchsorted(text_starts, starts, "right") - 1
            columns = (
                text_indices,
                starts - text_starts[text_indices],
                ends - text_starts[text_indices],
                states,
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def items_of(self, state: int) -> set:
        start, end = np.searchsorted(self._finals, [state, state + 1])
        return set(self._item_ids[self._owners[start:end]])


class _PickleByValue:
    """Pickles a value with its class definitions, which a broadcast would pickle by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _words_to_arrow(words: Words) -> pa.Array:
    return from_bytes_and_offsets(np.frombuffer(words.spaced, np.uint8), words.bounds)


def _scan(
    index: Broadcast, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> list[tuple]:
    """Scan ``texts`` and merge the matches with the ``item_ids`` and ``spans`` of earlier scans."""
    words = Words.of(texts, _NORMALISATION_TABLE)
    text_starts = words.firsts.tolist()
    matched_ids = [set(prior_ids or ()) for prior_ids in item_ids.to_pylist()]
    matched_ranges = [
        [(span["first_word"], span["end_word"]) for span in prior_spans or ()]
        for prior_spans in spans.to_pylist()
    ]
    matched_states = set()
    for text_index, start, end, state in index.value.matches(words):
        matched_states.add((text_index, state))
        matched_ranges[text_index].append((start, end))
    for text_index, state in matched_states:
        matched_ids[text_index] |= index.value.items_of(state)

    results = []
    for text_index, n_words in enumerate(words.counts.tolist()):
        ranges = merge_ranges(matched_ranges[text_index])
        text_spans = (
            list(
                _add_char_offsets(
                    texts[text_index], words, text_starts[text_index], ranges
                )
            )
            if ranges
            else []
        )
        n_hit = sum(end - start for start, end in ranges)
        results.append(
            (
                n_words,
                n_hit,
                sorted(matched_ids[text_index] - {None}),
                text_spans,
                n_hit > 0,
            )
        )
    return results


def _add_char_offsets(
    text: pa.Scalar, words: Words, first_word: int, ranges: list
) -> Iterator[tuple]:
    """Prefix each of the sorted word ranges with its start and end code points in ``text``."""
    text_bytes = text.as_buffer()
    prev_offset = 0
    code_points = 0
    for start, end in ranges:
        char_offsets = []
        for byte_offset in words.original_range(first_word + start, first_word + end):
            code_points += len(
                str(text_bytes[prev_offset:byte_offset], "utf-8", "replace")
            )
            prev_offset = byte_offset
            char_offsets.append(code_points)
        yield *char_offsets, start, end
