"""Vectorized word tokenization of text batches, using array operations on their UTF-8 bytes."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablework.llm.batches import to_bytes_and_offsets
from tablework.llm.documents import WORD_PATTERN

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def build_translation_table(
    word_pattern: str = WORD_PATTERN, lower_case: bool = False
) -> bytes:
    """Build a translation table that maps bytes not matching ``word_pattern`` to spaces.

    If ``lower_case`` is set, ASCII letters are lowercased before matching.
    """
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return bytes(
        byte if re.match(word_pattern, chr(byte)) else _SPACE for byte in table
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``spaced`` stores each word followed by one space, so any n-gram is a contiguous slice, and
    word ``i`` starts at ``bounds[i]``. Text ``t`` covers word indices ``firsts[t]`` to
    ``firsts[t + 1]`` (exclusive). ``origins`` holds each word's byte offset in its original text.
    """

    spaced: bytes
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize ``texts`` using a :func:`build_translation_table` table; nulls have no words."""
        data, offsets = to_bytes_and_offsets(texts)
        delimited = np.insert(data, offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )

        mask = normalized != _SPACE
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        mask[ends] = True
        bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        first_word_indices = np.searchsorted(starts, offsets)
        source_offsets = starts - np.repeat(offsets[:-1], np.diff(first_word_indices))
        return cls(
            normalized[mask].tobytes(), bounds, first_word_indices, source_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of each n-gram of ``length`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self.owners)) + length <= self.firsts[1:][self.owners]
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end indices of n-grams; a shorter, non-empty text is one shingle."""
        is_short = (self.counts > 0) & (self.counts < length)
        starts = np.concatenate([self.run_starts(length), self.firsts[:-1][is_short]])
        return starts, np.minimum(starts + length, self.firsts[1:][self.owners[starts]])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-separated words in each ``[start, end)`` range."""
        buffer = self.spaced
        spans = zip(
            self.bounds[starts].tolist(), (self.bounds[ends] - 1).tolist(), strict=True
        )
        return [buffer[start:end] for start, end in spans]

    def original_range(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``[start, end)`` in their original text."""
        last_length = self.bounds[end] - self.bounds[end - 1] - 1
        return int(self.origins[start]), int(self.origins[end - 1] + last_length)

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes.

        Use it only for partitioning and prefiltering. Equality requires comparing the bytes.
        """
        windows = np.ndarray(len(self.spaced), "<u8", self.spaced + bytes(8), strides=1)
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        shift = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = windows[starts] << shift
        tail = windows[starts + np.maximum(lengths - 8, 0)] << shift
        return mix64(mix64(head) + tail + lengths.astype(np.uint64))

    def run_hashes(self, length: int) -> np.ndarray:
        """Compute rolling hashes of all ``length``-word windows, including those spanning texts."""
        hashes = self.hashes()

        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers(_HASH_BASE))]
        )
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return mix64(
            window_sums * powers(pow(_HASH_BASE, -1, 2**64))[: len(window_sums)]
        )


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that are adjacent or overlapping."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result
