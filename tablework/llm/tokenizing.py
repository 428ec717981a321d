"""Encode texts as packed little-endian 32-bit token ids using a ``tokenizers`` file.

A byte-level tokenizer pre-tokenizes text at predictable boundaries and encodes each fragment
independently, and most fragments recur throughout a corpus. For these tokenizers, texts are split
at guaranteed boundaries and only fragments missing from the worker's cache are encoded. This gives
identical ids several times faster. All other tokenizers receive whole texts.
"""

import json
import os
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import reduce
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablework.llm.batches import from_bytes_and_offsets, to_bytes_and_offsets
from tablework.llm.words import mix64

TOKEN_ID_TYPE = np.dtype("<u4")

EncodeFn = Callable[[pa.Array], pa.Array]
"""Encodes texts as packed token ids. Nulls are treated as empty strings."""

_PUNCTUATION = b".,;:!?"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_REMEMBERED_FRAGMENTS = 2**20
_FRAGMENT_BYTES, _IDS_BYTES = 24, 40


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_max_token_id(tokenizer_path: str) -> int:
    """Return the largest id the tokenizer can produce."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> EncodeFn:
    """Return an executor-side function that encodes full texts and appends ``end_id``.

    No other special tokens are added. The tokenizer file is read on the driver and broadcast, so
    executors do not need a local copy.
    """
    shared = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_id_bytes = np.array(end_id, TOKEN_ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["definition"])
        ids = shared.value["encoder"].encode(texts).cast(pa.binary())
        return pc.binary_join_element_wise(ids, end_id_bytes, b"")

    return encode


class CachingEncoder:
    """A tokenizer that caches short fragments in a fixed-size, direct-mapped table.

    A fragment's hash selects its slot, which stores the fragment and its token ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_openers = _word_openers(json.loads(definition))
        self._model = self._tokenizer.model
        self._alphabet = build_byte_alphabet()
        self._memory = np.zeros(
            (_REMEMBERED_FRAGMENTS, _FRAGMENT_BYTES + _IDS_BYTES), np.uint8
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as bytes."""
        data, offsets = to_bytes_and_offsets(texts)
        split_offsets = self._cuts(data, offsets)
        fragments = from_bytes_and_offsets(data, split_offsets).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        return from_bytes_and_offsets(
            ids, id_offsets[np.searchsorted(split_offsets, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split texts into fragments.

        Splits fall between texts and before a word's leading space or trailing punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._word_openers is not None:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            punctuation = (
                np.flatnonzero(
                    np.any([data[1:] == byte for byte in _PUNCTUATION], axis=0)
                )
                + 1
            )
            is_boundary[spaces[self._word_openers[data[spaces + 1]]]] = True
            is_boundary[offsets - 1] = False
            is_boundary[punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments, encoding and caching any misses."""
        keys = _to_padded_rows(fragments, _FRAGMENT_BYTES)
        slots = reduce(lambda acc, chunk: mix64(acc + chunk), keys.view(np.uint64).T, 0)
        slots = (slots % len(self._memory)).astype(np.int64)
        cached_keys, cached_ids = np.hsplit(
            self._memory.take(slots, axis=0), [_FRAGMENT_BYTES]
        )
        is_miss = (cached_keys.view(np.uint64) != keys.view(np.uint64)).any(axis=1)

        misses = fragments.filter(is_miss).to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._ask, misses)), pa.large_binary())
        entries = np.hstack([keys[is_miss], _to_padded_rows(encoded, _IDS_BYTES)])
        is_cacheable = (entries[:, _FRAGMENT_BYTES - 1] < _FRAGMENT_BYTES) & (
            entries[:, -1] < _IDS_BYTES
        )
        self._memory[slots[is_miss][is_cacheable]] = entries[is_cacheable]

        hits = _from_padded_rows(cached_ids[~is_miss])
        indices = (
            np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([hits, encoded]).take(indices)

    def _ask(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if self._word_openers is not None and text.removeprefix(" ").isalpha():
            # The pre-tokenizer never splits a run of letters, so call the model directly.
            byte_level_text, _ = charmap_decode(fragment, "strict", self._alphabet)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _to_padded_rows(values: pa.Array, width: int) -> np.ndarray:
    """Zero-pad each value and store its length in the last byte (``width`` if truncated)."""
    data, offsets = to_bytes_and_offsets(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    data = rows[np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]]
    return from_bytes_and_offsets(
        data, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
    )


def build_byte_alphabet() -> str:
    """Build the byte-level alphabet: visible bytes map to Latin-1, the rest to U+0100 onward."""
    extra_code_points = count(0x100)
    is_visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return "".join(
        chr(byte if visible else next(extra_code_points))
        for byte, visible in enumerate(is_visible)
    )


def _word_openers(definition: dict) -> np.ndarray | None:
    """Return a mask of byte values for which the tokenizer always splits before a preceding space.

    Returns None if the tokenizer's settings could make a fragment's ids depend on its context.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
    )
    token_contents = [token["content"].encode() for token in added_tokens]
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    spans_boundaries = not set(b"".join(token_contents)).isdisjoint(b" " + _PUNCTUATION)
    if is_context_sensitive or spans_boundaries or not is_plain_byte_level:
        return None
    is_word_start = np.arange(256) > ord(" ")
    # Exclude the first bytes of non-ASCII UTF-8 whitespace and of added tokens (extracted first).
    is_word_start[
        [0xC2, 0xE1, 0xE2, 0xE3, *(content[0] for content in token_contents)]
    ] = False
    return is_word_start
