"""Byte-level token alignment between two tokenizers, for cross-vocabulary distillation.

Tokenizer A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Both encode the text
with one leading space. A *group* ends at every byte offset where both have a token boundary. A
*link* is a pair of tokens whose byte ranges overlap. The document frequency of a linked id pair
measures how well the ids correspond; :mod:`tablework.llm.pair_counts` computes it over the corpus.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    split,
    struct,
    substring_index,
    transform,
)
from sentencepiece import SentencePieceProcessor

from tablework.llm import pair_counts
from tablework.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    slice_batches,
)
from tablework.llm.pair_counts import FAN_IN, LINKS_PER_SPILL, RADIX_BITS, Spiller
from tablework.llm.tokenizing import TOKEN_ID_TYPE, CachingEncoder, build_byte_alphabet
from tablework.session import arrow_schema
from tablework.staging import stage

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

_ALIGNED_SCHEMA = (
    f"row bigint, doc_id bigint, {' bigint, '.join(SIZE_COLUMNS)} bigint, groups string"
)
_SLICE_BYTES = 512 * 1024
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# Separator after an id in serialized groups: within a side, after A's last, after B's last, at end.
_SEPARATORS = (",", "|", ";", "")
_SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"


def group_lists(spelled: Column) -> Column:
    """Parse groups serialized as ``a1,a2|b1;a3|b2,b3`` into an array of (a, b) id-array structs."""

    def parse_group(group: Column) -> Column:
        a, b = (split(substring_index(group, "|", side), ",") for side in (1, -1))
        return struct(a.cast("array<int>").alias("a"), b.cast("array<int>").alias("b"))

    return transform(array_remove(split(spelled, ";"), ""), parse_group)


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    groups_as: Callable[[Column], Column] = group_lists,
    links_per_spill: int = LINKS_PER_SPILL,
    radix_bits: int = RADIX_BITS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align both encodings of each (doc_id, text) row and score its links against the corpus.

    Returns doc_id, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups``. A link's count is the number of documents that link its two ids.
    A link is best if no other pair with the same A id has a higher count, so ties are all best.
    Groups are serialized as ``a1,a2|b1;a3|b2,b3`` and then transformed by ``groups_as``. The last
    three arguments tune execution and do not affect the result.

    Special token strings are treated as plain text. A text that is null, empty or not encoded
    losslessly by both tokenizers gets zero counts and no groups. Long texts are aligned in full by
    a single task. Every row counts as a document, including duplicates and rows with a null id.
    Other columns are ignored. Empty input returns no rows.
    """
    paths = (byte_level_path, sentencepiece_path)
    spiller = Spiller(links_per_spill, radix_bits)
    aligned, runs = _align_and_spill(docs, paths, spiller, groups_as)
    contributions = pair_counts.compute_contributions(runs, fan_in)
    scored = aligned.join(contributions.hint("shuffle_hash"), "row", "left")
    metrics = (coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum"))
    return scored.select("doc_id", *SIZE_COLUMNS, *metrics, "groups")


def count_linked_id_pairs(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    links_per_spill: int = LINKS_PER_SPILL,
    radix_bits: int = RADIX_BITS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the pair counts used by :func:`align_tokenizers`, as a vocabulary mapping.

    Returns each linked (``a_id``, ``b_id``) pair with its document frequency ``n_docs`` and an
    ``is_best`` flag. ``share`` is the count normalized to sum to 1 per A id, so it can be used to
    weight B's embeddings or probabilities. Only ``text`` is read. Invalid, long and duplicate texts
    are handled as in :func:`align_tokenizers`. Input without links returns no rows.
    """
    paths = (byte_level_path, sentencepiece_path)
    spiller = Spiller(links_per_spill, radix_bits)
    texts = docs.selectExpr("0 AS doc_id", "text")
    _, runs = _align_and_spill(texts, paths, spiller, groups_as=lambda _: lit(""))
    pairs = pair_counts.totals(runs, radix_bits, fan_in)
    return pairs.withColumnsRenamed(
        {"left": "a_id", "right": "b_id", "count": "n_docs"}
    )


def _align_and_spill(
    docs: DataFrame,
    paths: tuple[str, str],
    spiller: Spiller,
    groups_as: Callable[[Column], Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the aligned documents keyed by ``row``, and the spilled runs of their links."""
    spark = docs.sparkSession
    schema = f"{_ALIGNED_SCHEMA}, {pair_counts.RUN_SCHEMA}"
    shared = spark.sparkContext.broadcast(
        {"files": [Path(path).read_bytes() for path in paths]}
    )
    align_partition = partial(_align_batches, shared, spiller, arrow_schema(schema))
    rows = docs.selectExpr(
        "monotonically_increasing_id() row", "bigint(doc_id) doc_id", "text"
    )
    # Tokenization dominates the cost, so produce and stage both documents and runs in one pass.
    staged = stage(
        rows.mapInArrow(align_partition, schema).withColumn(
            "groups", groups_as(col("groups"))
        )
    )
    runs = staged.filter("spill IS NOT NULL").select(
        arrow_schema(pair_counts.RUN_SCHEMA).names
    )
    return staged.filter("row IS NOT NULL"), runs


class _TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    def spell(
        self, texts: pa.Array, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the ids; return whether each text round-trips, and each token's byte length."""
        data, offsets = to_bytes_and_offsets(vocabulary.take(self.ids))
        decoded = from_bytes_and_offsets(
            data, offsets[np.cumulative_sum(self.counts, include_initial=True)]
        )
        return pc.equal(decoded, texts).to_numpy(zero_copy_only=False), np.diff(offsets)


class _Alignment(NamedTuple):
    """Both token sequences, with a bitmask per link indicating which of its tokens end there."""

    a: _TokenBatch
    b: _TokenBatch
    steps: np.ndarray
    n_links: np.ndarray

    def linked_ids(self) -> tuple[np.ndarray, ...]:
        """Return the A id and the B id of every link."""
        return tuple(
            np.repeat(
                side.ids, np.diff(np.flatnonzero(self.steps & end_flag > 0), prepend=-1)
            )
            for side, end_flag in ((self.a, _A_ENDS), (self.b, _B_ENDS))
        )

    def spelled_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_end_mask, b_end_mask = (
            self.steps.compress(self.steps & end_flag > 0) == _BOTH_END
            for end_flag in (_A_ENDS, _B_ENDS)
        )
        sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_end_mask, b_end_mask)
        ]
        is_b = np.repeat(
            np.tile([False, True], len(sizes[0])), np.column_stack(sizes).ravel()
        )
        codes = np.empty(len(is_b), np.int64)
        codes[np.flatnonzero(~is_b)] = 4 * self.a.ids + a_end_mask
        codes[np.flatnonzero(is_b)] = 4 * self.b.ids + 2 * b_end_mask
        bounds = np.cumulative_sum(self.a.counts + self.b.counts, include_initial=True)
        codes[bounds[bounds > 0] - 1] |= 3
        data, offsets = to_bytes_and_offsets(id_strings.take(codes))
        return (
            from_bytes_and_offsets(data, offsets[bounds])
            .cast(pa.binary())
            .view(pa.string())
        )


class _Aligner:
    """Holds both tokenizers and their id-to-bytes lookup tables.

    ``spellings[4 * id + n]`` is the id in decimal followed by the n-th separator.
    """

    def __init__(self, byte_level_json: bytes, sentencepiece_model: bytes):
        definition = json.loads(byte_level_json)
        added_tokens = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
        self._a = CachingEncoder(
            json.dumps(definition | {"added_tokens": added_tokens})
        )
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._vocabularies = _decode_byte_level_vocab(
            definition
        ), _decode_sentencepiece_vocab(self._b)
        ids = range(max(map(len, self._vocabularies)))
        if len(ids) > 2**pair_counts.ID_BITS:
            raise ValueError(
                f"a vocabulary may have at most {2**pair_counts.ID_BITS} ids"
            )
        id_strings = (
            f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS
        )
        self.spellings = pa.array(id_strings, pa.large_binary())

    def align(self, texts: pa.Array) -> _Alignment:
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.binary_join_element_wise(b" ", texts, b"").cast(pa.large_binary())
        data, offsets = to_bytes_and_offsets(self._a.encode(prefixed))
        a = _TokenBatch(
            data.view(TOKEN_ID_TYPE), np.diff(offsets) // TOKEN_ID_TYPE.itemsize
        )
        pieces = pa.array(
            map(self._b.encode, texts.to_pylist()), pa.large_list(pa.uint32())
        )
        b = _TokenBatch(pieces.values.to_numpy(), np.diff(pieces.offsets.to_numpy()))

        a_lossless, a_sizes = a.spell(prefixed, self._vocabularies[0])
        b_lossless, b_sizes = b.spell(prefixed, self._vocabularies[1])
        text_sizes = pc.binary_length(prefixed).to_numpy()
        is_valid = a_lossless & b_lossless & (text_sizes > 1)
        text_ends = np.cumsum(text_sizes * is_valid)
        boundary_flags = np.zeros(text_ends[-1] + 1, np.uint8)
        sides = []
        for side, sizes, end_flag in ((a, a_sizes, _A_ENDS), (b, b_sizes, _B_ENDS)):
            token_mask = np.repeat(is_valid, side.counts)
            boundary_flags[np.cumsum(sizes[token_mask])] |= end_flag
            sides.append(_TokenBatch(side.ids[token_mask], side.counts * is_valid))
        # Each span between consecutive boundaries is the overlap of exactly one token per side.
        link_ends = np.flatnonzero(boundary_flags > 0)
        n_links = np.diff(np.searchsorted(link_ends, text_ends, "right"), prepend=0)
        return _Alignment(*sides, boundary_flags[link_ends], n_links)


def _align_batches(
    shared: Broadcast,
    spiller: Spiller,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document rows and run rows in a combined schema, with nulls in the unused columns."""

    def pad_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        by_name = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns = [
            by_name.get(field.name, pa.nulls(len(batch), field.type))
            for field in schema
        ]
        return pa.record_batch(columns, schema)

    for docs in slice_batches(batches, "text", _SLICE_BYTES):
        # Workers reuse broadcast values across tasks, so cache the loaded tokenizers there.
        if "aligner" not in shared.value:
            shared.value["aligner"] = _Aligner(*shared.value["files"])
        aligned = shared.value["aligner"].align(docs["text"])
        groups = aligned.spelled_groups(shared.value["aligner"].spellings)
        n_a = aligned.a.counts
        n_b = aligned.b.counts
        n_links = aligned.n_links
        size_columns = dict(
            zip(SIZE_COLUMNS, (n_a, n_b, n_a + n_b - n_links, n_links), strict=True)
        )
        doc_columns = {"row": docs["row"], "doc_id": docs["doc_id"], "groups": groups}
        yield pad_to_schema(pa.record_batch(doc_columns | size_columns))
        spiller.add(docs["row"][0].as_py(), n_links, *aligned.linked_ids())
        if spiller.is_full():
            yield pad_to_schema(spiller.spill())
    yield pad_to_schema(spiller.spill())


def _decode_byte_level_vocab(definition: dict) -> pa.Array:
    to_latin1 = {ord(char): byte for byte, char in enumerate(build_byte_alphabet())}
    entries = definition["model"]["vocab"].items()
    by_id = {
        token_id: entry.translate(to_latin1).encode("latin-1", "replace")
        for entry, token_id in entries
    }
    by_id |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary())


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_PIECE, " ").encode()

    return pa.array(map(decode_piece, range(model.vocab_size())), pa.large_binary())
