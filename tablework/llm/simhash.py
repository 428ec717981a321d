"""Near-duplicate grouping with SimHash, using covering LSH to avoid false negatives.

For a Hamming radius r, each bit position gets a non-zero label of r + 1 bits. Each non-zero vector
of that length defines a mask of the positions whose label has odd parity with it. Any r labels are
orthogonal to at least one such vector, so two fingerprints that differ in at most r bits match
under at least one mask and share a bucket in that mask's hash table (Pagh, "Locality-sensitive
hashing without false negatives", 2016).

Only distinct fingerprints are searched, so exact duplicates add no search cost. Skewed buckets are
subdivided by a second covering on the bits outside their mask. Buckets emit spanning trees rather
than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, first, struct
from xxhash import xxh64_intdigest

from tablework.llm.batches import make_arrow_udf
from tablework.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from tablework.llm.documents import DOC_KEY_COLUMNS, build_key_columns, only
from tablework.llm.words import Words, build_translation_table
from tablework.operators.skew import lookup_join, split_by_hot_keys
from tablework.staging import stage, staged_result

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42

_FINGERPRINT_BITS = 64
_MAX_HAMMING_RADIUS = 6
_LOWER_CASE_TABLE = build_translation_table(lower_case=True)
_SHINGLES_PER_BLOCK = 2**16 - 1
# Pairwise comparison is quadratic, so a bucket counts as skewed well below the hot-key threshold.
_BUCKET_SKEW_TOLERANCE = 0.1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it
    is set in more than half of the XXH64 hashes of the text's shingles. A text shorter than
    ``shingle_words`` forms a single shingle. Fingerprints within Hamming distance ``radius`` are
    linked, and each connected component is identified by its smallest doc_id.

    Null texts and texts with no words have fingerprint zero and are linked as usual. Duplicate rows
    get identical results. A component with only null ids has a null ``component_id``. Long texts
    are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component"
    )
    groups = members.groupBy("component").agg(
        expr("min(doc_id) name"), expr("count(*) size")
    )
    # Most documents are singletons and use their own id. Stage the rest for a broadcast or split.
    component_ids = stage(groups.filter("size > 1").drop("size"))
    return lookup_join(members, component_ids, ["component"]).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(name, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return the row with the smallest id in each :func:`group_near_duplicates` group, unchanged.

    Exact duplicate rows are also deduplicated. See :mod:`tablework.llm.documents` for id edge cases.
    """
    key_counts = (
        _assign_components(docs, shingle_words, radius)
        .groupBy("component", *DOC_KEY_COLUMNS)
        .count()
    )
    canonical_keys = key_counts.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "count")).alias("first")
    )
    canonical_keys = stage(canonical_keys.select("first.*"))
    unique_docs = only(docs, canonical_keys.filter("count = 1"))
    duplicate_keys = canonical_keys.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        docs.groupBy(*build_key_columns())
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
    return unique_docs.union(only(deduplicated, duplicate_keys))


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build masks such that any ``radius`` bits outside ``fixed`` are all unset in at least one.

    Every mask includes the ``fixed`` bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed >> bit & 1]
    labels = dict(zip(free_bits, cycle(vectors)))
    return [
        fixed
        | sum(1 << bit for bit in free_bits if (labels[bit] & vector).bit_count() % 2)
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return edges that connect distinct 64-bit fingerprints into near-duplicate groups.

    The edges give the same connected components as linking every pair within ``radius`` bits.
    At radius 3, two coverings leave at most 16 bits free, so a second-level bucket has at most
    65,536 members regardless of the data.
    """
    if not 0 <= radius <= _MAX_HAMMING_RADIUS:
        raise ValueError(
            f"the tables double with each bit; use a radius up to {_MAX_HAMMING_RADIUS}"
        )

    def to_sql_array(masks: list[int]) -> str:
        signed = np.array(masks, np.uint64).view(np.int64)
        return "array({})".format(", ".join(f"{mask}L" for mask in signed))

    def assign_buckets(df: DataFrame, masks_expr: str) -> DataFrame:
        exploded = df.selectExpr(
            "fingerprint", f"posexplode({masks_expr}) AS (number, mask)"
        )
        bucket_expr = "xxhash64(mask, fingerprint & mask) AS bucket"
        return exploded.selectExpr("number AS mask_number", bucket_expr, "fingerprint")

    masks = build_covering_masks(radius)
    entries = assign_buckets(fingerprints.toDF("fingerprint"), to_sql_array(masks))
    entries, skewed_entries = split_by_hot_keys(
        entries, ["bucket"], _BUCKET_SKEW_TOLERANCE
    )
    if skewed_entries is not None:
        refined_masks = ", ".join(
            to_sql_array(build_covering_masks(radius, fixed=mask)) for mask in masks
        )
        entries = entries.union(
            assign_buckets(skewed_entries, f"array({refined_masks})[mask_number]")
        )

    # Partial collect_list aggregation does not reduce the data, so shuffle the raw rows instead.
    buckets = entries.repartition("bucket").groupBy("bucket")
    candidate_buckets = buckets.agg(
        collect_list("fingerprint").alias("members")
    ).filter("size(members) > 1")
    return candidate_buckets.select("members").mapInArrow(
        partial(_link_buckets, radius), EDGE_SCHEMA
    )


@staged_result
def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_udf = make_arrow_udf(
        partial(_compute_fingerprints, shingle_words), "bigint"
    )
    fingerprints = stage(
        docs.select(
            "doc_id", *build_key_columns(), fingerprint_udf("text").alias("fingerprint")
        )
    )
    edges = link_fingerprints(
        stage(fingerprints.select("fingerprint").distinct()), radius
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = lookup_join(fingerprints, roots, ["fingerprint"])
    return members.select(
        *fingerprints.columns, coalesce("root", "fingerprint").alias("component")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    words = Words.of(texts, _LOWER_CASE_TABLE)
    starts, ends = words.shingles(shingle_words)
    doc_indices = words.owners[starts]

    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for block_start in range(0, len(starts), _SHINGLES_PER_BLOCK):
        block = slice(block_start, block_start + _SHINGLES_PER_BLOCK)
        shingles = words.runs(starts[block], ends[block])
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        doc_offsets = np.flatnonzero(np.diff(doc_indices[block], prepend=-1))
        for bit in range(16):
            # One addition counts four bit positions, each in a 16-bit lane that cannot overflow.
            lanes = np.add.reduceat(hashes >> bit & 0x0001_0001_0001_0001, doc_offsets)
            bit_counts[doc_indices[block][doc_offsets], bit::16] += lanes.view(
                "<u2"
            ).reshape(-1, 4)
    is_set = 2 * bit_counts > np.bincount(doc_indices, minlength=len(texts))[:, None]
    return np.packbits(is_set, bitorder="little").view("<i8")


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        pairs
        for batch in batches
        for pairs in _find_near_pairs(batch["members"], radius)
    )


def _find_near_pairs(buckets: pa.ListArray, radius: int) -> Iterator[np.ndarray]:
    """Yield each bucket's pairs within ``radius`` bits, vectorised across buckets per offset."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        distances = np.bitwise_count(
            (members[indices] ^ members[indices + offset]).view(np.uint64)
        )
        match_indices = indices[distances <= radius]
        yield np.stack([members[match_indices], members[match_indices + offset]])
