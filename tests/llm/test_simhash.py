import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tablework.llm.components import connected_components
from tablework.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tablework.session import session_setting
from tests.helpers import rows
from tests.llm.samples import DOC_SCHEMA, ascii_lower, prose, split_words


def fingerprint_of(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def compute_expected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_set_of_differing_bits_is_excluded_by_some_mask(radius):
    masks = build_covering_masks(radius)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


def test_refined_masks_preserve_coverage_and_bound_bucket_size():
    for mask in build_covering_masks(3):
        refined_masks = build_covering_masks(3, fixed=mask)
        assert all(
            refined & mask == mask and refined.bit_count() >= 48
            for refined in refined_masks
        )
        for bits in combinations((bit for bit in range(64) if not mask >> bit & 1), 3):
            assert any(
                not refined & sum(1 << bit for bit in bits) for refined in refined_masks
            )


def test_links_yield_same_components_as_all_near_duplicate_pairs(frame, either_path):
    rng, fingerprints = random.Random(5), set()
    for center in (0, -1, *(rng.getrandbits(63) for _ in range(20))):
        for _ in range(rng.choice([2, 5, 150])):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            fingerprints.add((center ^ flip_mask) % 2**64 - 2**63)
    edges = rows(link_fingerprints(frame("value bigint", zip(fingerprints))))
    pairs = [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)]
    assert compute_expected_components(edges) == compute_expected_components(pairs)
    assert len(edges) < len(pairs) / 3


def test_connected_components_of_chain_and_star_across_partitions(spark, frame):
    chain = random.Random(6).sample(range(-500, 500), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1100)),
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = rows(
            connected_components(frame("a bigint, b bigint", [*edges, (7000, 7000)]))
        )
    expected = compute_expected_components(edges).items()
    assert actual == sorted((node, root) for node, root in expected if node != root)


def test_groups_match_brute_force(frame):
    texts = [prose(seed % 7, 400) + f" {prose(seed, seed % 9)}" for seed in range(70)]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "ÉTÉ two",
        "été two",
        "a b c",
        prose(8, 70_000),
    ]
    fingerprints = list(map(fingerprint_of, texts))
    pairs = combinations(range(len(texts)), 2)
    roots = compute_expected_components(
        (a, b) for a, b in pairs if is_near_duplicate(fingerprints[a], fingerprints[b])
    )
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in enumerate(fingerprints)
    ]
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    assert rows(group_near_duplicates(frame(DOC_SCHEMA, enumerate(texts)))) == expected


def test_keeps_one_row_per_near_duplicate_group(cluttered, hot):
    duplicate_text = prose(1, 30)
    unique_text = prose(2, 30)
    docs = [
        *((doc_id, duplicate_text) for doc_id in range(10, 40)),
        *[(5, duplicate_text.upper().replace("É", "é").replace("Ñ", "ñ"))] * 3,
        (None, duplicate_text),
        (5, unique_text),
        (None, "nameless"),
        (7, None),
        (8, ""),
    ]
    input_df = cluttered(DOC_SCHEMA, docs)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(None, "nameless"), *sorted([docs[30], (5, unique_text)]), (7, None)]
    assert (
        rows(deduplicated_df.filter("fingerprint = 'extra'"), "doc_id", "text")
        == expected
    )


def test_empty_input(frame):
    assert rows(group_near_duplicates(frame(DOC_SCHEMA, []))) == []


def test_grouping_handles_null_and_duplicate_ids(cluttered):
    docs = [(None, "a"), (None, "b"), (2, "b"), *[(3, "c")] * 2, (3, "b")]
    groups = rows(
        group_near_duplicates(cluttered(DOC_SCHEMA, docs)), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 2), (2, 2), (3, 2), (3, 3), (3, 3)]
