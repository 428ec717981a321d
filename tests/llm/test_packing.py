import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pytest

from tablework.llm.bin_search import pack_best_fit_decreasing, improve_packing
from tablework.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from tests.helpers import in_order, rows
from tests.llm.samples import DOC_SCHEMA, prose


def get_validated_sequences(packed_df, capacity):
    """Return piece lengths per sequence, asserting that pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize(
    "bins",
    [
        [[6], [3], [4], [7]],
        [[5, 3], [5, 4], [3]],
        [[4, 4], [3, 3, 3], [3]],
        [[5, 2, 2], [5, 3], [3]],
    ],
    ids=["moves", "one for one", "one for two", "two for one"],
)
def test_moves_and_swaps_eliminate_a_bin(bins):
    assert list(map(sum, improve_packing(bins, 10))) == [10, 10]


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(7)
    lengths = [rng.randint(256, 512) for _ in range(3000)]
    initial_bins = pack_best_fit_decreasing(lengths, 1024)
    bins = improve_packing(initial_bins, 1024)
    assert Counter(length for bin_lengths in bins for length in bin_lengths) == Counter(
        lengths
    )
    assert max(map(sum, bins)) <= 1024
    assert len(bins) < 0.97 * len(initial_bins)


def test_small_groups_pack_nearly_as_well_as_a_single_group(frame):
    rng = random.Random(8)
    lengths = sorted(min(int(rng.expovariate(1 / 40)) + 1, 128) for _ in range(4000))
    packed_df = pack(
        frame("length int", zip(lengths)), capacity=128, pieces_per_group=500
    )
    sequences = get_validated_sequences(packed_df, 128)
    assert sorted(length for sequence in sequences for length in sequence) == lengths
    assert len(sequences) <= sum(lengths) / 128 + 8


def test_documents_round_trip_through_packed_sequences(
    cluttered, tokenizer_path, plain_ids
):
    docs = [
        (doc_id, " a" * size) for doc_id, size in enumerate([1, 62, 63, 64, 127, 128])
    ]
    docs += [
        (6, prose(1, 30_000)),
        (7, None),
        (8, ""),
        (None, "no id"),
        *[(9, "twice")] * 2,
    ]
    packed_df = pack(
        tokenize_and_chunk(cluttered(DOC_SCHEMA, docs), tokenizer_path, 2, capacity=64),
        64,
    )
    get_validated_sequences(packed_df, 64)
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in in_order(assemble_sequences(packed_df))
    }

    expected = []
    for doc_id, text in docs:
        token_ids = [*plain_ids(text), 2]
        lengths = [(len(token_ids) - 1) % 64 + 1, *[64] * ((len(token_ids) - 1) // 64)]
        for piece, stop in enumerate(accumulate(lengths)):
            start = stop - lengths[piece]
            expected.append((doc_id, piece, start, tuple(token_ids[start:stop])))
    actual = [
        (
            doc_id,
            piece,
            start,
            tuple(sequences[sequence_id][offset : offset + length].tolist()),
        )
        for doc_id, piece, start, length, _, sequence_id, offset in in_order(packed_df)
    ]
    assert Counter(actual) == Counter(expected)


def test_invalid_lengths_are_retained_with_null_offset(cluttered):
    packed_df = pack(cluttered("length int", zip([None, 0, 9, 8, 3])), capacity=8)
    expected = [(None, None), (0, None), (3, 0), (8, 0), (9, None)]
    assert (
        rows(packed_df.filter("row = 'extra' AND piece = 'extra'"), "length", "offset")
        == expected
    )


def test_empty_input(frame, tokenizer_path):
    assert (
        rows(pack(tokenize_and_chunk(frame(DOC_SCHEMA, []), tokenizer_path, 2))) == []
    )


def test_local_search_leaves_no_improving_swap_and_is_nearly_always_optimal():
    def get_subset_sums(lengths):
        return {
            sum(subset) for size in range(3) for subset in combinations(lengths, size)
        }

    def compute_min_bins(lengths, residuals=()):
        if not lengths:
            return len(residuals)
        first, *rest = lengths
        feasible_bins = [i for i, residual in enumerate(residuals) if residual >= first]
        options = [
            (*residuals[:i], residuals[i] - first, *residuals[i + 1 :])
            for i in feasible_bins
        ]
        return min(
            compute_min_bins(rest, option)
            for option in [*options, (*residuals, 100 - first)]
        )

    rng, gap_counts = random.Random(11), Counter()
    for _ in range(300):
        lengths = [rng.randint(18, 55) for _ in range(9)]
        bins = improve_packing(pack_best_fit_decreasing(lengths, 100), 100)
        assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 100
        gap_counts[len(bins) - compute_min_bins(lengths)] += 1
        exceeds_lower_bound = sum(lengths) <= 100 * (len(bins) - 1)
        for target, source in permutations(bins, 2) if exceeds_lower_bound else ():
            gains = {
                added - removed
                for added, removed in product(
                    get_subset_sums(source), get_subset_sums(target)
                )
            }
            residual = 100 - sum(target)
            assert sum(target) <= sum(source) or not any(
                0 < gain <= residual for gain in gains
            )
    assert max(gap_counts) <= 1 and gap_counts[0] >= 294


def test_equal_lengths_are_packed_in_input_order(frame):
    pieces_df = frame("number int, length int", [(i, 3) for i in range(6)]).coalesce(1)
    placements = rows(pack(pieces_df, capacity=10), "number", "sequence_id", "offset")
    assert [offset for _, _, offset in placements] == [0, 3, 6] * 2
    assert len({sequence_id for _, sequence_id, _ in placements[:3]}) == 1
