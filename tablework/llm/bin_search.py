"""Bin packing with best-fit decreasing, followed by an exchange-based local search.

The search increases the sum of squared bin loads. That sum grows whenever load moves to a bin from
an emptier one, so free capacity concentrates in a few bins until they are empty.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]
Bundle = tuple[int, ...]


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until reaching a local optimum or the lower bound.

    An exchange trades one or two lengths for zero, one or two: a move, a one-for-one swap, a
    two-for-one swap or a swap of pairs.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(
        [bin_ for bin_ in bins if sum(bin_) < capacity], capacity
    ):
        bins = [bin_ for bin_ in bins if bin_]
    return bins


def _run_exchange_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Apply each bin's best exchange with an emptier bin, fullest first; return True on change."""
    underfull_bins.sort(key=sum, reverse=True)
    bundles = [_get_bundles_by_total(lengths) for lengths in underfull_bins]
    # Map each bundle total to the indices of the bins that can supply it, emptiest last.
    donors_by_total: dict[int, list[int]] = defaultdict(list)
    for bin_index, bin_bundles in enumerate(bundles):
        for total in bin_bundles:
            donors_by_total[total].append(bin_index)
    available_mask, changed = sum(1 << total for total in donors_by_total), set()

    def find_max_gain(receiver: int, outgoing_total: int, free_space: int) -> int:
        nonlocal available_mask
        while gain := (
            available_mask >> (outgoing_total + 1) & ((1 << free_space) - 1)
        ).bit_length():
            candidates = donors_by_total[outgoing_total + gain]
            while candidates and candidates[-1] in changed:
                candidates.pop()
            if candidates and candidates[-1] > receiver:
                break
            available_mask ^= 1 << (outgoing_total + gain)
        return gain

    for receiver, lengths in enumerate(underfull_bins):
        if receiver in changed:
            continue
        free_space = capacity - sum(lengths)
        gain, outgoing_total = max(
            (find_max_gain(receiver, total, free_space), total)
            for total in bundles[receiver]
        )
        if gain:
            donor = donors_by_total[outgoing_total + gain][-1]
            _move_bundle(
                bundles[donor][outgoing_total + gain], underfull_bins[donor], lengths
            )
            _move_bundle(
                bundles[receiver][outgoing_total], lengths, underfull_bins[donor]
            )
            changed.update((receiver, donor))
    return bool(changed)


def _get_bundles_by_total(lengths: Bin) -> dict[int, Bundle]:
    """Map each total reachable with at most two of a bin's lengths to one such combination."""
    counts = Counter(lengths)
    pairs = (
        (first, second)
        for first, second in combinations_with_replacement(counts, 2)
        if first != second or counts[first] > 1
    )
    return {sum(bundle): bundle for bundle in ((), *pairs, *zip(counts))}


def _move_bundle(bundle: Bundle, source_bin: Bin, target_bin: Bin) -> None:
    for length in bundle:
        source_bin.remove(length)
        target_bin.append(length)
