"""Brute-force reference for periodic run detection that tries every period at every position."""

from hashlib import sha256

import numpy as np


def find_runs(words, min_length=6, min_repeats=4):
    """Return (start, length, period) for every run, sorted by start and then period."""
    _, word_ids = np.unique(np.array(words, object), return_inverse=True)
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_match = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        long_enough = ends + period - starts >= max(min_length, min_repeats * period)
        for start, end in zip(
            starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True
        ):
            min_period_by_span.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def report(words):
    """Return the run count, longest run and its exponent, and hashes of runs and cleaned text."""
    runs = find_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    return (
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )
