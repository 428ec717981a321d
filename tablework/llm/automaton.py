"""An Aho-Corasick automaton over integer symbols, stored in flat arrays at 13 bytes per state.

States are numbered breadth-first from the root, 0. ``edges[s]`` packs the parent and symbol of the
edge into state ``s`` as one integer, so the array is sorted and a transition is a binary search.
The input is split into lanes that are scanned in lockstep, so NumPy can vectorize the scan.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

UNKNOWN = -1

_SYMBOL_BITS = 32
_LANE = 96


class Automaton:
    """A matcher for the patterns ``symbols[start:end]``; ``finals`` holds their final states."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self._longest = int((ends - starts).max(initial=0))
        levels = [np.array([-1])]
        self.finals = np.zeros(len(starts), np.int64)
        for depth in range(self._longest):
            active = np.flatnonzero(starts + depth < ends)
            edges = (
                self.finals[active] << _SYMBOL_BITS | symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edges, return_inverse=True)
            self.finals[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges = np.concatenate(levels)
        self._level_ends = np.cumsum(list(map(len, levels)))

        self._failures = np.zeros(len(self._edges), np.int32)
        # Number of patterns that end at each state, including those reached by failure links.
        self._reports = np.zeros(len(self._edges), np.min_scalar_type(self._longest))
        self._reports[self.finals] = 1
        for level_start, edges in zip(self._level_ends[1:], levels[2:], strict=False):
            parents, edge_symbols = np.divmod(edges, 1 << _SYMBOL_BITS)
            level = slice(level_start, level_start + len(edges))
            self._failures[level] = self._step(self._failures[parents], edge_symbols)
            self._reports[level] += self._reports[self._failures[level]]

    def matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and final states of all matches. No match spans UNKNOWN."""
        states = self._scan(symbols)
        ends = np.flatnonzero(self._reports[states]) + 1
        states = states[ends - 1]
        while len(states):
            failure_states = self._failures[states]
            is_final = self._reports[states] > self._reports[failure_states]
            lengths = np.searchsorted(self._level_ends, states[is_final], "right")
            yield ends[is_final] - lengths, ends[is_final], states[is_final]
            has_suffix_match = self._reports[failure_states] > 0
            ends = ends[has_suffix_match]
            states = failure_states[has_suffix_match]

    def _scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        Lanes overlap by the longest pattern's length, since no state depends on earlier input.
        """
        overlap = self._longest
        lane_length = max(_LANE, 4 * self._longest)
        padded = np.pad(symbols, (overlap, lane_length), constant_values=UNKNOWN)
        lanes = sliding_window_view(padded, overlap + lane_length)[::lane_length]
        states = [np.zeros(len(lanes), np.int64)]
        for column in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], column))
        return np.column_stack(states[overlap + 1 :]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(symbols != UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[pending] = edge_indices * has_edge
            unmatched = np.flatnonzero(~has_edge & (states > 0))
            pending = pending[unmatched]
            states = self._failures[states[unmatched]]
        return next_states
