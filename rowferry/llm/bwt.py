"""Compute a capped longest common prefix (LCP) array from the Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), processing each level of the queue as one array.
Texts are treated as cyclic sequences of small non-negative symbols.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `depth` symbols, using prefix doubling."""
    keys = symbols.astype(np.uint64)
    n_values = int(symbols.max()) + 1
    prefix_length = 1
    while prefix_length < depth:
        if n_values > 2**32:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            keys = ranks.view(np.uint64)
            n_values = len(unique_keys)
        keys = keys * np.uint64(n_values) + np.roll(keys, -prefix_length)
        n_values = n_values**2
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    `bwt` holds the symbol before each suffix. Suffixes that share a prefix form an interval,
    which is extended backwards by every symbol that precedes it. An interval for a prefix of
    n + 1 symbols whose end is unvisited sets the LCP there to exactly n, and only those
    intervals are extended further. Positions that are never visited keep `max_lcp`.
    """
    wavelet_matrix = _WaveletMatrix(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    intervals = np.array([[0], [len(bwt)]], np.int32)
    for length in range(max_lcp):
        intervals = wavelet_matrix.extend(intervals)
        intervals = intervals.compress(lcp[intervals[1]] == max_lcp, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:-1]


class _WaveletMatrix:
    """An index for rank queries over a BWT. Its last level is the stably sorted BWT."""

    def __init__(self, bwt: np.ndarray):
        self._zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = bwt & (1 << bit) == 0
            zeros_before = np.zeros(len(bwt) + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._zeros_before.append(zeros_before)
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(self, intervals: np.ndarray) -> np.ndarray:
        """Return the (starts, ends) of all one-symbol backward extensions of `intervals`."""
        for zeros_before in self._zeros_before:
            zero_ranks = zeros_before.take(intervals)
            intervals = np.concatenate(
                [zero_ranks, intervals - zero_ranks + zeros_before[-1]], axis=1
            )
            intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
        return intervals
