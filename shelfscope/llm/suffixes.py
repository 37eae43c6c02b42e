"""Longest previous factors (LPF) from a suffix array (Crochemore and Ilie, 2008).

Among the suffixes that start before a given suffix, the one with the longest common prefix (LCP) is
its nearest neighbour on either side in suffix order. The previous and next smaller values in the
suffix array are therefore the only two candidates for its longest earlier match.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each suffix of ``data`` at ``starts``, its maximum LCP with one listed earlier.

    Suffixes are sorted and compared on their first ``depth`` bytes and must be at least that long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch], first_mismatch, depth
    )

    left_lcp = _match_with_previous_smaller(suffix_array, lcp)
    right_lcp = _match_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int32)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP with the nearest one to its left that has a smaller position, or 0.

    The LCP of any two suffixes is the range minimum of ``adjacent_lcp`` between them. The search
    is vectorised and uses binary lifting to skip larger positions in decreasing powers of two.
    """
    positions = np.r_[-1, positions].astype(np.int32)
    lcp = np.r_[0, 0, adjacent_lcp].astype(np.int32)
    # Minimum position and minimum LCP over the ranges of length 1, 2, 4, ... ending at each index.
    sparse_table = [(positions, lcp)]
    while 1 << len(sparse_table) < len(positions):
        sparse_table.append(
            tuple(
                _widen_range_minima(minima, 1 << len(sparse_table) - 1)
                for minima in sparse_table[-1]
            )
        )

    query_idx = np.flatnonzero(positions[:-1] > positions[1:]) + 1
    query_positions = positions[query_idx]
    cursor = query_idx - 1
    query_lcp = lcp[query_idx]
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        skip_idx = np.flatnonzero(min_position[cursor] > query_positions)
        query_lcp[skip_idx] = np.minimum(query_lcp[skip_idx], min_lcp[cursor[skip_idx]])
        cursor[skip_idx] -= 1 << level
    lcp[query_idx] = query_lcp
    return lcp[1:]


def _widen_range_minima(minima: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate([minima[:width], np.minimum(minima[width:], minima[:-width])])
