"""Suffix arrays, longest-common-prefix (LCP) arrays, and maximal repeat detection.

The input is a sequence of integer symbols that must end with a unique sentinel. Memory use is linear in its length.
"""

from typing import NamedTuple

import numpy as np

MAX_COMPARISONS_AT_ONCE = 2**20


class Repeats(NamedTuple):
    """``examples`` holds one start per maximal repeat; ``longest`` holds the longest repeat length at each position."""

    examples: np.ndarray
    longest: np.ndarray


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling that re-sorts only tied suffixes."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied_indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while tied_indices.size:
        sort_indices = np.argsort(keys)
        suffixes = order[tied_indices][sort_indices]
        keys = keys[sort_indices]
        order[tied_indices] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``order`` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Any other match ends where the match one
    position earlier does (Karkkainen, Manzini and Puglisi, 2009), which bounds the work to O(n log n).
    """
    irreducible = np.flatnonzero(symbols[order[1:] - 1] != symbols[order[:-1] - 1])
    starts = order[irreducible + 1]
    match_ends = np.arange(len(symbols))
    match_ends[starts] += _match_lengths(symbols, starts, order[irreducible])
    return np.maximum.accumulate(match_ends)[order] - order


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find repeats of at least ``min_length`` that cannot be extended left or right without losing an occurrence.

    Each LCP interval is a right-maximal repeat. It is also left-maximal if its suffixes are not all preceded
    by the same symbol, so runs of the suffix array in which the preceding symbol never changes are skipped.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lcp[lcp < min_length] = 0
    preceding = symbols[order - 1]
    preceding_differs = (lcp > 0) & (preceding != np.roll(preceding, 1))
    run_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(
        np.isin(run_ids, run_ids[preceding_differs], kind="table")
    )

    starts, lengths = _maximal_intervals(
        lcp[candidates].tolist(), np.cumsum(preceding_differs[candidates]).tolist()
    )
    longest = np.zeros(len(symbols), np.int64)
    longest[order[candidates]] = lengths
    return Repeats(order[candidates[starts]], longest)


def _maximal_intervals(
    lcp: list[int], cumulative_changes: list[int]
) -> tuple[list[int], list[int]]:
    """Traverse LCP intervals bottom-up; return each maximal one's start and the longest such repeat at each index."""
    starts, max_lengths = [], [0] * len(lcp)
    open_intervals, unassigned = [(0, 0)], []
    for index, prefix_length in enumerate([*lcp, 0]):
        start = index - 1
        while open_intervals[-1][0] > prefix_length:
            length, start = open_intervals.pop()
            if cumulative_changes[index - 1] > cumulative_changes[start]:
                starts.append(start)
                while unassigned and unassigned[-1] >= start:
                    max_lengths[unassigned.pop()] = length
        if prefix_length > open_intervals[-1][0]:
            open_intervals.append((prefix_length, start))
        unassigned.append(index)
    return starts, max_lengths


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the suffixes at each pair of positions, comparing in increasing strides."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active_pairs, stride = np.flatnonzero(lengths), 1
    while active_pairs.size:
        offsets = lengths[active_pairs, None] + np.arange(stride)
        left_symbols, right_symbols = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        is_equal = left_symbols == right_symbols
        all_equal = is_equal.all(axis=1)
        lengths[active_pairs] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active_pairs = active_pairs[all_equal]
        stride = min(2 * stride, MAX_COMPARISONS_AT_ONCE // (active_pairs.size + 1) + 1)
    return lengths
