"""Suffix arrays and longest common prefix (LCP) arrays for batches of short sequences."""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import (
    duplicate_run_mask,
    offsets_to_row_indices,
    run_start_mask,
    run_start_indices,
)


def suffix_array(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each row of non-negative 32-bit symbols using prefix doubling.

    Returns the suffix start positions, sorted by row and then lexicographically, and the LCP
    length of each suffix with its predecessor. Suffixes do not cross row boundaries.
    """
    size = len(symbols)
    row_indices = offsets_to_row_indices(offsets)
    ends = offsets[1:][row_indices]
    order = np.arange(size)
    ranks = np.zeros(size, np.int32)
    levels = []
    tied = np.arange(size)
    keys = row_indices << 32 | symbols
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = starts = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks = ranks.copy()
        ranks[starts] = tied[run_start_indices(is_run_start)] + 1
        still_tied = duplicate_run_mask(is_run_start)
        tied = tied[still_tied]
        starts = starts[still_tied]
        next_ranks = _rank_at(ranks, starts + (1 << len(levels)), ends[starts])
        keys = ranks[starts].astype(np.int64) << 32 | next_ranks
        levels.append(ranks)
    return order, _common_prefix_lengths(order, levels, ends)


def _common_prefix_lengths(
    order: np.ndarray, levels: list[np.ndarray], ends: np.ndarray
) -> np.ndarray:
    """Compute the LCP array. Suffixes tie in `levels[k]` iff their first `2 ** k` symbols match."""
    lcp = np.zeros(len(order), np.int64)
    if levels:
        match_indices = np.flatnonzero(~run_start_mask(levels[0][order]))
        left, right = order[match_indices - 1], order[match_indices]
        row_ends = ends[left]
        for level in reversed(range(len(levels) - 1)):
            left_ranks, right_ranks = (
                _rank_at(levels[level], pos, row_ends) for pos in (left, right)
            )
            step = (left_ranks == right_ranks).astype(np.int64) << level
            left, right = left + step, right + step
        lcp[match_indices] = right - order[match_indices]
    return lcp


def _rank_at(ranks: np.ndarray, positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the suffix ranks at `positions`, or 0 for the empty suffix at the end of a row."""
    return ranks.take(positions, mode="clip") * (positions < ends)
