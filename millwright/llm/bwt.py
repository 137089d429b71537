"""Longest common prefix (LCP) array of a shard, computed from its Burrows-Wheeler transform.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), vectorized over each level of the breadth-first search.
Strings are arrays of symbols below 512, terminated by a 0 sentinel that occurs nowhere else.
"""

import numpy as np

from millwright.llm.arrays import concat_ranges, find_run_offsets, stable_sort

_SYMBOL_BITS = 9


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Each pass sorts by the ranks of as many consecutive blocks as can be packed into one integer.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    rank_bits = _SYMBOL_BITS
    sorted_depth = 1
    while True:
        n_blocks = max((63 - size.bit_length()) // rank_bits, 2)
        keys = ranks.copy()
        for block in range(1, n_blocks):
            shifted_ranks = ranks[block * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys, order = stable_sort(keys)
        sorted_depth *= n_blocks
        if sorted_depth >= depth:
            return order
        dense_ranks = np.zeros(size, np.int64)
        np.cumsum(keys[1:] != keys[:-1], out=dense_ranks[1:])
        ranks[order] = dense_ranks
        rank_bits = max(int(dense_ranks[-1]).bit_length(), 1)


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``limit``.

    ``bwt`` holds the symbol that precedes each suffix. The suffixes that start with a given string
    form an interval. Extending the strings of length ``n`` backwards by one symbol gives those of
    length ``n + 1``, and where such an interval ends at a boundary that no shorter string has set,
    the LCP is ``n``. Only those intervals are extended further. Boundaries still unset after
    ``limit`` levels lie between suffixes that share at least ``limit`` symbols.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    # Links to a symbol's previous and next occurrence identify its first and last in any interval.
    symbol_offsets = find_run_offsets(bwt[symbol_order])
    prev_occurrence = np.empty(size, np.int32)
    next_occurrence = np.empty(size, np.int32)
    prev_occurrence[symbol_order[1:]], next_occurrence[symbol_order[:-1]] = (
        symbol_order[:-1],
        symbol_order[1:],
    )
    prev_occurrence[symbol_order[symbol_offsets[:-1]]] = -1
    next_occurrence[symbol_order[symbol_offsets[1:] - 1]] = size

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        # The new intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]
