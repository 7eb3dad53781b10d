"""Find repeated substrings of a minimum length using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension (Beller et al.,
2013): step n finds every boundary between adjacent suffixes that share exactly n bytes. The search
stops at the minimum length, so suffixes not yet separated share a prefix at least that long.
"""

import numpy as np

from latewing.llm import arrays

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def mark_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the positions that start a repeated substring of ``min_length`` bytes.

    Substrings cannot cross text boundaries. Each text is weighted by its entry in ``copy_counts``.
    """
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END
    suffixes = sort_suffixes(symbols, min_length)
    is_boundary = compute_lcp_array(symbols[suffixes - 1], min_length) < min_length

    lengths = np.diff(offsets)
    block_ids = np.cumsum(is_boundary)
    weights = np.repeat(np.minimum(copy_counts, 2).astype(np.int8), lengths + 1)
    repeated = np.empty(len(symbols), bool)
    repeated[suffixes] = (np.bincount(block_ids, weights[suffixes]) > 1)[block_ids]
    in_bounds = arrays.ranges(min_length - lengths, lengths) <= 0
    return repeated[symbols >= _FIRST_BYTE] & in_bounds


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling.

    The last symbol must be a unique sentinel that is smaller than all other symbols.
    """
    count = len(symbols)
    bits = len(symbols).bit_length()
    dense = (np.cumsum(np.bincount(symbols) > 0) - 1)[symbols]
    symbol_bits = max(int(dense.max()).bit_length(), 1)
    sorted_depth = (63 - bits) // symbol_bits
    keys = np.zeros(count, np.int64)
    padded = np.pad(dense, (0, sorted_depth))
    for step in range(sorted_depth):
        keys <<= symbol_bits
        keys |= padded[step : step + count]

    suffixes = np.empty(count, np.int64)
    ranks = np.empty(count, np.int64)
    tied, slots = np.arange(count), np.arange(count)
    while True:
        keys, order = _sort_with_indices(keys, bits)
        suffixes[slots] = tied = tied[order]
        is_first = arrays.changes(keys)
        ranks[tied] = np.maximum.accumulate(slots * is_first)
        unresolved = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        if sorted_depth >= depth or not len(unresolved):
            return suffixes
        tied, slots = tied[unresolved], slots[unresolved]
        keys = ranks[tied] << bits | ranks[tied + sorted_depth]
        sorted_depth *= 2


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous suffix, capped at ``limit``."""
    count = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    is_first = arrays.changes(bwt[by_symbol])
    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_rows, next_rows = np.empty((3, count), np.int32)
    lf_mapping[by_symbol] = np.arange(count)
    prev_rows[by_symbol] = np.where(is_first, -1, np.roll(by_symbol, 1))
    next_rows[by_symbol] = np.where(
        np.roll(is_first, -1), count, np.roll(by_symbol, -1)
    )

    lcp = np.full(count + 1, limit, np.min_scalar_type(limit))
    lcp[[0, count]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([count], np.int32)
    for depth in range(limit):
        # Each symbol's first and last row in an interval give the bounds of an extended interval.
        widths = stops - starts
        rows = arrays.ranges(starts, widths)
        starts = np.sort(lf_mapping[rows[prev_rows[rows] < np.repeat(starts, widths)]])
        stops = (
            np.sort(lf_mapping[rows[next_rows[rows] >= np.repeat(stops, widths)]]) + 1
        )
        unvisited = np.flatnonzero(lcp[stops] == limit)
        if not len(unvisited):
            break
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = depth
    return lcp[:count]


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Indices are packed into the keys when they fit, since a plain sort is faster than ``argsort``.
    """
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
