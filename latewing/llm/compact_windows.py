"""Compact windows: the min-hashes of all subsequences of a text (Peng et al., 2023).

In the Cartesian tree of a text's hashes, a node at ``centre`` whose subtree spans ``first`` to
``last`` is the minimum of every subsequence that contains the centre and lies within that span.
Only nodes spanning at least the minimum width are needed, about two per ``width`` positions.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from latewing.llm import arrays


class Windows(NamedTuple):
    """Compact windows with inclusive bounds.

    ``echo`` is the distance from the centre to the last tied minimum.
    """

    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray
    echo: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Windows:
    """Return each sequence's tree nodes that span at least ``width`` positions, in ascending order.

    These nodes are the sliding-window minima, as are the ancestors that bound their spans.
    Consecutive equal minima, as in periodic text, collapse into one node at the first occurrence.
    """
    if len(hashes) < width:
        return Windows(*np.empty((4, 0), np.int64))
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    is_edge = np.append(
        arrays.changes(arrays.sliding_reduce(keys, width, np.minimum)), True
    )
    is_edge[
        np.concatenate([offsets, offsets - width + 1]).clip(0, len(is_edge) - 1)
    ] = True
    edges = np.flatnonzero(is_edge)
    text_ids = np.searchsorted(offsets, edges[:-1], "right") - 1
    in_bounds = edges[:-1] + width <= offsets[text_ids + 1]
    first_starts = edges[:-1][in_bounds]
    last_starts = edges[1:][in_bounds] - 1
    text_ids = text_ids[in_bounds]

    key_windows = sliding_window_view(keys, width)
    centres = first_starts + key_windows[first_starts].argmin(axis=1)
    last_ties = centres.copy()
    has_ties = last_starts > centres
    last_ties[has_ties] = last_starts[has_ties] + key_windows[
        last_starts[has_ties]
    ].argmin(axis=1)

    ranks = _pack_with_positions(keys[centres], centres)
    left = _previous_smaller_indices(ranks)
    right = len(ranks) - 1 - _previous_smaller_indices(ranks[::-1])[::-1]
    first = np.maximum(np.append(last_ties, -1)[left] + 1, offsets[text_ids])
    last = np.minimum(np.append(centres, len(hashes))[right], offsets[text_ids + 1]) - 1
    return Windows(first, centres, last, last_ties - centres)


def mark_collisions(
    first: np.ndarray,
    centre: np.ndarray,
    last: np.ndarray,
    min_count: int,
    width: int = 1,
) -> np.ndarray:
    """Return a mask of the windows that share a subsequence with at least ``min_count - 1`` others.

    The windows must be sorted by centre. Most collisions involve a subsequence of length ``width``
    and are found by a sweep line. For the rest, one interval join finds the windows whose
    subsequences can start at each centre, and a second counts how many can end at the same position.
    """
    starts = np.maximum(first, centre - width + 1)
    stops = np.minimum(centre, last - width + 1) + 1
    collides = starts < stops
    collides &= arrays.overlaps_any(
        starts,
        stops,
        arrays.intervals_with_min_coverage(
            starts[collides], stops[collides], min_count
        ),
    )
    if collides.all():
        return collides
    candidate_starts = centre[arrays.changes(centre)]
    unresolved = arrays.merge_intervals(first[~collides], centre[~collides] + 1)
    candidate_starts = candidate_starts[
        arrays.overlaps_any(candidate_starts, candidate_starts + 1, unresolved)
    ]
    first_indices = np.searchsorted(candidate_starts, first)
    counts = np.searchsorted(candidate_starts, centre, "right") - first_indices
    window_ids = np.repeat(np.arange(len(centre)), counts)
    # Give each candidate start a disjoint coordinate range so a single sweep handles all of them.
    origin = arrays.ranges(first_indices, counts) * (last.max() + 1)
    min_ends = origin + centre[window_ids]
    max_ends = origin + last[window_ids]
    ends = np.sort(min_ends)
    depth = np.arange(1, len(ends) + 1) - np.searchsorted(np.sort(max_ends), ends)
    collision_ends = ends[depth >= min_count]
    has_collision = np.searchsorted(
        collision_ends, max_ends, "right"
    ) > np.searchsorted(collision_ends, min_ends)
    collides[window_ids[has_collision]] = True
    return collides


def sliding_jaccard(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the intersection and union sizes of two 32-bit sequences for each sliding window."""
    positions = np.arange(len(left))
    union = _sliding_distinct_counts(
        np.column_stack([left, right]).ravel(), positions.repeat(2), width
    )
    sizes = _sliding_distinct_counts(left, positions, width) + _sliding_distinct_counts(
        right, positions, width
    )
    return sizes - union, union


def _sliding_distinct_counts(
    values: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct values in each sliding window.

    A value is counted in the windows that contain it and start after its previous occurrence.
    """
    size = positions[-1] + 1
    sorted_keys = np.sort(_pack_with_positions(values, positions))
    values = sorted_keys >> 31
    positions = sorted_keys & (1 << 31) - 1
    previous = np.where(arrays.changes(values), -1, np.roll(positions, 1))
    counts = arrays.coverage(
        np.maximum(previous, positions - width) + 1, positions + 1, size
    )
    return counts[: size - width + 1]


def _pack_with_positions(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack 32-bit values and positions into keys that sort by value, then by position."""
    return values.astype(np.int64) << 31 | positions


def _previous_smaller_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's nearest preceding smaller key, or -1, using pointer jumping."""
    nearest = np.arange(len(keys)) - 1
    active = np.arange(len(keys))
    while len(active):
        active = active[(nearest[active] >= 0) & (keys[nearest[active]] > keys[active])]
        nearest[active] = nearest[nearest[active]]
    return nearest
