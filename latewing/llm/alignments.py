"""Find similar passages in aligned (target, source) pairs of 32-bit shingle fingerprint sequences.

Every window of the minimum width is evaluated. A longer passage must start at the beginning of a
run of shared shingles and end on a shared shingle; otherwise a long duplicate would absorb the
unrelated text around it. A passage that overlaps its own source trivially shares the overlapping
shingles, so in that case only position-wise matches count as shared.
"""

from itertools import pairwise

import numpy as np

from latewing.llm import arrays
from latewing.llm.compact_windows import sliding_jaccard

_POSITIONS_PER_BATCH = 1 << 15


def find_similar_passages(
    target: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    distances: np.ndarray,
    width: int,
    threshold_pct: int,
) -> arrays.Sequences:
    """Return the starts and stops of spans covered by similar passages, split at pair boundaries.

    ``distances`` holds, per pair, the maximum length of a passage that does not overlap its source.
    Pairs are processed in batches because one repetitive text can produce thousands of long pairs.
    """
    batch_starts = np.flatnonzero(arrays.changes(offsets[:-1] // _POSITIONS_PER_BATCH))
    spans = [np.empty((2, 0), np.int64)]
    for start, stop in pairwise([*batch_starts, len(distances)]):
        batch = slice(offsets[start], offsets[stop])
        pairs = (
            target[batch],
            source[batch],
            offsets[start : stop + 1] - batch.start,
            distances[start:stop],
        )
        spans.append(
            np.stack(_find_covered_spans(*pairs, width, threshold_pct)) + batch.start
        )
    return tuple(np.hstack(spans))


def _find_covered_spans(
    target: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    distances: np.ndarray,
    width: int,
    threshold_pct: int,
) -> arrays.Sequences:
    pair_ids = arrays.sequence_indices(offsets)
    equal = target == source
    masked_source = np.where(equal, source, ~source)
    overlaps = (distances < width)[pair_ids]
    shared, surplus = _compute_overlap_and_surplus(
        target, source, offsets, threshold_pct
    )
    effective_source = np.where(overlaps, masked_source, source)
    similar = _find_similar_windows(
        target, effective_source, offsets, surplus, width, threshold_pct
    )
    starts, stops = arrays.find_true_runs(similar & (equal | ~overlaps))
    covered = arrays.coverage(starts, stops + width - 1, len(target)) > 0

    is_first = arrays.changes(pair_ids)
    is_start = shared & (is_first | arrays.changes(shared)) | equal & arrays.changes(
        equal
    )
    has_uncovered = arrays.totals(shared & ~covered, offsets) > 0
    has_gap = arrays.totals(covered & arrays.changes(pair_ids, covered), offsets) > 1
    may_be_long = (arrays.totals(is_start, offsets) > 1) | (
        arrays.totals(shared, offsets) > width
    )
    starts = np.flatnonzero(
        is_start & ((has_uncovered | has_gap) & may_be_long)[pair_ids]
    )
    limits = _find_furthest_ends(starts, np.flatnonzero(shared), surplus, pair_ids)
    cum_uncovered = arrays.lengths_to_offsets(~covered)
    candidates = np.stack([starts, limits])
    candidates = candidates[
        :, (limits - starts >= width) & (cum_uncovered[limits] > cum_uncovered[starts])
    ]
    for group in np.hsplit(
        candidates, np.flatnonzero(arrays.changes(pair_ids[candidates[0]]))
    )[1:]:
        pair_id = pair_ids[group[0, 0]]
        span = slice(group[0, 0], group[1].max())
        variants = [(source[span], distances[pair_id])]
        if distances[pair_id] < offsets[pair_id + 1] - offsets[pair_id]:
            variants.append((masked_source[span], span.stop - span.start))
        for variant, max_length in variants:
            bounds = (
                np.stack([group[0], np.minimum(group[1], group[0] + max_length)])
                - span.start
            )
            _mark_longest_passages(
                covered[span],
                target[span],
                variant,
                shared[span],
                bounds,
                width,
                threshold_pct,
            )

    edges = np.append(np.flatnonzero(arrays.changes(pair_ids, covered)), len(target))
    return edges[:-1][covered[edges[:-1]]], edges[1:][covered[edges[:-1]]]


def _compute_overlap_and_surplus(
    target: np.ndarray, source: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of target shingles found in their pair's source, and a surplus per position.

    The surplus sums to at least 0 over any similar passage: a shared shingle adds at most one to
    the intersection, while the first occurrence of a shingle found on only one side of the pair
    always adds to the union alone.
    """
    pair_ids = arrays.sequence_indices(offsets)
    differing = np.flatnonzero((arrays.totals(target != source, offsets) > 0)[pair_ids])
    fingerprints = np.stack([target[differing], source[differing]]).astype(np.int64)
    sorted_keys = np.sort(
        fingerprints << 31 | differing << 1 | np.arange(2)[:, None], axis=None
    )
    positions = sorted_keys >> 1 & (1 << 30) - 1
    is_source = (sorted_keys & 1).astype(bool)
    group_offsets = np.append(
        np.flatnonzero(arrays.changes(sorted_keys >> 31, pair_ids[positions])),
        len(sorted_keys),
    )
    sizes = np.diff(group_offsets)
    source_counts = arrays.totals(is_source, group_offsets)
    one_sided = (source_counts == 0) | (source_counts == sizes)
    shared = np.ones(len(target), bool)
    shared[positions[np.repeat(one_sided, sizes) & ~is_source]] = False
    unmatched_counts = np.bincount(
        positions[group_offsets[:-1][one_sided]], minlength=len(target)
    )
    return shared, shared * (100 - threshold_pct) - unmatched_counts * threshold_pct


def _find_similar_windows(
    target: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    surplus: np.ndarray,
    width: int,
    threshold_pct: int,
) -> np.ndarray:
    """Return a mask of the start positions of ``width``-long windows that meet the threshold."""
    lengths = np.diff(offsets)
    similar = arrays.ranges(width - lengths, lengths) <= 0
    cum_surplus = arrays.lengths_to_offsets(surplus)
    cum_mismatches = arrays.lengths_to_offsets(target != source)
    is_candidate = cum_surplus[width:] >= cum_surplus[:-width]
    similar[: len(is_candidate)] &= is_candidate
    unverified = np.flatnonzero(
        similar[: len(is_candidate)]
        & (cum_mismatches[width:] > cum_mismatches[:-width])
    )
    positions = np.flatnonzero(
        arrays.coverage(unverified, unverified + width, len(target))
    )
    meets_threshold = np.zeros(len(target), bool)
    for start in range(0, len(positions) - width + 1, _POSITIONS_PER_BATCH):
        batch = positions[start : start + _POSITIONS_PER_BATCH + width - 1]
        intersection, union = sliding_jaccard(target[batch], source[batch], width)
        meets_threshold[batch[: len(union)]] = (
            100 * intersection >= threshold_pct * union
        )
    similar[unverified] = meets_threshold[unverified]
    return similar


def _find_furthest_ends(
    starts: np.ndarray, ends: np.ndarray, surplus: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Return, per start, the position after the last of ``ends`` with non-negative total surplus."""
    cum_surplus = arrays.lengths_to_offsets(surplus)
    # Shift each pair's scores below all of the previous pair's so no passage extends into the next.
    pair_shift = np.ptp(cum_surplus) + 1
    suffix_max = np.maximum.accumulate(
        (cum_surplus[ends + 1] - pair_shift * pair_ids[ends])[::-1]
    )
    num_rejected = np.searchsorted(
        suffix_max, cum_surplus[starts] - pair_shift * pair_ids[starts]
    )
    return np.append(0, ends + 1)[len(ends) - num_rejected]


def _mark_longest_passages(
    covered: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    is_valid_end: np.ndarray,
    bounds: np.ndarray,
    min_length: int,
    threshold_pct: int,
) -> None:
    """Mark in ``covered`` the longest similar passage from each start in ``bounds``, up to its limit."""
    if covered.all():
        return
    interleaved = np.column_stack([target, source]).ravel().astype(np.int64)
    sorted_keys = np.sort(interleaved << 31 | np.arange(len(interleaved)))
    is_source = (sorted_keys & 1).astype(bool)
    # Position of each shingle's previous occurrence on the same side (row 0) or either side (row 1).
    previous = np.full((2, len(interleaved)), -1, np.int32)
    for row, keys in (
        (0, sorted_keys[~is_source]),
        (0, sorted_keys[is_source]),
        (1, sorted_keys),
    ):
        fingerprints = keys >> 31
        positions = keys & (1 << 31) - 1
        repeats = (fingerprints[1:] == fingerprints[:-1]).nonzero()[0]
        previous[row][positions[repeats + 1]] = positions[repeats] >> 1
    previous = previous.reshape(2, -1, 2).transpose(2, 0, 1).copy()
    for start, limit in bounds.T.tolist():
        span = slice(start, limit)
        if covered[span].all():
            continue
        size_deltas, union_deltas = np.add(
            *(previous[:, :, span] < start), dtype=np.int64
        )
        is_similar = (
            100 * size_deltas - (100 + threshold_pct) * union_deltas
        ).cumsum() >= 0
        ends = (is_valid_end[span] & is_similar).nonzero()[0]
        if len(ends) and ends[-1] + 1 >= min_length:
            covered[start : start + ends[-1] + 1] = True
