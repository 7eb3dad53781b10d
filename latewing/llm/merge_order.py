"""Determine which pieces can be adjacent in a BPE encoding.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, choosing the leftmost
on ties. A piece sequence is a BPE encoding if and only if re-encoding each adjacent pair from its
characters produces the same pair. A Viterbi pass restricted to these transitions therefore finds
the same IDs without running any merges on the text.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

# Sentinel ID for the start of a text and for characters encoded with byte fallback.
NO_PIECE = -1

# Number of slots in the 16 MB pair cache (a prime). A collision evicts the existing entry.
PAIR_CACHE_SIZE = 2_097_143

_NO_MERGE_SCORE = -np.inf


class MergeOrder:
    """Validates transitions between BPE pieces.

    ``pieces`` maps each piece to its ID, and ``scores`` holds the merge priority of each ID.
    """

    def __init__(self, pieces: Mapping[bytes, int], scores: np.ndarray) -> None:
        ids = {piece.decode(): piece_id for piece, piece_id in pieces.items()}
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist()))
        self._width = len(scores) + 1

        merge_rules = sorted(
            (self._pair(ids[piece[:split]], ids[piece[split:]]), score)
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._joins, self._join_scores = map(
            np.array, zip(*merge_rules, (self._width**2, _NO_MERGE_SCORE))
        )

        # For each merge step of a piece: its first symbol, last symbol and next merge score.
        steps = [(NO_PIECE, NO_PIECE, _NO_MERGE_SCORE)]
        self._first_step = np.zeros(self._width, np.intp)
        self._can_be_made = np.zeros(self._width, bool)
        for piece, piece_id in ids.items():
            self._first_step[piece_id] = len(steps)
            for symbols, score in _merges(piece, piece_scores):
                steps.append((ids[symbols[0]], ids[symbols[-1]], score))
            self._can_be_made[piece_id] = steps[-1][0] == piece_id
        self._head, self._tail, self._next_score = map(np.array, zip(*steps))
        self._verdicts = np.full(PAIR_CACHE_SIZE, -1, np.int64)

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each ordered pair of IDs can be adjacent in a BPE encoding."""
        pair_keys = self._pair(left_ids.astype(np.int64), right_ids)
        slots = pair_keys % PAIR_CACHE_SIZE
        cached = self._verdicts[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            cached[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left_ids[misses], right_ids[misses]
            )
            self._verdicts[slots[misses]] = cached[misses]
        return cached & 1 == 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        is_valid = self._can_be_made[right_ids]
        rows = np.arange(len(right_ids))
        left_step = self._first_step[left_ids]
        right_step = self._first_step[right_ids]
        while len(rows):
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            boundary_score = self._join_score(
                self._tail[left_step], self._head[right_step]
            )
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[rows[is_merged]] = False
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            is_active = ~is_merged & (
                np.maximum(left_score, right_score) > _NO_MERGE_SCORE
            )
            rows = rows[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid

    def _join_score(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left_ids, right_ids)
        indices = np.searchsorted(self._joins, pair_keys)
        return np.where(
            self._joins[indices] == pair_keys,
            self._join_scores[indices],
            _NO_MERGE_SCORE,
        )

    def _pair(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray | int
    ) -> np.ndarray | int:
        return (left_ids + 1) * self._width + right_ids


def _merges(
    piece: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield a piece's symbols and next merge score, before each merge and after the last."""
    symbols = list(piece)
    while True:
        pair_scores = [
            piece_scores.get(a + b, _NO_MERGE_SCORE) for a, b in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=_NO_MERGE_SCORE)
        yield symbols, best_score
        if best_score == _NO_MERGE_SCORE:
            return
        pos = pair_scores.index(best_score)
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
