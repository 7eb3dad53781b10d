"""Highest-scoring subword segmentation using an Aho-Corasick automaton and Viterbi decoding."""

from collections.abc import Mapping

import numpy as np

from latewing.llm import arrays
from latewing.llm.arrays import Sequences
from latewing.llm.merge_order import NO_PIECE, MergeOrder

# Byte fallback scores this far below the worst piece, so it is used only where no piece matches.
BYTE_PENALTY = 10.0

_ROOT = 0


class PieceAutomaton:
    """Finds all pieces that end at each byte. Each state represents a prefix of a piece.

    ``pieces`` maps each piece to its id, ``scores`` holds the log probability of each id, and
    ``byte_ids`` holds the byte fallback ids. If ``merges`` is given, paths are restricted to the
    transitions it allows. Only one such path reaches each character, so each position only needs
    to store the last piece of its best path.
    """

    def __init__(
        self,
        pieces: Mapping[bytes, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        merges: MergeOrder | None = None,
    ) -> None:
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        prefix_to_state = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._depth = np.array([len(prefix) for prefix in prefix_to_state])
        self._piece = np.array(
            [pieces.get(prefix, NO_PIECE) for prefix in prefix_to_state], np.int32
        )
        self._score = scores[self._piece]
        self._byte_ids = byte_ids
        self._merges = merges
        self.byte_score = scores[list(pieces.values())].min() - BYTE_PENALTY

        parent = np.array([prefix_to_state[prefix[:-1]] for prefix in prefix_to_state])
        last_byte = np.array(
            [prefix[-1] if prefix else 0 for prefix in prefix_to_state]
        )
        self._next = np.zeros(
            (len(prefix_to_state), 256), np.min_scalar_type(len(prefix_to_state))
        )
        # Per state: the longest piece ending there, and the output link to the next shorter one.
        self._longest, self._shorter, failure = np.zeros(
            (3, len(prefix_to_state)), np.intp
        )
        for depth in range(1, self._depth[-1] + 1):
            states = np.flatnonzero(self._depth == depth)
            edges = parent[states], last_byte[states]
            failure[states] = self._next[edges]
            self._next[edges] = states
            self._next[states] = self._next[failure[states]]
            self._shorter[states] = self._longest[failure[states]]
            self._longest[states] = np.where(
                self._piece[states] < 0, self._shorter[states], states
            )

    def segment(self, data: np.ndarray, offsets: np.ndarray) -> Sequences:
        """Return the token ids and offsets of the best segmentation of each non-empty sequence."""
        backpointers = self._forward(data, offsets)
        is_end = np.zeros(len(data), bool)
        last, first = offsets[1:] - 1, offsets[:-1]
        while len(last):
            is_end[last] = True
            last = last - np.maximum(self._depth[backpointers[last]], 1)
            last, first = last[last >= first], first[last >= first]
        path_states = backpointers[is_end]
        ids = np.where(
            path_states == _ROOT, self._byte_ids[data[is_end]], self._piece[path_states]
        )
        return ids.astype(np.int32), arrays.lengths_to_offsets(is_end)[offsets]

    def _forward(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state of the last piece on the best path to each byte, or the root if none.

        Sequences are processed in lockstep, longest first, and each byte is read once.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        # Each sequence has one extra slot for its empty prefix, which scores 0.
        best_scores = np.zeros(len(data) + len(order))
        backpointers = np.zeros(len(best_scores), np.intp)
        states = np.zeros(len(order), np.intp)
        for step, num_active in enumerate(active_counts):
            positions = starts[:num_active] + step
            slots = positions + order[:num_active] + 1
            states = self._next[states[:num_active], data[positions]]
            best_scores[slots] = best_scores[slots - 1] + self.byte_score
            matches = self._longest[states]
            while len(match_idx := np.flatnonzero(matches)):
                matches = matches[match_idx]
                slots = slots[match_idx]
                prev_slots = slots - self._depth[matches]
                candidate_scores = best_scores[prev_slots] + self._score[matches]
                improved = np.flatnonzero(candidate_scores > best_scores[slots])
                if self._merges and len(improved):
                    prev_ids = self._piece[backpointers[prev_slots[improved]]]
                    next_ids = self._piece[matches[improved]]
                    improved = improved[self._merges.allows(prev_ids, next_ids)]
                best_scores[slots[improved]], backpointers[slots[improved]] = (
                    candidate_scores[improved],
                    matches[improved],
                )
                matches = self._shorter[matches]
        return np.delete(backpointers, starts + order)
