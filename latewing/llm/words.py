"""Word tokenization and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from latewing.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


@dataclass(frozen=True)
class WordBatch:
    """All words of a batch in order, dictionary-encoded as indices into ``vocabulary``.

    ``offsets`` marks the text boundaries. ``starts`` and ``stops`` are byte offsets in the batch.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> WordBatch:
        """Split texts on ASCII whitespace; ``fold_case`` lowercases ASCII letters first."""
        data, text_offsets = arrays.unpack(texts)
        if fold_case:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = arrays.pack(
            data[in_word], arrays.lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(words.indices.to_numpy(), words.dictionary, offsets, starts, stops)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width``-word shingle, and per-text offsets into them.

        With ``keep_short``, a text with 1 to ``width - 1`` words produces a single shingle.
        """
        counts = self.counts
        padded_starts = self.offsets + np.arange(len(self.offsets)) * width
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        word_hashes = hash_sequences(*arrays.unpack(self.vocabulary))
        padded[arrays.ranges(padded_starts[:-1], counts)] = word_hashes[self.codes]
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= arrays.GOLDEN
            rolling_hashes += padded[step : step - width]
        n_shingles = np.maximum(counts - width + 1, (counts > 0) & keep_short)
        hashes = arrays.mix64(
            rolling_hashes[arrays.ranges(padded_starts[:-1], n_shingles)]
        )
        return hashes, arrays.lengths_to_offsets(n_shingles)


def hash_sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte sequence that is stable across batches."""
    positions = arrays.ranges(0, np.diff(offsets))
    return arrays.mix64(arrays.totals(arrays.mix64(positions << 8 | data), offsets))
