"""Character, word and repetition statistics for texts."""

import string

import numpy as np
import pyarrow as pa

from latewing.llm import arrays
from latewing.llm.words import WordBatch

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each text."""
    data, offsets = arrays.unpack(texts)
    counts = np.empty((len(texts), 256), np.int64)
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        counts[row] = np.bincount(data[start:stop], minlength=256)
    return counts


def count_characters(characters: str, counts: np.ndarray) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text from its ``byte_counts``."""
    return counts[:, list(characters.encode())].sum(axis=1)


def text_statistics(texts: pa.Array, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for each text, given its ``byte_counts``; all are 0 for a null text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by a word
    trigram that occurs more than once in the text.
    """
    words = WordBatch.of(texts)
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in arrays.as_bytes(texts)
    ]
    code_points = counts.sum(axis=1) - counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": words.counts,
        "word_chars": code_points - count_characters(string.whitespace, counts),
        "n_symbols": count_characters(SYMBOLS, counts),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in text_lines], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.array([len(lines) for lines in text_lines], np.int64),
        "n_capitals": count_characters(string.ascii_uppercase, counts),
        "n_punctuation": count_characters(string.punctuation, counts),
    }


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes, offsets = words.shingles(REPEAT_WORDS)
    per_text_hashes = hashes + arrays.sequence_indices(offsets).astype(np.uint64)
    codes = pa.array(per_text_hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = arrays.ranges(words.offsets[:-1], np.diff(offsets))[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WORDS):
        is_repeated[repeat_starts + step] = True
    return arrays.totals(is_repeated, words.offsets)
