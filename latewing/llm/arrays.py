"""NumPy helpers for ragged arrays: sequences stored as a flat values array plus offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Sequences = tuple[np.ndarray, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each sequence's start offset, then the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def select(values: np.ndarray, offsets: np.ndarray, indices: np.ndarray) -> Sequences:
    """Gather the sequences at ``indices``, in that order."""
    lengths = offsets[indices + 1] - offsets[indices]
    return values[ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Sums of 64-bit hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two possibly overlapping halves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _MULTIPLIERS[0]
        mixed += right
        mixed *= _MULTIPLIERS[1]
        mixed ^= mixed >> np.uint64(29)
        return mixed

    return sliding_reduce(values.astype(np.uint64) + GOLDEN, width, combine)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mark_duplicates(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that duplicate an earlier row."""
    order = np.lexsort(columns)
    is_duplicate = np.empty(len(columns[0]), bool)
    is_duplicate[order] = ~changes(*(column[order] for column in columns))
    return is_duplicate


def previous(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    indices = np.empty(len(values), np.int64)
    indices[order] = np.where(changes(values[order]), -1, np.roll(order, 1))
    return indices


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of True in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > stops[:-1]
    return starts[is_first], stops[np.roll(is_first, -1)]


def intervals_with_min_coverage(
    starts: np.ndarray, stops: np.ndarray, depth: int
) -> Sequences:
    """Return the maximal intervals covered by at least ``depth`` of the half-open intervals."""
    starts = np.sort(starts)[depth - 1 :]
    stops = np.sort(stops)[: max(len(stops) - depth + 1, 0)]
    return merge_intervals(starts[starts < stops], stops[starts < stops])


def overlaps_any(
    starts: np.ndarray, stops: np.ndarray, merged: Sequences
) -> np.ndarray:
    """Return whether each half-open interval overlaps any of the sorted, ``merged`` intervals."""
    return np.searchsorted(merged[0], stops) > np.searchsorted(
        merged[1], starts, "right"
    )


def unpack(texts: pa.Array) -> Sequences:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of one sequence per element."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string or binary array to Python bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
