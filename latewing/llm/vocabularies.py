"""Shared tokenizer utilities: vocabulary file loading and cached encoding of text parts."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from latewing.llm import arrays
from latewing.llm.arrays import Sequences

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each worker caches token ids for this many short parts (about 100 MB); others are re-encoded.
MAX_CACHED_PARTS = 690_000
MAX_CACHED_PART_BYTES = 24


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


class PartEncoder:
    """Encodes texts as independent parts (pre-tokens); no token can span two parts.

    ``encode_parts`` takes the bytes and offsets of uncached parts and returns int32 token ids and
    offsets.
    """

    def __init__(
        self, encode_parts: Callable[[np.ndarray, np.ndarray], Sequences]
    ) -> None:
        self._encode_parts = encode_parts
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
    ) -> Sequences:
        """Return token ids and text offsets. ``can_split`` has one flag per adjacent byte pair."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = arrays.pack(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = arrays.unpack(
            self._ids_of(parts.dictionary).take(parts.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, unique_parts: pa.Array) -> pa.Array:
        parts = arrays.as_bytes(unique_parts)
        encoded = list(map(self._known.get, parts))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        if misses:
            new_ids = arrays.pack(
                *self._encode_parts(*arrays.unpack(unique_parts.take(misses)))
            )
            for index, ids in zip(misses, arrays.as_bytes(new_ids)):
                encoded[index], part = ids, parts[index]
                if (
                    len(part) <= MAX_CACHED_PART_BYTES
                    and len(self._known) < MAX_CACHED_PARTS
                ):
                    self._known[part] = ids
        return pa.array(encoded, pa.large_binary())
