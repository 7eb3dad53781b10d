"""Byte-level BPE encoding that calls the tokenizers library only for uncached words."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from latewing.llm import arrays
from latewing.llm.arrays import Sequences
from latewing.llm.vocabularies import PartEncoder

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PARTS_PER_CALL = 64


class ByteBpe:
    """Caching encoder whose token IDs match the library's output for whole texts.

    The byte-level pre-tokenizer always starts a token at a space followed by a visible character,
    so splitting a text there does not change its IDs. Special tokens are encoded as plain text.
    """

    def __init__(self, definition: bytes) -> None:
        _require_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._token_bytes = np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self.size)
            ]
        )
        self._parts = PartEncoder(self._encode_parts)

    def encode(self, texts: pa.Array) -> Sequences:
        """Return the concatenated token IDs and per-text offsets."""
        data, offsets = arrays.unpack(texts)
        return self._parts.encode(data, offsets, _mark_word_starts(data, offsets)[1:])

    def _encode_parts(self, data: np.ndarray, offsets: np.ndarray) -> Sequences:
        """Encode parts, concatenating them at word starts to reduce per-call tokenizer overhead."""
        starts = offsets[:-1]
        is_chunk_start = ~_mark_word_starts(data, offsets)[starts]
        is_chunk_start[::_PARTS_PER_CALL] = True
        chunks = arrays.as_bytes(
            arrays.pack(data, np.append(starts[is_chunk_start], len(data)))
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([chunk.decode()], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )


@lru_cache(maxsize=1)
def load_byte_bpe(definition: bytes) -> ByteBpe:
    """Load the encoder for a tokenizer file, cached per worker for reuse across tasks."""
    return ByteBpe(definition)


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a visible character in the same text."""
    visible = np.append(~_MAY_BEGIN_SPACE[data], False)
    visible[offsets] = False
    return (data == ord(" ")) & visible[1:]


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without normaliser or prefix space"
        )
