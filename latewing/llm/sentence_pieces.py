"""Encode and decode text using a SentencePiece model's vocabulary.

Unigram models produce the most probable segmentation. BPE models use merge ranks instead of
probabilities; the ranks constrain which pieces can be adjacent, so the best path yields the same
ids as applying the merges. User-defined symbols are treated as ordinary pieces.

Rows are processed independently of their id. Null text gives null ids; empty text, an empty array.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from latewing.llm import arrays
from latewing.llm.arrays import Sequences
from latewing.llm.merge_order import MergeOrder
from latewing.llm.piece_automaton import PieceAutomaton
from latewing.llm.tasks import Columns, doc_id, map_texts, text_bytes
from latewing.llm.vocabularies import PartEncoder, read_vocabulary

# Represents a space in the vocabulary. Literal occurrences in the text use byte fallback.
SPACE_MARKER = "▁"


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text.
    """
    encode = partial(_encode, read_vocabulary(model_file))
    schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(docs.select(doc_id(), text_bytes()), encode, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column, returning ``doc_id`` and ``text``.

    Null, control and unknown ids are skipped. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decode = partial(_decode, read_vocabulary(model_file))
    ids_df = encoded.select(doc_id(), col("ids").cast("array<int>"))
    decoded = map_texts(ids_df, decode, "doc_id bigint, text binary", by="ids")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


class PieceModel:
    """Tokenizer for SentencePiece models with byte fallback and no text normalisation.

    The ``sentencepiece`` library is only used to read the model file.
    """

    def __init__(self, content: bytes) -> None:
        model = SentencePieceProcessor(model_proto=content)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        probe = model.normalize("A  ﬁ ").replace(SPACE_MARKER, " ")
        if not all(model.is_byte(byte_ids)) or probe.removeprefix(" ") != "A  ﬁ ":
            raise ValueError(
                "the model must have byte fallback, and must not normalise texts"
            )
        self._adds_space = probe.startswith(" ")

        ids = range(model.vocab_size())
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.pieces = {
            model.id_to_piece(token_id).replace(SPACE_MARKER, " ").encode(): token_id
            for token_id in ids
            if not any(check(token_id) for check in special_token_checks)
        }
        scores = np.array(model.get_score(list(ids)))
        self._parts = PartEncoder(
            _build_automaton(self.pieces, scores, np.array(byte_ids)).segment
        )

        id_to_bytes = {token_id: piece for piece, token_id in self.pieces.items()}
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in ids], pa.large_binary()
        )
        self._in_no_piece = np.ones(1 << 16, bool)
        byte_pairs = [
            a << 8 | b for piece in self.pieces for a, b in zip(piece, piece[1:])
        ]
        self._in_no_piece[byte_pairs] = False

    def encode(self, texts: pa.Array) -> Sequences:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = arrays.unpack(texts)
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return self._parts.encode(data, offsets, self._in_no_piece[byte_pairs])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, piece_offsets = arrays.unpack(self._spellings.take(valid_ids))
        texts = arrays.pack(data, piece_offsets[offsets])
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


@lru_cache(maxsize=1)
def load_piece_model(content: bytes) -> PieceModel:
    """Load a serialized model, caching it on the worker for reuse across tasks."""
    return PieceModel(content)


def _build_automaton(
    pieces: dict[bytes, int], scores: np.ndarray, byte_ids: np.ndarray
) -> PieceAutomaton:
    """Build the automaton. Integer scores are BPE ranks, which score transitions, not pieces."""
    if np.any(scores != np.round(scores)):
        return PieceAutomaton(pieces, scores, byte_ids)
    return PieceAutomaton(
        pieces, np.zeros_like(scores), byte_ids, MergeOrder(pieces, scores)
    )


def _encode(content: bytes, batch: pa.RecordBatch) -> Columns:
    model = load_piece_model(content)
    texts = batch["text"]
    ids, offsets = model.encode(texts)
    round_trip = pc.equal(
        model.decode(ids, offsets), texts.cast(pa.large_binary())
    ).fill_null(True)
    id_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
    )
    return batch["doc_id"], id_lists, np.diff(offsets), round_trip


def _decode(content: bytes, batch: pa.RecordBatch) -> Columns:
    ids, offsets = arrays.from_arrow_lists(batch["ids"])
    texts = load_piece_model(content).decode(ids.fill_null(-1).to_numpy(), offsets)
    return batch["doc_id"], pc.if_else(batch["ids"].is_valid(), texts, None)
