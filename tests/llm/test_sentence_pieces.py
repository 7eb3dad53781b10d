"""SentencePiece encoding: parity with the reference library, optimal scores, and round trips."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from latewing.llm import arrays, queries
from latewing.llm.merge_order import MergeOrder
from latewing.llm.piece_automaton import PieceAutomaton
from latewing.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from latewing.llm.settings import PIECE_MODEL
from latewing.llm.vocabularies import read_vocabulary
from latewing.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def unigram(library):
    """Return an automaton over the model's pieces and its synthetic log probabilities."""
    pieces = load_piece_model(read_vocabulary(PIECE_MODEL)).pieces
    weights = 1 / np.arange(1, library.vocab_size() + 1)
    scores = np.log(weights / weights.sum())
    byte_ids = library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    return PieceAutomaton(pieces, scores, np.array(byte_ids)), scores


def encode_to_lists(texts):
    ids, offsets = load_piece_model(read_vocabulary(PIECE_MODEL)).encode(
        pa.array(texts)
    )
    return arrays.to_arrow_lists(ids, offsets).to_pylist()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text(" theinga-=\né日\U0001f9a9▁", min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_segmentation_score_matches_viterbi_optimum(library, unigram, texts):
    model, (automaton, piece_scores) = (
        load_piece_model(read_vocabulary(PIECE_MODEL)),
        unigram,
    )
    ids, offsets = automaton.segment(
        *arrays.unpack(pa.array([f" {text}" for text in texts]))
    )
    scores = np.where(
        library.is_byte(ids.tolist()), automaton.byte_score, piece_scores[ids]
    )
    for text, actual_score in zip(texts, np.add.reduceat(scores, offsets[:-1])):
        data, best_scores = f" {text}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            matches = (
                (start, model.pieces.get(data[start:end])) for start in range(end)
            )
            candidates = [
                best_scores[start] + piece_scores[piece]
                for start, piece in matches
                if piece
            ]
            best_scores.append(
                max([best_scores[-1] + automaton.byte_score, *candidates])
            )
        assert actual_score == pytest.approx(best_scores[-1])
    assert [text.decode() for text in model.decode(ids, offsets).to_pylist()] == texts


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=30
    ),
    st.text("ab", min_size=1, max_size=30),
)
def test_tied_and_out_of_order_ranks_match_naive_bpe(ranks, text):
    symbols = list(text)
    while candidates := [
        (-ranks[symbols[i] + symbols[i + 1]], i)
        for i in range(len(symbols) - 1)
        if symbols[i] + symbols[i + 1] in ranks
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    vocabulary = ["a", "b", *ranks]
    pieces = {piece.encode(): n for n, piece in enumerate(vocabulary)}
    merges = MergeOrder(pieces, np.array([0.0, 0.0, *ranks.values()]))
    automaton = PieceAutomaton(
        pieces, np.zeros(len(pieces)), np.full(256, len(pieces)), merges
    )
    ids, _ = automaton.segment(*arrays.unpack(pa.array([text])))
    assert [vocabulary[n] for n in ids] == symbols


def test_edge_cases_repeats_and_concatenated_pieces_match_sentencepiece(library):
    pieces = [
        piece.decode()
        for piece in load_piece_model(read_vocabulary(PIECE_MODEL)).pieces
    ]
    samples = np.random.default_rng(1).integers(len(pieces), size=(5000, 6))
    concatenated = ["".join(pieces[n] for n in sample) for sample in samples]
    repeats = [
        unit * count
        for unit in (" ", "-", "=", "a", "ab", " \n")
        for count in range(70)
    ]
    edge_cases = [text.replace("▁", "") for text in EDGE_CASE_TEXTS if text is not None]
    texts = [
        *pieces,
        *concatenated,
        *repeats,
        *edge_cases,
        "<s> <unk> <0x41> a\U0001f9a9b",
    ]
    assert encode_to_lists(texts) == library.encode(texts)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 200_000)),
        (9, "twice"),
        (9, "twice"),
    ]
    encoded_df = encode_documents(documents(spark, rows), PIECE_MODEL)
    assert to_multiset(decode_documents(encoded_df, PIECE_MODEL)) == Counter(rows)
    empty_or_lossy_rows = (
        encoded_df.filter("doc_id < 2 OR NOT round_trip").orderBy("doc_id").collect()
    )
    assert list(map(tuple, empty_or_lossy_rows)) == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]


def test_decode_skips_control_and_invalid_ids_and_replaces_partial_utf8(spark, library):
    ids = [
        1,
        *library.encode("Hello"),
        None,
        -1,
        10**6,
        library.piece_to_id("<0xC3>"),
        2,
    ]
    df = create_local_df(
        spark, [{"doc_id": 1, "ids": ids}], "doc_id bigint, ids array<int>"
    )
    assert decode_documents(df, PIECE_MODEL).first().text == "Hello�"


def test_empty_input(spark):
    encoded_df = encode_documents(documents(spark, []), PIECE_MODEL)
    assert decode_documents(encoded_df, PIECE_MODEL).isEmpty()


def test_query_matches_sentencepiece(spark, tiny_data, library):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tiny_data)}
    encoded_rows = queries.sentence_pieces(spark, tiny_data).collect()
    assert {row.doc_id: library.decode(row.ids) for row in encoded_rows} == texts
    assert all(row.ids == library.encode(texts[row.doc_id]) for row in encoded_rows)
    assert all(row.n_tokens == len(row.ids) for row in encoded_rows)
