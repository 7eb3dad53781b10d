"""Token store: exact round trips and parity with whole-text encoding by the tokenizers library."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latewing.llm import queries
from latewing.llm.byte_bpe import ByteBpe, load_byte_bpe
from latewing.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from latewing.llm.settings import TOKENIZER
from latewing.llm.token_store import TokenStore
from latewing.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_documents(rows, library_ids):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, *row)):
        ids = np.array([*library_ids(text), 2], "<u4")
        yield doc_id, start, ids.tobytes()
        start += len(ids)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0 　'slt1é.<😀", max_size=30), max_size=5))
def test_chunked_encoding_matches_whole_text_encoding(library_ids, texts):
    ids, offsets = load_byte_bpe(read_vocabulary(TOKENIZER)).encode(
        pa.array(texts, pa.string())
    )
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_vocabulary("word_bpe_49k.json"))


@pytest.mark.parametrize("count", [0, 64, 1001])
@pytest.mark.parametrize(
    ("id_bits", "plane_bits"), [(16, 8), (17, 8), (17, 1), (32, 8), (32, 1)]
)
def test_plane_file_range_reads_round_trip(count, id_bits, plane_bits):
    ids = np.random.default_rng(1).integers(0, 1 << id_bits, count)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, PlaneLayout(64, id_bits, plane_bits))
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    with pytest.raises(ValueError, match="does not fit"):
        writer.append(np.array([1 << id_bits]))
    writer.finish()
    content = stream.getvalue()
    reader = PlaneReader(pa.BufferReader(content))
    for start in (count // 2, 0, count):
        assert reader.read(start, count - start).tolist() == ids[start:].tolist()
    with pytest.raises(ValueError, match="no finished file"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_stores_edge_case_rows_in_order_and_ignores_orphaned_shards(
    spark, tmp_path, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(1, 40_000)),
        (None, "no id"),
        (9, "b"),
        (9, "a"),
        (9, "a"),
    ]
    store_dir = tmp_path / "token store"
    TokenStore.write(
        documents(spark, rows),
        str(store_dir),
        TOKENIZER,
        2,
        block_ids=500,
        plane_bits=1,
    )
    (store_dir / "shards" / "000000-lost-attempt.planes").write_bytes(b"unfinished")
    store = TokenStore(spark, str(store_dir))
    expected = list(expected_documents(rows, library_ids))
    assert to_multiset(store.read()) == Counter(expected)
    assert to_multiset(store.read(store.locations().filter("doc_id = 9"))) == Counter(
        expected[-3:]
    )


def test_empty_input(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), TOKENIZER, 2)
        .read()
        .isEmpty()
    )


def test_query_matches_reference_tokenizer(spark, tiny_data, library_ids):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(tiny_data)]
    assert to_multiset(queries.token_planes(spark, tiny_data)) == Counter(
        (doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for doc_id, start, id_bytes in expected_documents(rows, library_ids)
    )
