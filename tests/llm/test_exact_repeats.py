"""Tests for exact substring deduplication against brute-force window counts."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from latewing.llm import arrays, queries
from latewing.llm.burrows_wheeler import (
    compute_lcp_array,
    mark_repeat_starts,
    sort_suffixes,
)
from latewing.llm.exact_repeats import find_repeated_spans
from latewing.llm.spans import cut_spans, remove_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    reference_substring_dedup,
    generate_text,
    sha256,
    read_table_rows,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 40))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    text = [*text, 0]
    suffixes = sort_suffixes(np.array(text), limit)
    prefixes = [text[start : start + limit] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert compute_lcp_array(np.array(text)[suffixes - 1], limit).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=30), st.integers(1, 2)), min_size=1),
    st.integers(2, 6),
)
def test_marks_repeated_windows_within_shard(texts, length):
    window_counts = Counter(
        t[n : n + length] for t, copies in texts for n in [*range(len(t))] * copies
    )
    expected = [
        n + length <= len(t) and window_counts[t[n : n + length]] > 1
        for t, _ in texts
        for n in range(len(t))
    ]
    data, offsets = arrays.unpack(pa.array([text for text, _ in texts]))
    actual = mark_repeat_starts(
        data, offsets, np.array([copies for _, copies in texts]), length
    )
    assert actual.tolist() == expected


def test_handles_edge_cases_length_boundaries_and_skewed_anchors(spark):
    passage = "".join(generate_text(1, 90).encode("ascii", "ignore").decode().split())
    shared_text = generate_text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"A{passage[:200]}B"),
        (11, f"C{passage[:200]}D"),
        (12, f"E{passage[200:399]}F"),
        (13, f"G{passage[200:399]}H"),
        (14, f"{generate_text(3, 50)} own {generate_text(3, 50)}"),
        (15, generate_text(4, 60)),
        (15, generate_text(4, 60)),
        (15, generate_text(5, 60)),
        (16, f"{generate_text(8, 40)} {'echo ' * 42} {generate_text(9, 40)}"),
        (None, f"{generate_text(6, 25_000)} {shared_text} {generate_text(7, 100)}"),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 30)} {shared_text} {generate_text(200 + n, 30)}",
            )
            for n in range(40)
        ),
        *(
            (
                200 + n,
                f"{generate_text(300 + n, 30)} {shared_text[:150]} {generate_text(400 + n, 30)}",
            )
            for n in range(20)
        ),
    ]
    docs = documents(spark, rows)
    deduped_df = cut_spans(docs, find_repeated_spans(docs, crowded_bytes=2000))
    actual = to_multiset(
        deduped_df.selectExpr(
            "key.doc_id", "n_bytes", "n_removed", "n_spans", "nvl(kept, X'')"
        )
    )
    assert actual == Counter(reference_substring_dedup(rows, 200))
    assert (10, 202, 200, 1, b"AB") in actual


def test_remove_spans_preserves_schema_and_valid_utf8_and_drops_emptied_documents(
    spark,
):
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = documents(
        spark,
        ["1 shared part é", "2 shared part è", "all is gone", "all is gone", None, ""],
    )
    deduped_df = remove_spans(docs, find_repeated_spans(docs, length=8))
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (0, "1", "extra"),
        (1, "2", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]
    assert to_multiset(deduped_df, "doc_id", "text", "kept") == Counter(expected)


def test_no_documents(spark):
    docs = documents(spark, [])
    assert remove_spans(docs, find_repeated_spans(docs)).isEmpty()


def test_query_matches_reference_implementation(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small_data)]
    expected = Counter(
        (*row[:4], sha256(row[4])) for row in reference_substring_dedup(rows, 200)
    )
    assert to_multiset(queries.exact_repeat_removal(spark, small_data)) == expected
