"""Tests for source mixing against a reference water-filling implementation."""

from collections import Counter

import pytest

from latewing.llm import queries
from latewing.llm.mixing import compute_document_sizes, plan_mix
from latewing.llm.settings import production_mix
from latewing.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    read_table_rows,
    split_words,
)
from tests.support import get_executed_plan


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(report, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert Counter((r.doc_id, r.size, r.source) for r in report) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    for row in report:
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_query_meets_targets_without_python_udfs(spark, small_data):
    report = queries.source_mix(spark, small_data)
    assert "Python" not in get_executed_plan(
        report
    ) and "Arrow" not in get_executed_plan(report)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(small_data)
    ]
    assert_meets_targets(report.collect(), rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, at_scale):
    sources = ["a", "B", "Ａ", "\U0001f600", "", None, "a", "a"]
    rows = [(n, "word " * (n % 50), sources[n % 8]) for n in range(200)]
    rows += [
        (300 + n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 20_000])
    ]
    rows += [
        (400, None, "silent"),
        (None, "no id", "a"),
        *[(401, "said twice", None)] * 2,
    ]
    docs = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    sizes = compute_document_sizes(docs)
    report = production_mix(sizes).report(sizes).collect()
    assert_meets_targets(report, rows)
    mixed_df = production_mix(compute_document_sizes(docs.repartition(3))).apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert to_multiset(mixed_df, "doc_id") == Counter(
        (r.doc_id,) for r in report for _ in range(r.copies)
    )


def test_excess_budget_caps_weighted_sources_at_max_epochs(spark):
    sizes = compute_document_sizes(
        documents(spark, [(1, "a b", None, "wanted"), (2, "c", None, "unlisted")])
    )
    weights = create_local_df(
        spark, [{"source": "wanted", "weight": 1}], "source string, weight int"
    )
    report = plan_mix(sizes, weights, share=10, max_epochs=3).report(sizes)
    assert to_multiset(report, "doc_id", "target", "taken") == Counter(
        [(1, 6, 6), (2, 0, 0)]
    )


def test_no_documents(spark):
    docs = documents(spark, [])
    assert production_mix(compute_document_sizes(docs)).apply(docs).isEmpty()
