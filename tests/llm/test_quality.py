"""Tests for quality filtering.

The rules are checked against reference counts and injected outliers, and the
classifier against held-out labels.
"""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewing.llm import queries
from latewing.llm.positive_unlabelled import estimate_prior, non_negative_risk
from latewing.llm.quality_classifier import QualityModel, extract_features
from latewing.llm.quality_rules import drop_low_quality, evaluate_document_quality
from latewing.llm.robust_covariance import fit_groups, with_distances
from latewing.llm.text_statistics import STATISTICS, byte_counts, text_statistics
from latewing.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_noisy_text(seed):
    """Generate synthetic text with a deliberately high symbol-to-word ratio."""
    return generate_text(seed, 100).replace(" ", "### ")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aé😀#|  \n\n\r\x0b\x1c\xa0", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_reference_counts(texts):
    batch = pa.array(texts, pa.string())
    actual = text_statistics(batch, byte_counts(batch))
    assert list(zip(*(actual[name] for name in STATISTICS[:5]))) == list(
        map(plain_counts, texts)
    )


class TestRules:
    def test_group_estimate_is_robust_to_one_third_outliers(self, spark, at_scale):
        covariance = np.array([[400, 380], [380, 400]])
        inliers = np.random.default_rng(1).multivariate_normal(
            [50, -20], covariance, 2000
        )
        # The outliers are near the centre on each axis, but distant once correlation is accounted for.
        points = [("a", x) for x in [*inliers.tolist(), *[[90.0, -60.0]] * 1000]] + [
            ("b", [90.0, -60.0])
        ]
        rows = [{"group": group, "x": x} for group, x in points]
        points_df = create_local_df(spark, rows, "group string, x array<double>")
        scored = with_distances(points_df, fit_groups(points_df, 2), 2).collect()
        injected = {row.group: row for row in scored if row.x == [90, -60]}
        assert injected["a"].center == pytest.approx([50, -20], abs=3)
        assert injected["a"].distance > 100 and injected["b"].distance == pytest.approx(
            0, abs=1e-6
        )
        distances = [row.distance for row in scored if row.x != [90, -60]]
        assert np.median(distances) == pytest.approx(1.386, rel=0.2)

    def test_detects_outliers_per_group(self, spark):
        good = [(n, generate_text(n, 60 + 9 * n), "en", None) for n in range(40)]
        good += [
            (None, generate_text(50, 20_000), "en", None),
            *[(60, generate_text(60, 80), None, None)] * 2,
        ]
        good += [(100 + n, generate_noisy_text(n), "en", "markup") for n in range(10)]
        bad = [
            (200 + n, text, "en", None)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, generate_noisy_text(1), generate_text(1, 49)]
            )
        ]
        docs = documents(spark, [*good, *bad, (1, generate_noisy_text(2), "en", None)])
        filtered_df = drop_low_quality(docs)
        assert filtered_df.dtypes == docs.dtypes
        assert to_multiset(filtered_df, "doc_id", "text", "lang", "source") == Counter(
            good
        )

    def test_small_groups_fall_back_to_language_or_corpus_estimate(self, spark):
        good = [(n, generate_text(n, 100 + 9 * n), "en", "news") for n in range(60)]
        good += [(100 + n, generate_noisy_text(n), "markup", "pages") for n in range(8)]
        good += [
            (200, generate_text(200, 300), "en", "rare"),
            (201, generate_noisy_text(201), "markup", "rare"),
        ]
        good += [(202, generate_text(202, 300), None, "rare")]
        bad = [
            (300, generate_noisy_text(300), "en", "rare"),
            (301, generate_noisy_text(301), "fi", None),
        ]
        bad += [(400 + n, generate_noisy_text(400 + n), "en", "spam") for n in range(7)]
        filtered_df = drop_low_quality(documents(spark, [*good, *bad]))
        assert to_multiset(filtered_df, "doc_id", "text", "lang", "source") == Counter(
            good
        )

    @pytest.mark.parametrize("texts", [[], [None]])
    def test_handles_empty_or_null_input(self, spark, texts):
        results_df = evaluate_document_quality(documents(spark, texts))
        assert list(to_multiset(results_df, "base_failed", "kept")) == [
            (True, False)
        ] * len(texts)

    def test_query_matches_reference_counts_and_labels(self, spark, large_data):
        results_by_id = {
            row.doc_id: row
            for row in queries.quality_outliers(spark, large_data).collect()
        }
        for doc in read_table_rows(large_data):
            counts = plain_counts(doc["text"])
            assert results_by_id[doc["doc_id"]][1:7] == (
                *counts,
                counts[0] < 50 or 2 * counts[4] > counts[0],
            )
        labelled = [
            (row["quality"], results_by_id[row["doc_id"]])
            for row in read_table_rows(large_data, "labels")
        ]
        assert (
            np.mean(
                [
                    row.kept
                    for is_good, row in labelled
                    if is_good and not row.base_failed
                ]
            )
            > 0.99
        )
        assert np.mean([row.kept for is_good, row in labelled if not is_good]) < 0.02


class TestClassifier:
    def test_estimates_prior_from_positive_only_score_bins(self):
        assert (
            estimate_prior(np.array([0, 5000, 5000]), np.array([4000, 3000, 3000]))
            == 0.6
        )

    def test_negative_risk_estimate_zeroes_unlabelled_gradient(self):
        risk = non_negative_risk(0.5)
        logits = np.full(4, 3.0)
        assert risk(logits, logits)[1].min() > 0 and not risk(logits, -logits)[1].any()

    def test_edge_case_scores_depend_only_on_text(self, spark):
        rows = [
            (n, generate_noisy_text(n) if n % 4 == 3 else generate_text(n, 100))
            for n in range(400)
        ]
        rows += [
            (None, generate_noisy_text(3)),
            (0, generate_text(0, 100)),
            (500, generate_text(1, 20_000)),
        ]
        features_df = extract_features(
            documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 600)])
        )
        positives_df = features_df.filter("doc_id % 2 = 0 AND doc_id < 400")
        model = QualityModel.fit(features_df, positives_df, max_examples=300)
        assert model.prior == pytest.approx(0.75, abs=0.1)
        scores = to_multiset(model.score(features_df))
        by_id = dict(list(scores))
        assert (
            scores.total() == len(rows) + len(EDGE_CASE_TEXTS)
            and scores[0, by_id[0]] == 2
        )
        assert (
            by_id[None] == by_id[3] < 0.3 < by_id[1]
            and 0 <= by_id[600] == by_id[601] <= 1
        )

    @pytest.mark.parametrize("texts", [[], ["alone"]])
    def test_insufficient_training_data_gives_neutral_scores(self, spark, texts):
        features_df = extract_features(documents(spark, texts))
        scores = QualityModel.fit(features_df, features_df).score(features_df)
        assert list(to_multiset(scores)) == [(0, 0.5)] * len(texts)

    def test_query_is_accurate_on_held_out_labels(self, spark, large_data):
        scored = {
            row.doc_id: row
            for row in queries.quality_scores(spark, large_data).collect()
        }
        for doc_id, row in scored.items():
            assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            assert row.predicted == (row.score >= 0.3)
        labelled = [
            (row["quality"], scored[row["doc_id"]])
            for row in read_table_rows(large_data, "labels")
        ]
        for label in (0, 1):
            held_out = [
                row for quality, row in labelled if quality == label and row.held_out
            ]
            assert np.mean([row.predicted == label for row in held_out]) > 0.95
