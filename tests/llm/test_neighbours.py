"""Tests for nearest-neighbour search, measuring recall against brute force."""

import math

import numpy as np
import pytest

from latewing.llm import queries
from latewing.llm.cross_polytope import CrossPolytopeHash, hadamard
from latewing.llm.neighbours import NeighbourIndex
from latewing.session import create_local_df
from tests.llm.corpus import read_table_rows
from tests.support import count_shuffled_rows


def make_vectors_df(spark, pairs):
    rows = [
        {"vec_id": vec_id, "embedding": x, "bucket": "x", "score": "x"}
        for vec_id, x in pairs
    ]
    return create_local_df(
        spark,
        rows,
        "vec_id bigint, embedding array<double>, bucket string, score string",
    )


def compute_recall(results, vectors):
    """Return recall@5, asserting that the results are correctly ranked and have exact scores."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(unit_vectors), 50):
        cosines = unit_vectors @ unit_vectors[query_id]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5] and query_id not in [
            r.vec_id for r in rows
        ]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [cosines[r.vec_id] for r in rows], abs=1e-12
        )
        hits += [row.score >= np.sort(cosines)[-6] - 1e-12 for row in rows]
    return np.mean(hits)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert hadamard(np.eye(8)) * math.sqrt(8) == pytest.approx(np.array(signs))


def test_probe_order_is_stable_and_covers_all_buckets():
    hasher = CrossPolytopeHash(3, 7, 2, 1)
    vectors = np.random.default_rng(1).normal(size=(9, 3))
    all_buckets = hasher.buckets(vectors, 128)
    assert (np.sort(all_buckets.reshape(9, -1)) == np.arange(256)).all()
    assert (hasher.buckets(vectors, 1) == all_buckets[..., :1]).all()


def test_query_meets_recall_target(spark, large_data):
    rows = sorted(
        read_table_rows(large_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = queries.nearest_neighbours(spark, large_data).collect()
    assert compute_recall(results, np.array([row["embedding"] for row in rows])) >= 0.9


def test_recall_with_many_buckets_and_one_third_duplicate_vectors(spark, at_scale):
    vectors = np.random.default_rng(1).normal(size=(6000, 24))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(vectors_df, bucket_size=16, cell_size=100)
    results = index.search(vectors_df.filter("vec_id % 50 = 0"), 5).collect()
    assert compute_recall(results, vectors) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_searches_all_cells_of_skewed_bucket(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 24))
    vectors[::3] = 1 + vectors[::3] / 100
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(vectors_df, bucket_size=16, cell_size=50)
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 50 = 0"), 5).collect(), vectors
        )
        >= 0.9
    )


def test_shuffle_size_is_linear_in_number_of_duplicate_vectors(spark):
    ids, results = range(1000), []
    vectors_df = make_vectors_df(spark, ((n, [1.0, 2.0]) for n in ids))
    index = NeighbourIndex.build(vectors_df, tables=1, cell_size=10)
    assert (
        count_shuffled_rows(
            spark, lambda: results.extend(index.search(vectors_df, 5).collect())
        )
        < 20_000
    )
    assert [row.vec_id for row in sorted(results)] == [
        neighbour_id
        for query_id in ids
        for neighbour_id in [n for n in range(6) if n != query_id][:5]
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (12, [1e300, 0.0]),
        (11, [2.0]),
        *[(13, [-3.0, 4.0])] * 2,
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    results_df = NeighbourIndex.build(vectors_df, tables=1, bucket_size=1).search(
        vectors_df.filter("vec_id <= 10"), 5
    )
    assert sorted(results_df.collect()) == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, pytest.approx(-0.6)),
    ]


def test_no_vectors(spark):
    vectors_df = make_vectors_df(spark, [])
    assert NeighbourIndex.build(vectors_df).search(vectors_df, 5).isEmpty()
