"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Vectors are rows with ``vec_id`` and ``embedding``. Rows are excluded if the id is null, or if the
embedding is null, empty, all zeros or has a null or non-finite component. Shorter vectors are
zero-padded. Ties go to the smaller id, duplicate rows count once, and a query never matches its
own id. The result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from latewing.llm import arrays
from latewing.llm.cross_polytope import CrossPolytopeHash
from latewing.llm.tasks import (
    Batches,
    Columns,
    bounded_sample,
    map_batches,
    runs,
    slice_batch,
    store,
    materialize_lookup,
)
from latewing.operators.lookup import Lookup
from latewing.session import spread

log = logging.getLogger(__name__)

TABLES = 8
VECTORS_PER_BUCKET = 256
# Larger buckets are salted into cells of about this size, with queries replicated to every cell.
VECTORS_PER_CELL = 1024
# Number of queries answered by brute force to calibrate the probe count for the target recall.
CALIBRATION_QUERIES = 256

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index holding the valid vectors, their hash tables and the cell size for skewed buckets."""

    vectors: DataFrame
    hashing: CrossPolytopeHash
    cell_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        tables: int = TABLES,
        bucket_size: int = VECTORS_PER_BUCKET,
        cell_size: int = VECTORS_PER_CELL,
        seed: int = 42,
    ) -> NeighbourIndex:
        """Index all valid vectors, scaling the number of buckets with the row count."""
        valid_vectors = _filter_valid_vectors(vectors)
        count, dimensions = valid_vectors.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        bits = max(1, (count // bucket_size).bit_length())
        return cls(
            valid_vectors,
            CrossPolytopeHash(dimensions or 1, bits, tables, seed),
            cell_size,
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.96) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top k per query.

        Queries with fewer than k matches are retried with more probes, up to all buckets.
        """
        pending = store(_filter_valid_vectors(queries))
        probes = self.probes_for(pending, k, recall)
        results = []
        eligible = _cap_duplicate_vectors(self.vectors, k)
        skewed_buckets = self._crowded(eligible)
        while True:
            matches = store(
                _rank_matches(
                    self._candidates(eligible, skewed_buckets, pending, probes, k), k
                )
            )
            completed_ids = matches.filter(col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if probes >= 1 << self.hashing.bits or pending.isEmpty():
                return reduce(DataFrame.unionByName, results, matches)
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            probes *= 4

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the minimum probes per table needed to reach ``recall`` on a sample of queries."""
        hashing = self.hashing
        sample_df = bounded_sample(
            queries, CALIBRATION_QUERIES, col("vec_id"), hashing.seed
        )
        sample = sample_df.toArrow().combine_chunks().to_batches()
        if not sample:
            return 1
        exact_matches = map_batches(
            self.vectors, partial(_brute_force_search, sample[0], k), _MATCH_SCHEMA
        )
        ground_truth = broadcast(
            _rank_matches(exact_matches, k).select("query_id", "vec_id")
        )
        pairs = self.vectors.join(ground_truth, "vec_id").toArrow()
        if not len(pairs):
            return 1
        query_idx = pc.index_in(pairs["query_id"], sample[0]["vec_id"]).to_numpy()
        neighbour_buckets = hashing.buckets(
            _normalize_embeddings(
                pairs["embedding"].combine_chunks(), hashing.dimensions
            )
        )
        query_vectors = _normalize_embeddings(
            sample[0]["embedding"], hashing.dimensions
        )
        for max_probes in (1 << bits for bits in range(hashing.bits + 1)):
            required_probes = np.full(len(pairs), np.inf)
            for chunk in np.array_split(
                np.arange(len(pairs)), 1 + len(pairs) * max_probes // 100_000
            ):
                hits = (
                    hashing.buckets(query_vectors[query_idx[chunk]], max_probes)
                    == neighbour_buckets[chunk]
                ).any(axis=1)
                required_probes[chunk] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
            probes = np.sort(required_probes)[
                math.ceil(recall * len(required_probes)) - 1
            ]
            if probes <= max_probes:
                break
        log.info(
            "%d probes per table: recall %.3f on the sample",
            probes,
            np.mean(required_probes <= probes),
        )
        return int(probes)

    def _crowded(self, vectors: DataFrame) -> Lookup:
        """Return the buckets that need more than one cell, with the cell count in ``cells``."""
        num_cells = ceil(F.count("*") / self.cell_size).alias("cells")
        cell_counts = (
            _assign_buckets(vectors, self.hashing, 1).groupBy("bucket").agg(num_cells)
        )
        return materialize_lookup(cell_counts.filter("cells > 1"))

    def _candidates(
        self,
        vectors: DataFrame,
        skewed_buckets: Lookup,
        queries: DataFrame,
        probes: int,
        k: int,
    ) -> DataFrame:
        """Return the top k matches from each cell that a query probes."""
        num_cells = coalesce("cells", lit(1))
        bucketed_vectors = skewed_buckets.attach(
            _assign_buckets(vectors, self.hashing, 1), ["bucket"]
        )
        bucketed_queries = skewed_buckets.attach(
            _assign_buckets(queries, self.hashing, probes), ["bucket"]
        )
        vector_cols = {"cell": pmod(xxhash64("vec_id"), num_cells), "asks": lit(0)}
        query_cols = {"cell": explode(sequence(lit(0), num_cells - 1)), "asks": lit(1)}
        combined = bucketed_vectors.withColumns(vector_cols).unionByName(
            bucketed_queries.withColumns(query_cols)
        )
        by_cell = spread(combined.drop("cells"), "bucket", "cell")
        ordered = by_cell.sortWithinPartitions("bucket", "cell", "asks")
        return map_batches(ordered, partial(_rerank, k), _MATCH_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the k + 1 smallest ids per distinct embedding, which does not affect results.

    Identical vectors share all buckets and scores, ties go to the smallest ids, and at most one of
    those is the query's own. Spark applies the limit before the window shuffle, so it never
    collects a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    cutoff_rows = (
        vectors.distinct().withColumn("place", row_number).filter(col("place") == k + 1)
    )
    limits = materialize_lookup(
        cutoff_rows.select("embedding", col("vec_id").alias("last_id"))
    )
    is_within_limit = col("last_id").isNull() | (col("vec_id") <= col("last_id"))
    return (
        limits.attach(vectors, ["embedding"])
        .filter(is_within_limit)
        .select(*vectors.columns)
    )


def _assign_buckets(
    vectors: DataFrame, hashing: CrossPolytopeHash, probes: int
) -> DataFrame:
    schema = f"{vectors.schema.toNullable().toDDL()}, buckets array<bigint>"
    hashed = map_batches(vectors, partial(_hash_vectors, hashing, probes), schema)
    return hashed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct matches per query.

    A pair found by several tables always has the same score, so its duplicates share a dense rank.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(window).alias("rank")
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _hash_vectors(
    hashing: CrossPolytopeHash, probes: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slice_batch(
            batch, np.full(len(batch), 8 * hashing.dimensions + 8 * probes)
        ):
            buckets = hashing.buckets(
                _normalize_embeddings(chunk["embedding"], hashing.dimensions), probes
            )
            offsets = np.arange(len(chunk) + 1) * buckets[0].size
            yield chunk["vec_id"], chunk["embedding"], arrays.to_arrow_lists(
                buckets.ravel(), offsets
            )


def _brute_force_search(
    queries: pa.RecordBatch, k: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        yield from _find_top_k_matches(queries, batch, k)


def _rerank(k: int, batches: Batches) -> Iterator[Columns]:
    """Yield each query's top k matches per cell, buffering only the cell's vectors.

    Rows must be grouped by cell, with vectors sorted before queries.
    """
    current_cell, vector_batches = None, []
    for batch in batches:
        for run in runs(
            batch, *(batch[name].to_numpy() for name in ("bucket", "cell", "asks"))
        ):
            cell_key = run["bucket"][0].as_py(), run["cell"][0].as_py()
            if cell_key != current_cell:
                current_cell, vector_batches = cell_key, []
            if not run["asks"][0].as_py():
                vector_batches.append(run)
            elif vector_batches:
                yield from _find_top_k_matches(
                    run, pa.concat_batches(vector_batches), k
                )


def _find_top_k_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[Columns]:
    """Shortlist each query's top k with a matrix product. Its rounding depends on the block shape,
    so shortlisted pairs are rescored individually to give identical vectors identical scores.
    """
    ids = candidates["vec_id"].to_numpy()
    dimensions = max(
        pc.max(x["embedding"].value_lengths()).as_py() for x in (queries, candidates)
    )
    vectors = _normalize_embeddings(candidates["embedding"], dimensions)
    shortlist_size = min(len(ids), k + len(ids) - len(np.unique(ids)))
    for chunk in slice_batch(queries, np.full(len(queries), len(ids))):
        query_ids, query_vectors = chunk["vec_id"].to_numpy(), _normalize_embeddings(
            chunk["embedding"], dimensions
        )
        approx_scores = np.where(
            query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T
        )
        threshold = np.partition(approx_scores, -shortlist_size, axis=1)[
            :, [-shortlist_size]
        ]
        query_idx, vector_idx = np.nonzero(
            approx_scores > threshold - _ROUNDING_TOLERANCE
        )
        scores = sum(
            query_vectors[query_idx, axis] * vectors[vector_idx, axis]
            for axis in range(dimensions)
        )
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        order = order[arrays.changes(query_idx[order], ids[vector_idx[order]])]
        top_k = order[arrays.ranges(0, np.bincount(query_idx[order])) < k]
        yield query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]


def _normalize_embeddings(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize the embeddings as float64, then truncate or zero-pad them to ``dimensions``."""
    values, offsets = arrays.from_arrow_lists(embeddings)
    values = values.to_numpy().astype(np.float64)
    rows = arrays.sequence_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    columns = arrays.ranges(0, np.diff(offsets))
    normalized = np.zeros((len(embeddings), dimensions))
    in_bounds = columns < dimensions
    normalized[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return normalized
