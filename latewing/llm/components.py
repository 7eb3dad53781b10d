"""Distributed connected components, for graphs that need not fit on a single machine.

Alternates small-star and large-star steps (Kiveris et al., 2014). Each small-star step also merges
the components connected by a task's local edges, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from latewing.llm.tasks import Batches, Columns, map_batches, store

EDGES_PER_BATCH = 1_000_000

_COMPONENT_SCHEMA = "node bigint, component bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the result.
    """
    while True:
        # Merging before the shuffle reduces each node to one edge per task, regardless of degree.
        partitioned_df = _compute_local_components(
            edges_df.toDF("node", "component")
        ).repartition("node")
        stars_df = store(_compute_local_components(partitioned_df))
        labels_df = stars_df.select(
            explode(array("node", "component")).alias("node"), "component"
        )
        has_conflict = (F.min("component") < F.max("component")).alias("disputed")
        if labels_df.groupBy("node").agg(has_conflict).filter("disputed").isEmpty():
            return stars_df
        parents_df = store(
            stars_df.groupBy("node").agg(F.min("component")).toDF("component", "parent")
        )
        edges_df = stars_df.join(parents_df, "component", "left").select(
            "node", coalesce("parent", "component")
        )


def _compute_local_components(edges_df: DataFrame) -> DataFrame:
    return map_batches(edges_df, _merge_in_batches, _COMPONENT_SCHEMA)


def _merge_in_batches(batches: Batches) -> Iterator[Columns]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= EDGES_PER_BATCH:
            yield _union_find(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _union_find(np.hstack(buffer))


def _union_find(edges: np.ndarray) -> Columns:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
