"""All-pairs most probable paths in a directed graph with probability-weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from latewing.operators.lookup import Lookup
from latewing.session import materialize

HOPS_PER_CHECKPOINT = 4


def most_probable_paths(edges: DataFrame) -> DataFrame:
    """Compute the maximum path probability for each connected, ordered pair of distinct nodes.

    ``edges`` has one row per (``source``, ``target``), no self-loops, and a ``chance`` in [0, 1].
    The result has ``source``, ``target``, the minimum ``hops``, the maximum product of ``chance``
    (which may come from a longer path), and ``direct``, the probability of the direct edge if any.

    Each iteration extends only the pairs improved by the previous one, until none improve. A cycle
    cannot increase a product, so the search always converges. Pairs stay partitioned by source, so
    a hop needs no shuffle as long as the edges are small enough to broadcast.
    """
    graph = Lookup.build(edges.select("source", "target", "chance"))
    transitions = graph.derive(_build_transitions)
    best_paths = graph.table.withColumns(
        {"hops": lit(1), "direct": col("chance"), "improved": lit(True)}
    )
    while not best_paths.filter("improved").isEmpty():
        best_paths = best_paths.repartition("source")
        for _ in range(HOPS_PER_CHECKPOINT):
            best_paths = _relax_edges(best_paths, transitions)
        best_paths = materialize(best_paths)
    return best_paths.select("source", "target", "hops", "chance", "direct")


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return the edges plus zero-hop self-loops that carry known pairs into the next iteration."""
    edge_steps = edges.select("source", "target", "chance", lit(1))
    self_loops = (
        edges.select("target").distinct().select("target", "target", lit(1.0), lit(0))
    )
    return edge_steps.union(self_loops).toDF("target", "next", "next_chance", "step")


def _relax_edges(best_paths: DataFrame, transitions: Lookup) -> DataFrame:
    is_self_loop = col("step") == 0
    max_prob = F.max(col("chance") * col("next_chance"))
    return (
        transitions.attach(best_paths, ["target"], "inner")
        .filter(is_self_loop | (col("improved") & (col("source") != col("next"))))
        .groupBy("source", col("next").alias("target"))
        .agg(
            max_prob.alias("chance"),
            F.min(col("hops") + col("step")).alias("hops"),
            F.max(when(is_self_loop, col("direct"))).alias("direct"),
            (~F.max(when(is_self_loop, col("chance"))).eqNullSafe(max_prob)).alias(
                "improved"
            ),
        )
    )
