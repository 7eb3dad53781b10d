"""Grouped prefix-filter join (Bouros et al., 2012), specialised for clustering similar sets.

With elements sorted by ascending frequency, two sets of high Jaccard similarity share an element in
their short prefixes. Sets are grouped by size and prefix, and group pairs are filtered before being
expanded into candidate member pairs for verification.

Pairs already in the same connected component are never generated, so a large near-duplicate cluster
needs about one verification per member. Every other pair that passes the filters is verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from latewing.llm.components import connected_components
from latewing.llm.tasks import store

# Approximate number of unconnected groups per element that probe for matches in the first round,
# and the growth factor per round. Components merged early let the remaining groups skip probing.
SEEKERS = 16


def prefix_length(size: Column, threshold_pct: int) -> Column:
    """Return the length of the prefix that must share an element with any similar set."""
    return floor(size * (100 - threshold_pct) / 100) + 1


def find_similar_components(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Find connected components of materialized sets (``node``, ``elements``) by similarity."""
    members = store(_build_prefixes(sets, threshold_pct))
    postings = store(_build_postings(members, threshold_pct))
    components = connected_components(
        _verify_pairs(_generate_seed_pairs(members, postings), sets, threshold_pct)
    )
    probe_budget = SEEKERS
    while not postings.isEmpty():
        assignments = store(
            members.join(components, "node", "left").select(
                "node", "group", coalesce("component", "node").alias("component")
            )
        )
        entries = store(_get_cross_component_postings(postings, assignments))
        edges = _verify_pairs(
            _expand_member_pairs(entries, assignments, probe_budget, threshold_pct),
            sets,
            threshold_pct,
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        pending = entries.filter(col("outsiders") > probe_budget)
        postings = store(pending.select("element", "group", "size", "reach").distinct())
        probe_budget *= SEEKERS
    return components


def _build_prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each set's prefix and group. Unshared elements sort first and are only counted."""
    size = F.size("elements").cast("bigint").alias("size")
    elements = sets.select("node", size, explode("elements").alias("element"))
    frequencies = store(elements.groupBy("element").count().filter("count > 1"))
    sorted_by_frequency = sort_array(collect_list(struct("count", "element")))[
        "element"
    ]
    length = prefix_length(col("size"), threshold_pct) - (
        col("size") - F.size("shared")
    )
    return (
        elements.join(frequencies, "element")
        .groupBy("node", "size")
        .agg(sorted_by_frequency.alias("shared"))
        .filter(length > 0)
        .select(
            "node",
            "size",
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, length.cast("int")).alias("prefix"),
        )
        .withColumn("group", xxhash64("size", "n_shared", "prefix"))
    )


def _build_postings(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index with one row per group and prefix element that could start a match.

    ``reach`` counts the elements from that position onward, an upper bound on the overlap.
    ``pivot`` represents the element's group with the highest reach-to-size ratio, and is null
    unless the two groups pass the positional filter.
    """
    postings = store(
        members.groupBy("group", "size", "n_shared", "prefix")
        .agg(F.min("node").alias("leader"), count("*").alias("members"))
        .select("*", posexplode("prefix").alias("place", "element"))
        .selectExpr(
            "element", "group", "leader", "members", "size", "n_shared - place AS reach"
        )
    )
    pivot_candidate = struct(
        (col("reach") / col("size")).alias("promise"), "leader", "size", "reach"
    )
    element_stats = store(
        postings.groupBy("element")
        .agg(
            F.max(pivot_candidate).alias("best"),
            F.min("size").alias("least"),
            F.sum("members").alias("holders"),
        )
        .filter("holders > 1")
    )
    may_match_pivot = _meets_jaccard_threshold(
        least("reach", "best.reach"), col("size"), col("best.size"), threshold_pct
    )
    return (
        postings.join(element_stats, "element")
        .filter(
            _meets_jaccard_threshold(
                col("reach"), col("size"), col("least"), threshold_pct
            )
        )
        .select(*postings.columns, when(may_match_pivot, col("best")).alias("pivot"))
    )


def _generate_seed_pairs(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each member with its group's leader, and each leader with its best pivot."""
    leaders = store(members.groupBy("group").agg(F.min("node").alias("leader")))
    intra_group_pairs = members.join(leaders, "group").select("node", "leader")
    cross_group_pairs = postings.groupBy("leader").agg(F.max("pivot")["leader"])
    return intra_group_pairs.union(cross_group_pairs).toDF("a", "b").filter("a != b")


def _get_cross_component_postings(
    postings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return per-component postings for elements that still span multiple components.

    ``outsiders`` counts an element's entries outside its largest component, ``main``.
    """
    group_components = store(assignments.select("group", "component").distinct())
    entries = postings.select("element", "group", "size", "reach").join(
        group_components, "group"
    )
    cross_component_elements = store(
        entries.groupBy("element", "component")
        .count()
        .groupBy("element")
        .agg(
            max_by("component", "count").alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return entries.join(cross_component_elements, "element")


def _expand_member_pairs(
    entries: DataFrame, assignments: DataFrame, probe_budget: int, threshold_pct: int
) -> DataFrame:
    """Filter cross-component group pairs and expand them into candidate member pairs."""
    scaled_hash = pmod(xxhash64("group", "component"), lit(1 << 20)) * col("outsiders")
    probes = entries.filter(
        (col("component") != col("main")) & (scaled_hash < probe_budget << 20)
    )
    max_overlap = least("x.reach", "y.reach")
    join_keys = [struct(f"{side}.group", f"{side}.component") for side in "xy"]
    pairs = store(
        probes.alias("x")
        .join(entries.alias("y"), "element")
        .filter(col("x.component") != col("y.component"))
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("x.size"), col("y.size"), threshold_pct
            )
        )
        .select(least(*join_keys).alias("cell_a"), greatest(*join_keys).alias("cell_b"))
        .distinct()
    )
    nodes = assignments.select(struct("group", "component"), "node")
    for side in "ab":
        pairs = pairs.join(nodes.toDF(f"cell_{side}", side), f"cell_{side}")
    return pairs.select("a", "b")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            sets.select("node", "elements").toDF(side, f"set_{side}"), side
        )
    overlap = F.size(array_intersect("set_a", "set_b"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("set_a"), F.size("set_b"), threshold_pct
    )
    return store(pairs.filter(is_similar).select("a", "b"))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether 100 * overlap >= threshold_pct * union, using integer arithmetic."""
    return (
        overlap.cast("bigint") * (100 + threshold_pct)
        >= (size.cast("bigint") + other_size) * threshold_pct
    )
