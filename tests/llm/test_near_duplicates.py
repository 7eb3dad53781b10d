"""Tests for near-duplicate clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import permutations

from latewing.llm import prefix_join
from latewing.llm.components import connected_components
from latewing.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from latewing.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    reference_duplicate_clusters,
    generate_text,
    replace_words,
)


def numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_handles_edge_cases_thresholds_transitive_chains_and_loose_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_join, "SEEKERS", 4)
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "É",
                "é",
                "a b c",
                "a  B\nc",
                "a b c d",
            ]
        ),
        (30, numbered_words(0, 104)),
        (31, numbered_words(0, 84)),
        (32, numbered_words(1000, 104)),
        (33, numbered_words(1000, 83)),
        (None, numbered_words(2000, 104)),
        (34, numbered_words(2010, 104)),
        (35, numbered_words(1990, 104)),
        (35, generate_text(2, 20_000)),
        (36, replace_words(generate_text(2, 20_000), range(0, 20_000, 100))),
        *((199 - n, numbered_words(3000 + 8 * n, 100)) for n in range(40)),
        *(
            (200 + n, replace_words(base_text, rng.sample(range(0, 110, 7), n % 7)))
            for n in range(120)
        ),
    ]
    actual = to_multiset(find_duplicate_clusters(documents(spark, rows)))
    assert actual == reference_duplicate_clusters(rows)
    assert {
        (31, 80, 30),
        (33, 79, 33),
        (35, 100, 34),
        (199, 96, 160),
        (8, 0, 8),
    } <= set(actual)


def test_links_similar_sets_in_isolated_prefix_group_regardless_of_id_order(spark):
    """Three sets share a rare prefix and differ in frequent elements; only two are similar."""
    frequent = [range(100, 175), range(200, 275), range(205, 280)]
    sets = {100 + n: [*frequent[n % 3]] for n in range(12)}
    expected = set()
    for rotation in range(3):
        nodes = [10 * rotation + (n + rotation) % 3 for n in range(3)]
        rare = range(1000 + 25 * rotation, 1025 + 25 * rotation)
        sets |= {node: [*rare, *suffix] for node, suffix in zip(nodes, frequent)}
        expected.add((max(nodes[1:]), min(nodes[1:])))
    assert expected == {
        (a, b)
        for a, b in permutations(sets, 2)
        if b < min(a, 100)
        and 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    rows = [{"node": node, "elements": elements} for node, elements in sets.items()]
    sets_df = create_local_df(spark, rows, "node bigint, elements array<bigint>")
    assert (
        set(
            to_multiset(
                prefix_join.find_similar_components(sets_df, 80).filter(
                    "component < 100"
                )
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_words(text, [9])),
        (None, text),
        *[(7, "twice")] * 2,
        (8, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "key") == Counter(
        [(3, "extra"), (7, "extra"), (8, "extra")]
    )


def test_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_connected_components_across_partitions(spark, at_scale):
    path = random.Random(1).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    expected = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 700), 999], 500),
    }
    assert to_multiset(connected_components(edges_df.repartition(8, "a"))) == Counter(
        expected.items()
    )
