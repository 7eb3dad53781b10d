"""Tests for compact windows against brute force, and for passage search on injected duplicates."""

from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from latewing.llm import alignments, arrays, queries
from latewing.llm.compact_windows import (
    build_compact_windows,
    mark_collisions,
    sliding_jaccard,
)
from latewing.llm.later_holders import MAX_SOURCES, LaterHolders
from latewing.llm.near_repeats import PassageSearch
from latewing.llm.spans import remove_spans
from latewing.llm.tasks import row_key, text_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    split_lowercase_words,
    generate_text,
    read_table_rows,
    replace_words,
)


def cartesian_tree(values, first, last, width):
    if last - first + 1 < width:
        return []
    centre = first + int(np.argmin(values[first : last + 1]))
    left = cartesian_tree(values, first, centre - 1, width)
    return [
        *left,
        (first, centre, last),
        *cartesian_tree(values, centre + 1, last, width),
    ]


def prefixed_words(prefix, count):
    return [f"{prefix}{n}" for n in range(count)]


def get_retained_words(spark, rows):
    docs = documents(spark, rows)
    retained = to_multiset(
        remove_spans(docs, PassageSearch().spans(docs)), "doc_id", "text"
    )
    return {doc_id: text.split() for doc_id, text in retained}


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=4),
    st.integers(2, 12),
    st.integers(0, 999),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(
    sizes, width, seed
):
    offsets = arrays.lengths_to_offsets(np.array(sizes))
    hashes = arrays.mix64(np.arange(offsets[-1]) + 1000 * seed)
    trees = (
        cartesian_tree(hashes, a, b - 1, width) for a, b in zip(offsets, offsets[1:])
    )
    assert list(zip(*build_compact_windows(hashes, offsets, width)[:3])) == sum(
        trees, []
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 15), min_size=3, max_size=3), min_size=1),
    st.integers(1, 4),
)
def test_collisions_match_brute_force_over_subsequences(triples, min_collisions):
    windows = sorted(map(sorted, triples), key=lambda window: window[1])
    expected = np.zeros(len(windows), bool)
    for start, end in product(range(16), repeat=2):
        covering = np.array(
            [a <= start <= centre <= end <= b for a, centre, b in windows]
        )
        expected |= covering & (covering.sum() >= min_collisions)
    assert (
        mark_collisions(*np.array(windows).T, min_collisions).tolist()
        == expected.tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5))
def test_sliding_jaccard_counts_distinct_values(pairs):
    target, source = np.array(pairs).T
    windows = [
        (set(target[n : n + 5]), set(source[n : n + 5])) for n in range(len(pairs) - 4)
    ]
    assert list(zip(*sliding_jaccard(target, source, 5))) == [
        (len(a & b), len(a | b)) for a, b in windows
    ]


def test_scattered_matches_are_pruned_without_per_match_search():
    target = np.arange(30_000, dtype=np.uint32)
    source = np.where(target % 30 < 10, target, target + len(target))
    pair = np.array([0, len(target)]), np.array([len(target)])
    with mock.patch.object(arrays, "previous", side_effect=AssertionError("searched")):
        starts, _ = alignments.find_similar_passages(target, source, *pair, 46, 80)
    assert not len(starts)


def test_always_consecutive_shingles_share_one_source_lookup(spark):
    line = prefixed_words("l", 60)
    docs = documents(
        spark, [(n, " ".join(prefixed_words(f"a{n}x", n) + line)) for n in (1, 2, 3)]
    )
    texts = docs.select(row_key(), text_bytes())
    regions = texts.selectExpr(
        "key", "array(0) AS starts", "array(int(key.doc_id) + 56) AS stops"
    )
    search = LaterHolders.of(regions, texts, 5, 46, 80)
    probes = search.seekers(
        texts.selectExpr("key", "0 AS first", "0 AS last").limit(0), 0
    )
    assert set(to_multiset(probes, "key.doc_id", "place")) == {(2, 2), (3, 3)}
    sources = to_multiset(
        search.candidates(probes, 0, MAX_SOURCES), "key.doc_id", "shift"
    )
    assert set(sources) == {(2, -1), (3, -1), (3, -2)}


def prepare_followup_search(spark, texts, taken=()):
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    keyed_df = docs.select(row_key(), text_bytes())
    stops_expr = "array(size(split(string(text), ' ')) - 4) AS stops"
    search = LaterHolders.of(
        keyed_df.selectExpr("key", "array(0) AS starts", stops_expr),
        keyed_df,
        5,
        46,
        80,
    )
    first, last = taken or (-9, -9)
    matched_spans = keyed_df.selectExpr("key", f"{first} AS first", f"{last} AS last")
    return search, search.seekers(matched_spans, 0)


def find_followup_candidates(spark, texts, taken=()):
    search, probes = prepare_followup_search(spark, texts, taken)
    return search.candidates(probes, 0, MAX_SOURCES**3)


def test_single_word_runs_are_compared_once_per_pair(spark):
    candidates = find_followup_candidates(
        spark, [["ha"] * (200 + n) for n in range(4)], taken=(1, 999)
    )
    pairs = sorted((row.key.doc_id, row.source.doc_id) for row in candidates.collect())
    assert pairs == [(later, earlier) for later in range(4) for earlier in range(later)]


def test_run_level_pairing_preserves_all_alignments(spark):
    search, probes = prepare_followup_search(spark, [["ha"] * 60, ["ha"] * 70])
    # The first position of a span is probed separately. Pairing by position would
    # produce over 7,000 pairs.
    assert search.pairs(probes, 0, MAX_SOURCES**3).count() == 5
    candidates = search.candidates(probes, 0, MAX_SOURCES**3)
    shifts_by_pair = {
        (0, 0): range(-55, 0),
        (1, 1): range(-65, 0),
        (1, 0): range(-65, 55),
    }
    assert to_multiset(candidates, "key.doc_id", "source.doc_id", "shift") == Counter(
        (*pair, shift) for pair, shifts in shifts_by_pair.items() for shift in shifts
    )


def test_long_run_is_not_paired_with_short_runs_of_same_word(spark):
    short_run_texts = [prefixed_words(f"a{n}x", 60) + ["ha"] * 20 for n in range(40)]
    candidates = find_followup_candidates(
        spark, [*short_run_texts, ["ha"] * 60, ["ha"] * 70]
    )
    assert set(to_multiset(candidates, "key.doc_id", "source.doc_id")) == {
        (40, 40),
        (41, 40),
        (41, 41),
    }


def test_self_repeating_document_is_not_paired_with_others_sharing_a_line(spark):
    texts = [
        (prefixed_words(f"a{n}x", 60) + prefixed_words("line", 6)) * 5 for n in range(3)
    ]
    candidates = find_followup_candidates(spark, texts, taken=(0, 322)).collect()
    assert candidates and all(row.key == row.source for row in candidates)


def test_collision_sweep_gives_same_result_with_and_without_width():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3000])
    hash_arrays = (rng.integers(1 << 64, size=3000, dtype=np.uint64) for _ in range(8))
    windows = np.hstack(
        [build_compact_windows(hashes, offsets, 46)[:3] for hashes in hash_arrays]
    )
    windows = windows[:, np.argsort(windows[1])][:, rng.random(windows.shape[1]) < 0.4]
    assert (
        mark_collisions(*windows, 4, 46).tolist()
        == mark_collisions(*windows, 4).tolist()
    )


def test_removes_only_injected_duplicate_passages(spark):
    passage = prefixed_words("p", 120)
    fragmented_passage = prefixed_words("q", 50)

    def pad_with_filler(prefix, words):
        return " ".join(
            [
                *prefixed_words(f"{prefix}a", 70),
                *words,
                *prefixed_words(f"{prefix}b", 70),
            ]
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, pad_with_filler("first", passage)),
        (11, pad_with_filler("exact", passage).upper()),
        (12, pad_with_filler("changed", [*passage[:60], "other", *passage[61:]])),
        (13, pad_with_filler("inserted", [*passage[:60], "more", *passage[60:]])),
        (14, pad_with_filler("short", passage[:40])),
        (15, f"{generate_text(1, 20_000)} {' '.join(passage)} {generate_text(2, 300)}"),
        (20, pad_with_filler("head", fragmented_passage[:35])),
        (21, pad_with_filler("tail", fragmented_passage[15:])),
        (22, " ".join(fragmented_passage)),
        (23, " ".join(fragmented_passage)),
        *[(30, generate_text(3, 100))] * 2,
        (None, generate_text(4, 100)),
    ]
    docs = documents(spark, rows)
    spans = PassageSearch().spans(docs)
    assert set(to_multiset(spans, "key.doc_id", "source_id")) == {
        (7, 7),
        (11, 10),
        (12, 10),
        (13, 10),
        (15, 10),
        (23, 22),
    }
    retained = to_multiset(remove_spans(docs, spans), "doc_id", "text")
    modified_ids = (7, 11, 12, 13, 15, 23)
    assert all(
        retained[row] == rows.count(row) for row in rows if row[0] not in modified_ids
    )
    texts = dict(list(retained))
    assert texts[7].split() == ["tick", "tock"]
    assert 23 not in texts
    for doc_id in (11, 12, 13, 15):
        words = texts[doc_id].lower().split()
        assert not set(words) & set(passage) and len(words) >= 130


def test_deduplicates_repeated_line_within_document(spark):
    lines = {n: prefixed_words(f"line{n}x", n) for n in (1, 2, 7, 20, 45, 46, 47, 60)}
    rows = [(n, " ".join(line * 500)) for n, line in lines.items()]
    head = prefixed_words("h", 80)
    line = prefixed_words("l", 20)
    tail = prefixed_words("t", 400)
    too_short = prefixed_words("s", 20) * 3
    rows += [(100, " ".join(head + line * 4 + tail)), (101, " ".join(too_short))]
    assert get_retained_words(spark, rows) == lines | {
        100: head + line + tail,
        101: too_short,
    }


def test_removes_long_passage_when_no_min_length_window_is_similar(spark):
    """Changing two adjacent words gives a Jaccard similarity of 40/52 for 50 words and 50/62 for 60."""
    rows, expected = [], {}
    for size in (54, 57, *range(60, 91)):
        words = prefixed_words(f"p{size}x", size)
        near_duplicate = replace_words(
            " ".join(words), [size // 2 - 1, size // 2]
        ).split()
        source = (
            prefixed_words(f"a{size}x", 480) + words + prefixed_words(f"b{size}x", 30)
        )
        head = prefixed_words(f"c{size}x", 40)
        tail = prefixed_words(f"d{size}x", 40)
        rows += [
            (size, " ".join(source)),
            (100 + size, " ".join(head + near_duplicate + tail)),
        ]
        expected |= {
            size: source,
            100 + size: head + (near_duplicate if size < 60 else []) + tail,
        }
    assert get_retained_words(spark, rows) == expected


def test_overlapping_self_matches_are_not_duplicates(spark):
    texts = {}
    for n in range(35):
        line = prefixed_words(f"l{n}x", 6 + n)
        texts[n] = (
            prefixed_words(f"a{n}x", 300) + line * 2 + prefixed_words(f"b{n}x", 900)
        )
    assert (
        get_retained_words(spark, [(n, " ".join(words)) for n, words in texts.items()])
        == texts
    )


def test_finds_near_duplicate_source_despite_many_earlier_partial_matches(spark):
    cases, rows = range(20), []
    for n in cases:
        words = prefixed_words(f"p{n}x", 70)
        for k in range(240):
            fragment = words[k % 4 * 15 :][:25]
            text = (
                prefixed_words(f"a{n}x{k}x", 30)
                + fragment
                + prefixed_words(f"b{n}x{k}x", 30)
            )
            rows.append((240 * n + k, " ".join(text)))
        source = " ".join(words)
        rows += [(5000 + n, source), (6000 + n, replace_words(source, [35]))]
    matches = set(
        to_multiset(
            PassageSearch().spans(documents(spark, rows)), "key.doc_id", "source_id"
        )
    )
    assert matches == {(6000 + n, 5000 + n) for n in cases}


def test_recall_at_min_length_and_similarity(spark):
    """Changing one word in 50 gives a Jaccard similarity of 41/51; changing two gives 36/56."""
    cases, rows = range(300), []
    for n in cases:
        unseen, quoted, dissimilar = (
            prefixed_words(f"{kind}{n}x", 50) for kind in "fqd"
        )
        rows.append((n, " ".join(quoted[n % 24 :][:27])))
        injected = {
            1000: (unseen, [25]),
            2000: (quoted, [25]),
            3000: (dissimilar, [15, 35]),
        }
        for base_id, (words, edit_positions) in injected.items():
            text = " ".join(words)
            rows += [
                (base_id + n, text),
                (base_id + 500 + n, replace_words(text, edit_positions)),
            ]
    matches = set(
        to_multiset(
            PassageSearch().spans(documents(spark, rows)), "key.doc_id", "source_id"
        )
    )
    assert all(doc_id == source_id + 500 for doc_id, source_id in matches)
    match_counts = Counter(source_id // 1000 * 1000 for _, source_id in matches)
    assert (
        min(match_counts[1000], match_counts[2000]) >= 0.95 * len(cases)
        and not match_counts[3000]
    )


def test_no_documents(spark):
    assert PassageSearch().spans(documents(spark, [])).isEmpty()


def test_query_finds_all_exact_repeats_and_only_plausible_near_repeats(
    spark, small_data
):
    exact_ids = set()
    candidate_ids = set()
    seen_passages = set()
    seen_shingles = set()
    for row in sorted(read_table_rows(small_data), key=lambda row: row["doc_id"]):
        words, is_repeated = split_lowercase_words(row["text"]), []
        for n in range(len(words) - 4):
            is_repeated.append(words[n : n + 5] in seen_shingles)
            seen_shingles.add(words[n : n + 5])
        doc_passages = {hash(words[n : n + 50]) for n in range(len(words) - 49)}
        if doc_passages & seen_passages:
            exact_ids.add(row["doc_id"])
        if sum(is_repeated) >= 41:
            candidate_ids.add(row["doc_id"])
        seen_passages |= doc_passages
    result = queries.near_repeat_removal(spark, small_data).collect()
    assert (
        exact_ids
        and exact_ids
        <= {row.doc_id for row in result if row.n_removed}
        <= candidate_ids
    )
    assert all(bool(row.source_ids) == bool(row.n_spans) for row in result)
