"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than a
shingle counts as one shingle; a text that is null or has no words has none and matches nothing.
Rows with identical text share a cluster regardless of ID. Rows with a null ID are matched normally,
and a cluster containing only null IDs has a null ID. Empty input produces no rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from latewing.llm import arrays
from latewing.llm.prefix_join import prefix_length, find_similar_components
from latewing.llm.tasks import (
    ROW_KEY_TYPE,
    Columns,
    pack_with_keys,
    map_texts,
    row_key,
    store,
    materialize_lookup,
    text_bytes,
)
from latewing.llm.words import SHINGLE_WORDS, WordBatch

SIMILARITY_PERCENT = 80

# Two hash sums that together fingerprint a shingle set.
_SET_KEYS = ["digest", "check"]
_SUMMARY_SCHEMA = f"key {ROW_KEY_TYPE}, n_shingles bigint, digest bigint, check bigint, part array<bigint>"


def find_duplicate_clusters(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the cluster."""
    clusters = _assign_clusters(docs, percent, shingle_words)
    return clusters.select(
        "key.doc_id", "n_shingles", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the row with the smallest ID in each cluster."""
    duplicate_keys = materialize_lookup(
        _assign_clusters(docs, percent, shingle_words)
        .groupBy("key", (col("key") == col("head")).alias("is_head"))
        .count()
        .filter(~col("is_head") | (col("count") > 1))
    )
    keyed_rows = pack_with_keys(docs, row_key())
    deduplicated = duplicate_keys.attach_by_id(keyed_rows, ["key"], "left_anti")
    repeated_representatives = duplicate_keys.narrow(lambda df: df.filter("is_head"))
    if not repeated_representatives.table.isEmpty():
        repeated_rows = repeated_representatives.attach(
            keyed_rows, ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(repeated_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _assign_clusters(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and cluster representative's key (``head``)."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must lie from 1 to 100, and shingles need a word")
    texts = docs.select(row_key(), text_bytes())
    summaries = store(
        map_texts(
            texts,
            partial(_summarize_shingle_sets, shingle_words, percent),
            _SUMMARY_SCHEMA,
        )
    )
    distinct_sets = store(
        summaries.filter("n_shingles > 0")
        .groupBy(*_SET_KEYS, "n_shingles")
        .agg(F.min(struct(isnull("key.doc_id").alias("last"), "key")).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = materialize_lookup(
        _filter_candidate_sets(summaries, distinct_sets, percent).select(
            "first.key", "node"
        )
    )
    candidate_texts = (
        candidates.attach_by_id(texts, ["key"], "inner")
        .select("node", "text")
        .distinct()
    )
    candidate_shingles = map_texts(
        candidate_texts,
        partial(_list_shingles, shingle_words),
        "node bigint, elements array<bigint>",
    )
    clustered_sets = store(
        distinct_sets.join(
            find_similar_components(store(candidate_shingles), percent), "node", "left"
        ).select(*_SET_KEYS, "first", coalesce("component", "node").alias("component"))
    )
    representatives = store(
        clustered_sets.groupBy("component").agg(F.min("first")["key"].alias("head"))
    )
    representative_by_set = store(
        clustered_sets.join(representatives, "component").select(*_SET_KEYS, "head")
    )
    return summaries.join(representative_by_set, _SET_KEYS, "left").select(
        "key", "n_shingles", coalesce("head", "key").alias("head")
    )


def _filter_candidate_sets(
    summaries: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct shingle sets that may have a near-duplicate.

    A set cannot match if shingles unique to it fill its prefix. A sample of the shingles is enough
    to rule out most sets, so only the remaining candidates are shuffled in full.
    """
    unique_shingle_counts = (
        summaries.select("digest", explode("part").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
        .filter("digest = other")
        .groupBy("digest")
        .count()
    )
    has_digest_collision = count("*").over(Window.partitionBy("digest")) > 1
    passes_prefix_filter = zeroifnull("count") < prefix_length(
        col("n_shingles"), percent
    )
    sets_with_counts = distinct_sets.join(unique_shingle_counts, "digest", "left")
    return sets_with_counts.withColumn(
        "contends", has_digest_collision | passes_prefix_filter
    ).filter("contends")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> arrays.Sequences:
    hashes, offsets = WordBatch.of(texts, fold_case=True).shingles(
        shingle_words, keep_short=True
    )
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_first_occurrence = arrays.changes(hashes, arrays.sequence_indices(offsets))
    return (
        hashes[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _summarize_shingle_sets(
    shingle_words: int, percent: int, batch: pa.RecordBatch
) -> Columns:
    hashes, offsets = _build_shingle_sets(batch["text"], shingle_words)
    hash_sums = (
        arrays.totals(h, offsets).view(np.int64) for h in (hashes, arrays.mix64(hashes))
    )
    # Sample by hash for consistency across sets. The sample is about 1.5 times the prefix length.
    in_sample = hashes % np.uint64(200) < 3 * (101 - percent)
    sample = arrays.to_arrow_lists(
        hashes[in_sample].view(np.int64), arrays.lengths_to_offsets(in_sample)[offsets]
    )
    return batch["key"], np.diff(offsets), *hash_sums, sample


def _list_shingles(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    hashes, offsets = _build_shingle_sets(batch["text"], shingle_words)
    return batch["node"], arrays.to_arrow_lists(hashes.view(np.int64), offsets)
