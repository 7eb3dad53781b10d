"""Tests for HashAggregator against in-memory reference counts."""

from collections import Counter

import numpy as np

from latewing.llm import arrays
from latewing.llm.census import HashAggregator, has_earlier_occurrence, to_row_keys
from tests.support import count_shuffled_rows


def test_duplicate_hashes_get_count_and_first_occurrence_with_small_shuffle(spark):
    doc_ids = [None, *range(-20, 20), 7]
    doc_length = 2000
    aggregator = HashAggregator(
        (), {"count": ("i8", np.add)}, lambda first: first["count"] > 1
    )

    def hash_at(doc_id, position):
        return (
            5
            if position > 2
            else position + 10 * (99 if doc_id is None else doc_id % 30)
        )

    def emit_records(batches):
        for batch in batches:
            batch_ids = batch["key"].field("doc_id").to_pylist()
            rows, positions = np.divmod(
                np.arange(len(batch_ids) * doc_length), doc_length
            )
            hashes = [
                hash_at(batch_ids[row], position)
                for row, position in zip(rows, positions)
            ]
            yield aggregator.records(
                batch["key"], rows, hash=hashes, place=positions, count=1
            )

    def build_columns(matches, offsets):
        ids = (
            to_row_keys(matches["at"][offsets[:-1]])
            .field("doc_id")
            .take(arrays.sequence_indices(offsets))
        )
        first_ids = to_row_keys(matches["holder"]).field("doc_id")
        return (
            ids,
            matches["at"]["place"].copy(),
            matches["count"].copy(),
            first_ids,
            has_earlier_occurrence(matches),
        )

    keys_df = spark.createDataFrame(
        [((n, 0),) for n in doc_ids], "key struct<doc_id: long, content: int>"
    )
    schema = "doc_id long, place int, holders long, first long, later boolean"
    results = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: results.append(
            aggregator.take(keys_df, emit_records, build_columns, schema)
        ),
    )

    locations = [
        (doc_id, position) for doc_id in doc_ids for position in range(doc_length)
    ]
    counts = Counter(hash_at(*loc) for loc in locations)
    first_locations = {hash_at(*loc): loc for loc in reversed(locations)}
    assert Counter(map(tuple, results[0].collect())) == Counter(
        (
            *loc,
            counts[hash_value],
            first_locations[hash_value][0],
            loc != first_locations[hash_value],
        )
        for loc in locations
        if counts[hash_value := hash_at(*loc)] > 1
    )
    assert shuffled_rows < len(locations) / 100
