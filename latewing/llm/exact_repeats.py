"""Find all bytes covered by long substrings that occur more than once in the corpus.

A Burrows-Wheeler transform of the whole corpus would not fit in one task, so identical substrings
are co-located first. Each minimum-length window has an anchor (its minimizer): the smallest hash of
its shorter substrings. Adjacent windows with the same anchor form a segment. Identical windows have
the same anchor, so segments are partitioned by anchor and each shard is transformed independently.

Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross document
boundaries, but may occur within one document and may overlap. Every occurrence is reported,
including the first, so duplicate rows are fully covered if they are long enough. IDs do not affect
matching. Empty input produces no spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from latewing.llm import arrays
from latewing.llm.burrows_wheeler import mark_repeat_starts
from latewing.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    row_key,
    runs,
    store,
    materialize_lookup,
    text_bytes,
    slice_by_length,
    find_duplicate_hashes,
)
from latewing.session import spread

MIN_REPEAT_BYTES = 200
# Target shard size, chosen to fit in the CPU cache. An anchor is never split across shards.
SHARD_BYTES = 1 << 17
# Anchors whose distinct segments exceed this total size are repartitioned by window.
SKEW_THRESHOLD_BYTES = 1 << 20

_BLOCK_BYTES = 1 << 16
_SEGMENT_TYPE = "struct<anchor: bigint, digest: bigint>"


def find_repeated_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) covering all repeats of ``length`` bytes."""
    if length < 2:
        raise ValueError("a repeat needs two bytes at least")
    texts = docs.select(row_key(), text_bytes(), lit(1).cast("bigint").alias("copies"))
    return _find_repeats(texts, length, max(length // 3, 1), crowded_bytes)


def _find_repeats(
    texts: DataFrame, length: int, anchor_bytes: int, crowded_bytes: int
) -> DataFrame:
    key_field = f"key {texts.schema['key'].dataType.simpleString()}"
    split_segments = partial(_split_segments, length, anchor_bytes)
    occurrence_schema = f"{key_field}, copies bigint, start int, size int, anchor bigint, digest bigint, returns int"
    occurrence_count = col("copies") + col("returns")
    occurrences = find_duplicate_hashes(
        map_batches(texts, split_segments, occurrence_schema),
        "anchor",
        occurrence_count,
    )
    segments = store(_deduplicate_segments(texts, occurrences))

    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    can_split = lit(anchor_bytes < length)
    skewed_anchors = materialize_lookup(
        anchor_sizes.filter(can_split & (col("load") > crowded_bytes)).select("anchor")
    )
    shards = spread(skewed_anchors.attach(segments, ["anchor"], "left_anti"), "anchor")
    span_schema = f"key {_SEGMENT_TYPE}, start int, stop int"
    spans = store(
        map_batches(
            shards.sortWithinPartitions("anchor"), partial(_search, length), span_schema
        )
    )
    if not skewed_anchors.table.isEmpty():
        # Using full windows as anchors leaves at most one distinct segment per anchor.
        skewed_segments = skewed_anchors.attach(
            segments, ["anchor"], "left_semi"
        ).select(*texts.columns)
        spans = spans.union(
            _find_repeats(skewed_segments, length, length, crowded_bytes)
        )

    relative_spans = spans.select(
        "key.*", col("start").alias("from"), col("stop").alias("to")
    )
    return store(
        occurrences.join(relative_spans, ["anchor", "digest"]).selectExpr(
            "key", "start + `from` AS start", "start + `to` AS stop"
        )
    )


def _deduplicate_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment's bytes, read from one occurrence, and its total copy count."""
    slices_by_key = store(
        occurrences.groupBy("anchor", "digest", "size")
        .agg(F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("at"))
        .groupBy(col("at.key").alias("key"))
        .agg(
            collect_list(
                struct("anchor", "digest", "copies", "at.start", "size")
            ).alias("cuts")
        )
    )
    source_texts = (
        texts.select("key", "text").join(slices_by_key, "key").dropDuplicates(["key"])
    )
    segment_schema = (
        f"key {_SEGMENT_TYPE}, anchor bigint, copies bigint, size int, text binary"
    )
    return map_texts(source_texts, _extract_segments, segment_schema)


def _split_segments(
    length: int, anchor_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_by_length(batches):
        data, offsets = arrays.unpack(batch["text"])
        starts = range(0, len(data) - length + 1, _BLOCK_BYTES)
        blocks = [
            _segment_block(data, offsets, start, length, anchor_bytes)
            for start in starts
        ]
        if blocks:
            rows, *columns = map(np.concatenate, zip(*blocks))
            yield batch["key"].take(rows), batch["copies"].take(rows), *columns


def _segment_block(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    length: int,
    anchor_bytes: int,
) -> Columns:
    """Group the windows that start in one block into segments.

    Return each segment's row, start, size, anchor, digest and number of anchor recurrences after
    its first window. A segment can contain two identical windows only if its anchor recurs.
    """
    hashes_per_window = length - anchor_bytes + 1
    hashes = arrays.sliding_hashes(
        data[block_start : block_start + _BLOCK_BYTES + length - 1], anchor_bytes
    )
    anchors = arrays.sliding_reduce(hashes, hashes_per_window, np.minimum)

    doc_boundaries = np.concatenate([offsets, offsets - length + 1]) - block_start
    is_boundary = np.append(arrays.changes(anchors), True)
    is_boundary[doc_boundaries.clip(0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    # Split long runs, since periodic text keeps the same anchor indefinitely.
    n_chunks = -(-np.diff(boundaries) // hashes_per_window)
    starts = (
        np.repeat(boundaries[:-1], n_chunks)
        + arrays.ranges(0, n_chunks) * hashes_per_window
    )
    sizes = np.diff(starts, append=len(anchors)) + length - 1
    recurrences = hashes[hashes_per_window - 1 :] == anchors
    recurrences[starts] = False
    recurrences = np.add.reduceat(recurrences, starts, dtype=np.int32)
    rows = np.searchsorted(offsets, block_start + starts, "right") - 1
    in_bounds = block_start + starts + sizes <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]

    digests = sizes.astype(np.uint64)
    for step in range(0, hashes_per_window + length, anchor_bytes):
        digests = arrays.mix64(
            digests ^ hashes[starts + np.minimum(step, sizes - anchor_bytes)]
        )
    segment_keys = anchors[starts].view(np.int64), digests.view(np.int64)
    return (
        rows,
        block_start + starts - offsets[rows],
        sizes,
        *segment_keys,
        recurrences[in_bounds],
    )


def _extract_segments(batch: pa.RecordBatch) -> Columns:
    slices, offsets = arrays.from_arrow_lists(batch["cuts"])
    anchor, digest, copies, start, size = slices.flatten()
    texts = arrays.as_bytes(batch["text"])
    locations = zip(
        arrays.sequence_indices(offsets).tolist(),
        start.to_numpy().tolist(),
        size.to_numpy().tolist(),
    )
    key = pa.StructArray.from_arrays([anchor, digest], ["anchor", "digest"])
    return (
        key,
        anchor,
        copies,
        size,
        [texts[row][pos : pos + n_bytes] for row, pos, n_bytes in locations],
    )


def _search(length: int, batches: Batches) -> Iterator[Columns]:
    for shard in _group_into_shards(batches):
        data, offsets = arrays.unpack(shard["text"])
        is_repeat_start = mark_repeat_starts(
            data, offsets, shard["copies"].to_numpy(), length
        )
        starts, stops = arrays.find_true_runs(is_repeat_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield shard["key"].take(rows), starts - offsets[
            rows
        ], stops + length - 1 - offsets[rows]


def _group_into_shards(batches: Batches) -> Batches:
    """Regroup anchor-sorted segments into shards, keeping each anchor in a single shard."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        segment_offsets = arrays.lengths_to_offsets(rows["size"].to_numpy())[:-1]
        anchor_offsets = np.maximum.accumulate(
            segment_offsets * arrays.changes(rows["anchor"].to_numpy())
        )
        *complete_shards, last_shard = runs(rows, anchor_offsets // SHARD_BYTES)
        yield from complete_shards
        pending = [last_shard]
    yield from pending
