"""Find exact and near-duplicate passages so that only the first occurrence needs to be kept.

Each passage's min-hashes are stored in compact windows. A passage becomes a candidate if enough of
its min-hashes occurred earlier, and is then verified by exact Jaccard similarity against the first
occurrence of each. A passage shared by a million documents is therefore compared once per
occurrence. Candidates that fail verification fall back to exact matching, and then to the other
occurrences of their min-hashes, until a source is found or all have been tried.

Occurrences are ordered by id (nulls first), then by position in the text. Rows with the same id
are ordered by text hash, and identical rows are deduplicated. Null, empty and short texts contain
no passages, and empty input yields no spans. Only ASCII letters are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    size,
    sort_array,
    struct,
    substring,
)

from latewing.llm import arrays, later_holders
from latewing.llm.alignments import find_similar_passages
from latewing.llm.census import HashAggregator, has_earlier_occurrence, to_row_keys
from latewing.llm.compact_windows import build_compact_windows, mark_collisions
from latewing.llm.tasks import (
    ROW_KEY_TYPE,
    Batches,
    Columns,
    map_batches,
    map_texts,
    row_key,
    slice_batch,
    store,
    materialize_lookup,
    text_bytes,
    slice_by_length,
)
from latewing.llm.words import SHINGLE_WORDS, WordBatch
from latewing.session import unless_set

# Rows with packed records or aligned shingles are large, so limit Arrow batches by byte size.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Number of source shingles per lookup block.
_BLOCK = 512
# Verification only compares the shingles of two passages, so the low 32 bits of a hash suffice.
_FINGERPRINT_DTYPE = np.dtype(np.uint32)
_KEY_FIELD = f"key {ROW_KEY_TYPE}"
_SOURCE_FIELD = f"source {ROW_KEY_TYPE}"
_RANGE_FIELDS = f"source: {ROW_KEY_TYPE}, shift: int, first: int, last: int"

# ``place`` is the window centre. A ``crowded`` window may have sources beyond the first occurrence.
_EXTENT_FIELDS = ("first", "place", "last")
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), *((name, "i4") for name in _EXTENT_FIELDS), ("crowded", "?")]
)
_SHARED_HASH_AGGREGATOR = HashAggregator(
    ("first", "last", "echo"),
    {"holders": ("i8", np.add)},
    lambda agg: (agg["holders"] > 1) | (agg["at"]["echo"] > 0),
)
_PROBED_HASH_AGGREGATOR = HashAggregator(
    ("first", "last"), {"sought": ("?", np.logical_or)}, lambda agg: agg["sought"]
)


@dataclass(frozen=True)
class PassageSearch:
    """Finds passages of ``words`` or more words that duplicate an earlier passage.

    ``percent`` is the shingle similarity threshold. With 4 ``votes`` out of 8 ``hashes``, a passage
    with similarity 0.8 becomes a candidate 99% of the time, and an exact duplicate always does.
    """

    words: int = 50
    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                f"{self} needs passages longer than shingles, and hashes for its votes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.words - self.shingle_words + 1

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return duplicate byte spans (``key``, ``start``, ``stop``) with their ``source_id``."""
        with unless_set(docs.sparkSession, _SMALL_BATCH_CONF):
            return self._search(docs.select(row_key(), text_bytes()))

    def _search(self, texts: DataFrame) -> DataFrame:
        windows = self._shared_windows(texts)
        checked = self._judged(
            store(windows.select("key", inline("ranges")).distinct()), texts
        )
        unmatched = checked.filter(col("source").isNull()).drop("source")
        exact_matches = _with_first_occurrence(unmatched, "exact", "start").filter(
            "later"
        )
        exact_matches = exact_matches.withColumn("source", col("holder.key")).select(
            *checked.columns
        )
        matches = store(checked.filter(col("source").isNotNull()).union(exact_matches))

        fallback = later_holders.LaterHolders.of(
            self._open_regions(windows, matches),
            texts,
            self.shingle_words,
            self.width,
            self.percent,
        )
        num_tried, limit = 0, later_holders.MAX_SOURCES
        while not (pending := fallback.seekers(matches, num_tried)).isEmpty():
            matches = matches.union(
                self._judged(fallback.candidates(pending, num_tried, limit), texts)
            )
            num_tried = limit
            limit = limit * later_holders.MAX_SOURCES
        return matches.select(
            "key", "start", "stop", col("source.doc_id").alias("source_id")
        )

    def _shared_windows(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``windows`` whose min-hash recurs, even if only within the window.

        Each shingle range in ``ranges`` has a ``source`` and the ``shift`` to its position there.
        """
        schema = f"{_KEY_FIELD}, windows binary, ranges array<struct<{_RANGE_FIELDS}>>"
        return _SHARED_HASH_AGGREGATOR.take(texts, self._windows, self._align, schema)

    def _judged(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidates and return byte and shingle spans with a ``source`` or ``exact`` hash."""
        with_shingles = self._with_source_shingles(candidates, texts)
        is_self_match = (col("key") == col("source")).alias("is_own")
        segment = struct(
            "source", "shift", "first", "last", "block", "shingles", is_self_match
        )
        by_text = with_shingles.groupBy("key").agg(
            sort_array(collect_list(segment)).alias("pieces")
        )
        candidate_keys = materialize_lookup(candidates.select("key").distinct())
        candidate_texts = candidate_keys.attach_by_id(texts, ["key"], "left_semi").join(
            by_text, "key"
        )
        schema = f"{_KEY_FIELD}, start int, stop int, first int, last int, {_SOURCE_FIELD}, exact bigint"
        return store(map_batches(candidate_texts, self._verify, schema))

    def _open_regions(self, windows: DataFrame, matches: DataFrame) -> DataFrame:
        """Return each text's regions that share enough min-hashes with unresolved passages."""
        matched_spans = matches.groupBy("key").agg(
            collect_list(struct("first", "last")).alias("taken")
        )
        by_text = windows.select("key", "windows").join(matched_spans, "key", "left")
        schema = f"{_KEY_FIELD}, starts array<int>, stops array<int>"
        regions = _PROBED_HASH_AGGREGATOR.take(
            by_text, self._unsettled, self._voted, schema
        )
        return regions.filter(size("starts") > 0).distinct()

    def _with_source_shingles(
        self, candidates: DataFrame, texts: DataFrame
    ) -> DataFrame:
        aligned = candidates.filter(col("source").isNotNull())
        source_keys = materialize_lookup(
            aligned.select(col("source").alias("key")).distinct()
        )
        source_texts = source_keys.attach_by_id(texts, ["key"], "left_semi").distinct()
        blocks = map_texts(
            source_texts,
            self._blocks,
            f"{_SOURCE_FIELD}, block bigint, shingles binary",
        )
        block = expr(
            f"explode(sequence((first + shift) DIV {_BLOCK}, (last + shift) DIV {_BLOCK}))"
        )
        base = (col("block") * _BLOCK - col("shift")).cast("int")
        first = greatest("first", base)
        last = least("last", base + _BLOCK - 1)
        offset, count = first - base, last - first + 1
        shingle_slice = substring(
            "shingles",
            offset * _FINGERPRINT_DTYPE.itemsize + 1,
            count * _FINGERPRINT_DTYPE.itemsize,
        )
        return (
            aligned.withColumn("block", block)
            .join(blocks, ["source", "block"])
            .withColumn("shingles", shingle_slice)
            .unionByName(
                candidates.filter(col("source").isNull()), allowMissingColumns=True
            )
        )

    def _windows(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_by_length(batches):
            shingles, offsets = WordBatch.of(batch["text"], fold_case=True).shingles(
                self.shingle_words
            )
            per_hash_windows = []
            for multiplier in arrays.mix64(np.arange(self.hashes)) | np.uint64(1):
                hashes = shingles * multiplier
                windows = build_compact_windows(hashes, offsets, self.width)
                per_hash_windows.append((hashes[windows.centre], *windows))
            hashes, *positions, repeat_distances = map(
                np.concatenate, zip(*per_hash_windows)
            )
            rows = np.searchsorted(offsets, positions[1], "right") - 1
            extent = dict(zip(_EXTENT_FIELDS, positions - offsets[rows]))
            yield _SHARED_HASH_AGGREGATOR.records(
                batch["key"],
                rows,
                hash=hashes,
                holders=1,
                echo=repeat_distances,
                **extent,
            )

    def _colliding(self, extents: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of windows with enough collisions among the ``eligible`` windows."""
        order = eligible[np.argsort(extents[1, eligible])]
        return order[mark_collisions(*extents[:, order], self.votes, self.width)]

    def _unsettled(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield all windows, marking unresolved ``crowded`` ones with enough votes as ``sought``."""
        for batch in slice_by_length(batches, "windows"):
            data, offsets = arrays.unpack(batch["windows"])
            windows = data.view(_WINDOW_DTYPE)
            extents, rows, bases = _to_global_offsets(
                windows, offsets // _WINDOW_DTYPE.itemsize
            )
            selected = self._colliding(extents, np.flatnonzero(windows["crowded"]))
            matched_spans, offsets = arrays.from_arrow_lists(batch["taken"])
            span_rows = arrays.sequence_indices(offsets)
            bounds = (
                matched_spans.field("first").to_numpy(),
                matched_spans.field("last").to_numpy() + 1,
            )
            bounds = (
                np.minimum(bound + bases[span_rows], bases[span_rows + 1])
                for bound in bounds
            )
            starts, stops = arrays.merge_intervals(*bounds)
            gaps = np.append(0, stops), np.append(starts, bases[-1])
            fields = {name: windows[name] for name in ("hash", *_EXTENT_FIELDS)}
            records = _PROBED_HASH_AGGREGATOR.records(batch["key"], rows, **fields)
            records["sought"][selected] = arrays.overlaps_any(
                extents[0, selected], extents[2, selected] + 1, gaps
            )
            yield records

    def _voted(self, windows: np.ndarray, offsets: np.ndarray) -> Columns:
        """Return each text's shingle ranges covering all passages that meet the vote threshold."""
        keys = to_row_keys(windows["at"][offsets[:-1]])
        extents, _, bases = _to_global_offsets(windows["at"], offsets)
        first, _, last = extents[:, self._colliding(extents, np.arange(len(windows)))]
        starts, stops = arrays.intervals_with_min_coverage(first, last + 1, self.votes)
        is_long_enough = stops - starts >= self.width
        offsets = np.searchsorted(starts[is_long_enough], bases)
        text_starts = bases[arrays.sequence_indices(offsets)]
        lists = (
            arrays.to_arrow_lists(bounds[is_long_enough] - text_starts, offsets)
            for bounds in (starts, stops)
        )
        return keys, *lists

    def _align(self, records: np.ndarray, offsets: np.ndarray) -> Columns:
        """Return each text's key, packed windows and candidate ranges."""
        occurrences = records["at"]
        earliest = records["holder"]
        has_earlier = has_earlier_occurrence(records)
        windows = np.empty(len(records), _WINDOW_DTYPE)
        windows["hash"], windows[list(_EXTENT_FIELDS)] = (
            records["hash"],
            occurrences[list(_EXTENT_FIELDS)],
        )
        has_other_sources = (records["holders"] > 2) | (earliest["echo"] > 0)
        windows["crowded"] = (occurrences["echo"] > 0) | has_earlier & has_other_sources
        packed = arrays.pack(windows.view(np.uint8), offsets * _WINDOW_DTYPE.itemsize)
        return (
            to_row_keys(occurrences[offsets[:-1]]),
            packed,
            self._ranges(occurrences, earliest, has_earlier, offsets),
        )

    def _ranges(
        self,
        occurrences: np.ndarray,
        earliest: np.ndarray,
        has_earlier: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Build candidate ranges by aligning colliding windows with their first occurrences.

        Ranges in which every min-hash recurs are also included, with a null source.
        """
        extents, rows, bases = _to_global_offsets(occurrences, offsets)
        repeated = np.flatnonzero(has_earlier | (occurrences["echo"] > 0))
        end_offset = self.width - 1
        selected, shift = (
            self._colliding(extents, repeated),
            earliest["place"] - occurrences["place"],
        )
        starts = np.maximum(occurrences["first"], earliest["first"] - shift)
        ends = np.minimum(occurrences["last"], earliest["last"] - shift)
        selected = selected[(has_earlier & (starts + end_offset <= ends))[selected]]
        group_keys = [
            shift,
            earliest["has_id"],
            earliest["doc_id"],
            earliest["content"],
            rows,
        ]
        selected = selected[np.lexsort([column[selected] for column in group_keys])]
        group_starts = np.flatnonzero(
            arrays.changes(*(column[selected] for column in group_keys))
        )
        starts = np.minimum.reduceat(starts[selected], group_starts)
        ends, selected = (
            np.maximum.reduceat(ends[selected], group_starts),
            selected[group_starts],
        )
        aligned = np.stack([rows[selected], shift[selected], starts, ends])

        # Range of start positions for the minimum-length passages with this window's min-hash.
        first, centre, last = extents[:, repeated]
        min_start = np.maximum(first, centre - end_offset)
        max_start = np.minimum(
            centre + occurrences["echo"][repeated], last - end_offset
        )
        starts, stops = arrays.intervals_with_min_coverage(
            min_start, max_start + 1, self.hashes
        )
        rows = np.searchsorted(bases, starts, "right") - 1
        starts = starts - bases[rows]
        ends = stops - 1 - bases[rows]

        sources = to_row_keys(earliest[selected])
        sources = pa.concat_arrays([sources, pa.nulls(len(rows), sources.type)])
        rows, *int_fields = np.hstack([aligned, np.stack([rows, starts, starts, ends])])
        names = ["source", "shift", "first", "last"]
        ranges = pa.StructArray.from_arrays([sources, *int_fields], names).take(
            rows.argsort()
        )
        return arrays.to_arrow_lists(
            ranges, np.searchsorted(np.sort(rows), np.arange(len(offsets)))
        )

    def _blocks(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = WordBatch.of(batch["text"], fold_case=True).shingles(
            self.shingle_words
        )
        counts = -(-np.diff(offsets) // _BLOCK)
        rows = arrays.sequence_indices(arrays.lengths_to_offsets(counts))
        block_indices = arrays.ranges(0, counts)
        starts = offsets[rows] + block_indices * _BLOCK
        sizes = np.minimum(offsets[rows + 1] - starts, _BLOCK)
        fingerprints = shingles[arrays.ranges(starts, sizes)].astype(_FINGERPRINT_DTYPE)
        return (
            batch["key"].take(rows),
            block_indices,
            arrays.pack(fingerprints, arrays.lengths_to_offsets(sizes)),
        )

    def _verify(self, batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_length(batches):
            segments, offsets = arrays.from_arrow_lists(batch["pieces"])
            sizes = np.diff(arrays.unpack(segments.field("shingles"))[1][offsets])
            for chunk in slice_batch(batch, sizes):
                yield from self._verify_texts(chunk)

    def _verify_texts(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield verified spans, exact duplicates within a text, and remaining candidates' hashes."""
        words = WordBatch.of(batch["text"], fold_case=True)
        shingles, offsets = words.shingles(self.shingle_words)
        text_starts = arrays.unpack(batch["text"])[1]

        def build_spans(firsts: np.ndarray, lasts: np.ndarray) -> Columns:
            rows = np.searchsorted(offsets, firsts, "right") - 1
            word_shift = words.offsets[rows] - offsets[rows]
            start = words.starts[firsts + word_shift] - text_starts[rows]
            stop = (
                words.stops[lasts + word_shift + self.shingle_words - 1]
                - text_starts[rows]
            )
            positions = firsts - offsets[rows], lasts - offsets[rows]
            return batch["key"].take(rows), start, stop, *positions

        segments, segment_offsets = arrays.from_arrow_lists(batch["pieces"])
        shifts, firsts, lasts = (
            segments.field(name).to_numpy() for name in ("shift", "first", "last")
        )
        blocks = segments.field("block").fill_null(-1).to_numpy()
        first_segments = np.flatnonzero(blocks == (firsts + shifts) // _BLOCK)
        is_exact_candidate = blocks < 0
        bases = offsets[arrays.sequence_indices(segment_offsets)]
        firsts, lasts = bases + firsts, bases + lasts
        source_bytes, byte_offsets = arrays.unpack(segments.field("shingles"))
        pair_offsets = (
            byte_offsets[np.append(first_segments, -1)] // _FINGERPRINT_DTYPE.itemsize
        )
        positions = arrays.ranges(firsts[first_segments], np.diff(pair_offsets))
        is_self_match = (
            segments.field("is_own").fill_null(False).to_numpy(zero_copy_only=False)
        )
        distances = np.where(is_self_match, -shifts, len(positions))[first_segments]
        fingerprints = shingles.astype(_FINGERPRINT_DTYPE)[
            positions
        ], source_bytes.view(_FINGERPRINT_DTYPE)
        starts, stops = find_similar_passages(
            *fingerprints, pair_offsets, distances, self.width, self.percent
        )
        sources = segments.field("source").take(
            first_segments[np.searchsorted(pair_offsets, stops) - 1]
        )
        yield *build_spans(positions[starts], positions[stops - 1]), sources, [
            None
        ] * len(sources)

        is_unmatched = np.zeros(len(shingles), bool)
        end_offset = self.width - 1
        is_unmatched[
            arrays.ranges(
                firsts[is_exact_candidate], (lasts - firsts + 1)[is_exact_candidate]
            )
        ] = True
        candidates = np.flatnonzero(is_unmatched)
        is_unmatched[arrays.ranges(positions[starts], stops - starts - end_offset)] = (
            False
        )
        exact_hashes = arrays.sliding_hashes(shingles, self.width).view(np.int64)
        duplicate_mask = arrays.mark_duplicates(
            exact_hashes[candidates], np.searchsorted(offsets, candidates, "right")
        )
        is_self_duplicate = np.zeros(len(shingles), bool)
        is_self_duplicate[candidates[duplicate_mask]] = True
        starts, stops = arrays.find_true_runs(is_unmatched & is_self_duplicate)
        self_duplicates = build_spans(starts, stops - 1 + end_offset)
        yield *self_duplicates, self_duplicates[0], [None] * len(starts)

        unmatched = np.flatnonzero(is_unmatched & ~is_self_duplicate)
        yield *build_spans(unmatched, unmatched + end_offset), pa.nulls(
            len(unmatched), batch["key"].type
        ), exact_hashes[unmatched]


def _with_first_occurrence(
    df: DataFrame, value_col: str, position_col: str
) -> DataFrame:
    """Add each value's first occurrence as ``holder`` and flag subsequent ones as ``later``."""
    occurrence = struct("key", position_col)
    first_occurrences = store(
        df.groupBy(value_col).agg(F.min(occurrence).alias("holder"))
    )
    return df.join(first_occurrences, value_col).withColumn(
        "later", occurrence != col("holder")
    )


def _to_global_offsets(
    windows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return window extents in the concatenated texts, their row indices, and the text offsets."""
    rows = arrays.sequence_indices(offsets)
    bases = arrays.lengths_to_offsets(
        np.maximum.reduceat(windows["last"], offsets[:-1]) + 2
    )
    return (
        np.stack([windows[name] for name in _EXTENT_FIELDS]) + bases[rows],
        rows,
        bases,
    )
