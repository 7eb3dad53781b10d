"""Find sources for passages that did not match the first occurrences of their min-hashes.

Pairing all occurrences of a frequent line would be quadratic. To limit the work, identical regions
are deduplicated, and a passage probes the index only with its rarest shingles, and only if enough
of its shingles occurred earlier for any source to meet the similarity threshold. Shingles that
always occur consecutively lead to the same sources, so only the first is used as a probe. A passage
with too little overlap with earlier texts is searched for only within its own text. A run of one
repeated shingle is indexed and probed as a unit rather than by position, and a passage consisting
solely of such a run is paired only with runs of at least passage length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from latewing.llm import arrays
from latewing.llm.census import HashAggregator, has_earlier_occurrence, to_row_keys
from latewing.llm.tasks import (
    ROW_KEY_TYPE,
    Batches,
    Columns,
    map_texts,
    store,
    materialize_lookup,
    slice_by_length,
)
from latewing.llm.words import WordBatch

# Approximate number of occurrences tried per shingle in the first round. The limit grows by this
# factor each round until all have been tried. Matched passages skip the remaining rounds.
MAX_SOURCES = 64

# ``gaps`` is the distance to each shingle's previous occurrence in its region, or 0 if none.
_REGION_SCHEMA = (
    f"key {ROW_KEY_TYPE}, origin int, shingles array<bigint>, gaps array<int>"
)
_PROBE_SCHEMA = (
    f"key {ROW_KEY_TYPE}, place int, run int, shingle bigint, count bigint, first int, last int, "
    "loose int, abroad int"
)
_OCCURRENCE_SCHEMA = (
    f"key {ROW_KEY_TYPE}, origin int, repetitive int, seen binary, most bigint, "
    "places array<int>, shingles array<bigint>, counts array<bigint>, runs array<int>"
)
_SEEN_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("shingle", "i8"),
        ("count", "i8"),
        ("follows", "?"),
        ("abroad", "?"),
    ]
)

# Match modes, stored in ``loose``: which occurrences of its shingle a probe may match.
_ALL, _REPETITIVE, _LONG_RUNS, _RUN_STARTS = range(4)

# ``lowest`` and ``highest`` are the min and max hash of a shingle's immediate predecessors. For
# consecutive identical shingles, ``run`` is the run length on the first and 0 on the rest.
_SHINGLE_AGGREGATOR = HashAggregator(
    ("origin", "repetitive", "run"),
    {
        "count": ("i8", np.add),
        "lowest": ("u8", np.minimum),
        "highest": ("u8", np.maximum),
    },
    lambda aggregated: aggregated["count"] > 1,
)


@dataclass(frozen=True)
class LaterHolders:
    """Inverted index of the shingles shared by text regions.

    ``holders`` lists their occurrences; ``seen`` lists each region's previously seen shingles.
    """

    holders: DataFrame
    seen: DataFrame
    shingle_words: int
    width: int
    percent: int

    @classmethod
    def of(
        cls,
        regions: DataFrame,
        texts: DataFrame,
        shingle_words: int,
        width: int,
        percent: int,
    ) -> "LaterHolders":
        """Index the shingle ranges given by the ``starts`` and ``stops`` of ``regions``."""
        region_texts = materialize_lookup(regions).attach_by_id(texts, ["key"], "inner")
        distinct_regions = store(
            map_texts(
                region_texts, partial(_extract_regions, shingle_words), _REGION_SCHEMA
            )
            .groupBy(xxhash64("shingles"))
            .agg(F.min(struct("key", "origin", "shingles", "gaps")).alias("region"))
            .select(
                "region.*",
                (array_max("region.gaps") > 0).cast("int").alias("repetitive"),
            )
        )
        shared_shingles = _SHINGLE_AGGREGATOR.take(
            distinct_regions,
            _iter_shingle_records,
            _collect_occurrences,
            _OCCURRENCE_SCHEMA,
        )
        entries = inline(arrays_zip("places", "shingles", "counts", "runs"))
        entries = entries.alias("place", "shingle", "count", "run")
        occurrences = shared_shingles.select("key", "repetitive", entries)
        seen = store(
            shared_shingles.select("key", "origin", "seen", "most")
            .filter(length("seen") / _SEEN_DTYPE.itemsize * 100 >= percent * width)
            .join(distinct_regions.select("key", "origin", "gaps"), ["key", "origin"])
        )
        return cls(occurrences, seen, shingle_words, width, percent)

    def seekers(self, found: DataFrame, n_tried: int) -> DataFrame:
        """Return probes with over ``n_tried`` occurrences that could add matches to ``found``."""
        matched_spans = found.groupBy("key").agg(
            collect_list(struct("first", "last")).alias("taken")
        )
        pending_regions = self.seen.filter(col("most") > n_tried).join(
            matched_spans, "key", "left"
        )
        build_probes = partial(
            _build_probes, self.shingle_words, self.width, self.percent
        )
        probes = map_texts(pending_regions, build_probes, _PROBE_SCHEMA, by="seen")
        return store(probes.filter(col("count") > n_tried))

    def candidates(self, probes: DataFrame, n_tried: int, limit: int) -> DataFrame:
        """Return shingle ranges to verify against the earlier occurrences in this round."""
        span_bounds = F.min("first").alias("first"), F.max("last").alias("last")
        return store(
            self.pairs(probes, n_tried, limit)
            .groupBy("key", "source", "least_shift", "most_shift")
            .agg(*span_bounds)
            .withColumn("shift", explode(sequence("least_shift", "most_shift")))
            .groupBy("key", "source", "shift")
            .agg(*span_bounds)
            .withColumn("first", greatest("first", -col("shift")))
        )

    def pairs(self, probes: DataFrame, n_tried: int, limit: int) -> DataFrame:
        """Join probe runs to this round's earlier runs, with the shifts at which they overlap."""
        sample_rank = pmod(xxhash64("key"), lit(1 << 20)) / (1 << 20) * col("count")
        probe_shingles = materialize_lookup(probes.select("shingle").distinct())
        round_occurrences = self.holders.filter(
            (sample_rank >= n_tried) & (sample_rank < limit)
        )
        match_modes = array(
            lit(_ALL),
            when(col("repetitive") == 1, _REPETITIVE),
            *(
                when(col("run") >= self.width, mode)
                for mode in (_LONG_RUNS, _RUN_STARTS)
            ),
        )
        max_run_offset = (
            when(col("loose") == _RUN_STARTS, 0)
            .otherwise(col("run") - 1)
            .alias("reach")
        )
        global_scope = lit(0)
        doc_scope = xxhash64("key")
        source_runs = (
            probe_shingles.attach_by_id(round_occurrences, ["shingle"], "left_semi")
            .withColumn("loose", explode(match_modes))
            .withColumn("scope", explode(array(global_scope, doc_scope)))
            .select(
                "shingle",
                "loose",
                "scope",
                struct("key", "place").alias("holder"),
                max_run_offset,
            )
        )
        scope = when(col("abroad") == 1, global_scope).otherwise(doc_scope)
        source = col("holder.key")
        run_end = col("place") + col("run") - 1
        max_shift = col("holder.place") + col("reach") - col("place")
        return (
            probes.withColumn("scope", scope)
            .join(source_runs, ["shingle", "loose", "scope"])
            .filter(col("holder") < struct("key", run_end.alias("place")))
            .select(
                "key",
                source.alias("source"),
                (col("holder.place") - run_end).alias("least_shift"),
                least(max_shift, when(source == col("key"), -1)).alias("most_shift"),
                "first",
                "last",
            )
        )


def _iter_shingle_records(batches: Batches) -> Iterator[np.ndarray]:
    for batch in slice_by_length(batches, "shingles", _SEEN_DTYPE.itemsize):
        shingles, offsets = arrays.from_arrow_lists(batch["shingles"])
        hashes, rows = shingles.to_numpy().view(np.uint64), arrays.sequence_indices(
            offsets
        )
        fields = {
            name: batch[name].to_numpy()[rows] for name in ("origin", "repetitive")
        }
        fields["run"] = _run_lengths(rows, hashes)
        fields["place"] = fields["origin"] + arrays.ranges(0, np.diff(offsets))
        for name, sentinel in (("lowest", 0), ("highest", (1 << 64) - 1)):
            fields[name] = np.roll(hashes, 1)
            fields[name][offsets[:-1]] = sentinel
        yield _SHINGLE_AGGREGATOR.records(
            batch["key"], rows, hash=hashes, count=1, **fields
        )


def _run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the run length at the start of each run of identical rows, and 0 elsewhere."""
    starts = np.flatnonzero(arrays.changes(*columns))
    lengths = np.zeros(len(columns[0]), np.int32)
    lengths[starts] = np.diff(starts, append=len(lengths))
    return lengths


def _collect_occurrences(found: np.ndarray, offsets: np.ndarray) -> Columns:
    """Collect each region's previously ``seen`` shingles and all its runs of shared shingles."""
    regions = found["at"][offsets[:-1]]
    is_repeat = has_earlier_occurrence(found)
    columns = found["at"]["place"], found["hash"].view(np.int64), found["count"]
    has_unique_predecessor = found["lowest"] == found["highest"]
    in_earlier_doc = has_earlier_occurrence(found, by_text=True)
    seen = np.rec.fromarrays(
        [*columns, has_unique_predecessor, in_earlier_doc], _SEEN_DTYPE
    ).compress(is_repeat)
    byte_offsets = arrays.lengths_to_offsets(is_repeat)[offsets] * _SEEN_DTYPE.itemsize
    is_run_start = found["at"]["run"] > 0
    run_offsets = arrays.lengths_to_offsets(is_run_start)[offsets]
    return (
        to_row_keys(regions),
        regions["origin"].copy(),
        regions["repetitive"].copy(),
        arrays.pack(seen.view(np.uint8), byte_offsets),
        np.maximum.reduceat(found["count"] * is_repeat, offsets[:-1]),
        *(
            arrays.to_arrow_lists(column[is_run_start], run_offsets)
            for column in (*columns, found["at"]["run"])
        ),
    )


def _build_probes(
    shingle_words: int, width: int, percent: int, batch: pa.RecordBatch
) -> Columns:
    data, offsets = arrays.unpack(batch["seen"])
    seen = data.view(_SEEN_DTYPE)
    offsets = offsets // _SEEN_DTYPE.itemsize
    positions, counts = seen["place"], seen["count"]
    matched_spans, matched_offsets = arrays.from_arrow_lists(batch["taken"])
    match_starts, match_ends = (column.to_numpy() for column in matched_spans.flatten())
    match_bounds = np.stack([match_starts, match_ends + shingle_words])
    probe_chunks = [np.empty((5, 0), np.int64)]
    for row, region_start in enumerate(batch["origin"].to_pylist()):
        gaps = batch["gaps"][row].values.to_numpy()
        region_entries = np.arange(offsets[row], offsets[row + 1])
        entries, log_counts = np.zeros((2, len(gaps)), np.int64)
        entries[positions[region_entries] - region_start] = region_entries
        log_counts[positions[region_entries] - region_start] = np.log2(
            counts[region_entries]
        )
        n_words = len(gaps) + shingle_words - 1
        relative_bounds = (
            match_bounds[:, matched_offsets[row] : matched_offsets[row + 1]]
            - region_start
        ).clip(0, n_words)
        is_unmatched = arrays.sliding_reduce(
            arrays.coverage(*relative_bounds, n_words) == 0,
            shingle_words,
            np.logical_or,
        )
        if rarest := list(
            _select_rarest_positions(log_counts, gaps, is_unmatched, width, percent)
        ):
            probe_positions, first, last, repetitive_only = map(
                np.concatenate, zip(*rarest)
            )
            in_earlier_doc = (log_counts > 0) & seen["abroad"][entries]
            is_cross_doc = arrays.overlaps_any(
                first,
                last + 1,
                _find_candidate_spans(in_earlier_doc, gaps, width, percent),
            )
            match_modes = np.maximum(
                repetitive_only,
                _required_source_runs(gaps, probe_positions, first, last, percent),
            )
            probe_chunks.append(
                np.stack(
                    [
                        entries[probe_positions],
                        region_start + first,
                        region_start + last,
                        match_modes,
                        is_cross_doc,
                    ]
                )
            )
    entries, *other_columns = probes = np.hstack(probe_chunks)
    rows = arrays.sequence_indices(offsets)
    run_keys = positions[entries] - np.arange(len(entries))
    has_unique_predecessor = seen["follows"][entries]
    is_chain_start = (
        arrays.changes(rows[entries], run_keys, counts[entries], *other_columns)
        | ~has_unique_predecessor
    )
    entries, *other_columns = probes[:, is_chain_start]
    columns = (
        rows[entries],
        seen["shingle"][entries],
        counts[entries],
        *other_columns,
        positions[entries],
    )
    *group_keys, positions = probes = np.unique(np.stack(columns), axis=1)
    run_lengths = _run_lengths(*group_keys, positions - np.arange(len(positions)))
    rows, *other_columns, positions = probes[:, run_lengths > 0]
    return (
        batch["key"].take(rows),
        positions,
        run_lengths[run_lengths > 0],
        *other_columns,
    )


def _find_candidate_spans(
    hits: np.ndarray, gaps: np.ndarray, width: int, percent: int
) -> arrays.Sequences:
    """Return dense spans with enough distinct ``hits`` for their least diverse ``width`` window."""
    starts, stops = _find_dense_spans(hits, gaps, width, percent, 100)
    positions = np.arange(len(gaps))
    prev_positions = np.where(gaps > 0, positions - gaps, -1)
    distinct_counts = arrays.coverage(
        np.maximum(prev_positions, positions - width) + 1, positions + 1, len(gaps)
    )
    meets_threshold = [
        100 * np.count_nonzero(hits[start:stop] & (prev_positions[start:stop] < start))
        >= percent * distinct_counts[start : stop - width + 1].min()
        for start, stop in zip(starts, stops)
    ]
    return starts.compress(meets_threshold), stops.compress(meets_threshold)


def _required_source_runs(
    gaps: np.ndarray,
    positions: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a run-only match mode for probes whose span can only match a run, else ``_ALL``.

    Such a span repeats a single shingle. Its first position only needs aligning with the start of
    a source run, which covers everything that a later position in the run would.
    """
    run_ids = arrays.lengths_to_offsets(gaps != 1)
    is_run = (run_ids[last + 1] == run_ids[first + 1]) & (percent > 50)
    return np.select([~is_run, positions == first], [_ALL, _RUN_STARTS], _LONG_RUNS)


def _select_rarest_positions(
    log_counts: np.ndarray,
    gaps: np.ndarray,
    is_unmatched: np.ndarray,
    width: int,
    percent: int,
) -> Iterator[Columns]:
    """Yield probe positions and their match bounds, such that any new match contains a probe.

    ``log_counts`` holds each shingle's log2 frequency, or 0 at its first occurrence. A new match
    shares both its rarest shingle and an unmatched one with its source, so probing whichever group
    has fewer occurrences is sufficient. A source with repeated shingles has a smaller set and needs
    less overlap; positions that only such a source could match are flagged as ``loose``.
    """
    for log_count in np.unique(log_counts[log_counts > 0]):
        hits = log_counts >= log_count
        if not np.any(hits & is_unmatched):
            return
        relaxed_spans = _find_dense_spans(hits, gaps, width, percent, 100)
        if not len(relaxed_spans[0]):
            return
        probe_masks = np.stack([log_counts == log_count, hits & is_unmatched])
        costs = [arrays.lengths_to_offsets(mask << log_counts) for mask in probe_masks]
        if np.array_equal(costs[1][relaxed_spans[0]], costs[1][relaxed_spans[1]]):
            return
        strict_spans = _find_dense_spans(hits, gaps, width, 2 * percent, 100 + percent)
        for match_mode, (starts, stops) in enumerate([strict_spans, relaxed_spans]):
            if not len(starts):
                continue
            cheapest_mask_ids = np.argmin(
                [cost[stops] - cost[starts] for cost in costs], axis=0
            )
            positions = arrays.ranges(starts, stops - starts)
            span_ids = arrays.sequence_indices(
                arrays.lengths_to_offsets(stops - starts)
            )
            is_probe = probe_masks[cheapest_mask_ids[span_ids], positions]
            if len(probe_span_ids := span_ids[is_probe]):
                yield positions[is_probe], starts[probe_span_ids], stops[
                    probe_span_ids
                ] - 1, np.full(len(probe_span_ids), match_mode)


def _find_dense_spans(
    hits: np.ndarray, gaps: np.ndarray, width: int, numerator: int, denominator: int
) -> arrays.Sequences:
    """Return spans covering all windows of at least ``width`` shingles that have enough hits.

    A window qualifies if at least ``numerator / denominator`` of its distinct shingles are hits. A
    shingle repeated within ``width`` positions counts only in windows that start between the two
    occurrences. More distant repeats are counted optimistically, so no window is missed.
    """
    is_recent_repeat = (gaps > 0) & (gaps <= width)
    prefix_scores = arrays.lengths_to_offsets(
        (hits & ~is_recent_repeat) * (denominator - numerator)
        - (~hits & (gaps == 0)) * numerator
    )
    thresholds = prefix_scores.copy()
    for mask, weight in ((hits, denominator - numerator), (~hits, -numerator)):
        if len(repeat_positions := np.flatnonzero(is_recent_repeat & mask)):
            thresholds -= weight * arrays.coverage(
                repeat_positions - gaps[repeat_positions] + 1,
                repeat_positions + 1,
                len(thresholds),
            )
    stops = len(hits) - np.searchsorted(
        np.maximum.accumulate(prefix_scores[::-1]), thresholds
    )
    starts = np.flatnonzero(stops - np.arange(len(stops)) >= width)
    return arrays.merge_intervals(starts, stops[starts])


def _extract_regions(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = WordBatch.of(batch["text"], fold_case=True).shingles(
        shingle_words
    )
    starts, region_offsets = arrays.from_arrow_lists(batch["starts"])
    rows = arrays.sequence_indices(region_offsets)
    starts = starts.to_numpy()
    sizes = batch["stops"].flatten().to_numpy() - starts
    region_shingles = shingles[arrays.ranges(offsets[rows] + starts, sizes)].view(
        np.int64
    )
    offsets = arrays.lengths_to_offsets(sizes)
    gaps = np.arange(len(region_shingles)) - arrays.previous(region_shingles)
    gaps = arrays.to_arrow_lists(
        np.where(gaps <= arrays.ranges(0, sizes), gaps, 0), offsets
    )
    return (
        batch["key"].take(rows),
        starts,
        arrays.to_arrow_lists(region_shingles, offsets),
        gaps,
    )
