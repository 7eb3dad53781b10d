"""Aggregate text positions by hash and join the results back, in two shuffles of packed records.

A corpus has hundreds of hashed positions per text, too many for one Spark row each. Each task
therefore groups its texts into bounded-size shards, identified by the ``home`` column. A shard
sends one pre-aggregated record per distinct hash to that hash's bucket and receives the global
totals. This limits skew: a bucket sees a hash at most once per shard, however frequent it is.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latewing.llm import arrays
from latewing.llm.tasks import Batches, Columns, map_batches, store, store_for_now
from latewing.session import shuffle_partitions

# Approximate number of records a Python worker holds in memory at a time.
RECORDS_PER_SHARD = 1 << 18

_RECORDS_PER_ROW = 512
_MIN_BUCKETS = 512
_LOCAL_BUCKET = -1
_PACKED_SCHEMA = "bucket int, home bigint, records binary"

# Sort key for occurrences, matching Spark's ordering by row key and then position.
_ORDER_FIELDS = [("has_id", "?"), ("doc_id", "i8"), ("content", "i4"), ("place", "i4")]


@dataclass(frozen=True)
class HashAggregator:
    """Compute the first occurrence and aggregate totals of each hash.

    ``totals`` maps each aggregate's name to its dtype and reduce function. A record holds its
    ``hash``, its input ``row`` index, its partial totals and its location ``at``: a row key, a
    position (``place``) and the integer ``details`` fields. Results are returned only for hashes
    whose totals satisfy the ``wanted`` predicate.
    """

    details: tuple[str, ...]
    totals: Mapping[str, tuple[str, np.ufunc]]
    wanted: Callable[[np.ndarray], np.ndarray]

    def records(
        self, keys: pa.Array, row_indices: np.ndarray, **fields: np.ndarray | int
    ) -> np.ndarray:
        """Build records with the given fields, taking row keys from ``keys`` at ``row_indices``."""
        templates = np.zeros(len(keys), self._record)
        templates["row"], locations, ids = (
            np.arange(len(keys)),
            templates["at"],
            keys.field("doc_id"),
        )
        locations["has_id"], locations["doc_id"] = ids.is_valid(), ids.fill_null(0)
        locations["content"] = keys.field("content")
        records = templates.take(row_indices)
        for name, values in fields.items():
            (records["at"] if name in locations.dtype.names else records)[name] = values
        return records

    def take(
        self,
        df: DataFrame,
        emit_records: Callable[[Batches], Iterable[np.ndarray]],
        process_results: Callable[[np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Aggregate records from ``emit_records`` and materialize the output of ``process_results``.

        ``emit_records`` must yield all records of an input row together. ``process_results``
        receives the records with their global totals and first occurrence (``holder``), plus the
        offsets that group them by input row.
        """
        num_buckets = max(_MIN_BUCKETS, 4 * shuffle_partitions(df.sparkSession))
        partials_df = map_batches(
            df, partial(self._send, emit_records, num_buckets), _PACKED_SCHEMA
        )

        def aggregate_buckets(stored_df: DataFrame, parity: int) -> DataFrame:
            bucketed_df = _repartition_and_sort(
                stored_df.filter(col("bucket") % 2 == parity), "bucket"
            )
            return map_batches(bucketed_df, self._answer, _PACKED_SCHEMA)

        # Materializing the partial aggregates keeps shard assignments stable even if an executor is
        # lost. Even and odd buckets run in separate passes to halve peak shuffle file usage.
        with ExitStack() as stack:
            with store_for_now(partials_df) as stored_df:
                local_df = stored_df.filter(col("bucket") == _LOCAL_BUCKET)
                passes = aggregate_buckets(stored_df, 0), aggregate_buckets(
                    stored_df, 1
                ).union(local_df)
                even_df, odd_df = (
                    stack.enter_context(store_for_now(pass_df)) for pass_df in passes
                )
            results_df = even_df.union(odd_df)
            return store(
                map_batches(
                    _repartition_and_sort(results_df, "home"),
                    partial(self._receive, process_results),
                    schema,
                )
            )

    @property
    def _record(self) -> np.dtype:
        location_fields = _ORDER_FIELDS + [(name, "i4") for name in self.details]
        total_fields = [(name, dtype) for name, (dtype, _) in self.totals.items()]
        return np.dtype(
            [("hash", "u8"), ("row", "i4"), *total_fields, ("at", location_fields)]
        )

    @property
    def _reply(self) -> np.dtype:
        return np.dtype([*self._record.descr, ("holder", self._record["at"])])

    def _send(
        self, emit_records: Callable, num_buckets: int, batches: Batches
    ) -> Iterator[Columns]:
        for shard_index, parts in enumerate(_buffer_parts(emit_records(batches))):
            for prev_part, part in pairwise(parts):
                part["row"] += prev_part["row"].max() + 1
            records = _concat_records(parts)
            shard_id = TaskContext.get().partitionId() << 32 | shard_index
            merged, first_indices, _ = self._merged(records)
            buckets = (merged["hash"] * arrays.GOLDEN >> 32) * num_buckets >> 32
            starts, packed = _pack_records(merged, buckets)
            yield buckets[starts], np.full(len(starts), shard_id), packed
            duplicates = _filter_records(
                records, np.bincount(first_indices, minlength=len(records)) == 0
            )
            _, packed = _pack_records(duplicates, np.zeros(len(duplicates), bool))
            yield [_LOCAL_BUCKET] * len(packed), [shard_id] * len(packed), packed

    def _answer(self, batches: Batches) -> Iterator[Columns]:
        dtype = self._record
        for bucket, rows in groupby(_iter_rows(batches), lambda row: row[0]):
            _, shard_ids, packed = zip(*rows)
            records = _unpack_records(packed, dtype)
            shard_ids = np.repeat(
                shard_ids, [len(chunk) // dtype.itemsize for chunk in packed]
            )
            merged, _, group_ids = self._merged(records)
            selected = np.flatnonzero(self.wanted(merged)[group_ids])
            merged = merged.take(group_ids[selected])
            results = self._replies(records.take(selected), merged, merged["at"])
            starts, packed = _pack_records(results, shard_ids[selected])
            yield [bucket] * len(packed), shard_ids[selected[starts]], packed

    def _receive(
        self, process_results: Callable, batches: Batches
    ) -> Iterator[Columns]:
        for _, rows in groupby(_iter_rows(batches), lambda row: row[1]):
            result_chunks, local_chunks = [], []
            for bucket, _, packed in rows:
                (local_chunks if bucket == _LOCAL_BUCKET else result_chunks).append(
                    packed
                )
            if not result_chunks:
                continue
            results = _unpack_records(result_chunks, self._reply)
            duplicates = _unpack_records(local_chunks, self._record)
            order = results["hash"].argsort()
            match_indices = order.take(
                results["hash"][order].searchsorted(duplicates["hash"]), mode="clip"
            )
            has_match = results["hash"][match_indices] == duplicates["hash"]
            matches = results.take(match_indices[has_match])
            duplicates = self._replies(
                _filter_records(duplicates, has_match), matches, matches["holder"]
            )
            results = _concat_records([results, duplicates])
            results = results.take(results["row"].argsort())
            yield process_results(
                results, np.flatnonzero(np.append(arrays.changes(results["row"]), True))
            )

    def _merged(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate records by hash.

        Return each hash's first record with the aggregated totals, the input indices of those
        first records, and the group ID of every input record.
        """
        mixed = records["hash"] * arrays.GOLDEN
        order = mixed.argsort()
        group_ids = np.empty(len(records), np.int64)
        is_first = arrays.changes(mixed[order])
        group_ids[order], first_indices = is_first.cumsum() - 1, order[is_first]

        repeated = order[~(is_first & np.roll(is_first, -1))]
        candidates, locations = repeated, records["at"]
        for name, _ in _ORDER_FIELDS:
            values = locations[name][candidates]
            is_group_start = arrays.changes(group_ids[candidates])
            minima = np.minimum.reduceat(values, np.flatnonzero(is_group_start))
            candidates = candidates[values == minima[is_group_start.cumsum() - 1]]
        first_indices[group_ids[candidates]] = candidates
        merged = records.take(first_indices)
        starts = np.flatnonzero(arrays.changes(group_ids[repeated]))
        for name, (_, reducer) in self.totals.items():
            merged[name][group_ids[repeated[starts]]] = reducer.reduceat(
                records[name][repeated], starts
            )
        return merged, first_indices, group_ids

    def _replies(
        self, records: np.ndarray, totals: np.ndarray, first_locations: np.ndarray
    ) -> np.ndarray:
        results = np.empty(len(records), self._reply)
        _as_bytes(results)[:, : records.itemsize], results["holder"] = (
            _as_bytes(records),
            first_locations,
        )
        for name in self.totals:
            results[name] = totals[name]
        return results


def to_row_keys(locations: np.ndarray) -> pa.Array:
    """Extract the row keys from record locations as an Arrow struct array."""
    ids = pa.array(locations["doc_id"].copy(), mask=~locations["has_id"])
    return pa.StructArray.from_arrays(
        [ids, locations["content"].copy()], ["doc_id", "content"]
    )


def has_earlier_occurrence(results: np.ndarray, by_text: bool = False) -> np.ndarray:
    """Return whether each record's hash occurs earlier. With ``by_text``, only other texts count."""
    names = [name for name, _ in _ORDER_FIELDS if not (by_text and name == "place")]
    return np.any(
        [results["at"][name] != results["holder"][name] for name in names], axis=0
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _buffer_parts(parts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    buffer = []
    for part in filter(len, parts):
        buffer.append(part)
        if sum(map(len, buffer)) >= RECORDS_PER_SHARD:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _iter_rows(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        key_columns = (batch[name].to_numpy().tolist() for name in ("bucket", "home"))
        yield from zip(*key_columns, (packed.as_py() for packed in batch["records"]))


def _pack_records(
    records: np.ndarray, partition_keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive records with the same partition key; return the start indices and chunks.

    Each chunk is transposed into byte planes for better compression.
    """
    starts = np.flatnonzero(
        arrays.changes(partition_keys, np.arange(len(records)) // _RECORDS_PER_ROW)
    )
    offsets = np.append(starts, len(records))
    record_bytes = _as_bytes(records)
    planes = np.empty_like(record_bytes)
    for start, stop in pairwise(offsets.tolist()):
        planes[start:stop].reshape(records.itemsize, -1)[:] = record_bytes[start:stop].T
    return starts, arrays.pack(planes.ravel(), offsets * records.itemsize)


def _unpack_records(chunks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(chunk, np.uint8).reshape(dtype.itemsize, -1).T for chunk in chunks
    ]
    records = np.empty(sum(map(len, planes)), dtype)
    if planes:
        np.concatenate(planes, out=_as_bytes(records))
    return records


def _filter_records(records: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return records.take(np.flatnonzero(mask))


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)
