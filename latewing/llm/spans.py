"""Remove byte spans from documents. Each span is a row with ``key``, ``start`` and ``stop``."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from latewing.functions.basics import quoted
from latewing.llm import arrays
from latewing.llm.tasks import (
    Columns,
    map_texts,
    row_key,
    materialize_lookup,
    text_bytes,
)

_CUT_SCHEMA = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def cut_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Remove spans and return each document's ``key``, remaining bytes and removal statistics.

    ``row`` holds the non-text columns, ``kept`` holds the remaining bytes (null for null text), and
    ``n_spans`` counts contiguous removed ranges. With ``whole_characters``, spans are expanded to
    UTF-8 character boundaries.
    """
    spans_by_doc = spans.groupBy("key").agg(
        collect_list("start").alias("starts"), collect_list("stop").alias("stops")
    )
    other_columns = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("row")
    docs_with_spans = materialize_lookup(spans_by_doc).attach_by_id(
        docs.select(other_columns, row_key(), text_bytes()), ["key"]
    )
    passthrough_schema = (
        docs_with_spans.select("row", "key").schema.toNullable().toDDL()
    )
    return map_texts(
        docs_with_spans,
        partial(_cut_batch, whole_characters),
        f"{passthrough_schema}, {_CUT_SCHEMA}",
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from ``text`` and drop documents that become empty as a result."""
    cleaned_docs = cut_spans(docs, spans, whole_characters=True).filter(
        "n_removed < greatest(n_bytes, 1)"
    )
    text = col("kept").cast("string")
    row = col("row")
    return cleaned_docs.select(
        *((text if name == "text" else row[name]).alias(name) for name in docs.columns)
    )


def _cut_batch(whole_characters: bool, batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.unpack(batch["text"])
    starts, span_offsets = arrays.from_arrow_lists(batch["starts"])
    base_offsets = offsets[arrays.sequence_indices(span_offsets)]
    starts = base_offsets + starts.to_numpy()
    stops = base_offsets + batch["stops"].flatten().to_numpy()
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]

    # Leave a one-byte gap between documents so that spans never merge across document boundaries.
    doc_indices = arrays.sequence_indices(span_offsets)
    starts, stops = arrays.merge_intervals(starts + doc_indices, stops + doc_indices)
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    n_removed = arrays.totals(stops - starts, span_offsets)
    remaining = np.delete(
        data,
        arrays.ranges(starts - arrays.sequence_indices(span_offsets), stops - starts),
    )
    remaining = arrays.pack(remaining, offsets - arrays.lengths_to_offsets(n_removed))
    remaining = pc.if_else(batch["text"].is_valid(), remaining, None)
    return (
        batch["row"],
        batch["key"],
        np.diff(offsets),
        n_removed,
        np.diff(span_offsets),
        remaining,
    )
