"""Storage for a tokenized corpus: shards of compressed bit planes and a document index table.

Documents are sorted by id (nulls first), then by text, and are not deduplicated. A null or empty
text is stored as just the end-of-document token. Empty input produces a store with no shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from latewing.llm import arrays
from latewing.llm.byte_bpe import load_byte_bpe
from latewing.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from latewing.llm.tasks import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    slice_batch,
    slice_by_length,
)
from latewing.llm.vocabularies import read_vocabulary
from latewing.session import shuffle_partitions
from latewing.sources import files

_LOCATION_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class TokenStore:
    """A directory containing ``shards/*.planes`` files and the ``documents`` Parquet table.

    Each task attempt writes its own shard file, and only shards referenced by the committed table
    belong to the store. Failed or retried tasks therefore cannot corrupt it.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        block_ids: int = PlaneLayout.block_ids,
        plane_bits: int = PlaneLayout.plane_bits,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id``, and write the ids to a new ``folder``."""
        spark = docs.sparkSession
        definition = read_vocabulary(tokenizer_file)
        id_bits = max(load_byte_bpe(definition).size - 1, end_id).bit_length()
        layout = PlaneLayout(block_ids, id_bits, plane_bits)
        store = cls(spark, folder)
        files.make_dirs(spark, store._shard_folder)
        sorted_docs = (
            docs.select(
                doc_id(), make_valid_utf8(col("text").cast("string")).alias("text")
            )
            .repartitionByRange(shuffle_partitions(spark), "doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        write_shard = partial(
            _write_shard, store._shard_folder, definition, end_id, layout
        )
        map_batches(sorted_docs, write_shard, _LOCATION_SCHEMA).write.parquet(
            f"{folder}/documents"
        )
        return store

    def locations(self) -> DataFrame:
        """Return each document's file, offset in that file, and global token offset ``start``."""
        doc_index = self.spark.read.schema(_LOCATION_SCHEMA).parquet(
            f"{self.folder}/documents"
        )
        cumulative_size = F.sum("size").over(Window.orderBy("shard"))
        # One row per writer task, regardless of the number of documents.
        shard_offsets = (
            doc_index.groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
            .select("shard", (cumulative_size - col("size")).alias("start"))
        )
        joined = doc_index.join(broadcast(shard_offsets), "shard")
        return joined.withColumn("start", col("start") + col("offset"))

    def read(self, locations: DataFrame | None = None) -> DataFrame:
        """Read the documents at ``locations``, or all documents by default.

        Returns ``doc_id``, ``start`` and ``ids`` (little-endian uint32).
        """
        sorted_locations = (
            (self.locations() if locations is None else locations)
            .repartitionById(shuffle_partitions(self.spark), col("shard"))
            .sortWithinPartitions("shard", "offset")
        )
        read_docs = partial(_read_documents, self._shard_folder)
        return map_batches(
            sorted_locations, read_docs, "doc_id bigint, start bigint, ids binary"
        )

    @property
    def _shard_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/shards")


def _write_shard(
    folder: str, definition: bytes, end_id: int, layout: PlaneLayout, batches: Batches
) -> Iterator[Columns]:
    chunks = slice_by_length(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
    file_system, path = _resolve_path(f"{folder}/{file_name}")
    with file_system.open_output_stream(path) as stream:
        writer = PlaneWriter(stream, layout)
        tokenizer = load_byte_bpe(definition)
        for chunk in chain([first_chunk], chunks):
            ids, offsets = tokenizer.encode(chunk["text"])
            sizes = np.diff(offsets) + 1
            starts = writer.count + arrays.lengths_to_offsets(sizes)[:-1]
            writer.append(np.insert(ids, offsets[1:], end_id))
            yield chunk["doc_id"], [shard] * len(chunk), [file_name] * len(
                chunk
            ), starts, sizes
        writer.finish()


def _read_documents(folder: str, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for file_name in batch["file"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["file"], file_name))
            file_system, path = _resolve_path(f"{folder}/{file_name}")
            with file_system.open_input_file(path) as file:
                reader = PlaneReader(file)
                for chunk in slice_batch(rows, rows["n_tokens"].to_numpy()):
                    spans = zip(
                        chunk["offset"].to_pylist(), chunk["n_tokens"].to_pylist()
                    )
                    ids = [reader.read(*span).tobytes() for span in spans]
                    yield chunk["doc_id"], chunk["start"], ids


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
