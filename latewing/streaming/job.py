"""Shared streaming job logic: a per-table checkpoint, and interval or available-now triggers.

After a restart, Spark replays the last micro-batch with the same ID, and tables commit each ID only
once. No job sets a watermark, since reports can arrive months late and must all be processed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from latewing.session import SHUFFLE_PARTITIONS_SETTING, shuffle_partitions, unless_set
from latewing.sources.batches import BatchTable, UpsertTable

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DEDUP_SALT_BUCKETS = 32


@dataclass(frozen=True)
class StreamJob:
    """A stream, a callback that writes each micro-batch of changes, and the target table."""

    rows: DataFrame
    store: Callable[[DataFrame, int], object]
    table: BatchTable | UpsertTable

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers at the given interval and runs until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the table's rows."""
        self._start(availableNow=True).awaitTermination()
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Committed before a restart, but the batch must be consumed to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self.table.publish()
        writer = self.rows.writeStream.foreachBatch(self._store_once).outputMode(
            "update"
        )
        spark = self.rows.sparkSession
        settings = {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: str(shuffle_partitions(spark)),
        }
        # The query copies the session config when it starts.
        with unless_set(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.table.folder}/_checkpoint"
            )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting each key in the micro-batch where it first appears.

    The state store holds only keys, not full rows. Rows are first deduplicated on a salted key to
    limit skew, so even a hot key sends only a few rows to the final task.
    """
    salted_df = stream_df.withColumn(
        "_salt", spark_partition_id() % _DEDUP_SALT_BUCKETS
    )
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])
