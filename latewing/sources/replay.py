"""File streaming sources, and helpers to replay a stored table through a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latewing.session import new_scratch_dir, shuffle_partitions
from latewing.sources import files

MAX_FILES_PER_BATCH = 1000
MIN_ROWS_PER_TASK = 25_000
REPLAY_BATCHES = 3

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and newly arriving files from ``folder`` and its subfolders."""
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )


def replay_as_stream(
    df: DataFrame, schema: str, batches: int = REPLAY_BATCHES, folder: str | None = None
) -> DataFrame:
    """Replay ``df`` as a stream of about ``batches`` micro-batches, or more for a large table.

    If given, ``folder`` is populated only once, so a restarted job reads the same stream.
    """
    spark = df.sparkSession
    if folder is None:
        folder = _write_replay_files(df, schema, batches)
    elif not files.exists(spark, folder):
        files.move(spark, _write_replay_files(df, schema, batches), folder)
    file_count = len(spark.read.schema(schema).parquet(folder).inputFiles())
    files_per_batch = min(math.ceil(file_count / batches), MAX_FILES_PER_BATCH)
    return read_file_stream(spark, folder, schema, files_per_batch)


def _write_replay_files(df: DataFrame, schema: str, batches: int) -> str:
    folder = new_scratch_dir(df.sparkSession)
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    rows_per_task = max(
        rows_per_batch // shuffle_partitions(df.sparkSession), MIN_ROWS_PER_TASK
    )
    conformed = df.to(StructType.fromDDL(schema))
    conformed.write.option(
        "maxRecordsPerFile", min(rows_per_batch, rows_per_task)
    ).parquet(folder)
    return folder
