"""Spark session helpers and shared storage for intermediate results."""

import io
import re
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import latewing
from latewing.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 4
MAX_ROWS_PER_FILE = 100_000

# Without this, shuffle files from a completed write remain until JVM garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so wide stages run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``spark-submit`` normally sets the master and cluster resources."""
    builder = SparkSession.builder.appName("latewing")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session falls back to a
    temporary directory.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="latewing-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/latewing/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so Spark has accurate size statistics."""
    return _write_and_reload(rows, new_scratch_dir(rows.sparkSession))


def materialize_parquet_chunks(rows: DataFrame) -> DataFrame:
    """Like ``materialize_parquet``, with small files to balance later tasks without a shuffle."""
    return _write_and_reload(
        rows, new_scratch_dir(rows.sparkSession), maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


@contextmanager
def write_aside_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_parquet``, but delete the scratch directory when the context exits."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(
            rows.sparkSession, scratch_dir
        )
        file_system.delete(hadoop_path, True)


def spread(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition evenly by a unique key before work that is expensive relative to data size."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key_columns)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as run metadata, without using a Python worker."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(fields)), fields
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle executors."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(latewing.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_dir(spark)}/latewing-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(context)


def _write_and_reload(rows: DataFrame, path: str, **options: int) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
