"""Spark session setup, tuning helpers and the shared working folder for jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Assumes a few numeric columns per row, or tens of megabytes in total.
MAX_BROADCAST_ROWS = 1_000_000

# This many events use a few hundred megabytes in a task's hash tables and sort buffers.
ROWS_PER_TASK = 1_000_000

_BASE_OPTIONS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keeps streaming state off the executor heap and checkpoints it incrementally.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Streams read tiny files from many folders. By default Spark would start a task for every 32 files,
# and another to list each folder.
SMALL_FILE_OPTIONS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

SERVICE_OPTIONS = ROCKSDB_STATE_OPTIONS | SMALL_FILE_OPTIONS

# Lets a task write a few output partitions concurrently instead of sorting by partition column.
UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Spark sizes tasks by compressed bytes, and narrow rows are about twenty times larger in memory.
_SMALL_TASK_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Shuffle data is a few times larger than its Parquet input. AQE coalesces any small partitions.
_PARTITIONS_PER_SPLIT = 2

_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. The jobs themselves can run in any session."""
    builder = SparkSession.builder.appName("clickwarden").config(map=_BASE_OPTIONS)
    builder = builder.config(map=dict(options or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable folder that is accessible to all executors.

    It must be configured on a cluster. In local mode it defaults to a temporary folder that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clickwarden-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_job_folder(spark: SparkSession, out: str | None) -> str:
    """Return a job's output folder: ``out`` if given, else a new path under the shared folder."""
    return (
        out.rstrip("/")
        if out
        else f"{get_shared_folder(spark)}/clickwarden-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss.

    Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    get_shared_folder(rows.sparkSession)
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
        return rows.select("*").checkpoint()


def prepare_lookup_table(
    rows: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize narrow numeric rows and hint a broadcast join if small, else a sort-merge join."""
    rows = materialize(rows)
    return rows.hint("broadcast" if rows.count() <= max_broadcast_rows else "merge")


def repartition_small_scan(
    scan: DataFrame, by: str, selectivity: float = 1
) -> DataFrame:
    """Repartition a scan across all cores by a column, if it would use at most half of them.

    Text compresses so well that a file small enough for a single task can still be slow to parse.
    ``selectivity`` is the fraction of the input expected to pass the scan's filter.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * selectivity * scan.rdd.getNumPartitions() > num_cores:
        return scan
    return scan.repartition(num_cores, by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(scan: DataFrame) -> Iterator[None]:
    """Limit task size in the block by scaling shuffle partitions with the row count of ``scan``."""
    spark = scan.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(scan.count() / ROWS_PER_TASK)
    )
    with session_settings(
        spark,
        _SMALL_TASK_OPTIONS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        yield


@contextmanager
def tasks_by_file_size(scan: DataFrame) -> Iterator[None]:
    """Like :func:`bounded_tasks`, but scale with the number of input splits.

    Use this for a filtered ``scan``, where counting the rows would require reading the data.
    """
    spark = scan.sparkSession
    with session_settings(spark, _SMALL_TASK_OPTIONS):
        num_splits = scan.select("*").rdd.getNumPartitions()
        num_partitions = max(
            get_shuffle_partitions(spark), num_splits * _PARTITIONS_PER_SPLIT
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            yield
