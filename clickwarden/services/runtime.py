"""Lifecycle management for streaming queries."""

from __future__ import annotations

import signal
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwarden.session import (
    SMALL_FILE_OPTIONS,
    cached,
    session_settings,
    get_shuffle_partitions,
)
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.tables import Load

BatchHandler = Callable[[DataFrame, Load], object]

_STREAMING_CONF_PREFIX = "spark.sql.streaming."
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_DRIVER_FILE_LISTING_OPTIONS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"
}


class Stream:
    """A streaming query that resumes from its checkpoint if one exists."""

    def __init__(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint_path: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._writer = writer.option("checkpointLocation", checkpoint_path)
        self._settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            f"{_STREAMING_CONF_PREFIX}sessionWindow.merge.sessions.in.local.partition": "true",
            **SMALL_FILE_OPTIONS,
            **(settings or {}),
        }
        if AtomicFolder(spark, checkpoint_path).is_mounted():
            # Equally atomic on a local mount, and avoids the default manager's per-file subprocesses.
            self._settings[f"{_STREAMING_CONF_PREFIX}checkpointFileManagerClass"] = (
                _FS_CHECKPOINT_MANAGER
            )
            self._settings |= _DRIVER_FILE_LISTING_OPTIONS

    def start(self, every_s: int) -> StreamingQuery:
        """Start the query with a processing-time trigger of ``every_s`` seconds."""
        with session_settings(self._spark, self._settings):
            return self._writer.trigger(processingTime=f"{every_s} seconds").start()

    def catch_up(self, flush: bool = True) -> None:
        """Process all currently available data, then stop.

        A watermark takes effect one batch later. ``flush`` enables a final no-data micro-batch to
        apply it; otherwise it is applied in the next run.
        """
        settings = self._settings | {
            f"{_STREAMING_CONF_PREFIX}noDataMicroBatches.enabled": str(flush)
        }
        with session_settings(self._spark, settings):
            query = self._writer.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


def batch_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    settings: Mapping[str, str] | None = None,
) -> Stream:
    """Build a stream that passes each micro-batch to ``handler``.

    Offsets are committed only after the handler returns. A batch replayed after a crash has the
    same :class:`Load`.
    """
    spark = stream_df.sparkSession
    writer_id = AtomicFolder(spark, checkpoint_path).pinned(
        "writer.json", lambda: uuid.uuid4().hex
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, Load(writer_id, batch_id))
    )
    return Stream(spark, writer, checkpoint_path, settings)


def stateful_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    settings: Mapping[str, str] | None = None,
) -> Stream:
    """Build a :func:`batch_stream` for a stateful query, skipping empty batches.

    State advances only if a batch is fully evaluated. Each batch is therefore cached and evaluated
    once here, whether the handler reads it several times or skips it as already processed.
    """

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, load_id)

    return batch_stream(stream_df, process_batch, checkpoint_path, settings)


def shutdown_signal() -> threading.Event:
    """Install SIGINT and SIGTERM handlers and return the event that they set."""
    shutdown_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    return shutdown_event


def serve(
    streams: Sequence[Stream], every_s: int, shutdown_event: threading.Event
) -> None:
    """Run streams until ``shutdown_event`` is set or one fails, then stop all without draining."""
    with ExitStack() as stack:
        queries = []
        for stream in streams:
            queries.append(stream.start(every_s))
            stack.callback(queries[-1].stop)
        while not shutdown_event.is_set():
            if any(query.awaitTermination(0.2) for query in queries):
                break
