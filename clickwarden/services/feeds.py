"""Input feeds that supply a stream's rows and clock from a stored table or a live source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.times import DAY_S
from clickwarden.services.clocks import wall_clock
from clickwarden.services.replay import Replay
from clickwarden.services.runtime import Stream, serve, shutdown_signal
from clickwarden.sources.captures import read_table, read_table_stream
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import read_spool_stream
from clickwarden.sources.topics import open_topic

LIVE_EVERY_S = 10

# Allowed delay from a row's arrival to its delivery to a live source. The clock lags by this much.
MAX_DELIVERY_DELAY_S = 30


def is_delivered_in_time() -> Column:
    """Return whether a row reached a live stream within the maximum delivery delay."""
    now = F.current_timestamp()
    return F.col("arrived_at").between(
        now - timedelta(seconds=MAX_DELIVERY_DELAY_S), now
    )


class StoredFeed:
    """Streams a stored table's files directly as ``rows``, for jobs that do not need ordering."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str) -> None:
        if not AtomicFolder(spark, data_dir).has(file_name := f"{table}.parquet"):
            raise FileNotFoundError(f"{data_dir} has no {file_name}")
        # Spark can stream a single file only if the path is a glob pattern.
        self.rows = read_table_stream(spark, f"{data_dir}/{{{file_name}}}", table)

    def run(self, *streams: Stream) -> None:
        """Run each stream over the files it has not processed yet."""
        for stream in streams:
            stream.catch_up()


class LiveFeed:
    """Streams one input table from an unbounded source as ``rows``, with a matching ``clock``.

    ``source`` is a topic for messages, a spool folder for files, and a Parquet folder otherwise.
    """

    def __init__(
        self, spark: SparkSession, table: str, source: str, folder: str
    ) -> None:
        self.clock = wall_clock(spark, behind_s=MAX_DELIVERY_DELAY_S)
        if table == "topic_messages":
            self.rows = open_topic(spark, source).subscribe(
                f"{folder}/checkpoints/topic"
            )
        elif table == "spool_files":
            self.rows = read_spool_stream(spark, source)
        else:
            self.rows = read_table_stream(spark, source, table)

    def run(self, *streams: Stream) -> None:
        """Run the streams until the process receives a shutdown signal."""
        serve(streams, LIVE_EVERY_S, shutdown_signal())


def open_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    live: str | None,
    *,
    unused: Sequence[str] = (),
    order_by: str | None = "arrived_at",
    settle_s: int = DAY_S,
) -> LiveFeed | StoredFeed | Replay:
    """Open a feed on the ``live`` source if given, otherwise on the stored table.

    A stored table is replayed only if ``order_by`` is set, with its ``unused`` columns dropped.
    """
    if live:
        return LiveFeed(spark, table, live, folder)
    if order_by is None:
        return StoredFeed(spark, data_dir, table)
    table_df = read_table(spark, data_dir, table).drop(*unused)
    return Replay(table_df, f"{folder}/replay", order_by, settle_s=settle_s)
