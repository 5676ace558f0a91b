"""Spool file ingestion: into the topic as keyed messages, or into a table as typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.wire import extract_arrival_time, routing_key
from clickwarden.operators.decode import parse_messages, split_lines
from clickwarden.services.feeds import open_feed
from clickwarden.services.replay import SpoolReplay
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.session import cached, get_job_folder, repartition_small_scan
from clickwarden.sources.captures import read_table
from clickwarden.sources.tables import Load, VersionedTable
from clickwarden.sources.topics import FolderTopic, Topic

TOPIC_PARTITIONS = 3


def keyed_messages(files: DataFrame, trust_stamps: bool = False) -> DataFrame:
    """Return one message per line, unvalidated and unmodified, partitioned by routing key.

    Lines without a key are distributed evenly. ``arrived_at`` is the file's arrival time or, with
    ``trust_stamps``, the arrival timestamp that the sites' writer recorded for the event.
    """
    line, key = F.col("msg_value"), F.col("msg_key")
    partition_hash = F.when(key.isNull(), F.xxhash64("file_name", "line_no")).otherwise(
        F.xxhash64(key)
    )
    reported_arrival = extract_arrival_time(line) if trust_stamps else F.lit(None)
    return (
        split_lines(files)
        .withColumn("msg_key", routing_key(line))
        .select(
            F.pmod(partition_hash, F.lit(TOPIC_PARTITIONS))
            .cast("int")
            .alias("partition_no"),
            "msg_key",
            "msg_value",
            F.coalesce(reported_arrival, "arrived_at").alias("arrived_at"),
        )
    )


def ingest_stream(
    files: DataFrame, topic: Topic, folder: str, trust_stamps: bool = False
) -> Stream:
    """Publish a stream of spool files. The checkpoint in ``folder`` tracks processed files."""
    messages = keyed_messages(files, trust_stamps)
    return batch_stream(messages, topic.publish, f"{folder}/checkpoints/ingest")


class SpoolDecoder:
    """Parses spool files, routing valid lines to ``events`` and invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        lineage_schema = "file_name string, line_no long"
        self.events = VersionedTable(
            spark,
            f"{folder}/events",
            f"{lineage_schema}, event_type string, ip string, unix_time_s long, url string",
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage_schema}, reason string, msg_value string",
        )
        self._checkpoint = f"{folder}/checkpoints/spool_decoder"

    def stream(self, files: DataFrame) -> Stream:
        """Build the streaming query over spool files."""
        return batch_stream(files, self._write, self._checkpoint)

    def _write(self, files: DataFrame, load_id: Load) -> None:
        lines = parse_messages(
            split_lines(repartition_small_scan(files, by="file_name"))
        )
        is_invalid = F.col("reason").isNotNull()
        with cached(
            lines.withColumn("msg_value", F.when(is_invalid, F.col("msg_value")))
        ) as lines:
            self.events.append(lines.filter(~is_invalid), load_id)
            self.quarantine.append(lines.filter(is_invalid), load_id)


@job
def ingest_spool_to_topic(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish each line of the incoming spool files as a message keyed by IP.

    The stored files are replayed into a spool folder by arrival time. Writes ``topic`` and returns
    its messages. The ``ingest`` command runs the same stream on a live folder.
    """
    folder = get_job_folder(spark, out)
    topic = FolderTopic(spark, f"{folder}/topic")
    replay = SpoolReplay(
        read_table(spark, data_dir, "spool_files"), f"{folder}/replay", cuts=()
    )
    replay.run(ingest_stream(replay.rows, topic, folder))
    return topic.read().select("msg_key", "msg_value", "partition_no")


@job
def stream_decode_spool(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Decode incoming spool files into a typed event table, quarantining invalid lines.

    Writes ``events`` and ``quarantine``.
    """
    folder = get_job_folder(spark, out)
    decoder = SpoolDecoder(spark, folder)
    feed = open_feed(spark, data_dir, "spool_files", folder, live, order_by=None)
    feed.run(decoder.stream(feed.rows))
    return decoder.events.read()
