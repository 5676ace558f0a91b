"""The click topic, backed by either Kafka or a directory.

Both backends give consumers ``topic_messages`` rows. Consumers resume from their checkpoint, which
Spark advances only after a batch has been written. Without a checkpoint, they start from their
consumer group's committed offsets, falling back to the topic's earliest or latest offset.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.sources.captures import SCHEMAS, create_file_stream_reader
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.offsets import ConsumerGroup
from clickwarden.sources.tables import Load

KAFKA_SCHEME = "kafka://"

# Maximum messages per core in a micro-batch when catching up on a Kafka backlog.
BATCH_MESSAGES_PER_CORE = 1_000_000

_KAFKA_END = -1


class FolderTopic:
    """A single-producer topic stored as Parquet files, with one numbered directory per load.

    Each load has its own offset range, from which tasks assign offsets without a shuffle. Offsets
    therefore increase but are not contiguous. Consumers always read complete loads.
    """

    _OFFSETS_PER_LOAD = 1 << 36
    _ROWS_PER_TASK = 1 << 33

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, path)
        self._last_published: str | None = None

    def _newest_load(self) -> str:
        return max(self._folder.names(), default="0_")

    def publish(self, messages_df: DataFrame, load_id: Load) -> None:
        """Append a micro-batch exactly once. Rows need a partition, key, value and arrival time."""
        load_number, _, last_load_id = (
            self._last_published or self._newest_load()
        ).partition("_")
        if last_load_id == str(load_id):
            return
        load_number = int(load_number) + 1
        task_row_idx = F.monotonically_increasing_id() % self._ROWS_PER_TASK
        relative_offset = (
            task_row_idx * messages_df.rdd.getNumPartitions() + F.spark_partition_id()
        )
        output_df = messages_df.select(
            F.col("partition_no").cast("long"),
            (load_number * self._OFFSETS_PER_LOAD + relative_offset).alias(
                "msg_offset"
            ),
            "msg_key",
            "msg_value",
            "arrived_at",
        )
        writer = output_df.write.option("compression", "zstd")
        self._folder.publish(name := f"{load_number:09d}_{load_id}", writer.parquet)
        self._last_published = name

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self._spark.read.schema(SCHEMAS["topic_messages"])
        return reader.parquet(self._folder.create(), recursiveFileLookup=True)

    def group(self, name: str, consumer_dir: str) -> ConsumerGroup:
        """Return a consumer group that stores offsets with the topic, not in ``consumer_dir``."""
        return ConsumerGroup(
            self._spark, name, f"{self._folder.path}/_groups/g-{quote(name, '')}"
        )

    def subscribe(
        self,
        checkpoint_dir: str,
        latest: bool = False,
        group: ConsumerGroup | None = None,
    ) -> DataFrame:
        """Stream messages. With ``latest``, skip those published before the group first started."""

        def resolve_start_offset() -> int:
            if committed := group and group.next_offsets():
                return max(committed.values())
            loads_to_skip = int(self._newest_load().partition("_")[0]) if latest else 0
            start_offset = (loads_to_skip + 1) * self._OFFSETS_PER_LOAD
            if group:
                group.commit_offsets({0: start_offset})
            return start_offset

        start_offset = AtomicFolder(self._spark, checkpoint_dir).pinned(
            "topic_start.json", resolve_start_offset
        )
        reader = create_file_stream_reader(self._spark, bounded=False).schema(
            SCHEMAS["topic_messages"]
        )
        messages_df = reader.parquet(self._folder.create(), recursiveFileLookup=True)
        return messages_df.filter(F.col("msg_offset") >= start_offset)


class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str) -> None:
        self._spark = spark
        self._name = name
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def source_options(
        self, latest: bool, group: ConsumerGroup | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options. Starting offsets apply only if there is no checkpoint.

        If only some partitions have committed offsets, the rest start at their latest offset. Spark
        fails to start if a partition's number is higher than that of every committed partition.
        """
        starting_offsets = "latest" if latest else "earliest"
        if committed := group and group.next_offsets():
            offsets = {
                p: committed.get(p, _KAFKA_END) for p in range(max(committed) + 1)
            }
            starting_offsets = json.dumps({self._name: offsets})
        group_options = {"kafka.group.id": group.name} if group else {}
        return (
            self._connection
            | group_options
            | {"subscribe": self._name, "startingOffsets": starting_offsets}
        )

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema. The producer partitions them by key."""
        return messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to the ``topic_messages`` schema."""
        return records_df.select(
            F.col("partition").cast("long").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
            F.col("timestamp").alias("arrived_at"),
        )

    def publish(self, messages_df: DataFrame, load_id: Load) -> None:
        """Send a micro-batch at least once: a batch replayed after a crash is sent again."""
        self.to_records(messages_df).write.save(
            format="kafka", topic=self._name, **self._connection
        )

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        options = self.source_options(latest=False)
        return self.from_records(self._spark.read.load(format="kafka", **options))

    def group(self, name: str, consumer_dir: str) -> ConsumerGroup:
        """Return a consumer group. Offsets go in ``consumer_dir``, as Spark cannot commit to Kafka."""
        return ConsumerGroup(self._spark, name, f"{consumer_dir}/offset_commits")

    def subscribe(
        self,
        checkpoint_dir: str,
        latest: bool = False,
        group: ConsumerGroup | None = None,
    ) -> DataFrame:
        """Stream messages. With ``latest``, skip those published before the group first started."""
        max_offsets = (
            BATCH_MESSAGES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        options = self.source_options(latest, group) | {
            "maxOffsetsPerTrigger": max_offsets
        }
        return self.from_records(self._spark.readStream.load(format="kafka", **options))


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://HOST:PORT[,HOST:PORT]/NAME`` URI or a directory path."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    bootstrap_servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}HOST:PORT/NAME, not {uri!r}")
    return KafkaTopic(spark, bootstrap_servers, name)
