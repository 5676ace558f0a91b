"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickwarden.session import repartition_small_scan

SCHEMAS = {
    "site_events": (
        "ip string, event_type string, event_time timestamp, url string, arrived_at timestamp"
    ),
    "topic_messages": (
        "partition_no bigint, msg_offset bigint, msg_key string, msg_value string,"
        " arrived_at timestamp"
    ),
    "spool_files": "file_name string, arrived_at timestamp, file_text string",
    "registry_entries": "ip string, last_seen timestamp, registered_at timestamp",
    "registry_writes": "ip string, last_seen timestamp, written_at timestamp",
    "offset_commits": (
        "consumer_group string, partition_no bigint, next_offset bigint, committed_at timestamp"
    ),
    "ip_labels": "ip string, is_bot boolean, labeled_at timestamp",
    "detector_profiles": (
        "profile_name string, window_s int, slide_s int, expiry_s int, window_threshold int,"
        " min_count int"
    ),
    "site_list": "site string",
}

# The metadata columns of ``topic_messages`` that only locate a message in the topic.
ENVELOPE_COLUMNS = ("partition_no", "msg_offset", "msg_key")

# Maximum micro-batch size per core when processing a backlog of files, oldest first.
BATCH_BYTES_PER_CORE = 128 << 20

# By default Spark silently skips files that are more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "1000000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, which may be a single Parquet file or a folder of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``topic_messages``, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "topic_messages"), by="msg_offset"
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``spool_files``, repartitioning small inputs to process their lines in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "spool_files"), by="file_name"
    )


def create_file_stream_reader(
    spark: SparkSession, bounded: bool = True
) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of age.

    If ``bounded``, the batch size is capped; otherwise all available files are read in one batch.
    """
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_bytes) if bounded else reader


def read_table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet files from a folder, using the schema of the named input table."""
    return create_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
