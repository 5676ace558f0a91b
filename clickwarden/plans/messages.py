"""Decode topic messages, quarantine invalid ones and detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.errors import ReconciliationError
from clickwarden.functions.wire import FIELDS, field_types
from clickwarden.operators.decode import EVENT_COLUMNS, parse_messages, decode
from clickwarden.session import get_job_folder, materialize
from clickwarden.sources.captures import read_messages
from clickwarden.sources.tables import VersionedTable

POSITION_COLUMNS = ["partition_no", "msg_offset"]
QUARANTINE_SCHEMA = (
    "partition_no long, msg_offset long, reason string, msg_value string"
)


def quarantine(messages: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with the invalid messages and reconcile row counts against the input.

    Valid messages are aggregated into a single count row, so the input is parsed only once.
    """
    is_valid = F.col("reason").isNull()
    message = F.when(
        ~is_valid, F.struct(*POSITION_COLUMNS, "reason", "msg_value")
    ).alias("message")
    results = materialize(
        parse_messages(messages).groupBy(message).count().select("message.*", "count")
    )
    table.replace(results.filter(~is_valid))
    accepted = results.filter(is_valid).agg(F.zeroifnull(F.sum("count"))).first()[0]
    rejected = table.read().count()
    total = messages.count()
    if accepted + rejected != total:
        raise ReconciliationError(
            f"{accepted} accepted and {rejected} rejected, but {total} read"
        )


def count_json_fields(messages: DataFrame) -> DataFrame:
    """Count the top-level fields of all messages that are JSON objects, by name and type."""
    is_expected = F.col("field_name").isin(*FIELDS) & (F.col("json_type") == "string")
    return (
        messages.select("arrived_at", F.inline(field_types(F.col("msg_value"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .withColumn("expected", is_expected)
    )


def find_misrouted_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages whose key is null or does not match their IP."""
    key = F.col("msg_key")
    problem = F.when(key.isNull(), "no_key").otherwise("wrong_key")
    return (
        decode(messages)
        .filter(~key.eqNullSafe(F.col("ip")))
        .select(*POSITION_COLUMNS, "msg_key", "ip", problem.alias("problem"))
    )


@job
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed events, dropping any that fail strict validation."""
    return decode(read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


@job
def quarantine_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason so that producers can be fixed.

    Writes ``quarantine``, partitioned by reason.
    """
    path = f"{get_job_folder(spark, out)}/quarantine"
    table = VersionedTable(spark, path, QUARANTINE_SCHEMA, partition_by="reason")
    quarantine(read_messages(spark, data_dir), table)
    return table.read()


@job
def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting each field's name, type and first and last occurrence."""
    return count_json_fields(read_messages(spark, data_dir))


@job
def routing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages not keyed by their IP, which spreads a sender's events across partitions."""
    return find_misrouted_messages(read_messages(spark, data_dir))
