"""Health metrics for the topic's partitions and consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    period_start,
)
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.ordered import with_running_aggregates
from clickwarden.sources.captures import read_table, read_tables

# Offsets may be dense or sparse. Two block levels keep every task small in either case.
_OFFSET_BLOCK_WIDTHS = (2**20, 2**40)
_TIME_BLOCK_WIDTHS = (10 * MINUTE_S * MICROS_PER_SECOND,)


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys in multiple partitions and count the messages outside each key's most used one."""
    partition_counts = (
        filter_not_null(messages, "msg_key")
        .groupBy("msg_key", "partition_no")
        .agg(F.count("*").alias("share"), F.min("arrived_at").alias("first_at"))
    )
    rank_window = Window.partitionBy("msg_key").orderBy(F.desc("share"), "partition_no")
    is_secondary_partition = F.col("place") > 1
    return (
        partition_counts.withColumn("place", F.row_number().over(rank_window))
        .groupBy("msg_key")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("share").alias("messages"),
            F.min_by("partition_no", "place").alias("home_partition"),
            F.sum(F.when(is_secondary_partition, F.col("share"))).alias("strays"),
            F.min(F.when(is_secondary_partition, F.col("first_at"))).alias(
                "first_stray_at"
            ),
        )
        .filter(F.col("partition_count") > 1)
    )


def compute_hourly_partition_health(messages: DataFrame) -> DataFrame:
    """Compute load, key skew, skipped offsets and out-of-order arrivals per partition and hour."""
    hour = period_start("arrived_at", HOUR_S).alias("hour_start")
    is_null_key = F.col("msg_key").isNull()
    message_count = F.col("share")
    load_stats = (
        messages.groupBy("partition_no", hour, "msg_key")
        .agg(
            F.count("*").alias("share"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("partition_no", "hour_start")
        .agg(
            F.sum(message_count).alias("messages"),
            F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.sum(F.when(is_null_key, message_count).otherwise(0)).alias("keyless"),
            F.max(F.when(is_null_key, 0).otherwise(message_count)).alias(
                "top_key_messages"
            ),
        )
    )
    messages_with_previous = with_running_aggregates(
        messages.select("partition_no", "msg_offset", "arrived_at"),
        ["partition_no"],
        "msg_offset",
        _OFFSET_BLOCK_WIDTHS,
        maxima={"previous": F.struct("msg_offset", "arrived_at")},
        inclusive=False,
    )
    skipped_offsets = F.col("msg_offset") - F.col("previous.msg_offset") - 1
    ordering_stats = messages_with_previous.groupBy("partition_no", hour).agg(
        F.zeroifnull(F.sum(skipped_offsets)).alias("skipped_offsets"),
        F.count_if(F.col("arrived_at") < F.col("previous.arrived_at")).alias(
            "out_of_order"
        ),
    )
    return load_stats.join(ordering_stats, ["partition_no", "hour_start"])


def compute_lag_at_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each distinct commit's lag behind the end offset at commit time, and flag rewinds."""
    commits = commits.distinct().withColumn("at", F.unix_micros("committed_at"))
    arrivals = messages.select(
        "partition_no", F.unix_micros("arrived_at").alias("at"), "msg_offset"
    )
    timeline = (
        arrivals.unionByName(
            commits.select("partition_no", "at"), allowMissingColumns=True
        )
        .groupBy("partition_no", "at")
        .agg(
            (F.max("msg_offset") + 1).alias("reached"),
            F.bool_or(F.col("msg_offset").isNull()).alias("committed"),
        )
    )
    end_offsets = with_running_aggregates(
        timeline,
        ["partition_no"],
        "at",
        _TIME_BLOCK_WIDTHS,
        maxima={"end_offset": "reached"},
    ).filter("committed")

    consumer_keys = ["consumer_group", "partition_no"]
    positions = commits.groupBy(*consumer_keys, "at").agg(
        F.max("next_offset").alias("position")
    )
    prior_max_offsets = with_running_aggregates(
        positions,
        consumer_keys,
        "at",
        _TIME_BLOCK_WIDTHS,
        maxima={"furthest": "position"},
        inclusive=False,
    )
    lag = F.col("end_offset") - F.col("next_offset")
    return (
        commits.join(end_offsets, ["partition_no", "at"])
        .join(prior_max_offsets, [*consumer_keys, "at"])
        .select(
            *consumer_keys,
            "committed_at",
            "next_offset",
            "end_offset",
            F.when(lag < 0, 0).otherwise(lag).alias("lag_offsets"),
            F.coalesce(F.col("furthest") > F.col("next_offset"), F.lit(False)).alias(
                "rewound"
            ),
        )
    )


@job
def key_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the assumption that each key maps to a single partition."""
    return find_multi_partition_keys(read_table(spark, data_dir, "topic_messages"))


@job
def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, key skew, skipped offsets and out-of-order arrivals per partition."""
    return compute_hourly_partition_health(
        read_table(spark, data_dir, "topic_messages")
    )


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit and flag offset rewinds."""
    return compute_lag_at_commits(
        *read_tables(spark, data_dir, "offset_commits", "topic_messages")
    )
