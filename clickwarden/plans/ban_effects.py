"""Reports on ban effectiveness and false positives, used to tune the ban duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.limits import over_limit
from clickwarden.functions.times import (
    MICROS_PER_SECOND,
    MILLIS_PER_SECOND,
    floor_to,
    int_div,
    tick_after,
    to_utc_date,
)
from clickwarden.operators.bans import Bans, merge_ban_intervals
from clickwarden.operators.events import filter_countable_events, get_latest_labels
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.operators.windows import MERGE_FUNCTIONS, event_stats_aggs
from clickwarden.plans.sites import read_site_traffic
from clickwarden.session import materialize
from clickwarden.sources.captures import read_tables


def count_blocked_by_label(
    traffic_df: DataFrame, entries_df: DataFrame, labels_df: DataFrame, profile: Profile
) -> DataFrame:
    """Count events blocked by bans per site and day, broken down by IP label."""
    is_bot = F.col("is_bot")
    label_conditions = {"bot": is_bot, "people": ~is_bot, "undecided": is_bot.isNull()}
    count_aggs = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(f"{label}_events")
        for label, condition in label_conditions.items()
    )
    return (
        Bans(entries_df, profile.expiry_s)
        .mark(traffic_df, F.unix_micros("arrived_at"))
        .filter("banned")
        .groupBy("site", to_utc_date("arrived_at").alias("arrival_day"), "ip")
        .count()
        .join(reset_output_partitioning(labels_df), "ip", "left")
        .groupBy("site", "arrival_day")
        .agg(*count_aggs, F.count_if(~is_bot).alias("people_ips"))
    )


def compute_post_ban_traffic(
    entries_df: DataFrame, events_df: DataFrame, profile: Profile
) -> DataFrame:
    """Aggregate each IP's traffic over one window of ticks after each merged ban interval.

    An IP's bans end more than one window apart, so at most two post-ban windows overlap a bucket
    of that length, and the join on bucket matches each event at most twice. The detector's window
    is empty when a ban expires and evicts nothing during these ticks, so it is a running total.
    """
    window_us = profile.window_s * MICROS_PER_SECOND
    ban_end_us = F.col("until_us")
    bans_df = materialize(merge_ban_intervals(entries_df, profile.expiry_s))
    buckets = F.sequence(
        floor_to(ban_end_us, window_us),
        ban_end_us + window_us - 1,
        F.lit(window_us).cast("long"),
    )
    arrived_us = F.unix_micros("arrived_at")
    tick_s = tick_after("arrived_at", profile.slide_s)
    running_window = Window.partitionBy("ip", "until_us").orderBy("tick_s")
    post_ban_stats_df = (
        events_df.withColumn("bucket", floor_to(arrived_us, window_us))
        .join(bans_df.withColumn("bucket", F.explode(buckets)), ["ip", "bucket"])
        .filter(
            (arrived_us >= ban_end_us)
            & (tick_s * MICROS_PER_SECOND <= ban_end_us + window_us)
        )
        .groupBy("ip", "until_us", tick_s.alias("tick_s"))
        .agg(*event_stats_aggs(), F.min(arrived_us - ban_end_us).alias("silent_us"))
        .withColumns(
            {
                name: merge_fn(name).over(running_window)
                for name, merge_fn in MERGE_FUNCTIONS.items()
            }
        )
        .groupBy("ip", "until_us")
        .agg(
            int_div(F.min("silent_us"), MILLIS_PER_SECOND).alias("silent_ms"),
            F.max("cnt").alias("cnt"),
            F.min(F.when(over_limit(profile), F.col("tick_s"))).alias("relapsed_s"),
        )
    )
    return bans_df.join(post_ban_stats_df, ["ip", "until_us"], "left").select(
        "ip",
        F.timestamp_micros("from_us").alias("banned_at"),
        F.timestamp_micros(ban_end_us).alias("released_at"),
        "silent_ms",
        F.zeroifnull("cnt").alias("cnt"),
        F.col("relapsed_s").isNotNull().alias("relapsed"),
        F.timestamp_seconds("relapsed_s").alias("relapsed_at"),
    )


@job
def ban_collateral(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report how much of each site's blocked traffic came from human users.

    Returns one row per site and UTC day with blocked events, counted by the latest label of their
    IP. ``people_ips`` is the number of blocked IPs labelled as human.
    """
    entries_df, labels_df = read_tables(
        spark, data_dir, "registry_entries", "ip_labels"
    )
    traffic_df = read_site_traffic(spark, data_dir)
    return count_blocked_by_label(
        traffic_df, entries_df, get_latest_labels(labels_df), profile
    )


@job
def ban_relapses(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report whether IPs exceed the limit again after a ban, indicating that it was too short.

    Returns one row per merged ban interval. ``cnt`` is the event count over one window of ticks
    after the ban, and ``silent_ms`` is the delay from expiry to the first event. ``relapsed`` is
    true if the IP was over the limit at any of those ticks; ``relapsed_at`` is the first such tick.
    """
    entries_df, events_df = read_tables(
        spark, data_dir, "registry_entries", "site_events"
    )
    return compute_post_ban_traffic(
        entries_df, filter_countable_events(events_df), profile
    )
