"""Batch jobs that compute each stage of the detector's statistics from stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.limits import over_limit, rate_per_ms
from clickwarden.functions.times import MICROS_PER_SECOND
from clickwarden.operators.bans import Bans
from clickwarden.operators.events import filter_countable_events
from clickwarden.operators.ordered import with_island
from clickwarden.operators.windows import (
    TOP_N,
    get_top_windows_per_tick,
    find_spans_with_min_count,
    explode_spans_to_ticks,
    compute_tick_stats,
    compute_window_spans,
)
from clickwarden.sources.captures import read_table

WINDOW_COLUMNS = ["ip", "tick_s", "cnt", "first_s", "last_s"]


def read_tick_stats(spark: SparkSession, data_dir: str, slide_s: int) -> DataFrame:
    """Read the stored events and aggregate the countable ones by IP and tick."""
    return compute_tick_stats(
        filter_countable_events(read_table(spark, data_dir, "site_events")), slide_s
    )


def compute_unlisted_spans(
    stats: DataFrame, entries: DataFrame, profile: Profile
) -> DataFrame:
    """Compute window spans, excluding both events and ticks that fall within a ban."""
    bans = Bans(entries, profile.expiry_s)
    unbanned_stats = bans.suppress(stats, F.col("tick_s") * MICROS_PER_SECOND)
    return bans.trim_spans(
        compute_window_spans(unbanned_stats, profile), profile.slide_s
    )


def find_over_limit_intervals(stats: DataFrame, profile: Profile) -> DataFrame:
    """Merge each IP's consecutive over-limit ticks into intervals with their peak count."""
    spans = find_spans_with_min_count(stats, profile, profile.min_count).filter(
        over_limit(profile)
    )
    return (
        with_island(spans, ["ip"], "from_s", "to_s", profile.slide_s)
        .groupBy("ip", F.col("island").alias("from_tick_s"))
        .agg(F.max("to_s").alias("to_tick_s"), F.max("cnt").alias("peak_cnt"))
    )


@job
def ip_batch_stats(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Count events per IP and arrival tick, with the first and last event time in seconds."""
    return read_tick_stats(spark, data_dir, profile.slide_s)


@job
def ip_window_stats(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Compute the sliding-window count, time span and observed rate per IP and tick."""
    spans = compute_window_spans(
        read_tick_stats(spark, data_dir, profile.slide_s), profile
    )
    windows = explode_spans_to_ticks(
        spans.withColumn("rate_per_ms", rate_per_ms()), profile.slide_s
    )
    return windows.select(*WINDOW_COLUMNS, "rate_per_ms")


@job
def bot_windows(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Return the intervals in which each IP is over the rate limit, without banning it."""
    return find_over_limit_intervals(
        read_tick_stats(spark, data_dir, profile.slide_s), profile
    )


@job
def unlisted_window_stats(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Return the windows a detector would still evaluate after applying the registry's bans."""
    stats = read_tick_stats(spark, data_dir, profile.slide_s)
    spans = compute_unlisted_spans(
        stats, read_table(spark, data_dir, "registry_entries"), profile
    )
    return explode_spans_to_ticks(spans, profile.slide_s).select(WINDOW_COLUMNS)


@job
def top_active_ips(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Return the five most active IPs per tick, excluding those on the deny list."""
    stats = read_tick_stats(spark, data_dir, profile.slide_s)
    spans = compute_unlisted_spans(
        stats, read_table(spark, data_dir, "registry_entries"), profile
    )
    top_windows = get_top_windows_per_tick(spans, profile.slide_s, TOP_N)
    return top_windows.select("tick_s", "place", "ip", "cnt")
