"""Replay the full detection loop over stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.times import floor_to, tick_after
from clickwarden.functions.wire import is_click
from clickwarden.operators.bloom import make_bloom_prefilter
from clickwarden.operators.events import filter_countable_events
from clickwarden.operators.listing import LISTING_COLUMNS, detect_listings
from clickwarden.operators.windows import event_stats_aggs, compute_tick_stats
from clickwarden.plans.windows import read_tick_stats
from clickwarden.session import get_job_folder, materialize, tasks_by_file_size
from clickwarden.sources.captures import read_table
from clickwarden.sources.registry import Registry


def _find_candidate_ips(stats: DataFrame, profile: Profile) -> DataFrame:
    """Return a superset of the IPs that have enough events in some window to be listed.

    A sliding window overlaps at most two fixed buckets of the same length, so one of them must
    hold at least half of its events.
    """
    buckets = stats.groupBy("ip", floor_to(F.col("tick_s"), profile.window_s))
    counts = buckets.agg(F.sum("cnt").alias("cnt"))
    return counts.filter(2 * F.col("cnt") >= profile.min_count).select("ip").distinct()


def _first_delivery_stats(events: DataFrame, slide_s: int) -> DataFrame:
    """Compute tick stats from each event's earliest arrival, counting duplicates in ``copies``."""
    first_deliveries = events.groupBy("ip", "event_type", "event_time", "url").agg(
        F.min("arrived_at").alias("arrived_at"), (F.count("*") - 1).alias("copies")
    )
    return first_deliveries.groupBy(
        "ip", tick_after("arrived_at", slide_s).alias("tick_s")
    ).agg(
        *event_stats_aggs(F.unix_seconds("event_time")), F.sum("copies").alias("copies")
    )


def compare_raw_and_deduplicated_listings(
    events: DataFrame, profile: Profile
) -> DataFrame:
    """Count each listed IP's listings with and without event deduplication.

    Deduplication holds a row for every distinct event. It never increases a window's count, so IPs
    with too few raw events to be listed are filtered out beforehand.
    """
    with tasks_by_file_size(events):
        raw_stats = materialize(compute_tick_stats(events, profile.slide_s))
        prefilter = make_bloom_prefilter(
            materialize(_find_candidate_ips(raw_stats, profile)), "ip"
        )
        deduped_stats = materialize(
            _first_delivery_stats(prefilter(events), profile.slide_s)
        )
        combined_stats = (
            prefilter(raw_stats)
            .withColumn("raw", F.lit(True))
            .unionByName(deduped_stats.drop("copies").withColumn("raw", F.lit(False)))
        )
        listing_counts = (
            detect_listings(combined_stats, [profile], keys=["ip", "raw"])
            .groupBy("ip")
            .agg(
                F.count_if("raw").alias("listings_raw"),
                F.count_if(~F.col("raw")).alias("listings_deduped"),
            )
        )
        duplicate_counts = deduped_stats.groupBy("ip").agg(
            F.sum("copies").alias("copies")
        )
        return materialize(listing_counts.join(duplicate_counts, "ip"))


def compute_listing_impact(events: DataFrame, profile: Profile) -> DataFrame:
    """Compute each listing's detection delay and the traffic it blocked.

    Each listing is exploded to the oldest tick of its window plus the ticks of its ban, so that
    traffic can be matched with an equi-join instead of a range join.
    """
    listings = materialize(
        detect_listings(compute_tick_stats(events, profile.slide_s), [profile])
    )
    ban_ticks = F.sequence(
        "registered_s", F.col("expires_s") - 1, F.lit(profile.slide_s).cast("long")
    )
    listing_ticks = listings.withColumn(
        "tick_s", F.explode(F.array_union(F.array("oldest_tick_s"), ban_ticks))
    )
    traffic = events.withColumn("tick_s", tick_after("arrived_at", profile.slide_s))
    is_dropped = F.col("tick_s") > F.col("registered_s")
    return (
        traffic.join(listing_ticks, ["ip", "tick_s"])
        .groupBy("ip", "registered_s", "cnt")
        .agg(
            (F.col("registered_s") - F.unix_seconds(F.min("arrived_at"))).alias(
                "delay_s"
            ),
            F.count_if(is_dropped).alias("dropped"),
            F.count_if(is_dropped & is_click()).alias("dropped_clicks"),
            F.count_distinct(F.when(is_dropped, F.col("url"))).alias("dropped_urls"),
        )
    )


@job
def replay_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Backfill the registry by replaying stored events through the full detection loop.

    Writes ``registry``. Reruns are idempotent because each listing matches its own live entry.
    """
    registry = Registry(
        spark, f"{get_job_folder(spark, out)}/registry", profile.expiry_s
    )
    stats = read_tick_stats(spark, data_dir, profile.slide_s)
    registry.insert_listings(detect_listings(stats, [profile]))
    return registry.listings()


@job
def event_time_detection(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Replay the detector in event time to find bursts masked by late delivery."""
    events = filter_countable_events(read_table(spark, data_dir, "site_events"))
    stats = compute_tick_stats(events, profile.slide_s, clock="event_time")
    return detect_listings(stats, [profile]).select(LISTING_COLUMNS)


@job
def repeat_sensitivity(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Show which listings occur only because of duplicate event deliveries."""
    events = filter_countable_events(read_table(spark, data_dir, "site_events"))
    return compare_raw_and_deduplicated_listings(events, profile)


@job
def listing_impact(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report each listing's detection delay and how much traffic its ban blocked."""
    return compute_listing_impact(
        filter_countable_events(read_table(spark, data_dir, "site_events")), profile
    )
