"""Detect high-volume senders that evade the rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.addresses import (
    normalize_ipv4,
    is_canonical_ipv4,
    ipv4_subnet,
)
from clickwarden.functions.limits import over_limit, span_s
from clickwarden.functions.times import tick_after
from clickwarden.operators.events import filter_countable_events, filter_not_null
from clickwarden.operators.windows import (
    find_spans_with_min_count,
    explode_spans_to_ticks,
    event_stats_aggs,
    merge_stats_aggs,
    prune_tick_stats,
    compute_window_spans,
)
from clickwarden.plans.windows import read_tick_stats
from clickwarden.sources.captures import read_table


def find_masked_windows(events: DataFrame, profile: Profile) -> DataFrame:
    """Find windows that are under the limit overall but over it on timely events alone.

    An event is timely if its event time is within one window length of its arrival tick.
    """
    tick_s = tick_after("arrived_at", profile.slide_s)
    event_s = F.col("unix_time_s")
    timely_event_s = F.when(F.abs(event_s - tick_s) <= profile.window_s, event_s)
    stats = events.groupBy("ip", tick_s.alias("tick_s")).agg(
        *event_stats_aggs(), *event_stats_aggs(timely_event_s, "timely_")
    )
    candidates = prune_tick_stats(stats, profile.window_s, profile.min_count)
    spans = compute_window_spans(candidates, profile, prefixes=("", "timely_"))
    masked_spans = spans.filter(over_limit(profile, "timely_") & ~over_limit(profile))
    return explode_spans_to_ticks(masked_spans, profile.slide_s).select(
        "ip",
        "tick_s",
        "cnt",
        span_s().alias("span_s"),
        "timely_cnt",
        span_s("timely_").alias("timely_span_s"),
    )


def find_near_misses(stats: DataFrame, profile: Profile) -> DataFrame:
    """Return the peak window of each IP that reaches half of ``min_count`` but is never flagged."""
    window_stats = F.struct(
        "cnt", (-F.col("from_s")).alias("earliness"), span_s().alias("span_s")
    )
    return (
        find_spans_with_min_count(stats, profile, profile.min_count // 2)
        .groupBy("ip")
        .agg(
            F.bool_or(over_limit(profile)).alias("caught"),
            F.max(window_stats).alias("fullest"),
        )
        .filter(~F.col("caught"))
        .select(
            "ip",
            (-F.col("fullest.earliness")).alias("tick_s"),
            "fullest.cnt",
            "fullest.span_s",
            F.when(F.col("fullest.cnt") < profile.min_count, "count")
            .otherwise("rate")
            .alias("stays_under"),
        )
    )


def find_distributed_subnet_windows(stats: DataFrame, profile: Profile) -> DataFrame:
    """Find windows where a /24 subnet is over the limit but none of its IPs is.

    Low-traffic subnets are pruned first, so only IPs in the remaining ones are exploded to ticks.
    """
    subnet = ipv4_subnet(F.col("ip")).alias("subnet")
    ipv4_stats = stats.filter(is_canonical_ipv4(F.col("ip"))).select("*", subnet)
    candidates = prune_tick_stats(
        ipv4_stats, profile.window_s, profile.min_count, keys=["subnet"]
    )
    spans = compute_window_spans(candidates, profile).select(
        "*", subnet, over_limit(profile).alias("caught")
    )
    return (
        explode_spans_to_ticks(spans, profile.slide_s)
        .groupBy("subnet", "tick_s")
        .agg(
            *merge_stats_aggs(),
            F.count("*").alias("ips"),
            F.bool_or("caught").alias("caught"),
        )
        .filter(over_limit(profile) & ~F.col("caught"))
        .select("subnet", "tick_s", "cnt", span_s().alias("span_s"), "ips")
    )


def find_noncanonical_ips(site_events: DataFrame) -> DataFrame:
    """Return each non-canonical ``ip`` with its normalized form and the event counts of both."""
    ip = F.col("ip")
    counts = (
        filter_not_null(site_events, "ip")
        .groupBy("ip")
        .agg(F.count("*").alias("events"))
    )
    noncanonical = counts.filter(~is_canonical_ipv4(ip)).withColumn(
        "plain_ip", normalize_ipv4(ip)
    )
    canonical = counts.filter(is_canonical_ipv4(ip)).toDF("lookup", "plain_events")
    # To avoid skew on a null join key, unparseable IPs join on the raw value, which never matches.
    return (
        noncanonical.withColumn("lookup", F.coalesce("plain_ip", "ip"))
        .join(canonical, "lookup", "left")
        .select(
            "ip",
            "events",
            "plain_ip",
            F.zeroifnull("plain_events").alias("plain_events"),
        )
    )


@job
def late_event_masking(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Find windows in which late or misdated events widen the time span enough to mask a bot."""
    return find_masked_windows(
        filter_countable_events(read_table(spark, data_dir, "site_events")), profile
    )


@job
def near_miss_ips(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Find high-volume IPs that never trigger the detector, and the threshold they stay under."""
    return find_near_misses(read_tick_stats(spark, data_dir, profile.slide_s), profile)


@job
def subnet_bot_windows(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Detect bots that distribute their traffic across IPs in the same subnet."""
    return find_distributed_subnet_windows(
        read_tick_stats(spark, data_dir, profile.slide_s), profile
    )


@job
def ip_address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical IP strings, which split event counts and bypass the deny list."""
    return find_noncanonical_ips(read_table(spark, data_dir, "site_events"))
