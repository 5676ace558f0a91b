"""Traffic reports for served sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.times import (
    DAY_S,
    HOUR_S,
    MILLIS_PER_SECOND,
    MINUTE_S,
    floor_to,
    period_start,
    to_utc_date,
)
from clickwarden.functions.wire import EVENT_TYPES, is_click, is_impression
from clickwarden.operators.bans import Bans
from clickwarden.operators.events import filter_not_null, filter_served_sites
from clickwarden.operators.ordered import exact_quantile, with_running_aggregates
from clickwarden.session import materialize
from clickwarden.sources.captures import read_table, read_tables

# A spike is a minute that reaches the minimum count and exceeds SPIKE_FACTOR x the trailing mean.
SPIKE_MIN_EVENTS = 100
SPIKE_FACTOR = 5
SPIKE_BASELINE_MINUTES = 60

_LAG_BLOCKS_MS = (2**20,)


def read_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events for served sites."""
    return filter_served_sites(
        *read_tables(spark, data_dir, "site_events", "site_list")
    )


def compute_daily_clean_traffic(
    traffic: DataFrame, entries: DataFrame, profile: Profile
) -> DataFrame:
    """Compute total and bot clicks and impressions, and the bot-free CTR, per site and day.

    Bot traffic comes from listed IPs and includes the window that triggered each listing.
    """
    bans = Bans(entries, profile.expiry_s, lead_s=profile.window_s)
    ad_events = traffic.filter(F.col("event_type").isin(*EVENT_TYPES))
    is_bot = F.col("banned")
    clean_ctr = F.try_divide(
        F.col("clicks") - F.col("bot_clicks"),
        F.col("impressions") - F.col("bot_impressions"),
    )
    return (
        bans.mark(ad_events, F.unix_micros("arrived_at"))
        .groupBy("site", to_utc_date("arrived_at").alias("arrival_day"))
        .agg(
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_impression()).alias("impressions"),
            F.count_if(is_bot & is_click()).alias("bot_clicks"),
            F.count_if(is_bot & is_impression()).alias("bot_impressions"),
            F.count_distinct(F.when(is_bot, F.col("ip"))).alias("bot_ips"),
        )
        .withColumn("clean_ctr", clean_ctr)
    )


def compute_hourly_lag(traffic: DataFrame, profile: Profile) -> DataFrame:
    """Compute exact quantiles of the lag from event time to arrival, per site and hour.

    Uses a cumulative histogram built in blocks, so no single task holds all of a site's lags.
    """
    keys = ["site", "hour_start"]
    lag = F.col("lag_ms")
    count = F.col("count")
    histogram = materialize(
        filter_not_null(traffic, "event_time")
        .groupBy(
            "site",
            period_start("arrived_at", HOUR_S).alias("hour_start"),
            (F.unix_millis("arrived_at") - F.unix_millis("event_time")).alias("lag_ms"),
        )
        .count()
    )
    totals = histogram.groupBy(keys).agg(F.sum(count).alias("total"))
    return (
        with_running_aggregates(
            histogram, keys, "lag_ms", _LAG_BLOCKS_MS, sums={"upto": count}
        )
        .join(totals, keys)
        .groupBy(keys)
        .agg(
            F.sum(count).alias("events"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early"),
            F.sum(
                F.when(lag > profile.window_s * MILLIS_PER_SECOND, count).otherwise(0)
            ).alias("late"),
            exact_quantile("lag_ms", 500).alias("p50_ms"),
            exact_quantile("lag_ms", 990).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def roll_up_traffic(traffic: DataFrame) -> DataFrame:
    """Compute hourly, daily and overall totals, per site and across all sites.

    Events are pre-aggregated by site, hour and IP before the six grouping sets expand the rows.
    """
    count_aggs = [
        F.sum(name).alias(name) for name in ("events", "clicks", "impressions")
    ]
    hourly = traffic.groupBy(
        "site", period_start("arrived_at", HOUR_S).alias("hour"), "ip"
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_impression()).alias("impressions"),
    )
    periods = (["hour"], ["day"], [])
    grouping_sets = [
        ["ip", *site, *period] for site in (["site"], []) for period in periods
    ]
    ip_totals = (
        hourly.withColumn("day", period_start("hour", DAY_S))
        .groupingSets(grouping_sets, "ip", "site", "hour", "day")
        .agg(*count_aggs)
    )
    ip_event_count = F.when(F.col("ip").isNotNull(), F.col("events")).otherwise(0)
    return ip_totals.groupBy(*grain_and_period_columns(), "site").agg(
        *count_aggs,
        F.count("ip").alias("ips"),
        F.max(ip_event_count).alias("top_ip_events"),
    )


def grain_and_period_columns() -> list[Column]:
    """Derive ``grain`` and ``period_start`` from a rollup row's nullable ``hour`` and ``day``."""
    hour, day = F.col("hour"), F.col("day")
    grain = (
        F.when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("all")
    )
    return [grain.alias("grain"), F.coalesce(hour, day).alias("period_start")]


def detect_traffic_spikes(traffic: DataFrame) -> DataFrame:
    """Return the minutes when a site's traffic far exceeds its trailing mean, with the top IP."""
    minute_s = floor_to(F.unix_seconds("arrived_at"), MINUTE_S).alias("minute_s")
    minute_stats = (
        filter_not_null(traffic, "ip")
        .groupBy("site", minute_s, "ip")
        .count()
        .groupBy("site", "minute_s")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("ips"),
            F.min_by("ip", F.struct(-F.col("count"), "ip")).alias("top_ip"),
            F.max("count").alias("top_ip_events"),
        )
    )
    site_window = Window.partitionBy("site").orderBy("minute_s")
    baseline = site_window.rangeBetween(-SPIKE_BASELINE_MINUTES * MINUTE_S, -1)
    events = F.col("events")
    return (
        minute_stats.withColumn(
            "prior_events", F.zeroifnull(F.sum(events).over(baseline))
        )
        .filter(events >= SPIKE_MIN_EVENTS)
        .filter(events * SPIKE_BASELINE_MINUTES > SPIKE_FACTOR * F.col("prior_events"))
        .withColumn("minute_start", F.timestamp_seconds("minute_s"))
        .select(
            "site",
            "minute_start",
            "events",
            "prior_events",
            "ips",
            "top_ip",
            "top_ip_events",
        )
    )


@job
def clean_site_traffic(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report daily clicks, impressions and bot-free click-through rate per site."""
    entries = read_table(spark, data_dir, "registry_entries")
    return compute_daily_clean_traffic(
        read_site_traffic(spark, data_dir), entries, profile
    )


@job
def arrival_lag_profile(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report event arrival lag per site, since lag lengthens spans and can hide bots."""
    return compute_hourly_lag(read_site_traffic(spark, data_dir), profile)


@job
def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact totals and distinct IP counts by site, day and hour, with all subtotals."""
    return roll_up_traffic(read_site_traffic(spark, data_dir))


@job
def site_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute traffic spikes for each site and show whether one IP or many caused them."""
    return detect_traffic_spikes(read_site_traffic(spark, data_dir))
