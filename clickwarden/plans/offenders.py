"""Listing history and traffic evidence per IP, used for extended bans and appeals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.bits import bit_at
from clickwarden.functions.limits import over_limit, span_s
from clickwarden.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_to,
    int_div,
    to_utc_date,
)
from clickwarden.operators.bans import aggregate_entries_by_bucket
from clickwarden.operators.bloom import make_bloom_prefilter
from clickwarden.operators.events import filter_countable_events, filter_not_null
from clickwarden.operators.ordered import with_island
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.operators.windows import event_stats_aggs, merge_stats_aggs
from clickwarden.session import materialize
from clickwarden.sources.captures import read_table, read_tables

# Maximum gap between an expiry and the next listing for both to count as one streak.
STREAK_GRACE_S = MINUTE_S

# Each cell takes one bit of a 64-bit mask.
_CELLS_PER_BUCKET = 60


def summarize_repeat_offenders(entries: DataFrame, profile: Profile) -> DataFrame:
    """Summarize the listing history of each IP that was listed at least twice."""
    expiry_us = profile.expiry_s * MICROS_PER_SECOND
    first_us = F.col("first_us")
    last_us = F.col("last_us")
    buckets = aggregate_entries_by_bucket(
        entries.select("ip", "registered_at").distinct(), profile.expiry_s
    )
    next_first_us = F.lead(first_us).over(Window.partitionBy("ip").orderBy(first_us))
    return (
        with_island(
            buckets,
            ["ip"],
            "first_us",
            "last_us",
            expiry_us + STREAK_GRACE_S * MICROS_PER_SECOND,
        )
        .withColumn("banned_us", F.least(last_us + expiry_us, next_first_us) - first_us)
        .withColumn("streak", F.sum("entries").over(Window.partitionBy("ip", "island")))
        .groupBy("ip")
        .agg(
            F.sum("entries").alias("listings"),
            F.timestamp_micros(F.min(first_us)).alias("first_at"),
            F.timestamp_micros(F.max(last_us)).alias("last_at"),
            F.count_distinct(to_utc_date(F.timestamp_micros(first_us))).alias(
                "listed_days"
            ),
            int_div(F.sum("banned_us"), MICROS_PER_SECOND).alias("banned_s"),
            F.max("streak").alias("longest_streak"),
        )
        .filter(F.col("listings") >= 2)
    )


def _find_url_count_changes(traffic: DataFrame, window_us: int) -> DataFrame:
    """Return deltas to the sliding window's distinct URL count, by IP, bucket and phase.

    A URL is counted from the start of the bucket until its last event from the previous bucket
    leaves the window, and again once its first event from the current bucket enters. These two
    intervals may merge into one.
    """
    phase = F.col("phase")
    is_earlier = F.col("earlier")
    exit_phase = F.col("leaves")
    entry_phase = F.col("enters")

    def make_delta(at_phase: Column, delta: int) -> Column:
        return F.struct(
            at_phase.cast("long").alias("phase"), F.lit(delta).alias("url_change")
        )

    deltas = F.array(
        make_delta(F.lit(0), 1),
        make_delta(exit_phase, -1),
        make_delta(F.greatest(exit_phase, entry_phase), 1),
    )
    return (
        filter_not_null(traffic, "url")
        .groupBy("ip", "bucket", "url")
        .agg(
            F.max(F.when(is_earlier, phase + 1).otherwise(0)).alias("leaves"),
            F.min(F.when(is_earlier, window_us).otherwise(phase + 1)).alias("enters"),
        )
        .select("ip", "bucket", F.inline(deltas))
    )


def _aggregate_traffic_near_probes(
    probes: DataFrame, events: DataFrame, window_us: int
) -> DataFrame:
    """Aggregate events by phase and URL for each probed bucket and the previous (``earlier``) one.

    Most events are not near any probe, so a Bloom filter drops them in the scan stage.

    Buckets are divided into fixed-size cells, and exact phases only matter in cells split by a
    probe. Other events are floored to the start of their cell and combined before the shuffle.
    """
    phase = F.col("phase")
    is_earlier = F.col("earlier")
    arrived_us = F.unix_micros("arrived_at")
    cell_size_us = math.ceil(window_us / _CELLS_PER_BUCKET)
    cell_bit = bit_at(int_div(phase, cell_size_us))
    probe_buckets = probes.groupBy("ip", "bucket").agg(
        F.bit_or(F.when(phase % cell_size_us != 0, cell_bit)).alias("cut_cells")
    )
    is_split_cell = F.col("cut_cells").bitwiseAND(cell_bit) != 0
    key_hash = F.xxhash64("ip", "bucket").alias("digest")
    matched_events = (
        events.withColumn("earlier", F.explode(F.lit([False, True])))
        .withColumn(
            "bucket",
            floor_to(arrived_us, window_us) + is_earlier.cast("long") * window_us,
        )
        .select("*", key_hash)
        .transform(make_bloom_prefilter(probes.select(key_hash), "digest"))
        .withColumn("phase", F.pmod(arrived_us, F.lit(window_us)))
        .join(reset_output_partitioning(probe_buckets), ["ip", "bucket"])
        .withColumn(
            "phase",
            F.when(is_split_cell, phase).otherwise(floor_to(phase, cell_size_us)),
        )
    )
    keys = ["ip", "bucket", "phase", "earlier", "url"]
    return (
        reset_output_partitioning(matched_events.select(*keys, "unix_time_s"))
        .groupBy(keys)
        .agg(*event_stats_aggs())
    )


def compute_listing_evidence(
    entries: DataFrame, events: DataFrame, profile: Profile
) -> DataFrame:
    """Compute each listed IP's traffic statistics for the window preceding each registration.

    A range join would pair a hot IP's events with all of its entries. Instead, time is split into
    window-sized buckets, and a timestamp's offset within its bucket is its *phase*. An entry's
    window then covers the previous bucket from that phase onward, plus its own bucket up to that
    phase. This reduces to two running aggregates over one row per IP, bucket and phase.
    """
    window_us = profile.window_s * MICROS_PER_SECOND
    registered_us = F.unix_micros("registered_at")
    probes = entries.select(
        "ip",
        floor_to(registered_us, window_us).alias("bucket"),
        F.pmod(registered_us, F.lit(window_us)).alias("phase"),
        "registered_at",
    )
    traffic = materialize(_aggregate_traffic_near_probes(probes, events, window_us))
    is_earlier = F.col("earlier")
    phase_stats = (
        traffic.unionByName(probes, allowMissingColumns=True)
        .unionByName(
            _find_url_count_changes(traffic, window_us), allowMissingColumns=True
        )
        .groupBy("ip", "bucket", "phase")
        .agg(
            *merge_stats_aggs(where=is_earlier, prefix="earlier_"),
            *merge_stats_aggs(where=~is_earlier, prefix="own_"),
            F.sum("url_change").alias("url_change"),
            F.max("registered_at").alias("registered_at"),
        )
    )

    bucket_window = Window.partitionBy("ip", "bucket")
    unbounded = Window.unboundedPreceding
    before_phase = bucket_window.orderBy("phase").rowsBetween(unbounded, -1)
    through_phase = bucket_window.orderBy("phase").rowsBetween(unbounded, 0)
    from_phase = bucket_window.orderBy(F.desc("phase")).rowsBetween(unbounded, 0)
    window_stats = phase_stats.withColumns(
        {
            "cnt": F.zeroifnull(F.sum("earlier_cnt").over(from_phase))
            + F.zeroifnull(F.sum("own_cnt").over(before_phase)),
            "first_s": F.least(
                F.min("earlier_first_s").over(from_phase),
                F.min("own_first_s").over(before_phase),
            ),
            "last_s": F.greatest(
                F.max("earlier_last_s").over(from_phase),
                F.max("own_last_s").over(before_phase),
            ),
            "urls": F.zeroifnull(F.sum("url_change").over(through_phase)),
        }
    )
    return filter_not_null(window_stats, "registered_at").select(
        "ip",
        "registered_at",
        "cnt",
        "urls",
        span_s().alias("span_s"),
        over_limit(profile).alias("supported"),
    )


@job
def repeat_offenders(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Find repeatedly listed IPs, which are candidates for a longer ban."""
    return summarize_repeat_offenders(
        read_table(spark, data_dir, "registry_entries"), profile
    )


@job
def registry_evidence(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report the traffic preceding each registry entry and whether it justifies the listing."""
    entries, events = read_tables(spark, data_dir, "registry_entries", "site_events")
    return compute_listing_evidence(entries, filter_countable_events(events), profile)
