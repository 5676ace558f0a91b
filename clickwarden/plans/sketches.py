"""Approximate aggregations that use small, mergeable sketches to avoid shuffling IPs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.times import (
    DAY_S,
    HOUR_S,
    ceil_to,
    epoch_seconds_to_date,
    floor_to,
    int_div,
    period_start,
    tick_after,
)
from clickwarden.operators.events import filter_countable_events, filter_not_null
from clickwarden.operators.ordered import exact_quantile
from clickwarden.operators.pairs import generate_group_pairs
from clickwarden.operators.windows import compute_window_spans
from clickwarden.plans.sites import grain_and_period_columns, read_site_traffic
from clickwarden.plans.windows import read_tick_stats
from clickwarden.session import get_job_folder, materialize
from clickwarden.sources.captures import read_table
from clickwarden.sources.tables import VersionedTable

# Sketches with 2**14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# With this many counters, the error in an IP's count is under 0.2% of all rows, so a 0.75%
# threshold includes every IP with a share of at least 1% and none below 0.5%.
HEAVY_HITTER_COUNTERS = 2048
HEAVY_HITTER_MIN_SHARE = 0.0075

WINDOW_QUANTILES_PER_MILLE = (500, 900, 990, 999)
VISITOR_SKETCH_SCHEMA = "site string, hour timestamp, events long, sketch binary"


def _ip_sketch_key() -> Column:
    """Hash the IP for use in sketches, which would otherwise skip empty strings."""
    return F.xxhash64("ip")


def _visitor_sketch_aggs() -> list[Column]:
    return [
        F.count("*").alias("events"),
        F.hll_sketch_agg(_ip_sketch_key(), HLL_LG_CONFIG_K).alias("sketch"),
    ]


def build_hourly_visitor_sketches(traffic: DataFrame) -> DataFrame:
    """Build an event count and a HyperLogLog sketch of IPs (at most 16 KB) per site and hour."""
    return (
        filter_not_null(traffic, "ip")
        .groupBy("site", period_start("arrived_at", HOUR_S).alias("hour"))
        .agg(*_visitor_sketch_aggs())
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate each site's hourly, daily and overall distinct IPs."""
    return (
        sketches.withColumn("day", period_start("hour", DAY_S))
        .groupingSets(
            [["site", "hour"], ["site", "day"], ["site"]], "site", "hour", "day"
        )
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ips_estimate"),
        )
        .select("site", *grain_and_period_columns(), "events", "ips_estimate")
    )


def estimate_window_cardinality(events: DataFrame, profile: Profile) -> DataFrame:
    """Count events and estimate distinct IPs in the sliding window at each tick.

    With buckets of one window length, each window is a suffix of one bucket plus a prefix of the
    next. Two running unions compute all prefixes and suffixes, which avoids merging each tick
    into every window. A full bucket counts only as a prefix.
    """
    window_s = profile.window_s
    slide_s = profile.slide_s
    tick_s, bucket = F.col("tick_s"), F.col("bucket")
    tick_sketches = materialize(
        events.groupBy(tick_after("arrived_at", slide_s).alias("tick_s")).agg(
            *_visitor_sketch_aggs()
        )
    )
    tick_grid = (
        tick_sketches.select(floor_to(tick_s, window_s).alias("bucket"))
        .distinct()
        .withColumn(
            "tick_s",
            F.explode(F.sequence(bucket, bucket + window_s - 1, F.lit(slide_s))),
        )
    )

    def accumulate(order: Column, window_end: Column) -> Column:
        frame = (
            Window.partitionBy(bucket)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.struct(
            window_end.alias("tick_s"),
            F.sum("events").over(frame).alias("events"),
            F.hll_union_agg("sketch").over(frame).alias("sketch"),
        )

    prefix = accumulate(tick_s.asc(), tick_s)
    suffix = accumulate(tick_s.desc(), tick_s + window_s - slide_s)
    return (
        tick_grid.join(tick_sketches, "tick_s", "left")
        .select(F.array(prefix, F.when(tick_s > bucket, suffix)).alias("parts"))
        .select(F.inline("parts"))
        .filter(F.col("events") > 0)
        .groupBy("tick_s")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ips_estimate"),
        )
    )


def find_heavy_hitters(site_events: DataFrame) -> DataFrame:
    """Find the IPs that account for roughly 1% or more of an hour's events."""
    top_ips = F.call_function(
        "approx_top_k",
        F.col("ip"),
        F.lit(HEAVY_HITTER_COUNTERS),
        F.lit(HEAVY_HITTER_COUNTERS),
    )
    return (
        filter_not_null(site_events, "ip")
        .groupBy(period_start("arrived_at", HOUR_S).alias("hour_start"))
        .agg(F.count("*").alias("hour_events"), top_ips.alias("frequent"))
        .select(
            "hour_start",
            "hour_events",
            F.inline("frequent").alias("ip", "events_estimate"),
        )
        .filter(
            F.col("events_estimate") >= HEAVY_HITTER_MIN_SHARE * F.col("hour_events")
        )
        .select("hour_start", "ip", "hour_events", "events_estimate")
    )


def compute_daily_window_quantiles(spans: DataFrame, slide_s: int) -> DataFrame:
    """Compute quantiles of window event counts per UTC day.

    Uses a histogram that weights each span by its number of ticks. The histogram is exact but
    still small, because n events can produce only about sqrt(n) distinct counts.
    """
    day_s = F.col("day_s")
    first_s = F.greatest("from_s", ceil_to(day_s, slide_s))
    last_s = F.least("to_s", day_s + DAY_S - 1)
    days = F.sequence(floor_to(F.col("from_s"), DAY_S), "to_s", F.lit(DAY_S))
    histogram = (
        spans.withColumn("day_s", F.explode(days))
        .groupBy(epoch_seconds_to_date(day_s).alias("tick_day"), "cnt")
        .agg(F.sum(int_div(last_s - first_s + slide_s, slide_s)).alias("windows"))
    )
    day_window = Window.partitionBy("tick_day")
    return (
        histogram.withColumn("upto", F.sum("windows").over(day_window.orderBy("cnt")))
        .withColumn("total", F.sum("windows").over(day_window))
        .withColumn("per_mille", F.explode(F.lit(list(WINDOW_QUANTILES_PER_MILLE))))
        .groupBy("tick_day", "per_mille", F.col("total").alias("window_count"))
        .agg(exact_quantile("cnt", F.col("per_mille")).alias("cnt_estimate"))
    )


def estimate_audience_overlaps(traffic: DataFrame) -> DataFrame:
    """Estimate IP union and intersection sizes for each site pair from per-site theta sketches."""
    site_sketches = materialize(
        filter_not_null(traffic, "ip")
        .groupBy("site")
        .agg(F.theta_sketch_agg(_ip_sketch_key(), HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("network", F.lit(0))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        generate_group_pairs(site_sketches, "network", "site", lot_size=8)
        .filter(F.col("a.site") != F.col("b.site"))
        .select(
            F.col("a.site").alias("site_a"),
            F.col("b.site").alias("site_b"),
            union_size.alias("union_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )
    )


@job
def approx_site_visitors(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Estimate each site's distinct IPs by hour, by day and overall.

    Writes ``visitor_sketches``, and derives every estimate from that table alone.
    """
    path = f"{get_job_folder(spark, out)}/visitor_sketches"
    sketch_table = VersionedTable(spark, path, VISITOR_SKETCH_SCHEMA)
    sketch_table.replace(
        build_hourly_visitor_sketches(read_site_traffic(spark, data_dir))
    )
    return estimate_visitors(sketch_table.read())


@job
def approx_tracked_ips(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Estimate the distinct IPs in the detector's window at each tick, to size its state."""
    return estimate_window_cardinality(
        filter_countable_events(read_table(spark, data_dir, "site_events")), profile
    )


@job
def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy hitters without keeping a counter for every IP."""
    return find_heavy_hitters(read_table(spark, data_dir, "site_events"))


@job
def approx_window_quantiles(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Report daily quantiles of window event counts to show headroom under the count threshold."""
    spans = compute_window_spans(
        read_tick_stats(spark, data_dir, profile.slide_s), profile
    )
    return compute_daily_window_quantiles(spans, profile.slide_s)


@job
def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IP overlap between sites to show which would benefit from a shared deny list."""
    return estimate_audience_overlaps(read_site_traffic(spark, data_dir))
