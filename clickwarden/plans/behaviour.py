"""Per-IP behaviour metrics, computed in event time.

These jobs compare neighbouring events of an IP. To handle skew, each first aggregates events to one
row per timestamp and then partitions by time block, so a hot IP is spread over as many tasks as it
has active blocks. Peak rates do this only for hot IPs, and use a single sort for all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION
from clickwarden.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    MILLIS_PER_SECOND,
    floor_to,
)
from clickwarden.functions.wire import EVENT_TYPES, is_click
from clickwarden.operators.bans import Bans
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.impressions import match_clicks_to_impressions
from clickwarden.operators.ordered import (
    exact_quantile,
    with_island,
    with_block_overlap,
    with_running_aggregates,
    drop_block_overlap,
)
from clickwarden.session import (
    bounded_tasks,
    prepare_lookup_table,
    materialize,
    session_settings,
    tasks_by_file_size,
)
from clickwarden.sources.captures import read_table, read_tables

# Inactivity timeout: events further apart than this are treated as unrelated.
SESSION_GAP_S = 600
PEAK_WINDOWS_S = (1, 60, 600)
BURST_EVENTS = 1000
MIN_REACTION_TIME_S = 1

_SITES_PER_BLOCK = 1 << 20
# Sorting this many events for one IP takes tens of megabytes. An IP with more is a hot key.
_EVENTS_PER_BLOCK = 1 << 18
# Window output is already sorted by IP, so it can be aggregated without a hash table.
_SORT_AGGREGATE_OPTIONS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def _count_per_millisecond(site_events: DataFrame) -> DataFrame:
    valid_events = filter_not_null(site_events, "ip", "event_time")
    return valid_events.groupBy("ip", F.unix_millis("event_time").alias("ms")).count()


def _find_fastest_bursts(counts_per_ms: DataFrame) -> DataFrame:
    """Return the shortest time in which each IP sent :data:`BURST_EVENTS` events.

    Events are numbered in time order. The fastest burst ending at a millisecond's last event starts
    in the latest millisecond that begins at or before the burst's first event number. Only the last
    ``BURST_EVENTS`` events of a millisecond can start a burst, which bounds the lookback.
    """
    running_counts = with_running_aggregates(
        counts_per_ms,
        ["ip"],
        "ms",
        [HOUR_S * MILLIS_PER_SECOND],
        sums={"upto": "count"},
    )

    def build_marker(events: Column | int, is_end: bool) -> Column:
        return F.struct(
            (F.col("upto") - events + 1).alias("event_no"), F.lit(is_end).alias("ends")
        )

    markers = F.array(
        build_marker(F.least("count", F.lit(BURST_EVENTS)), False),
        build_marker(BURST_EVENTS, True),
    )
    marker_rows = running_counts.select("ip", "ms", F.inline(markers)).filter(
        F.col("event_no") > 0
    )
    window_spec = Window.partitionBy("ip", "block").orderBy("event_no")
    start_ms = F.max(F.when(~F.col("ends"), F.col("ms"))).over(window_spec)
    blocks = with_block_overlap(
        marker_rows, "event_no", _EVENTS_PER_BLOCK, BURST_EVENTS
    )
    bursts = blocks.withColumn("start_ms", start_ms)
    min_duration = F.min(F.col("ms") - F.col("start_ms")).alias(
        f"fastest_{BURST_EVENTS}_ms"
    )
    return (
        drop_block_overlap(bursts, "event_no")
        .filter("ends")
        .groupBy("ip")
        .agg(min_duration)
    )


def _rolling_count_columns(
    events: Column, window_spec: WindowSpec
) -> dict[str, Column]:
    """Build a rolling sum of ``events`` for each peak window, ending at the row's ``ms``."""

    def cumulative_count(offset_s: int) -> Column:
        frame = window_spec.rangeBetween(
            Window.unboundedPreceding, -offset_s * MILLIS_PER_SECOND
        )
        return F.zeroifnull(F.sum(events).over(frame))

    return {
        f"peak_{s}s": cumulative_count(0) - cumulative_count(s) for s in PEAK_WINDOWS_S
    }


def _compute_peak_rates_in_blocks(site_events: DataFrame) -> DataFrame:
    """Implement :func:`compute_peak_rates` for IPs of any volume, at the cost of four shuffles."""
    counts_per_ms = materialize(_count_per_millisecond(site_events))
    rolling_counts = _rolling_count_columns(
        F.col("count"), Window.partitionBy("ip", "block").orderBy("ms")
    )
    blocks = with_block_overlap(
        counts_per_ms,
        "ms",
        HOUR_S * MILLIS_PER_SECOND,
        max(PEAK_WINDOWS_S) * MILLIS_PER_SECOND,
    )
    peaks = (
        drop_block_overlap(blocks.withColumns(rolling_counts), "ms")
        .groupBy("ip")
        .agg(
            F.sum("count").alias("events"),
            *(F.max(name).alias(name) for name in rolling_counts),
        )
    )
    return peaks.join(_find_fastest_bursts(counts_per_ms), "ip", "left")


def _peak_rates_in_one_sort(timed: DataFrame) -> DataFrame:
    """Implement :func:`compute_peak_rates` with one shuffle, for IPs that each fit in a task."""
    window_spec = Window.partitionBy("ip").orderBy("ms")
    rolling_counts = _rolling_count_columns(F.lit(1), window_spec)
    burst_ms = F.col("ms") - F.lag("ms", BURST_EVENTS - 1).over(window_spec)
    return (
        timed.select("ip", F.unix_millis("event_time").alias("ms"))
        .withColumns(rolling_counts | {"burst_ms": burst_ms})
        .groupBy("ip")
        .agg(
            F.count("*").alias("events"),
            *(F.max(name).alias(name) for name in rolling_counts),
            F.min("burst_ms").alias(f"fastest_{BURST_EVENTS}_ms"),
        )
    )


def compute_peak_rates(site_events: DataFrame) -> DataFrame:
    """Compute each IP's peak event count per sliding window length, and its fastest burst."""
    valid_events = filter_not_null(site_events, "ip", "event_time")
    with tasks_by_file_size(valid_events):
        counts_per_ip = site_events.groupBy("ip").count()
        hot_ips = prepare_lookup_table(
            counts_per_ip.filter(F.col("count") > _EVENTS_PER_BLOCK).select("ip")
        )
        hot_ip_rates = _compute_peak_rates_in_blocks(
            valid_events.join(hot_ips, "ip", "left_semi")
        )
        other_ip_rates = _peak_rates_in_one_sort(
            valid_events.join(hot_ips, "ip", "left_anti")
        )
        with session_settings(valid_events.sparkSession, _SORT_AGGREGATE_OPTIONS):
            return materialize(hot_ip_rates.unionByName(other_ip_rates))


def _compute_gap_stats(site_events: DataFrame) -> DataFrame:
    """Compute the mean, lower median and coefficient of variation of each IP's inter-event gaps.

    Uses a histogram with at most one row per IP for each millisecond of :data:`SESSION_GAP_S`.
    """
    max_gap_ms = SESSION_GAP_S * MILLIS_PER_SECOND
    gap, count = F.col("gap_ms"), F.col("count")
    blocks = with_block_overlap(
        _count_per_millisecond(site_events),
        "ms",
        HOUR_S * MILLIS_PER_SECOND,
        max_gap_ms,
    )
    previous_ms = F.lag("ms").over(Window.partitionBy("ip", "block").orderBy("ms"))
    gaps = F.array(
        F.struct(
            (F.col("ms") - F.col("previous")).alias("gap_ms"), F.lit(1).alias("count")
        ),
        F.struct(F.lit(0).alias("gap_ms"), (count - 1).alias("count")),
    )
    histogram = (
        drop_block_overlap(blocks.withColumn("previous", previous_ms), "ms")
        .select("ip", F.inline(gaps))
        .filter((gap <= max_gap_ms) & (count > 0))
        .groupBy("ip", "gap_ms")
        .agg(F.sum(count).alias("count"))
    )
    running_window = Window.partitionBy("ip").orderBy(gap)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = F.col("mean_gap_ms")
    stddev = F.sqrt(F.sum(count * (gap - mean) * (gap - mean)) / F.sum(count))
    return (
        histogram.withColumns(
            {
                "upto": F.sum(count).over(running_window),
                "total": F.sum(count).over(full_window),
                "mean_gap_ms": F.sum(count * gap).over(full_window)
                / F.sum(count).over(full_window),
            }
        )
        .groupBy("ip", "mean_gap_ms")
        .agg(
            exact_quantile("gap_ms", 500).alias("median_gap_ms"),
            F.try_divide(stddev, mean).alias("gap_cv"),
        )
    )


def build_behaviour_profiles(site_events: DataFrame) -> DataFrame:
    """Compute each IP's click share, URL diversity and inter-event gap statistics."""
    url_events = F.when(F.col("url").isNotNull(), F.col("events"))
    entropy = F.log2(F.sum(url_events)) - F.sum(
        url_events * F.log2(url_events)
    ) / F.sum(url_events)
    traffic_stats = (
        filter_not_null(site_events, "ip", "event_time")
        .groupBy("ip", "url")
        .agg(F.count("*").alias("events"), F.count_if(is_click()).alias("clicks"))
        .groupBy("ip")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("clicks") / F.sum("events")).alias("click_share"),
            F.count("url").alias("urls"),
            F.when(F.count("url") > 1, entropy).otherwise(0.0).alias("url_entropy"),
        )
    )
    return traffic_stats.join(_compute_gap_stats(site_events), "ip", "left")


def sessionize_events(site_events: DataFrame, registry_entries: DataFrame) -> DataFrame:
    """Group each IP's events into sessions and flag the sessions that overlap a ban.

    Events are bucketed into cells as long as the session gap. A session cannot split within a cell,
    so sessions are built by merging cells. A ban also lasts as long as the gap, so it cannot fall
    entirely between two cells of one session.
    """
    gap_us = SESSION_GAP_S * MICROS_PER_SECOND
    event_us = F.unix_micros("event_time")
    per_url = materialize(
        filter_not_null(site_events, "ip", "event_time")
        .groupBy("ip", floor_to(event_us, gap_us).alias("cell"), "url")
        .agg(
            F.min(event_us).alias("first_us"),
            F.max(event_us).alias("last_us"),
            F.count("*").alias("events"),
            F.count_if(is_click()).alias("clicks"),
        )
    )
    cells = per_url.groupBy("ip", "cell").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )
    flagged_cells = Bans(registry_entries, PRODUCTION.expiry_s).mark(
        cells, F.col("first_us"), F.col("last_us")
    )
    session_cells = with_island(
        flagged_cells, ["ip"], "first_us", "last_us", gap_us
    ).drop("first_us", "last_us")
    return (
        per_url.join(session_cells, ["ip", "cell"])
        .groupBy("ip", F.timestamp_micros("island").alias("started_at"))
        .agg(
            F.timestamp_micros(F.max("last_us")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("clicks").alias("clicks"),
            F.count_distinct("url").alias("urls"),
            F.bool_or("banned").alias("banned"),
        )
    )


def count_implausible_clicks(site_events: DataFrame) -> DataFrame:
    """Count clicks with no recent impression and clicks too soon after one, per IP and URL."""
    valid_events = filter_not_null(site_events, "ip", "url", "event_time")
    matched = match_clicks_to_impressions(valid_events, "event_time", SESSION_GAP_S)
    reaction_us = F.col("clicked_us") - F.col("shown_us")

    def sum_clicks_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("clicks")).otherwise(0))

    return (
        matched.groupBy("ip", "url")
        .agg(
            F.sum("clicks").alias("clicks"),
            sum_clicks_if(reaction_us.isNull()).alias("orphan_clicks"),
            sum_clicks_if(reaction_us < MIN_REACTION_TIME_S * MICROS_PER_SECOND).alias(
                "hasty_clicks"
            ),
        )
        .filter(F.col("orphan_clicks") + F.col("hasty_clicks") > 0)
    )


def _index_sites(site_list: DataFrame) -> DataFrame:
    """Assign each distinct ``site`` a zero-based index ``site_no``, ordered by name."""
    sorted_sites = site_list.select("site").distinct().orderBy("site")
    sorted_sites = materialize(
        sorted_sites.withColumn("id", F.monotonically_increasing_id())
    )
    indexed_sites = with_running_aggregates(
        sorted_sites,
        [],
        "id",
        [_SITES_PER_BLOCK],
        sums={"site_no": F.lit(1)},
        inclusive=False,
    )
    return prepare_lookup_table(indexed_sites.select("site", "site_no"))


def _count_transitions(events: DataFrame, states: int) -> DataFrame:
    """Count each IP's transitions from ``origin`` to ``state``, both less than ``states``.

    Time blocks are as long as the session gap, so each needs only the last event of the previous
    block. An event's offset within its block and its state are packed into one integer, ``place``,
    which serves as the sort key and keeps the shuffled rows narrow.
    """
    gap_us = SESSION_GAP_S * MICROS_PER_SECOND
    sort_key = F.col("place")
    previous_key = F.col("previous")
    encoded_events = events.select(
        "ip",
        floor_to(F.col("at"), gap_us).alias("block"),
        (F.pmod("at", F.lit(gap_us)) * states + F.col("state")).alias("place"),
    )
    carryover = encoded_events.groupBy(
        "ip", (F.col("block") + gap_us).alias("block")
    ).agg((F.max(sort_key) - gap_us * states).alias("place"), F.lit(0).alias("count"))
    is_within_gap = (
        floor_to(sort_key, states) - floor_to(previous_key, states) <= gap_us * states
    )

    def build_transition(origin_key: Column, count: Column) -> Column:
        return F.struct(
            F.pmod(origin_key, F.lit(states)).alias("origin"), count.alias("steps")
        )

    transitions = F.array(
        build_transition(previous_key, is_within_gap.cast("long")),
        build_transition(sort_key, F.col("count") - 1),
    )
    return (
        encoded_events.groupBy(encoded_events.columns)
        .count()
        .unionByName(carryover)
        .withColumn(
            "previous",
            F.lag(sort_key).over(Window.partitionBy("ip", "block").orderBy(sort_key)),
        )
        .filter(sort_key >= 0)
        .select(
            "ip", F.pmod(sort_key, F.lit(states)).alias("state"), F.inline(transitions)
        )
        .filter(F.col("steps") > 0)
        .groupBy("ip", "origin", "state")
        .agg(F.sum("steps").alias("steps"))
    )


def score_path_surprisal(site_events: DataFrame, site_list: DataFrame) -> DataFrame:
    """Compute mean surprisal per IP under a Markov chain fitted on distinct IPs per transition."""
    transition_keys = ["origin", "state"]
    num_states = site_list.count() * len(EVENT_TYPES)
    state = F.col("site_no") * len(EVENT_TYPES) + is_click().cast("long")
    events = (
        filter_not_null(site_events, "ip", "event_time")
        .filter(F.col("event_type").isin(*EVENT_TYPES))
        .join(_index_sites(site_list), F.col("url") == F.col("site"))
        .select("ip", F.unix_micros("event_time").alias("at"), state.alias("state"))
    )
    with bounded_tasks(site_events):
        transition_counts = materialize(_count_transitions(events, num_states))
    markov_chain = (
        transition_counts.groupBy(transition_keys)
        .count()
        .withColumn("leaving", F.sum("count").over(Window.partitionBy("origin")))
        .withColumn(
            "bits", F.log2((F.col("leaving") + num_states) / (F.col("count") + 1))
        )
    )
    return (
        transition_counts.join(markov_chain, transition_keys)
        .groupBy("ip")
        .agg(
            F.sum("steps").alias("step_count"),
            (F.sum(F.col("steps") * F.col("bits")) / F.sum("steps")).alias(
                "surprise_bits"
            ),
        )
    )


@job
def ip_peak_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each IP's peak rates, independent of tick boundaries, to help set rate limits."""
    return compute_peak_rates(read_table(spark, data_dir, "site_events"))


@job
def ip_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP using automation signals that the rate test ignores."""
    return build_behaviour_profiles(read_table(spark, data_dir, "site_events"))


@job
def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each IP's events and flag the sessions that overlap a ban."""
    return sessionize_events(
        *read_tables(spark, data_dir, "site_events", "registry_entries")
    )


@job
def clicks_without_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that click without a recent impression, or faster than a human can react."""
    return count_implausible_clicks(read_table(spark, data_dir, "site_events"))


@job
def site_path_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model transitions between sites and score how unlikely each IP's path is."""
    return score_path_surprisal(
        *read_tables(spark, data_dir, "site_events", "site_list")
    )
