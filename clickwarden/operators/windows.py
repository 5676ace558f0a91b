"""Sliding-window statistics per IP.

Events are first aggregated into *tick statistics*, one row per IP and tick, with a map-side
combine. This bounds the number of rows per IP and day regardless of traffic volume.

A window only changes when a tick enters or leaves it. Instead of replicating each row into every
window that contains it, windows are evaluated only at those change points and stored as *spans*:
tick ranges ``from_s``..``to_s`` with identical window contents. Filters are applied to spans, and
only the remaining spans are exploded into ticks, after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.config import Profile
from clickwarden.functions.times import floor_to, tick_after
from clickwarden.operators.ordered import with_block_overlap

# The aggregate function that merges partial results for each statistic.
MERGE_FUNCTIONS = {"cnt": F.sum, "first_s": F.min, "last_s": F.max}

# Window lengths per block of an IP's data, processed by one task: a day with production settings.
WINDOWS_PER_BLOCK = 144

# Number of entries in a report of the most active IPs.
TOP_N = 5


def event_stats_aggs(
    time_col: Column | str = "unix_time_s", prefix: str = ""
) -> list[Column]:
    """Return ``cnt``, ``first_s`` and ``last_s`` aggregates of non-null event times in seconds."""
    return [
        F.count(time_col).alias(f"{prefix}cnt"),
        F.min(time_col).alias(f"{prefix}first_s"),
        F.max(time_col).alias(f"{prefix}last_s"),
    ]


def merge_stats_aggs(where: Column | None = None, prefix: str = "") -> list[Column]:
    """Return aggregates that merge :func:`event_stats_aggs` rows, filtered by ``where`` if set."""
    return [
        merge_fn(name if where is None else F.when(where, F.col(name))).alias(
            prefix + name
        )
        for name, merge_fn in MERGE_FUNCTIONS.items()
    ]


def compute_tick_stats(
    events_df: DataFrame, slide_s: int, clock: str = "arrived_at"
) -> DataFrame:
    """Aggregate events by ``ip`` and ``tick_s``, the first tick after their ``clock`` column."""
    return events_df.groupBy("ip", tick_after(clock, slide_s).alias("tick_s")).agg(
        *event_stats_aggs()
    )


def with_nearby_count(
    stats_df: DataFrame, window_s: int, keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Add ``nearby``, the number of events within one window length of each row.

    This is an upper bound on the count of any window containing the row. It is null near block
    boundaries, where neighbouring rows are in another partition.
    """
    block_s = window_s * WINDOWS_PER_BLOCK
    offset_s = F.pmod("tick_s", F.lit(block_s))
    window_spec = Window.partitionBy(*keys, floor_to(F.col("tick_s"), block_s)).orderBy(
        "tick_s"
    )

    def cumulative_count(frame_end_s: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, frame_end_s)
        return F.zeroifnull(F.sum("cnt").over(frame))

    in_block_interior = offset_s.between(window_s, block_s - window_s)
    nearby_count = cumulative_count(window_s - 1) - cumulative_count(-window_s)
    return stats_df.withColumn("nearby", F.when(in_block_interior, nearby_count))


def may_reach_count(min_count: Column | int) -> Column:
    """Check if a :func:`with_nearby_count` row could be in a window with ``min_count`` events."""
    return F.col("nearby").isNull() | (F.col("nearby") >= min_count)


def prune_tick_stats(
    stats_df: DataFrame, window_s: int, min_count: int, keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Drop tick statistics that cannot be part of any window with ``min_count`` events.

    Windows that reach the threshold stay complete; smaller ones may lose rows. A row is dropped
    if fewer than ``min_count`` events fall within one window length of it. Rows near block
    boundaries are always kept because their neighbours are in another partition.
    """
    return (
        with_nearby_count(stats_df, window_s, keys)
        .filter(may_reach_count(min_count))
        .drop("nearby")
    )


def compute_window_spans(
    stats_df: DataFrame, profile: Profile, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return the non-empty windows per ``ip`` as spans, merging the statistics for each prefix."""
    window_s = profile.window_s
    block_s = profile.window_s * WINDOWS_PER_BLOCK
    merge_fns = {
        prefix + name: merge_fn
        for prefix in prefixes
        for name, merge_fn in MERGE_FUNCTIONS.items()
    }
    entry_tick = F.col("tick_s")
    block_start = F.col("block")
    span_start = F.col("from_s")

    exit_tick = entry_tick + window_s
    change_ticks = F.when(
        entry_tick < block_start, F.array(entry_tick, block_start, exit_tick)
    ).otherwise(F.array(entry_tick, exit_tick))
    change_points_df = (
        with_block_overlap(stats_df, "tick_s", block_s, reach=window_s - 1)
        .repartition("ip", "block")
        .withColumn("from_s", F.explode(change_ticks))
        .withColumns(
            {name: F.when(span_start == entry_tick, F.col(name)) for name in merge_fns}
        )
    )

    window_spec = Window.partitionBy("ip", "block").orderBy("from_s")
    frame = window_spec.rangeBetween(1 - window_s, 0)
    next_change = F.least(F.lead("from_s").over(window_spec), block_start + block_s)
    spans_df = change_points_df.select(
        "ip",
        "block",
        "from_s",
        (next_change - profile.slide_s).alias("to_s"),
        *(
            merge_fn(name).over(frame).alias(name)
            for name, merge_fn in merge_fns.items()
        ),
    )
    return spans_df.filter(
        span_start.between(block_start, F.col("to_s")) & (F.col("cnt") > 0)
    ).drop("block")


def compute_spans_between(
    stats_df: DataFrame, profile: Profile, from_s: int, to_s: int
) -> DataFrame:
    """Compute the spans for the ticks ``from_s``..``to_s``.

    ``stats_df`` may have multiple rows per IP and tick. Rows shared by every window in the range
    are merged first, so a single-tick range reduces to one plain aggregation.
    """
    tick_s = F.col("tick_s")
    in_all_windows = tick_s.between(to_s - profile.window_s + 1, from_s)
    merged_df = (
        stats_df.filter(tick_s.between(from_s - profile.window_s + 1, to_s))
        .groupBy("ip", F.when(in_all_windows, from_s).otherwise(tick_s).alias("tick_s"))
        .agg(*merge_stats_aggs())
    )
    clamped_bounds = {
        "from_s": F.greatest("from_s", F.lit(from_s)),
        "to_s": F.least("to_s", F.lit(to_s)),
    }
    return (
        compute_window_spans(merged_df, profile)
        .withColumns(clamped_bounds)
        .filter(F.col("from_s") <= F.col("to_s"))
    )


def find_spans_with_min_count(
    stats_df: DataFrame, profile: Profile, min_count: int
) -> DataFrame:
    """Return spans with at least ``min_count`` events, pruning low-traffic IPs first."""
    candidates_df = prune_tick_stats(stats_df, profile.window_s, min_count)
    return compute_window_spans(candidates_df, profile).filter(
        F.col("cnt") >= min_count
    )


def explode_spans_to_ticks(spans_df: DataFrame, slide_s: int) -> DataFrame:
    """Explode spans into one row per ``tick_s``."""
    ticks = F.sequence("from_s", "to_s", F.lit(slide_s).cast("long"))
    return spans_df.withColumn("tick_s", F.explode(ticks)).drop("from_s", "to_s")


def get_top_windows_per_tick(
    spans_df: DataFrame, slide_s: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` windows per ``tick_s`` by event count, with their rank as ``place``.

    Ties are broken by ascending ``ip``. Among spans covering the same ticks, only the top N can
    qualify, so ranking those first makes the number of exploded rows independent of the number
    of IPs. Spark applies both rank limits map-side, before the shuffle.
    """

    def keep_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc("cnt"), "ip")
        ranked_df = df.withColumn("place", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("place") <= top_n)

    return keep_top_n(
        explode_spans_to_ticks(keep_top_n(spans_df, "from_s", "to_s"), slide_s),
        "tick_s",
    )
