"""Per-key throttling that enforces a minimum gap between accepted requests or resends.

A key's first timestamp is accepted, then the first one at least ``gap`` later, and so on.
Rejected timestamps do not extend the cooldown, so each decision depends on the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.operators.ordered import with_running_aggregates
from clickwarden.session import prepare_lookup_table, materialize

# Keys with more rows than this are never collected into an array.
MAX_FOLDED_ROWS = 50_000

# Each append copies the accumulator array, so timestamps are folded in chunks of this size.
_LOT_ROWS = 256


def throttle_by_min_gap(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    gap: int,
    max_folded_rows: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Return the accepted timestamps as distinct rows of ``keys`` and the integer ``axis``.

    Rows are counted per key first. Regular keys are folded as arrays, while hot keys stay
    distributed and are resolved by pointer doubling. Null keys are treated as equal.
    """
    timestamps_df = df.select(F.struct(*keys).alias("key"), F.col(axis).alias("at"))
    key_hash = F.xxhash64("key").alias("digest")
    hot_keys_df = (
        timestamps_df.groupBy(key_hash)
        .agg(F.count("*").alias("size"), (F.max("at") - F.min("at")).alias("extent"))
        .filter(F.col("size") > max_folded_rows)
    )
    max_time_range = hot_keys_df.agg(F.max("extent")).first()[0]
    if max_time_range is None:
        accepted_df = _throttle_by_fold(timestamps_df, gap)
    else:
        hot_keys_df = prepare_lookup_table(hot_keys_df.select("digest"))
        regular_df, skewed_df = (
            timestamps_df.select("*", key_hash)
            .join(hot_keys_df, "digest", join_type)
            .drop("digest")
            for join_type in ("left_anti", "left_semi")
        )
        accepted_df = _throttle_by_fold(regular_df, gap).unionByName(
            _throttle_by_pointer_doubling(skewed_df, gap, max_time_range // gap)
        )
    return accepted_df.select("key.*", F.col("at").alias(axis))


def _throttle_by_fold(timestamps_df: DataFrame, gap: int) -> DataFrame:
    def append_if_allowed(acc: Column, timestamp: Column) -> Column:
        is_throttled = timestamp < F.element_at(acc, -1) + gap
        return F.when(is_throttled, acc).otherwise(F.concat(acc, F.array(timestamp)))

    def fold_chunk(acc: Column, start: Column) -> Column:
        chunk_result = F.aggregate(
            F.slice("all", start, _LOT_ROWS), F.slice(acc, -1, 1), append_if_allowed
        )
        return F.concat(acc, F.slice(chunk_result, 2, _LOT_ROWS))

    collected_df = timestamps_df.groupBy("key").agg(
        F.sort_array(F.collect_set("at")).alias("all")
    )
    chunk_starts = F.sequence(F.lit(1), F.size("all"), F.lit(_LOT_ROWS))
    accepted_timestamps = F.aggregate(chunk_starts, F.slice("all", 1, 1), fold_chunk)
    return collected_df.select("key", F.explode(accepted_timestamps).alias("at"))


def _find_successors(timestamps_df: DataFrame, gap: int) -> DataFrame:
    """Pair each timestamp with ``then``, its key's first timestamp at least ``gap`` later.

    Timestamps without a successor are dropped. Negating time turns this forward as-of lookup
    into a running maximum.
    """
    candidates_df = timestamps_df.select(
        "key", (-F.col("at")).alias("back"), (-F.col("at")).alias("offer")
    )
    probes_df = timestamps_df.select("key", (-F.col("at") - gap).alias("back"), "at")
    combined_df = candidates_df.unionByName(probes_df, allowMissingColumns=True)
    matched_df = with_running_aggregates(
        combined_df, ["key"], "back", [gap], maxima={"nearest": "offer"}
    )
    return matched_df.select("key", "at", (-F.col("nearest")).alias("then")).dropna()


def _throttle_by_pointer_doubling(
    timestamps_df: DataFrame, gap: int, max_hops: int
) -> DataFrame:
    """Traverse each key's successor chain, doubling the jump length on every iteration."""
    timestamps_df = materialize(timestamps_df.distinct())
    accepted_df = timestamps_df.groupBy("key").agg(F.min("at").alias("at"))
    jumps_df = _find_successors(timestamps_df, gap)
    for _ in range(max_hops.bit_length()):
        jumps_df = materialize(jumps_df)
        reachable_df = jumps_df.join(accepted_df, ["key", "at"], "left_semi").select(
            "key", "then"
        )
        accepted_df = materialize(accepted_df.union(reachable_df))
        next_jumps_df = jumps_df.toDF("key", "then", "beyond")
        jumps_df = jumps_df.join(next_jumps_df, ["key", "then"]).select(
            "key", "at", "beyond"
        )
        jumps_df = jumps_df.withColumnRenamed("beyond", "then")
    return accepted_df
