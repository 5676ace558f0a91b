"""Stateful detection: list an IP, ignore its events until the listing expires, then detect again.

Whether a tick is counted depends on earlier listings, so this step is sequential per IP. Spark
handles the rest: aggregating events into tick statistics, pruning low-traffic periods, and
partitioning and sorting the remainder. The streaming job runs the same step on its recent ticks.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from clickwarden.config import Profile
from clickwarden.functions.times import NEVER, ceil_to, tick_at_or_after
from clickwarden.operators.windows import (
    MERGE_FUNCTIONS,
    may_reach_count,
    merge_stats_aggs,
    with_nearby_count,
)

LISTING_COLUMNS = ["ip", "registered_s", "expires_s", "cnt", "last_seen_s"]


class Step(NamedTuple):
    """Input for one IP and tick: event statistics, a ban until ``banned_until_s``, or both."""

    tick_s: int
    cnt: int
    first_s: int
    last_s: int
    banned_until_s: int


# Sentinel marking the end of an IP's input. It is later than any real tick.
_EMPTY_TICK_INPUT = Step(1 - NEVER, 0, 0, 0, NEVER)


class Listing(NamedTuple):
    """A listing, with the count, last event time and first tick of the triggering window."""

    registered_s: int
    expires_s: int
    cnt: int
    last_seen_s: int
    oldest_tick_s: int


class _SlidingWindow:
    """A sliding window of tick inputs. Two monotonic deques track the min and max event time."""

    def __init__(self) -> None:
        self.cnt = 0
        self.steps: deque[Step] = deque()
        self.earliest: deque[Step] = deque()
        self.latest: deque[Step] = deque()

    def add(self, tick_input: Step) -> None:
        while self.earliest and self.earliest[-1].first_s >= tick_input.first_s:
            self.earliest.pop()
        while self.latest and self.latest[-1].last_s <= tick_input.last_s:
            self.latest.pop()
        for queue in (self.steps, self.earliest, self.latest):
            queue.append(tick_input)
        self.cnt += tick_input.cnt

    def drop_oldest(self) -> None:
        oldest = self.steps[0]
        for queue in (self.steps, self.earliest, self.latest):
            if queue[0] is oldest:
                queue.popleft()
        self.cnt -= oldest.cnt


def generate_ip_listings(
    tick_inputs: Iterator[Step],
    profile: Profile,
    from_s: int = NEVER,
    to_s: int = -NEVER,
) -> Iterator[Listing]:
    """Yield one IP's listings for the ticks ``from_s``..``to_s``.

    Inputs must be sorted by tick, and at most one window of them is held in memory. Inputs before
    ``from_s`` only rebuild the window state. A ban lasts longer than a window, so the window can
    be cleared as soon as a ban starts.
    """
    window, banned_until_s = _SlidingWindow(), NEVER
    tick_input = next(tick_inputs, _EMPTY_TICK_INPUT)
    next_change_s = tick_input.tick_s
    next_eviction_s = _EMPTY_TICK_INPUT.tick_s

    while (tick_s := next_change_s) <= to_s:
        if next_eviction_s == tick_s:
            window.drop_oldest()
        if tick_input.tick_s == tick_s:
            banned_until_s = max(banned_until_s, tick_input.banned_until_s)
            if tick_input.cnt and banned_until_s <= tick_s:
                window.add(tick_input)
            tick_input = next(tick_inputs, _EMPTY_TICK_INPUT)
        if window.cnt and tick_s < banned_until_s:
            window = _SlidingWindow()
        next_eviction_s = (
            window.steps[0].tick_s + profile.window_s
            if window.cnt
            else _EMPTY_TICK_INPUT.tick_s
        )
        next_change_s = min(next_eviction_s, tick_input.tick_s)
        registered_s = max(tick_s, from_s)
        if window.cnt < profile.min_count or registered_s >= next_change_s:
            continue

        first_s = window.earliest[0].first_s
        last_s = window.latest[0].last_s
        if profile.is_over_limit(window.cnt, last_s - first_s):
            banned_until_s = registered_s + profile.expiry_s
            yield Listing(
                registered_s, banned_until_s, window.cnt, last_s, window.steps[0].tick_s
            )
            window = _SlidingWindow()
            next_change_s = tick_input.tick_s
            next_eviction_s = _EMPTY_TICK_INPUT.tick_s


def _group_tick_inputs_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[Step]]]:
    """Lazily yield each key with its tick inputs. Batches must be sorted by ``keys`` and tick."""

    def iter_rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
        return zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
        )

    keyed_inputs = chain.from_iterable(
        zip(iter_rows(batch, keys), map(Step._make, iter_rows(batch, Step._fields)))
        for batch in batches
    )
    for key, group in groupby(keyed_inputs, itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _walk(
    inputs_df: DataFrame,
    keys: Sequence[str],
    detect_fn: Callable[[tuple, Iterator[Step]], Iterator[Listing]],
) -> DataFrame:
    """Merge and sort each key's inputs by tick, apply ``detect_fn`` and return keyed listings."""
    merged_df = (
        inputs_df.repartition(*keys)
        .groupBy(*keys, "tick_s")
        .agg(*merge_stats_aggs(), F.max("banned_until_s").alias("banned_until_s"))
        .fillna(0, list(MERGE_FUNCTIONS))
        .sortWithinPartitions(*keys, "tick_s")
    )
    listing_fields = (StructField(name, LongType()) for name in Listing._fields)
    schema = StructType([*inputs_df.select(*keys).schema, *listing_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = _group_tick_inputs_by_key(batches, keys)
        listing_rows = (
            key + listing
            for key, inputs in groups
            for listing in detect_fn(key, inputs)
        )
        for rows in batched(listing_rows, 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return merged_df.mapInArrow(process_partition, schema)


def detect_listings_between(
    stats_df: DataFrame, entries_df: DataFrame, profile: Profile, from_s: int, to_s: int
) -> DataFrame:
    """Detect listings for the ticks ``from_s``..``to_s``, given the existing registry entries.

    ``stats_df`` must include one window of lookback and may have multiple rows per IP and tick.
    """
    bans_df = entries_df.select(
        "ip",
        tick_at_or_after(F.unix_micros("registered_at"), profile.slide_s).alias(
            "tick_s"
        ),
        tick_at_or_after(F.unix_micros("expires_at"), profile.slide_s).alias(
            "banned_until_s"
        ),
    )
    inputs_df = stats_df.withColumn("banned_until_s", F.lit(NEVER))
    inputs_df = inputs_df.unionByName(bans_df, allowMissingColumns=True)
    return _walk(
        inputs_df,
        ["ip"],
        lambda _, inputs: generate_ip_listings(inputs, profile, from_s, to_s),
    )


def get_common_slide_s(profiles: Sequence[Profile]) -> int:
    """Return the largest slide interval whose ticks include those of every profile."""
    return math.gcd(*(profile.slide_s for profile in profiles))


def detect_listings(
    stats_df: DataFrame, profiles: Sequence[Profile], keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Detect listings per profile from tick statistics at the :func:`get_common_slide_s` interval.

    Returns ``profile_name``, the keys, the listing columns and ``oldest_tick_s``, the first
    non-empty tick of the triggering window. A row is replicated only for profiles whose
    ``min_count`` the events around it could reach.
    """
    profiles_by_name = {profile.name: profile for profile in profiles}
    profile_structs = (
        F.struct(
            F.lit(p.name).alias("profile_name"),
            F.lit(p.slide_s).cast("long").alias("slide_s"),
            F.lit(p.min_count).cast("long").alias("min_count"),
        )
        for p in profiles_by_name.values()
    )
    inputs_df = (
        with_nearby_count(stats_df, max(p.window_s for p in profiles), keys)
        .where(may_reach_count(min(p.min_count for p in profiles)))
        .select("*", F.inline(F.array(*profile_structs)))
        .where(may_reach_count(F.col("min_count")))
        .withColumn("tick_s", ceil_to(F.col("tick_s"), F.col("slide_s")))
        .withColumn("banned_until_s", F.lit(NEVER))
    )
    return _walk(
        inputs_df,
        ["profile_name", *keys],
        lambda key, inputs: generate_ip_listings(inputs, profiles_by_name[key[0]]),
    )
