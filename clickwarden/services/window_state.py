"""Sliding window state for a stream, stored as per-tick statistics of recent micro-batches.

Each batch is aggregated to one row per IP and tick, and written to the checkpoint as an immutable
*part*. A part is evicted once its last tick leaves the window. As a result, each tick writes only
new data, windows are plain aggregations over the parts, and the state is independent of the
partition count. Spark's built-in sliding windows would copy each row into all sixty windows.

Ticks are closed by the clock rather than by a watermark. Late events are never dropped: an event
whose tick is closed is counted in the first open tick.
"""

from __future__ import annotations

import dataclasses
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwarden.config import Profile
from clickwarden.functions.times import NEVER, floor_to, tick_after
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.windows import event_stats_aggs
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.tables import create_empty_df

# Stored window state is only valid under the settings it was built with.
FIXED_SETTINGS = ("window_s", "slide_s", "expiry_s")

_STATS_SCHEMA = "ip string, tick_s long, cnt long, first_s long, last_s long"


@dataclass(frozen=True)
class ClosedTicks:
    """The ticks ``from_s``..``to_s`` closed by a batch, and the ``stats`` for their windows.

    Several parts can have a row for the same IP and tick. ``most_rows`` is an upper bound on the
    number of rows per IP in any window.
    """

    from_s: int
    to_s: int
    stats: DataFrame
    most_rows: int

    def could_reach(self, threshold: int) -> DataFrame:
        """Return candidate rows for IPs that may have ``threshold`` events in a window.

        Such a window must have a row with at least ``threshold / most_rows`` events, a predicate
        that can be pushed down to the scan. No IP is missed, but a few may be false positives.
        """
        return self.stats.filter(
            F.col("cnt") >= math.ceil(threshold / max(self.most_rows, 1))
        )


class WindowState:
    """Checkpointed window state. The first run pins the ``FIXED_SETTINGS`` of its ``profile``."""

    def __init__(
        self, spark: SparkSession, checkpoint_path: str, profile: Profile
    ) -> None:
        requested = {name: getattr(profile, name) for name in FIXED_SETTINGS}
        pinned = AtomicFolder(spark, checkpoint_path).pinned(
            "settings.json", lambda: requested
        )
        self.profile = dataclasses.replace(profile, **pinned)
        self._folder = AtomicFolder(spark, f"{checkpoint_path}/window")

    def advance(self, batch_df: DataFrame, batch_id: int) -> ClosedTicks | None:
        """Ingest a batch of event and clock rows, and close the ticks that the clock has reached.

        The resulting state is stored by batch ID, so replaying a batch is idempotent.
        """
        window_s = self.profile.window_s
        slide_s = self.profile.slide_s
        prev_state = {"closed_s": NEVER, "parts": {}}
        if batch_id:
            prev_state = self._folder.read_json(f"{batch_id - 1}.json")
        state = self._folder.pinned(
            f"{batch_id}.json", lambda: self._add(prev_state, batch_df, batch_id)
        )
        for name in {
            f"{batch_id - 2}.json",
            f"part-{batch_id}",
            *prev_state["parts"],
        } - {*state["parts"]}:
            self._folder.discard(name)

        tick_ranges = state["parts"].values()
        from_s = prev_state["closed_s"] + slide_s
        if prev_state["closed_s"] == NEVER:
            from_s = min((first_s for first_s, _ in tick_ranges), default=-NEVER)
        if from_s > state["closed_s"]:
            return None
        total_span_s = sum(
            min(last_s - first_s + slide_s, window_s) for first_s, last_s in tick_ranges
        )
        stats_df = filter_not_null(
            self._read(batch_df.sparkSession, *state["parts"]), "ip"
        )
        return ClosedTicks(
            from_s, state["closed_s"], stats_df, most_rows=total_span_s // slide_s
        )

    def _read(self, spark: SparkSession, *parts: str) -> DataFrame:
        if not parts:
            return create_empty_df(spark, StructType.fromDDL(_STATS_SCHEMA))
        paths = (f"{self._folder.path}/{part}" for part in parts)
        return spark.read.schema(_STATS_SCHEMA).parquet(*paths)

    def _add(self, prev_state: dict, batch_df: DataFrame, batch_id: int) -> dict:
        """Write a batch's part in one pass and return the new state. Clock rows have a null ``ip``."""
        slide_s = self.profile.slide_s
        part_name = f"part-{batch_id}"
        first_open_s = prev_state["closed_s"] + slide_s
        is_event = F.col("ip").isNotNull()
        event_tick = F.greatest(tick_after("arrived_at", slide_s), F.lit(first_open_s))
        tick = F.when(is_event, event_tick).otherwise(
            floor_to(F.unix_seconds("clock_at"), slide_s)
        )
        stats_df = batch_df.groupBy("ip", tick.alias("tick_s")).agg(*event_stats_aggs())
        self._folder.publish(part_name, stats_df.write.parquet)

        event_s, clock_s = (
            F.when(condition, F.col("tick_s")) for condition in (is_event, ~is_event)
        )
        max_clock_s = F.greatest(F.max(clock_s), F.lit(prev_state["closed_s"]))
        part_df = self._read(batch_df.sparkSession, part_name)
        closed_s, *tick_range = part_df.agg(
            max_clock_s, F.min(event_s), F.max(event_s)
        ).first()
        active_parts = {
            part: (first_s, last_s)
            for part, (first_s, last_s) in (
                prev_state["parts"] | {part_name: tick_range}
            ).items()
            if last_s is not None and last_s > first_open_s - self.profile.window_s
        }
        return {"closed_s": closed_s, "parts": active_parts}
