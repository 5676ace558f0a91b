"""Streaming bot detector: bans IPs over the rate limit and ignores them until the ban expires."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.config import PRODUCTION, Profile, load_profile
from clickwarden.errors import ConcurrentWriteError
from clickwarden.functions.times import HOUR_S, MICROS_PER_SECOND
from clickwarden.operators.decode import parse_messages
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.listing import detect_listings_between
from clickwarden.services.clocks import with_clock
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.services.window_state import ClosedTicks, WindowState
from clickwarden.session import MAX_BROADCAST_ROWS, cached
from clickwarden.sources.offsets import ConsumerGroup
from clickwarden.sources.registry import Registry
from clickwarden.sources.tables import Load

# Retain expired entries this long for lagging detectors that share the registry.
RETIRE_AFTER_S = HOUR_S

Observer = Callable[[ClosedTicks, Load], object]


class _OffsetCommitter:
    """Commits a batch's offsets once the ticks containing its messages have been evaluated.

    Messages in the open tick are held only in the checkpoint. Committing their offsets early would
    skip them if the checkpoint were lost.
    """

    def __init__(self, group: ConsumerGroup) -> None:
        self._group = group
        self._waiting: dict[int, int] = {}

    def __call__(self, batch: DataFrame, ticks: ClosedTicks | None) -> None:
        partitions = filter_not_null(batch, "partition_no").groupBy("partition_no")
        maxima = partitions.agg(
            F.max("msg_offset"), F.max(F.unix_seconds("arrived_at"))
        ).collect()
        end_offsets = {partition: offset + 1 for partition, offset, _ in maxima}
        if ticks is None:
            offsets_to_commit, self._waiting = {}, self._waiting | end_offsets
        elif all(arrived_s < ticks.to_s for *_, arrived_s in maxima):
            offsets_to_commit, self._waiting = self._waiting | end_offsets, {}
        else:
            offsets_to_commit, self._waiting = self._waiting, end_offsets
        if offsets_to_commit:
            self._group.commit_offsets(offsets_to_commit)


class Detector:
    """A bot detector that stores its checkpoint, and by default its registry, in ``folder``.

    Bans are read from the registry on every batch, so bans from other detectors apply too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: str | Profile = PRODUCTION,
        registry_path: str | None = None,
    ) -> None:
        self.checkpoint = f"{folder}/checkpoints/detector"
        self._window = WindowState(spark, self.checkpoint, load_profile(profile))
        self.profile = self._window.profile
        self.registry = Registry(
            spark, registry_path or f"{folder}/registry", self.profile.expiry_s
        )

    def stream(
        self,
        messages: DataFrame,
        clock: DataFrame,
        *,
        observers: Sequence[Observer] = (),
        limits_at: Callable[[int], Profile] | None = None,
        group: ConsumerGroup | None = None,
    ) -> Stream:
        """Build the streaming query, which restores offsets and window state from the checkpoint.

        ``observers`` are called with a batch's closed ticks after its listings are written.
        ``limits_at`` returns the rate limits in effect from a given tick. Message offsets are
        committed for ``group`` as the last step.
        """

        def detect(batch: DataFrame, load_id: Load) -> ClosedTicks | None:
            if ticks := self._window.advance(batch, load_id.number):
                self._list_bots(
                    ticks,
                    limits_at(ticks.from_s) if limits_at else self.profile,
                    load_id,
                )
                for observer in observers:
                    observer(ticks, load_id)
                self._retire_entries(ticks.to_s)
            return ticks

        def detect_and_commit(batch: DataFrame, load_id: Load) -> None:
            with cached(batch):
                commit_offsets(batch, detect(batch, load_id))

        commit_offsets = group and _OffsetCommitter(group)
        offset_cols = ["partition_no", "msg_offset"] if group else []
        events = parse_messages(messages).select(
            "ip", "unix_time_s", "arrived_at", *offset_cols
        )
        batch_handler = detect_and_commit if group else detect
        return batch_stream(with_clock(events, clock), batch_handler, self.checkpoint)

    def entries_for(self, ticks: ClosedTicks) -> DataFrame:
        """Return the registry entries that can affect the windows of the given ticks."""
        return self.registry.all_entries(
            (ticks.from_s - self.profile.window_s) * MICROS_PER_SECOND
        )

    def _list_bots(self, ticks: ClosedTicks, profile: Profile, load_id: Load) -> None:
        """Write new listings, shuffling only rows of the few IPs that could reach ``min_count``."""
        ip_hash = F.xxhash64("ip")
        candidates = (
            ticks.could_reach(profile.min_count)
            .select(ip_hash.alias("digest"))
            .distinct()
        )
        with cached(candidates):
            if not (count := candidates.count()):
                return
            lookup = candidates.hint(
                "broadcast" if count <= MAX_BROADCAST_ROWS else "merge"
            )
            stats, entries = (
                df.join(lookup, ip_hash == F.col("digest"), "left_semi")
                for df in (ticks.stats, self.entries_for(ticks))
            )
            listings = detect_listings_between(
                stats, entries, profile, ticks.from_s, ticks.to_s
            )
            with cached(listings):
                if listings.count():
                    self.registry.insert_listings(
                        listings, load_id, ticks.from_s * MICROS_PER_SECOND
                    )

    def _retire_entries(self, now_s: int) -> None:
        """Retire expired entries to keep the registry small. A later batch retries on conflict."""
        if self.registry.table.current().fragments():
            with suppress(ConcurrentWriteError):
                self.registry.retire(
                    (now_s - self.profile.window_s - RETIRE_AFTER_S) * MICROS_PER_SECOND
                )
