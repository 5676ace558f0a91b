"""The registry: a persistent table of listed IP addresses that several detectors can share."""

from __future__ import annotations

import random
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.errors import ConcurrentWriteError
from clickwarden.functions.times import MICROS_PER_SECOND, NEVER, timestamp_literal
from clickwarden.operators.bans import Bans
from clickwarden.operators.spacing import throttle_by_min_gap
from clickwarden.session import materialize
from clickwarden.sources.tables import Load, TableVersion, VersionedTable

ENTRY_COLUMNS = ["ip", "registered_at", "last_seen", "expires_at"]
SCHEMA = (
    "ip string, registered_at timestamp, last_seen timestamp, expires_at timestamp,"
    " origin string, cnt long, last_seen_s long"
)

# Entry origins: imported from another registry, inserted on request, or found by a detector.
STORED = "stored"
INSERTED = "inserted"
DETECTED = "detected"

# The years 1 to 9999 in epoch seconds. Sender timestamps may fall outside this range, so detector
# entries also keep the raw value in ``last_seen_s``.
_TIMESTAMP_RANGE_S = (-62_135_596_800, 253_402_300_799)
_MAX_COMMIT_ATTEMPTS = 200
_MAX_BACKOFF_S = 0.2


def with_expiry(entries_df: DataFrame, expiry_s: int) -> DataFrame:
    """Add ``expires_at``, the exclusive end of an entry's active period."""
    expires_us = F.unix_micros("registered_at") + expiry_s * MICROS_PER_SECOND
    return entries_df.withColumn("expires_at", F.timestamp_micros(expires_us))


def _entry_join_conditions(left_df: DataFrame, right_df: DataFrame) -> list[Column]:
    return [left_df[name].eqNullSafe(right_df[name]) for name in ENTRY_COLUMNS]


class Registry:
    """Stores entries with a TTL of ``expiry_s`` seconds. They are never overwritten or extended.

    Expired entries are archived to ``history`` to keep ``table`` small. Queries read history only
    for times before its high-water mark, the latest archival cutoff.
    """

    def __init__(self, spark: SparkSession, path: str, expiry_s: int) -> None:
        self.table = VersionedTable(spark, f"{path}/entries", SCHEMA)
        self.history = VersionedTable(spark, f"{path}/history", SCHEMA)
        self.expiry_s = expiry_s

    def all_entries(
        self, since_us: int = NEVER, version: TableVersion | None = None
    ) -> DataFrame:
        """Return each committed entry that expires after ``since_us`` once, even if archived."""
        entries_df = self.table.read(version)
        history_version = self.history.current()
        if history_version.mark > since_us:
            history_df = self.history.read(history_version)
            entries_df = history_df.union(
                entries_df.join(
                    history_df, _entry_join_conditions(entries_df, history_df), "anti"
                )
            )
        if since_us == NEVER:
            return entries_df
        return entries_df.filter(F.col("expires_at") > timestamp_literal(since_us))

    def listings(self) -> DataFrame:
        """Return the entries created by detectors, with times in epoch seconds."""
        return (
            self.all_entries()
            .filter(F.col("origin") == DETECTED)
            .select(
                "ip",
                F.unix_seconds("registered_at").alias("registered_s"),
                F.unix_seconds("expires_at").alias("expires_s"),
                "cnt",
                "last_seen_s",
            )
        )

    def import_entries(self, entries_df: DataFrame, load_id: Load) -> None:
        """Import another registry's entries, dropping duplicates but keeping overlapping entries."""
        distinct_df = entries_df.select("ip", "registered_at", "last_seen").distinct()
        self._add(lambda existing_df: distinct_df, STORED, load_id)

    def insert_requests(self, writes_df: DataFrame) -> None:
        """Apply insert requests (``ip``, ``last_seen``, ``written_at``) in chronological order.

        A request is skipped if its IP has an active entry at that time.
        """

        def build_entries(existing_df: DataFrame) -> DataFrame:
            written_us = F.unix_micros("written_at").alias("at")
            requests_df = writes_df.groupBy("ip", written_us).agg(
                F.min("last_seen").alias("last_seen")
            )
            eligible_df = materialize(
                Bans(existing_df, self.expiry_s).suppress(requests_df, F.col("at"))
            )
            accepted_df = throttle_by_min_gap(
                eligible_df, ["ip"], "at", self.expiry_s * MICROS_PER_SECOND
            )
            entries_df = eligible_df.join(accepted_df, ["ip", "at"], "left_semi")
            return entries_df.withColumn("registered_at", F.timestamp_micros("at"))

        earliest_us = writes_df.agg(F.min(F.unix_micros("written_at"))).first()[0]
        if earliest_us is not None:
            self._add(build_entries, INSERTED, None, earliest_us)

    def insert_listings(
        self, listings_df: DataFrame, load_id: Load | None = None, since_us: int = NEVER
    ) -> None:
        """Insert a detector's listings, skipping those whose IP already has an active entry.

        The caller must ensure that no listing is earlier than ``since_us``.
        """
        last_seen_s = F.col("last_seen_s")
        entries_df = listings_df.withColumns(
            {
                "registered_at": F.timestamp_seconds("registered_s"),
                "last_seen": F.timestamp_seconds(
                    F.when(last_seen_s.between(*_TIMESTAMP_RANGE_S), last_seen_s)
                ),
            }
        )

        def drop_already_listed(existing_df: DataFrame) -> DataFrame:
            return Bans(existing_df, self.expiry_s).suppress(
                entries_df, F.unix_micros("registered_at")
            )

        self._add(drop_already_listed, DETECTED, load_id, since_us)

    def retire(self, as_of_us: int) -> None:
        """Archive the entries that have expired by ``as_of_us`` to history, and compact the rest.

        History is written first and skips entries it already has, so an interrupted call is safe
        to retry.
        """
        base_version = self.table.current()
        history_version = self.history.current()
        entries_df = self.table.read(base_version)
        history_df = self.history.read(history_version)
        is_expired = F.col("expires_at") <= timestamp_literal(as_of_us)
        history_df = history_df.filter(
            F.col("expires_at") >= entries_df.agg(F.min("expires_at")).scalar()
        )
        expired_df = entries_df.filter(is_expired).join(
            history_df, _entry_join_conditions(entries_df, history_df), "anti"
        )
        self.history.append(
            expired_df.hint("rebalance"), base=history_version, mark=as_of_us
        )
        self.table.replace(
            entries_df.filter(~is_expired).hint("rebalance"), base=base_version
        )

    def _add(
        self,
        build_entries: Callable[[DataFrame], DataFrame],
        origin: str,
        load_id: Load | None,
        since_us: int = NEVER,
    ) -> None:
        """Append ``build_entries(existing_df)``, recomputing and retrying on write conflicts."""
        for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
            base_version = self.table.current()
            existing_df = self.all_entries(since_us, base_version)
            new_df = with_expiry(build_entries(existing_df), self.expiry_s)
            new_df = new_df.withColumn("origin", F.lit(origin))
            try:
                return self.table.append(
                    new_df.unionByName(existing_df.limit(0), allowMissingColumns=True),
                    load_id,
                    base_version,
                )
            except ConcurrentWriteError:
                if not attempts_left:
                    raise
                time.sleep(random.uniform(0, _MAX_BACKOFF_S))
