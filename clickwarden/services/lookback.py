"""Streaming deduplication and click matching over a ten-minute lookback window.

Spark's built-in operators are not suitable: ``dropDuplicatesWithinWatermark`` evicts state at batch
boundaries rather than at the exact expiry time, and a stream-stream join pairs each click with
every impression. These streams instead keep the few rows still needed in a state table and run the
batch operators over that state plus each micro-batch, which also avoids skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import MICROS_PER_SECOND, timestamp_literal
from clickwarden.functions.wire import EVENT_TYPES, is_impression
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.impressions import match_clicks_to_impressions
from clickwarden.operators.salting import replicate_rows
from clickwarden.operators.spacing import throttle_by_min_gap
from clickwarden.services.clocks import split_clock, with_clock
from clickwarden.services.feeds import open_feed
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.session import get_job_folder, prepare_lookup_table, materialize
from clickwarden.sources.captures import SCHEMAS
from clickwarden.sources.tables import Load, VersionedTable

LOOKBACK_S = 600
EVENT_KEY_COLUMNS = ["ip", "event_type", "event_time", "url"]


def _lookback_cutoff(events: DataFrame, now_us: int) -> Column:
    """Return the earliest time that future rows can look back to.

    Bounded by the latest arrival, because the clock runs far ahead of the data during a backlog.
    """
    max_arrived_us = events.agg(F.max(F.unix_micros("arrived_at"))).scalar()
    return F.timestamp_micros(
        F.least(max_arrived_us, F.lit(now_us)) - LOOKBACK_S * MICROS_PER_SECOND
    )


def deduplicate_events(events: DataFrame, prior_events: DataFrame) -> DataFrame:
    """Drop events that arrive less than :data:`LOOKBACK_S` after an identical retained event.

    Nearly all events are unique. Counting key hashes identifies those, so only the remaining
    candidates are compared on the full key.
    """
    lookback_us = LOOKBACK_S * MICROS_PER_SECOND
    arrived_us = F.unix_micros("arrived_at")
    key_hash = F.xxhash64(*EVENT_KEY_COLUMNS)
    event_key = F.struct(*EVENT_KEY_COLUMNS)
    hash_counts = (
        events.unionByName(prior_events).groupBy(key_hash.alias("digest")).count()
    )
    duplicate_hashes = prepare_lookup_table(
        hash_counts.filter(F.col("count") > 1).select("digest")
    )
    unique_events, candidates = (
        events.join(duplicate_hashes, key_hash == F.col("digest"), how)
        for how in ("left_anti", "left_semi")
    )
    dedup_windows = prior_events.select(
        event_key.alias("identity"), (arrived_us + lookback_us).alias("until")
    )
    is_duplicate = (event_key == F.col("identity")) & (arrived_us < F.col("until"))
    eligible = materialize(
        candidates.join(dedup_windows, is_duplicate, "left_anti").withColumn(
            "at", arrived_us
        )
    )
    deduplicated = throttle_by_min_gap(eligible, EVENT_KEY_COLUMNS, "at", lookback_us)
    return unique_events.unionByName(
        deduplicated.select(
            *EVENT_KEY_COLUMNS, F.timestamp_micros("at").alias("arrived_at")
        )
    )


class EventDeduplicator:
    """Appends events to ``kept``, dropping duplicates within :data:`LOOKBACK_S` of a kept event."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = SCHEMAS["site_events"]
        self.kept = VersionedTable(spark, f"{folder}/kept_events", schema)
        self._checkpoint = f"{folder}/checkpoints/resend_filter"
        self.remembered = VersionedTable(
            spark, f"{self._checkpoint}/remembered", schema
        )

    def stream(self, events: DataFrame, clock: DataFrame) -> Stream:
        """Build the streaming query over site events."""
        return batch_stream(with_clock(events, clock), self._write, self._checkpoint)

    def _write(self, batch: DataFrame, load_id: Load) -> None:
        events, now_us = split_clock(batch)
        state = self.remembered.read()
        self.kept.append(deduplicate_events(events, state), load_id)
        updated_state = state.unionByName(self.kept.last_write())
        is_recent = F.col("arrived_at") > _lookback_cutoff(updated_state, now_us)
        self.remembered.replace(updated_state.filter(is_recent), load_id)


class ClickMatcher:
    """Appends each click to ``matches`` with its latest impression once the clock has passed it.

    Only clicks that the clock has not passed are buffered, because an impression with the same
    timestamp may still arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.matches = VersionedTable(
            spark,
            f"{folder}/click_matches",
            "ip string, url string, clicked_at timestamp, shown_at timestamp",
        )
        self._checkpoint = f"{folder}/checkpoints/click_matcher"
        self.remembered = VersionedTable(
            spark,
            f"{self._checkpoint}/remembered",
            "ip string, url string, event_type string, arrived_at timestamp",
        )

    def stream(self, events: DataFrame, clock: DataFrame) -> Stream:
        """Build the streaming query over site events."""
        valid_events = filter_not_null(events, "ip", "url").filter(
            F.col("event_type").isin(*EVENT_TYPES)
        )
        stream = with_clock(valid_events.drop("event_time"), clock)
        return batch_stream(stream, self._write, self._checkpoint)

    def _write(self, batch: DataFrame, load_id: Load) -> None:
        events, now_us = split_clock(batch)
        events = events.unionByName(self.remembered.read())
        arrived_at = F.col("arrived_at")
        now = timestamp_literal(now_us)
        cutoff = _lookback_cutoff(events, now_us)
        ready_events = events.filter(arrived_at < now)
        matches = match_clicks_to_impressions(ready_events, "arrived_at", LOOKBACK_S)
        timestamp_columns = {
            f"{name}_at": F.timestamp_micros(f"{name}_us")
            for name in ("clicked", "shown")
        }
        self.matches.append(
            replicate_rows(matches, "clicks").withColumns(timestamp_columns), load_id
        )
        latest_impressions = (
            ready_events.filter(is_impression() & (arrived_at >= cutoff))
            .groupBy("ip", "url", "event_type")
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        self.remembered.replace(
            latest_impressions.unionByName(events.filter(arrived_at >= now)), load_id
        )


@job
def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Deduplicate resent events, keeping each event in state for only ten minutes.

    Writes ``kept_events``.
    """
    folder = get_job_folder(spark, out)
    deduplicator = EventDeduplicator(spark, folder)
    feed = open_feed(spark, data_dir, "site_events", folder, live)
    feed.run(deduplicator.stream(feed.rows, feed.clock))
    return deduplicator.kept.read()


@job
def stream_click_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Match each incoming click to its preceding impression, and flag unmatched clicks.

    Writes ``click_matches``.
    """
    folder = get_job_folder(spark, out)
    matcher = ClickMatcher(spark, folder)
    feed = open_feed(
        spark, data_dir, "site_events", folder, live, unused=["event_time"]
    )
    feed.run(matcher.stream(feed.rows, feed.clock))
    return matcher.matches.read()
