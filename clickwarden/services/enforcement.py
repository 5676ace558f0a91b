"""Streams that write listing requests to the registry and filter traffic against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.times import MICROS_PER_SECOND, timestamp_literal
from clickwarden.operators.bans import Bans
from clickwarden.operators.decode import decode
from clickwarden.operators.spacing import throttle_by_min_gap
from clickwarden.services.feeds import open_feed
from clickwarden.services.replay import Replay
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.session import cached, get_job_folder
from clickwarden.sources.captures import read_table
from clickwarden.sources.registry import Registry, with_expiry
from clickwarden.sources.tables import Load, VersionedTable


class TrafficFilter:
    """Appends events to ``clean`` unless their IP was on the deny list at arrival time."""

    SCHEMA = (
        "partition_no long, msg_offset long, event_type string, ip string, unix_time_s long,"
        " url string"
    )

    def __init__(self, spark: SparkSession, folder: str, registry: Registry) -> None:
        self.clean = VersionedTable(spark, f"{folder}/clean_events", self.SCHEMA)
        self._registry = registry
        self._checkpoint = f"{folder}/checkpoints/traffic_filter"

    def stream(self, messages: DataFrame) -> Stream:
        """Build the streaming query. Each batch is checked against the latest registry version."""
        return batch_stream(messages, self._write, self._checkpoint)

    def _write(self, messages: DataFrame, load_id: Load) -> None:
        arrived_us = F.unix_micros("arrived_at")
        min_arrived_us = messages.agg(F.min(arrived_us)).first()[0]
        if min_arrived_us is not None:
            bans = Bans(
                self._registry.all_entries(min_arrived_us), self._registry.expiry_s
            )
            self.clean.append(bans.suppress(decode(messages), arrived_us), load_id)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per IP with summed counts. Ties go to the earliest ``last_seen``."""
    age = (-F.unix_micros("registered_at")).alias("age")
    latest = F.min(F.struct(age, "last_seen", "registered_at", "expires_at")).alias(
        "newest"
    )
    counts = (F.sum(name).alias(name) for name in ("accepted", "ignored"))
    return entries.groupBy("ip").agg(latest, *counts).select("*", "newest.*")


class CurrentEntries:
    """Maintains the latest entry per IP in ``table`` from time-ordered listing requests.

    Each batch reads only unexpired entries and writes rows only for the IPs it contains.
    """

    SCHEMA = (
        "ip string, registered_at timestamp, last_seen timestamp, expires_at timestamp,"
        " accepted long, ignored long"
    )

    def __init__(self, spark: SparkSession, folder: str, expiry_s: int) -> None:
        path = f"{folder}/current_entries"
        self.table = VersionedTable(
            spark, path, self.SCHEMA, combine=_get_latest_entries
        )
        self._expiry_s = expiry_s
        self._checkpoint = f"{folder}/checkpoints/current_entries"

    def stream(self, writes: DataFrame) -> Stream:
        """Build the streaming query over rows of ``ip``, ``last_seen`` and ``written_at``."""
        return batch_stream(writes, self.apply, self._checkpoint)

    def apply(self, writes: DataFrame, load_id: Load) -> None:
        """Accept requests for IPs with no unexpired entry, and count the rest as ignored."""
        written_us = F.col("at")
        existing_us = F.col("held_at")
        expiry_us = self._expiry_s * MICROS_PER_SECOND
        requests = writes.withColumn("at", F.unix_micros("written_at"))
        min_written_at = timestamp_literal(
            requests.agg(F.zeroifnull(F.min(written_us))).first()[0]
        )
        existing = _get_latest_entries(
            self.table.stored().filter(F.col("expires_at") > min_written_at)
        ).selectExpr(
            "ip", "unix_micros(registered_at) AS held_at", "last_seen AS held_last_seen"
        )
        grouped_requests = (
            requests.groupBy("ip", "at")
            .agg(F.min("last_seen").alias("last_seen"), F.count("*").alias("writes"))
            .join(existing, "ip", "left")
        )
        with cached(grouped_requests):
            eligible = grouped_requests.filter(
                existing_us.isNull() | (written_us >= existing_us + expiry_us)
            )
            accepted = throttle_by_min_gap(
                eligible, ["ip"], "at", expiry_us
            ).withColumn("admitted_at", written_us)
            decisions = grouped_requests.join(accepted, ["ip", "at"], "left")
            self.table.append(
                with_expiry(_compute_entry_updates(decisions), self._expiry_s), load_id
            )


def _compute_entry_updates(decisions: DataFrame) -> DataFrame:
    """Aggregate a batch into one update per IP: accepted and ignored counts, and the latest entry.

    A request with the same timestamp as the stored entry may still win the tie-break.
    """
    accepted_count = F.count("admitted_at")
    candidate_us = F.coalesce(
        "admitted_at", F.when(F.col("at") == F.col("held_at"), F.col("at"))
    )
    return decisions.groupBy("ip").agg(
        F.timestamp_micros(F.max(F.greatest("admitted_at", "held_at"))).alias(
            "registered_at"
        ),
        F.coalesce(F.max_by("last_seen", candidate_us), F.max("held_last_seen")).alias(
            "last_seen"
        ),
        accepted_count.alias("accepted"),
        (F.sum("writes") - accepted_count).alias("ignored"),
    )


def replay_with_entries(
    replay: Replay, stream: Stream, entries: DataFrame, registry: Registry
) -> None:
    """Run a replay, importing external entries into the registry slice by slice.

    An entry registered exactly at a slice's end is imported with that slice, because it may still
    cover the slice's last tick.
    """
    entry_slice = replay.slice_of(F.unix_micros("registered_at") - 1)
    for slice_index in replay.slices():
        registry.import_entries(
            entries.filter(entry_slice == slice_index), Load("others", slice_index)
        )
        stream.catch_up()


@job
def stream_suppress_listed(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Filter the topic against a changing deny list and emit the remaining events.

    Writes ``clean_events``. Live mode uses the ``registry`` that a detector maintains in the same
    folder; a replay imports the stored entries into that registry as it reaches their timestamps.
    """
    folder = get_job_folder(spark, out)
    registry = Registry(spark, f"{folder}/registry", profile.expiry_s)
    traffic_filter = TrafficFilter(spark, folder, registry)
    feed = open_feed(
        spark, data_dir, "topic_messages", folder, live, unused=["msg_key"]
    )
    stream = traffic_filter.stream(feed.rows)
    if live:
        feed.run(stream)
    else:
        replay_with_entries(
            feed, stream, read_table(spark, data_dir, "registry_entries"), registry
        )
    return traffic_filter.clean.read()


@job
def stream_registry_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Maintain one row per IP from a stream of listing requests, using insert-if-absent with a TTL.

    Writes ``current_entries``.
    """
    folder = get_job_folder(spark, out)
    entries = CurrentEntries(spark, folder, profile.expiry_s)
    feed = open_feed(
        spark, data_dir, "registry_writes", folder, live, order_by="written_at"
    )
    feed.run(entries.stream(feed.rows))
    return entries.table.read().drop("bucket")
