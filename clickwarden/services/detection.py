"""Jobs that replay a stored topic log through the detector in each of its deployment modes."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from clickwarden.catalog import job
from clickwarden.config import DEFAULT_GROUP, PRODUCTION, TEST, Profile
from clickwarden.functions.limits import over_limit
from clickwarden.functions.times import DAY_S, MICROS_PER_SECOND, epoch_micros
from clickwarden.operators.decode import decode
from clickwarden.operators.windows import explode_spans_to_ticks, compute_spans_between
from clickwarden.services.adaptive import RETUNE_INTERVAL_S, LimitTuner
from clickwarden.services.clocks import with_clock
from clickwarden.services.detector import Detector
from clickwarden.services.enforcement import replay_with_entries
from clickwarden.services.feeds import open_feed
from clickwarden.services.replay import Replay
from clickwarden.services.reports import TickReports
from clickwarden.services.runtime import batch_stream
from clickwarden.services.window_state import ClosedTicks, WindowState
from clickwarden.session import get_job_folder
from clickwarden.sources.captures import ENVELOPE_COLUMNS, read_table, read_tables
from clickwarden.sources.offsets import ConsumerGroup, filter_by_offset_ranges
from clickwarden.sources.registry import Registry
from clickwarden.sources.tables import Load, VersionedTable
from clickwarden.sources.topics import FolderTopic

DEFAULT_STOPS = (
    datetime(2024, 3, 5, 11, 58, 30, tzinfo=UTC),
    datetime(2024, 3, 5, 12, 0, 0, tzinfo=UTC),
)

# Analysts take a few days to label IPs, so an adaptive replay runs longer to include their labels.
VERDICT_DELAY_S = 4 * DAY_S

# Speed-up factor for replaying a log to the live service: two days of data per tick.
DEFAULT_SPEED = 17_280

WINDOW_SCHEMA = (
    "ip string, tick_s long, cnt long, first_s long, last_s long, over_limit boolean"
)


class _RehearsedStop(Exception):
    """Raised to fail a detector after a batch's registry write, before its offsets are committed."""


def _stop_abruptly(ticks: ClosedTicks, load: Load) -> None:
    raise _RehearsedStop(f"stopped on purpose at tick {ticks.to_s}")


def _replay_topic(
    spark: SparkSession, data_dir: str, folder: str, settle_s: int, **slice_options
) -> Replay:
    messages = read_table(spark, data_dir, "topic_messages").drop(*ENVELOPE_COLUMNS)
    return Replay(messages, f"{folder}/replay", settle_s=settle_s, **slice_options)


@job
def detect_bots_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Stream the topic through the detector, which bans IPs that exceed the rate limit.

    Writes ``registry``. The ``detect`` command runs the same stream on a live topic.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    replay = _replay_topic(spark, data_dir, folder, detector.profile.horizon_s)
    replay.run(detector.stream(replay.rows, replay.clock))
    return detector.registry.listings()


@job
def detect_bots_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
    stops: Sequence[datetime] = DEFAULT_STOPS,
) -> DataFrame:
    """Test recovery by crashing and restarting the detector at the given arrival times.

    At each crash, windows are open, bans are active and the last batch is written but uncommitted.
    The new detector recovers from the checkpoint and the registry alone. Writes ``registry``.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    replay = _replay_topic(
        spark, data_dir, folder, detector.profile.horizon_s, cuts=stops
    )
    for slice_index in replay.slices():
        if replay.ends_us[slice_index] in map(epoch_micros, stops):
            try:
                detector.stream(
                    replay.rows, replay.clock, observers=[_stop_abruptly]
                ).catch_up()
            except StreamingQueryException as error:
                if _RehearsedStop.__name__ not in str(error):
                    raise
            detector = Detector(spark, folder, profile)
        detector.stream(replay.rows, replay.clock).catch_up()
    return detector.registry.listings()


@job
def detect_bots_debug_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = TEST,
    reports: bool = True,
) -> DataFrame:
    """Run the detector and report the five most active IPs and the deny list at each tick.

    Writes ``registry`` and ``tick_reports``.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    reporter = TickReports(spark, folder, detector)
    replay = _replay_topic(spark, data_dir, folder, detector.profile.horizon_s)
    observers = [reporter] if reports else []
    replay.run(detector.stream(replay.rows, replay.clock, observers=observers))
    return reporter.table.read()


@job
def detect_bots_shared_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Run the detector on a registry shared with other detectors, and return its own listings.

    The other detectors' entries are written to ``registry`` as the replay reaches their timestamps.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    shared_registry = Registry(spark, f"{folder}/registry", detector.profile.expiry_s)
    entries = read_table(spark, data_dir, "registry_entries")
    replay = _replay_topic(spark, data_dir, folder, detector.profile.horizon_s)
    replay_with_entries(
        replay, detector.stream(replay.rows, replay.clock), entries, shared_registry
    )
    return detector.registry.listings()


@job
def detect_bots_from_commits(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Process the backlog from the consumer group's committed offsets, with no prior checkpoint.

    Writes ``registry`` first and then ``offset_commits``, so the next run reprocesses nothing.
    """
    folder = get_job_folder(spark, out)
    messages, commits = read_tables(spark, data_dir, "topic_messages", "offset_commits")
    consumer_group = ConsumerGroup(
        spark, group, f"{folder}/offset_commits", inherited=commits
    )
    offset_ranges = consumer_group.unread_ranges(messages)

    run_dir = f"{folder}/starts/{uuid.uuid4().hex}"
    detector = Detector(spark, run_dir, profile, registry_path=f"{folder}/registry")
    backlog = filter_by_offset_ranges(messages, offset_ranges).drop(*ENVELOPE_COLUMNS)
    replay = Replay(backlog, f"{run_dir}/replay", settle_s=detector.profile.horizon_s)
    replay.run(detector.stream(replay.rows, replay.clock))
    consumer_group.commit(offset_ranges)
    return detector.registry.listings()


@job
def detect_bots_live(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
    speed: int = DEFAULT_SPEED,
) -> DataFrame:
    """Run the detector as a service and publish the whole stored log to it at an accelerated rate.

    The service starts from the latest offsets, triggers every ``slide_s`` of wall-clock time and
    commits its offsets. The log and the service's clock run at ``speed`` times real time, limited
    by publishing throughput, with relative timing preserved. The service stops once the last
    window has closed. Writes ``topic`` and ``registry``.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    topic = FolderTopic(spark, f"{folder}/topic")
    slide_s = detector.profile.slide_s
    group = topic.group(DEFAULT_GROUP, folder)
    replay = Replay(
        read_table(spark, data_dir, "topic_messages"),
        f"{folder}/replay",
        settle_s=detector.profile.horizon_s,
        every_s=speed * slide_s,
    )
    publisher = batch_stream(
        replay.rows, topic.publish, f"{folder}/checkpoints/publisher"
    )
    messages = topic.subscribe(detector.checkpoint, latest=True, group=group)
    query = detector.stream(messages, replay.clock, group=group).start(every_s=slide_s)
    start_s = time.monotonic()

    def publish_when_due(slice_index: int) -> None:
        due_s = (
            start_s
            + (replay.ends_us[slice_index] - replay.start_us)
            / MICROS_PER_SECOND
            / speed
        )
        time.sleep(max(due_s - time.monotonic(), 0))
        publisher.catch_up()

    try:
        for _ in replay.slices(before_strike=publish_when_due):
            if error := query.exception():
                raise error
        query.processAllAvailable()
    finally:
        query.stop()
    return detector.registry.listings()


@job
def adaptive_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
    relearn_every_s: int = RETUNE_INTERVAL_S,
) -> DataFrame:
    """Run the detector while retuning its limits from recent traffic and new labels.

    Returns one row per retuning: at both ends of every arrival-time interval with traffic, and
    once more after the labels have arrived. Writes ``registry``, ``peaks`` and ``limits``.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    tuner = LimitTuner(spark, folder, detector, data_dir, relearn_every_s)
    settle_s = detector.profile.horizon_s + VERDICT_DELAY_S
    replay = _replay_topic(spark, data_dir, folder, settle_s, every_s=relearn_every_s)
    tuning_options = {"observers": [tuner], "limits_at": tuner.limits_at}
    replay.run(detector.stream(replay.rows, replay.clock, **tuning_options))
    return tuner.limits.read()


@job
def stream_ip_window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Emit each IP's sliding-window statistics and ``over_limit`` flag as ticks close.

    No IPs are banned and no events are suppressed. Writes ``windows``.
    """
    folder = get_job_folder(spark, out)
    checkpoint = f"{folder}/checkpoints/windows"
    window_state = WindowState(spark, checkpoint, profile)
    profile, table = window_state.profile, VersionedTable(
        spark, f"{folder}/windows", WINDOW_SCHEMA
    )

    def append_closed_windows(batch: DataFrame, load: Load) -> None:
        if ticks := window_state.advance(batch, load.number):
            spans = compute_spans_between(
                ticks.stats, profile, ticks.from_s, ticks.to_s
            )
            flagged_spans = spans.withColumn("over_limit", over_limit(profile))
            table.append(explode_spans_to_ticks(flagged_spans, profile.slide_s), load)

    feed = open_feed(
        spark,
        data_dir,
        "topic_messages",
        folder,
        live,
        unused=ENVELOPE_COLUMNS,
        settle_s=profile.horizon_s,
    )
    events = decode(feed.rows).select("ip", "unix_time_s", "arrived_at")
    feed.run(
        batch_stream(with_clock(events, feed.clock), append_closed_windows, checkpoint)
    )
    return table.read()
