"""Tests for the detector service: state, configuration, startup and thresholds."""

import dataclasses
import json
import time
from itertools import count

import pyarrow.parquet as pq
import pytest

from clickwarden.config import Profile
from clickwarden.functions.times import DAY_S
from clickwarden.services import replay
from clickwarden.services.adaptive import compute_next_limit
from clickwarden.services.detection import (
    adaptive_thresholds,
    detect_bots_debug_reports,
    detect_bots_from_commits,
    detect_bots_live,
    detect_bots_shared_registry,
    detect_bots_stream,
)
from clickwarden.services.detector import Detector
from clickwarden.services.window_state import WindowState
from clickwarden.sources import tables
from clickwarden.sources.captures import read_table_stream
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.offsets import ConsumerGroup
from clickwarden.sources.registry import Registry
from clickwarden.sources.tables import Load
from tests.support.statements import STATEMENTS
from tests.support.tables import (
    NOON_S,
    create_arrow_table,
    assert_same_table,
    at,
    create_input_df,
    message,
    rows_of,
    run_sql,
    write_tables,
)

LOW_THRESHOLD_PROFILE = Profile(
    "touchy", window_s=60, slide_s=10, expiry_s=60, window_threshold=1, min_count=3
)


def messages(*clicks: tuple[str, int]) -> list[tuple]:
    """Build ``topic_messages`` rows from (IP, click time in seconds) pairs."""
    return [
        (0, offset, ip, message(ip, s), at(s)) for offset, (ip, s) in enumerate(clicks)
    ]


class DetectorHarness:
    """Feeds messages and clock updates to a detector, restarting it for every batch."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._numbers = count()
        self.group = None
        for name in ("messages", "clock"):
            (base_dir / name).mkdir()

    def batch(
        self,
        now_s: int,
        *clicks: tuple[str, int],
        profile: Profile = LOW_THRESHOLD_PROFILE,
    ) -> Detector:
        batch_id = next(self._numbers)
        base_dir = self._folder
        table = create_arrow_table("topic_messages", messages(*clicks))
        pq.write_table(table, base_dir / "messages" / f"{batch_id}.parquet")
        (base_dir / "clock" / str(batch_id)).write_text(
            json.dumps({"clock_at": NOON_S + now_s})
        )
        detector = Detector(self._spark, str(base_dir), profile)
        detector.stream(
            read_table_stream(self._spark, f"{base_dir}/messages", "topic_messages"),
            self._spark.readStream.json(f"{base_dir}/clock", "clock_at timestamp"),
            group=self.group,
        ).catch_up()
        return detector


@pytest.fixture
def feed(spark, tmp_path):
    return DetectorHarness(spark, tmp_path)


def listed(detector: Detector) -> list[tuple]:
    listings = detector.registry.listings()
    return rows_of(
        listings.selectExpr("ip", f"registered_s - {NOON_S}", f"expires_s - {NOON_S}")
    )


def test_late_message_counts_toward_next_tick(feed):
    assert listed(feed.batch(25, ("a", 1), ("a", 2))) == []
    assert listed(feed.batch(30, ("a", 3))) == [("a", 30, 90)]


def test_offset_is_not_committed_until_tick_is_evaluated(spark, tmp_path, feed):
    feed.group = ConsumerGroup(spark, "any", f"{tmp_path}/commits")
    feed.batch(10, ("a", 1), ("a", 9))
    feed.batch(25, ("a", 11), ("a", 12), ("a", 21))
    assert feed.group.next_offsets() == {0: 2}


def test_restart_keeps_window_settings_but_applies_new_limits(feed):
    feed.batch(10, ("a", 1))
    new_profile = dataclasses.replace(
        LOW_THRESHOLD_PROFILE, window_s=20, slide_s=5, expiry_s=999, min_count=2
    )
    assert listed(feed.batch(60, ("a", 41), profile=new_profile)) == [("a", 50, 110)]


def test_expired_entries_are_evicted_from_registry_table(feed, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 1)
    feed.batch(10, *[("early bot", 1)] * 3)
    detector = feed.batch(9000, *[("late bot", 8999)] * 3)
    assert listed(detector) == [("early bot", 10, 70), ("late bot", 9000, 9060)]
    assert rows_of(detector.registry.table.read().select("ip")) == [("late bot",)]


def test_window_state_writes_incrementally_and_evicts_expired_events(spark, tmp_path):
    window_state = WindowState(spark, str(tmp_path), LOW_THRESHOLD_PROFILE)
    batch_ids = count()

    def advance_and_list_files(now_s: int, num_ips: int) -> set:
        rows = [(f"ip {n}", NOON_S, at(now_s - 1), None) for n in range(num_ips)]
        schema = "ip string, unix_time_s long, arrived_at timestamp, clock_at timestamp"
        batch_df = spark.createDataFrame([*rows, (None, None, None, at(now_s))], schema)
        window_state.advance(batch_df, next(batch_ids))
        return set(map(str, tmp_path.glob("**/*.parquet")))

    first_tick_files = advance_and_list_files(10, num_ips=1000)
    second_tick_files = advance_and_list_files(20, num_ips=2) - first_tick_files
    assert spark.read.parquet(*second_tick_files).dropna().count() == 2
    assert advance_and_list_files(60, num_ips=0) == first_tick_files | second_tick_files
    assert advance_and_list_files(70, num_ips=0) == second_tick_files
    assert advance_and_list_files(80, num_ips=0) == set()


def test_uncommitted_registry_entry_does_not_ban_ip(spark, tmp_path, feed, monkeypatch):
    other_registry = Registry(spark, f"{tmp_path}/registry", 60)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(AtomicFolder, "publish_json", None)
        other_registry.import_entries(
            create_input_df(spark, "registry_entries", [("a", at(), at())]), Load("b")
        )
    assert list(tmp_path.glob("registry/entries/data/*/*.parquet"))
    assert listed(feed.batch(10, *[("a", 1)] * 3)) == [("a", 10, 70)]


def test_empty_reports_are_logged_and_reports_can_be_disabled(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, topic_messages=messages(("a", 1)))
    with caplog.at_level("INFO", "clickwarden"):
        assert detect_bots_debug_reports(spark, data_dir).count() == 6
    assert "the registry holds no bots" in caplog.text
    assert "no unlisted address is active" in caplog.text
    assert detect_bots_debug_reports(spark, data_dir, reports=False).isEmpty()


def test_entry_registered_at_batch_boundary_suppresses_that_tick(spark, tmp_path):
    boundary_clicks = [(f"visitor {n}", 10) for n in range(30)]
    data_dir = write_tables(
        tmp_path,
        topic_messages=messages(*[("known", 1), ("new", 1)] * 3, *boundary_clicks),
        registry_entries=[("known", at(), at(10))],
    )
    listings = detect_bots_shared_registry(
        spark, data_dir, profile=LOW_THRESHOLD_PROFILE
    )
    assert rows_of(listings.select("ip")) == [("new",)]


def test_restart_from_committed_offsets_does_not_reprocess_messages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=messages(
            *[("read before", 1)] * 3, *[("bot", 2)] * 3, ("visitor", 3)
        ),
        offset_commits=[("app_group", 0, 2, at()), ("test_group", 0, 0, at(1))],
    )
    for profile in (
        LOW_THRESHOLD_PROFILE,
        dataclasses.replace(LOW_THRESHOLD_PROFILE, min_count=1),
    ):
        listings = detect_bots_from_commits(
            spark, data_dir, out=str(tmp_path), profile=profile
        )
        assert rows_of(listings.select("ip")) == [("bot",)]


def test_live_service_detects_all_bots_in_accelerated_replay_and_stops(
    spark, sample_dir
):
    started_s = time.monotonic()
    listings = detect_bots_live(spark, sample_dir, speed=50_000).toArrow()
    assert time.monotonic() - started_s > 3 * DAY_S / 50_000
    assert_same_table(listings, run_sql(sample_dir, STATEMENTS[detect_bots_stream]))
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("current", "reached", "expected"),
    [
        (1000, 400, 1200),
        (1000, 1, 500),
        (1000, 9999, 2000),
        (150, 1, 100),
        (9000, 9999, 10_000),
    ],
)
def test_limit_adjustments_are_clamped(current, reached, expected):
    assert (
        compute_next_limit(current, configured=1000, reached_by_people=reached)
        == expected
    )


@pytest.mark.parametrize(
    "finely_cut", [False, True], ids=["whole intervals", "small slices"]
)
def test_adaptive_thresholds_detect_bot_missed_by_static_profile(
    spark, tmp_path, monkeypatch, finely_cut
):
    if finely_cut:
        monkeypatch.setattr(
            replay, "ROWS_PER_CORE", 1000 / spark.sparkContext.defaultParallelism
        )
        monkeypatch.setattr(tables, "MAX_FOLDERS", 1)
    human_clicks = [
        (f"person {n}", hour * 3600 + n) for n in range(300) for hour in range(6)
    ]
    slow_bot_clicks = [("slow bot", second) for second in range(400)]
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=messages(
            *human_clicks, *slow_bot_clicks, *[("bot", 30_000)] * 600
        ),
        ip_labels=[("slow bot", True, at()), ("person 1", False, at(40_000))],
    )
    thresholds = adaptive_thresholds(
        spark, data_dir, out=str(tmp_path), relearn_every_s=10_800
    )
    assert rows_of(
        thresholds.withColumn("learned_s", thresholds.learned_s - NOON_S)
    ) == [
        (10_800, 500, 5000, 300, 1, 0),
        (21_600, 250, 2500, 300, 1, 0),
        (32_400, 125, 1250, 300, 1, 1),
        (376_810, 100, 1000, 300, 2, 0),
    ]
    assert listed(Detector(spark, str(tmp_path))) == [("bot", 30_010, 30_610)]
