"""Tests for reconciling each pipeline stage's row count with the number of accepted events."""

import json

import pytest

from clickwarden.errors import ReconciliationError
from clickwarden.services import chain, ingest
from clickwarden.services.replay import Replay
from clickwarden.sources.captures import read_table
from tests.support.counters import row_counters
from tests.support.tables import at, write_tables

STAGES = ("accepted", "spooled", "published", "decoded")
SITES = [("a.example",)]
ACCEPTED_EVENTS = [("", "click", at(n % 5), "a.example", at(n % 5)) for n in range(900)]
REJECTED_EVENTS = [
    (None, "click", at(), "a.example", at()),
    ("a", None, at(), "a.example", at(1)),
    ("a", "click", None, "a.example", at(2)),
    ("two\r\nlines", "click", at(), "b.example", at(3)),
    *[(None, None, None, None, at(4))] * 2,
]


@pytest.fixture
def events_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        site_events=ACCEPTED_EVENTS + REJECTED_EVENTS,
        site_list=SITES,
    )


def reports(output_dir) -> list[dict]:
    return [
        json.loads(file.read_text())
        for file in output_dir.glob("reports/stage_counts/*.json")
    ]


def test_reconciliation_scans_topic_once_without_rescanning_events(
    spark, events_dir, tmp_path
):
    with row_counters(spark) as staging_counts:
        Replay(read_table(spark, events_dir, "site_events"), f"{tmp_path}/staging")
    with row_counters(spark) as pipeline_counts:
        chain.site_events_to_registry(spark, events_dir, out=str(tmp_path))
    assert pipeline_counts["read"] - staging_counts["read"] < 1.5 * len(ACCEPTED_EVENTS)
    assert reports(tmp_path) == [dict.fromkeys(STAGES, len(ACCEPTED_EVENTS))]


@pytest.mark.parametrize(
    ("events", "sites"),
    [([], SITES), (REJECTED_EVENTS, SITES), (REJECTED_EVENTS, SITES * 2)],
    ids=["no events", "all rejected", "site listed twice"],
)
def test_stage_counts_match_when_no_events_are_accepted(spark, tmp_path, events, sites):
    data_dir = write_tables(tmp_path / "data", site_events=events, site_list=sites)
    assert chain.site_events_to_registry(spark, data_dir, out=str(tmp_path)).isEmpty()
    assert reports(tmp_path) == [dict.fromkeys(STAGES, 0)]


def test_events_dropped_before_writer_fail_reconciliation(
    spark, events_dir, monkeypatch
):
    original_watch = Replay._watch
    monkeypatch.setattr(
        Replay, "_watch", lambda *args: original_watch(*args).filter("NOT ip <=> ''")
    )
    with pytest.raises(ReconciliationError, match="'accepted': 900, 'spooled': 0"):
        chain.site_events_to_registry(spark, events_dir)


def test_malformed_messages_fail_reconciliation(spark, events_dir, monkeypatch):
    original_keyed_messages = ingest.keyed_messages

    # Inject synthetic corruption so the messages fail to decode.
    def truncate_messages(*args):
        messages_df = original_keyed_messages(*args)
        return messages_df.withColumn(
            "msg_value", messages_df["msg_value"].substr(1, 20)
        )

    monkeypatch.setattr(ingest, "keyed_messages", truncate_messages)
    with pytest.raises(ReconciliationError, match="'published': 900, 'decoded': 0"):
        chain.site_events_to_registry(spark, events_dir)


def test_rerun_reconciles_unless_accepted_event_count_changes(
    spark, events_dir, tmp_path
):
    for _ in range(2):
        chain.site_events_to_registry(spark, events_dir, out=str(tmp_path))
    assert reports(tmp_path) == [dict.fromkeys(STAGES, len(ACCEPTED_EVENTS))] * 2
    extra_site_dir = write_tables(
        tmp_path / "more",
        site_events=ACCEPTED_EVENTS + REJECTED_EVENTS,
        site_list=[*SITES, ("b.example",)],
    )
    with pytest.raises(ReconciliationError, match="'accepted': 901, 'spooled': 900"):
        chain.site_events_to_registry(spark, extra_site_dir, out=str(tmp_path))
