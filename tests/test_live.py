"""Tests for streaming jobs on live sources. Historical rows must produce the replay result."""

from pathlib import Path

import pytest

from clickwarden.services import (
    detection,
    enforcement,
    feeds,
    ingest,
    lookback,
    monitors,
)
from clickwarden.sources.captures import SCHEMAS, read_table
from clickwarden.sources.registry import Registry
from clickwarden.sources.tables import Load
from clickwarden.sources.topics import FolderTopic
from tests.support.statements import STATEMENTS
from tests.support.tables import assert_same_table, message, rows_of, run_sql


class ShutdownAfterTwoBatches:
    """Shutdown signal that is set once the input rows have been processed.

    A stream with a clock source may replay an old batch first, so it needs two batches.
    """

    def __init__(self, spark):
        self._streams = spark.streams

    def is_set(self) -> bool:
        return all(
            self._is_done(query.recentProgress) for query in self._streams.active
        )

    @staticmethod
    def _is_done(batches) -> bool:
        return len(batches) >= 2 or any(len(batch.sources) == 1 for batch in batches)


@pytest.fixture(autouse=True)
def brief_service(spark, monkeypatch):
    monkeypatch.setattr(feeds, "LIVE_EVERY_S", 1)
    monkeypatch.setattr(
        feeds, "shutdown_signal", lambda: ShutdownAfterTwoBatches(spark)
    )


@pytest.fixture(scope="module")
def sources(spark, awkward_dir, tmp_path_factory) -> Path:
    """Write each table to its own source directory and publish the messages to ``topic``."""
    sources_dir = tmp_path_factory.mktemp("sources")
    for name in SCHEMAS:
        read_table(spark, awkward_dir, name).write.parquet(f"{sources_dir}/{name}")
    messages = read_table(spark, awkward_dir, "topic_messages")
    FolderTopic(spark, f"{sources_dir}/topic").publish(messages, Load("publisher"))
    return sources_dir


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (detection.stream_ip_window_stats, "topic"),
        (enforcement.stream_registry_writes, "registry_writes"),
        (lookback.stream_click_matches, "site_events"),
        (lookback.stream_drop_resends, "site_events"),
    ],
)
def test_live_job_processes_backlog(spark, awkward_dir, sources, job, source):
    result = job(spark, awkward_dir, live=f"{sources}/{source}")
    assert_same_table(result.toArrow(), run_sql(awkward_dir, STATEMENTS[job]))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.stream_ip_sessions, "site_events"),
        (monitors.stream_reject_alerts, "topic_messages"),
        (monitors.stream_site_minutes, "site_events"),
    ],
)
def test_monitor_counts_all_rows_of_out_of_order_backlog(
    spark, awkward_dir, tmp_path, job, table
):
    source = f"{tmp_path}/source"
    for batch_id in range(3):
        batch_df = read_table(spark, awkward_dir, table).filter(
            f"pmod(hash(arrived_at), 3) = {batch_id}"
        )
        if table == "topic_messages":
            FolderTopic(spark, source).publish(batch_df, Load("publisher", batch_id))
        else:
            batch_df.write.parquet(source, mode="append")
        result = job(spark, awkward_dir, out=str(tmp_path), live=source)
    assert_same_table(result.toArrow(), run_sql(awkward_dir, STATEMENTS[job]))
    if job is monitors.stream_reject_alerts:
        alerts = monitors.RejectMonitor(spark, str(tmp_path)).alerts.read()
        raised, expected = (
            rows_of(df.select("period_start"))
            for df in (alerts, result.filter("alert"))
        )
        assert (
            expected
            and set(expected) <= set(raised)
            and len(raised) == len(set(raised))
        )


def test_live_traffic_is_filtered_by_registry_in_output_dir(
    spark, awkward_dir, sources, tmp_path
):
    entries = read_table(spark, awkward_dir, "registry_entries")
    Registry(spark, f"{tmp_path}/registry", 600).import_entries(
        entries, Load("detector")
    )
    job = enforcement.stream_suppress_listed
    result = job(spark, awkward_dir, out=str(tmp_path), live=f"{sources}/topic")
    expected = run_sql(awkward_dir, STATEMENTS[job]).drop_columns("msg_offset")
    assert_same_table(result.drop("msg_offset").toArrow(), expected)
    assert result.select("msg_offset").dropna().distinct().count() == expected.num_rows


def test_decodes_text_files_and_quarantines_malformed_lines(spark, empty_dir, tmp_path):
    (tmp_path / "spool").mkdir()
    # The truncated line is synthetic test data.
    (tmp_path / "spool" / "first").write_text(f"{message('a')[:20]}\n{message('a')}\n")
    events = ingest.stream_decode_spool(
        spark, empty_dir, out=str(tmp_path), live=f"{tmp_path}/spool"
    )
    assert rows_of(events.select("file_name", "line_no", "ip")) == [("first", 2, "a")]
    quarantine = ingest.SpoolDecoder(spark, str(tmp_path)).quarantine
    assert rows_of(quarantine.read()) == [("first", 1, "not_json", message("a")[:20])]
