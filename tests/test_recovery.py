"""Test that streaming results are unchanged by a crash, regardless of micro-batch boundaries.

The tests simulate the worst case: a batch's output is written, but Spark has not yet committed it.
"""

from itertools import islice

import pytest

from clickwarden.errors import ReconciliationError
from clickwarden.services import (
    chain,
    detection,
    enforcement,
    ingest,
    lookback,
    monitors,
    replay,
    site_writer,
)
from clickwarden.services.early_scores import stream_early_scores
from clickwarden.services.feeds import StoredFeed
from clickwarden.services.replay import Replay
from clickwarden.sources import spool
from tests.support.statements import STATEMENTS
from tests.support.tables import assert_same_table, at, create_input_df, run_sql


class Crash(Exception):
    """Raised to simulate a crash of the entire application."""


def run_with_crash(job, spark, data_dir, output_dir, monkeypatch):
    """Crash the job after two of four slices, delete each stream's last commit, and rerun it.

    A job that does not use slices crashes at the end of its run instead.
    """
    original_slices = Replay.slices
    original_run = StoredFeed.run

    def crash_after_two_slices(self):
        yield from islice(original_slices(self), 2)
        raise Crash

    def run_and_crash(self, *streams):
        original_run(self, *streams)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(StoredFeed, "run", run_and_crash)
        patch.setattr(replay, "MIN_SLICES", 4)
        patch.setattr(Replay, "slices", crash_after_two_slices)
        job(spark, data_dir, out=str(output_dir))

    commit_dirs = list(output_dir.glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            file.unlink(missing_ok=True)
    return job(spark, data_dir, out=str(output_dir)).toArrow()


@pytest.mark.parametrize(
    "job",
    [
        detection.detect_bots_debug_reports,
        detection.detect_bots_restart,
        detection.detect_bots_shared_registry,
        detection.stream_ip_window_stats,
        chain.site_events_to_registry,
        chain.spool_to_registry,
        site_writer.write_site_spool,
        ingest.stream_decode_spool,
        enforcement.stream_suppress_listed,
        enforcement.stream_registry_writes,
        lookback.stream_drop_resends,
        lookback.stream_click_matches,
        monitors.stream_ip_sessions,
        monitors.stream_site_minutes,
        monitors.stream_reject_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_reprocessing_a_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    result = run_with_crash(job, spark, awkward_dir, tmp_path, monkeypatch)
    assert_same_table(result, run_sql(awkward_dir, STATEMENTS[job]))


def test_pipeline_recovers_when_reading_spool_archives(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(spool, "MAX_LOOSE_FILES", 0)
    job = chain.spool_to_registry
    result = run_with_crash(job, spark, awkward_dir, tmp_path, monkeypatch)
    assert_same_table(result, run_sql(awkward_dir, STATEMENTS[job]))
    source_log = "".join(
        log.read_text() for log in tmp_path.glob("checkpoints/ingest/sources/0/?")
    )
    assert source_log.count('"path"') == source_log.count('.tar.gz"') > 0


def test_recovery_does_not_score_an_ip_twice(spark, awkward_dir, tmp_path, monkeypatch):
    result = run_with_crash(
        stream_early_scores, spark, awkward_dir, tmp_path, monkeypatch
    )
    assert_same_table(result, stream_early_scores(spark, awkward_dir).toArrow())


def test_resuming_replay_fails_if_source_table_has_grown(spark, tmp_path):
    events = [("a", "click", at(second), "u", at(second)) for second in range(3)]
    Replay(create_input_df(spark, "site_events", events[:2]), str(tmp_path))
    with pytest.raises(ReconciliationError, match="has changed"):
        Replay(create_input_df(spark, "site_events", events), str(tmp_path))
