"""Tests for the output and idempotency of batch jobs that maintain tables."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from clickwarden.errors import ReconciliationError
from clickwarden.functions.times import DAY_S
from clickwarden.plans import (
    deny_list,
    listings,
    loads,
    messages,
    registry,
    spool,
    tuning,
)
from clickwarden.plans.loads_sql import MERGE_IP_STATS
from clickwarden.services.chain import reconcile
from clickwarden.services.enforcement import CurrentEntries
from clickwarden.sources.captures import read_table
from clickwarden.sources.registry import SCHEMA, Registry
from clickwarden.sources.tables import Load, VersionedTable
from tests.support.awkward import OTHER_IPS
from tests.support.rules import split_spool_lines
from tests.support.tables import (
    NOON_S,
    assert_same_table,
    at,
    create_input_df,
    message,
    rows_of,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        listings.replay_listings,
        loads.archive_topic_events,
        loads.merge_ip_stats,
        messages.quarantine_messages,
        registry.registry_expiry_sweep,
        registry.registry_insert_if_absent,
        spool.compact_spool,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first, second = (
        job(spark, awkward_dir, out=str(tmp_path)).toArrow() for _ in range(2)
    )
    assert first.num_rows
    assert_same_table(second, first)


def test_days_can_be_merged_in_any_order(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "site_events")
    lifetime_stats = loads.LifetimeStats(spark, str(tmp_path))
    for day in reversed(loads.get_arrival_days(events_df)):
        lifetime_stats.merge(events_df.filter(loads.arrived_on(day, day)))
    assert_same_table(
        lifetime_stats.totals().toArrow(), run_sql(awkward_dir, MERGE_IP_STATS)
    )


def test_changed_day_is_reloaded_incrementally(spark, tmp_path):
    def merge_and_get_totals(*seconds: int) -> list[tuple]:
        background_rows = [
            (f"visitor {n}", "click", at(), "u", at(-DAY_S)) for n in range(500)
        ]
        target_rows = [("a", "click", at(s), "u", at(s)) for s in (-DAY_S, *seconds)]
        lifetime_stats.merge(
            create_input_df(spark, "site_events", background_rows + target_rows)
        )
        return rows_of(lifetime_stats.totals().filter("ip = 'a'"))

    lifetime_stats = loads.LifetimeStats(spark, str(tmp_path))
    assert merge_and_get_totals(1, 2) == [("a", 3, NOON_S - DAY_S, NOON_S + 2, 2)]
    assert merge_and_get_totals(1, 2, 3, 4) == [("a", 5, NOON_S - DAY_S, NOON_S + 4, 2)]
    assert (
        lifetime_stats.table.current().number,
        lifetime_stats.table.last_write().count(),
    ) == (2, 2)
    assert merge_and_get_totals(1) == [("a", 2, NOON_S - DAY_S, NOON_S + 1, 2)]
    assert lifetime_stats.totals().count() == 501


def test_requests_are_not_reprocessed_after_expiry_sweep(spark, awkward_dir, tmp_path):
    first = registry.registry_insert_if_absent(
        spark, awkward_dir, out=str(tmp_path)
    ).toArrow()
    registry.registry_expiry_sweep(spark, awkward_dir, out=str(tmp_path))
    second = registry.registry_insert_if_absent(
        spark, awkward_dir, out=str(tmp_path)
    ).toArrow()
    assert_same_table(second, first)


def test_small_upsert_into_large_table_writes_only_changed_rows(spark, tmp_path):
    entries = CurrentEntries(spark, str(tmp_path), 600)
    initial_batch = [(f"ip {n}", at(5), at()) for n in range(500)]
    update_batch = [
        ("ip 1", at(), at(599)),
        ("ip 2", at(9), at(600)),
        ("ip 3", at(4), at()),
    ]
    for batch_id, requests in enumerate([initial_batch, update_batch]):
        entries.apply(
            create_input_df(spark, "registry_writes", requests),
            Load("writer", batch_id),
        )
    assert entries.table.last_write().count() == 3
    assert rows_of(entries.table.read().filter("ip IN ('ip 1', 'ip 2', 'ip 3')")) == [
        ("ip 1", at(), at(5), at(600), 1, 1),
        ("ip 2", at(600), at(9), at(1200), 2, 0),
        ("ip 3", at(), at(4), at(600), 1, 1),
    ]


def test_overlapping_load_appends_late_records_without_rewriting_files(spark, tmp_path):
    day = date(2024, 3, 5)
    records = [
        (0, n, None, message("a"), at(s))
        for n, s in enumerate([0, 43_000, 43_100, 43_200])
    ]
    archive = loads.EventArchive(spark, str(tmp_path))
    archive.merge(create_input_df(spark, "topic_messages", records[:2]), day, day)
    initial_files = set(archive.table.read().inputFiles())
    archive.merge(
        create_input_df(spark, "topic_messages", records[1:]),
        day,
        day + timedelta(days=1),
    )
    archived_df = archive.table.read()
    assert initial_files < set(archived_df.inputFiles())
    assert rows_of(archived_df.selectExpr("msg_offset", "day(arrival_day)")) == [
        (0, 5),
        (1, 5),
        (2, 5),
        (3, 6),
    ]


def test_expiry_sweep_publishes_live_entries_and_archives_expired(
    spark, awkward_dir, tmp_path
):
    sweep_df = registry.registry_expiry_sweep(spark, awkward_dir, out=str(tmp_path))
    stored_registry = Registry(spark, f"{tmp_path}/registry", 600)
    columns = sweep_df.drop("status").columns
    for table, condition in (
        (VersionedTable(spark, f"{tmp_path}/deny_list", SCHEMA), "status = 'live'"),
        (stored_registry.history, "status = 'expired'"),
        (stored_registry.table, "status != 'expired'"),
    ):
        expected = rows_of(sweep_df.filter(condition).select(columns))
        assert expected and rows_of(table.read().select(columns)) == expected


def test_rerun_with_only_valid_messages_clears_quarantine(spark, awkward_dir, tmp_path):
    valid_dir = write_tables(
        tmp_path / "data", topic_messages=[(0, 0, "a", message("a"), at())]
    )
    assert not messages.quarantine_messages(
        spark, awkward_dir, out=str(tmp_path)
    ).isEmpty()
    assert messages.quarantine_messages(spark, valid_dir, out=str(tmp_path)).isEmpty()


def test_compaction_preserves_all_lines(spark, awkward_dir, tmp_path):
    spool.compact_spool(spark, awkward_dir, out=str(tmp_path))
    files = list(tmp_path.glob("compacted/edition-*/site_label=*/hour_s=*/part-*"))
    output_lines = (
        line for file in files for line in split_spool_lines(file.read_bytes().decode())
    )
    texts = run_sql(awkward_dir, "FROM spool_files")["file_text"].to_pylist()
    assert Counter(output_lines) == Counter(
        line for text in texts for line in split_spool_lines(text)
    )
    assert len(files) == len({file.parent for file in files})


def test_cidr_blocks_and_other_addresses_are_exported(spark, awkward_dir, tmp_path):
    blocks_df = deny_list.deny_list_blocks(spark, awkward_dir, out=str(tmp_path))
    exported_df = spark.read.text(f"{tmp_path}/blocks/edition-000001")
    assert rows_of(exported_df) == rows_of(blocks_df.select("cidr", "listed_day"))
    other_ips_df = spark.read.json(f"{tmp_path}/other_addresses/edition-000001")
    assert {row.ip for row in other_ips_df.collect()} == {
        *OTHER_IPS[9:],
        "",
        "nul\x00a",
        "nul\x00b",
    }


def test_rejected_profiles_are_reported_with_their_reasons(
    spark, awkward_dir, tmp_path
):
    tuning.profile_sweep(spark, awkward_dir, out=str(tmp_path))
    (report,) = tmp_path.glob("reports/rejected_profiles/*.json")
    reasons = {
        name: reason.split()[0]
        for name, reason in json.loads(report.read_text()).items()
    }
    assert reasons == {
        "negative": "window_s",
        "no_slide": "slide_s",
        "short_ban": "expiry_s",
        "draft": "window_threshold",
    }


def test_reconciliation_fails_on_row_count_mismatch(spark):
    assert reconcile({"in": spark.range(3), "out": spark.range(3)}) == {
        "in": 3,
        "out": 3,
    }
    with pytest.raises(ReconciliationError):
        reconcile({"in": spark.range(3), "out": spark.range(2)})
