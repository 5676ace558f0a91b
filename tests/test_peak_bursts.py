"""Tests for per-IP peak rates on the single-sort and block-partitioned paths."""

import pytest

from clickwarden.plans import behaviour
from clickwarden.plans.behaviour_sql import IP_PEAK_BURSTS
from tests.support.counters import row_counters
from tests.support.tables import (
    NOON_S,
    assert_same_table,
    at,
    rows_of,
    run_sql,
    write_tables,
)


def make_events(ip, seconds) -> list[tuple]:
    return [(ip, None, at(second), None, at()) for second in seconds]


@pytest.fixture
def senders_dir(tmp_path):
    return write_tables(
        tmp_path,
        site_events=[
            *make_events("one short", range(999)),
            *make_events("just enough", range(1000)),
            *make_events("slow", range(0, 1_200_000, 600)),
            *make_events("stuck clock", [-NOON_S - 0.0005] * 2500),
            *make_events("over the hour", [*[3599.5] * 900, *[3600.499] * 900, 3600.5]),
            *make_events("", [0, 0, 1, 60, 600]),
            *make_events(None, range(2000)),
            *[(ip, "click", None, "a.example", at()) for ip in ("undated", "")] * 2000,
        ],
    )


@pytest.mark.parametrize("block", [1000, 1500, 5000])
def test_peaks_are_independent_of_hot_ip_threshold(
    spark, senders_dir, monkeypatch, block
):
    monkeypatch.setattr(behaviour, "_EVENTS_PER_BLOCK", block)
    assert rows_of(behaviour.ip_peak_bursts(spark, senders_dir)) == [
        ("", 5, 2, 3, 4, None),
        ("just enough", 1000, 1, 60, 600, 999_000),
        ("one short", 999, 1, 60, 600, None),
        ("over the hour", 1801, 1800, 1801, 1801, 999),
        ("slow", 2000, 1, 1, 1, 999 * 600_000),
        ("stuck clock", 2500, 2500, 2500, 2500, 0),
    ]


def test_peaks_match_sql_with_many_hot_ips(spark, data_dir, monkeypatch):
    monkeypatch.setattr(behaviour, "_EVENTS_PER_BLOCK", 1024)
    peaks = behaviour.ip_peak_bursts(spark, data_dir).toArrow()
    assert_same_table(peaks, run_sql(data_dir, IP_PEAK_BURSTS))


def test_hot_ips_bypass_single_sort_path(spark, senders_dir, monkeypatch):
    original_peak_rates = behaviour._peak_rates_in_one_sort
    ip_counts = []

    def peak_rates_spy(events_df):
        ip_counts.extend(rows_of(events_df.groupBy("ip").count()))
        return original_peak_rates(events_df)

    monkeypatch.setattr(behaviour, "_peak_rates_in_one_sort", peak_rates_spy)
    monkeypatch.setattr(behaviour, "_EVENTS_PER_BLOCK", 1000)
    behaviour.ip_peak_bursts(spark, senders_dir)
    assert ip_counts == [("just enough", 1000), ("one short", 999)]


def test_events_from_non_hot_ips_are_shuffled_once(spark):
    events_df = spark.range(20_000).selectExpr(
        "string(id % 10) ip", "timestamp(id) event_time"
    )
    with row_counters(spark) as row_counts:
        assert len(behaviour.compute_peak_rates(events_df).collect()) == 10
    assert 20_000 <= row_counts["shuffled"] < 21_000
