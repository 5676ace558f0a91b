"""Tests for listings with and without duplicate deliveries, and for the cost of deduplication."""

import pytest

from clickwarden.config import PRODUCTION
from clickwarden.operators.events import filter_countable_events
from clickwarden.plans import listings
from clickwarden.plans.listings_sql import REPEAT_SENSITIVITY
from clickwarden.session import session_settings
from tests.support.counters import row_counters
from tests.support.tables import (
    assert_same_table,
    at,
    create_input_df,
    rows_of,
    run_sql,
    write_tables,
)


def burst(
    ip, count, second=0, delay_s=0, event_type="click", url="a.example"
) -> list[tuple]:
    """Return `count` distinct events within one second."""
    return [
        (ip, event_type, at(second, n), url, at(second + delay_s, n))
        for n in range(count)
    ]


@pytest.fixture
def searches(monkeypatch):
    """Record the per-IP input row counts and output partition count of each deduplication call."""
    original_stats = listings._first_delivery_stats
    calls = []

    def stats_spy(events_df, slide_s):
        stats_df = original_stats(events_df, slide_s)
        calls.append(
            (rows_of(events_df.groupBy("ip").count()), stats_df.rdd.getNumPartitions())
        )
        return stats_df

    monkeypatch.setattr(listings, "_first_delivery_stats", stats_spy)
    return calls


def test_deduplicates_full_history_of_high_rate_ips_only(spark, searches):
    steady_rows = [
        event for hour in range(30) for event in burst("steady", 40, hour * 3600)
    ]
    rows = [
        *burst("bot", 1000),
        *burst("bot", 1, 90_000),
        *steady_rows,
        *burst("rare", 3) * 2,
    ]
    events_df = filter_countable_events(create_input_df(spark, "site_events", rows))
    listings_df = listings.compare_raw_and_deduplicated_listings(events_df, PRODUCTION)
    assert rows_of(listings_df) == [("bot", 1, 1, 0)]
    assert [ip_counts for ip_counts, _ in searches] == [[("bot", 1001)]]


def test_raw_events_from_low_rate_ips_are_not_shuffled(spark):
    low_rate_df = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id div 400) ip",
        "'click' event_type",
        "timestamp_micros(id) event_time",
        "'a.example' url",
        "timestamp_micros(id) arrived_at",
    )
    with row_counters(spark) as row_counts:
        assert listings.compare_raw_and_deduplicated_listings(
            filter_countable_events(low_rate_df), PRODUCTION
        ).isEmpty()
    assert 0 < row_counts["shuffled"] < 1000


def test_deduplication_task_count_scales_with_input(spark, searches):
    events_df = spark.range(2000, numPartitions=20).selectExpr(
        "'bot' ip",
        "'click' event_type",
        "timestamp_micros(id % 999) event_time",
        "'a.example' url",
        "timestamp_micros(id) arrived_at",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        listings_df = listings.compare_raw_and_deduplicated_listings(
            filter_countable_events(events_df), PRODUCTION
        )
    assert rows_of(listings_df) == [("bot", 1, 0, 1001)]
    assert searches[0][1] >= 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_listings_handle_threshold_boundary_nulls_and_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        site_events=[
            *burst("halved", 500, 589),
            *burst("halved", 500, 590),
            *burst("one short", 999),
            *burst("resent", 500, event_type=None, url=None),
            *burst("resent", 500, delay_s=20, event_type=None, url=None),
            *burst("resent", 1, 90_000) * 3,
            *burst("masked", 1, -5000),
            *burst("masked", 1, -5000, delay_s=5000),
            *burst("masked", 1000),
            *burst("", 1) * 1000,
            *burst(None, 1000),
            *[("undated", "click", None, "a.example", at())] * 1000,
        ],
    )
    listings_df = listings.repeat_sensitivity(spark, data_dir)
    assert rows_of(listings_df) == [
        ("", 1, 0, 999),
        ("halved", 1, 1, 0),
        ("masked", 0, 1, 1),
        ("resent", 1, 0, 502),
    ]
    assert_same_table(listings_df.toArrow(), run_sql(data_dir, REPEAT_SENSITIVITY))
