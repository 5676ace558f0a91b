"""Test reports on small datasets against manually calculated results."""

from datetime import date

from clickwarden.functions.times import DAY_S, HOUR_S
from clickwarden.plans.ban_effects import ban_collateral, ban_relapses
from clickwarden.plans.forecast import site_traffic_forecast
from clickwarden.plans.spool import spool_handover_delay
from tests.support.tables import NOON_S, at, message, rows_of, write_tables

RUN_ID = "00000000-0000-4000-8000-000000000000"


def clicks(
    ip: str, offset_s: int, count: int = 1, site: str = "a.example"
) -> list[tuple]:
    return [(ip, "click", at(offset_s), site, at(offset_s))] * count


def test_relapse_detection_time_is_unaffected_by_later_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        registry_entries=[(ip, at(), at()) for ip in ("back", "gone", "later", "slow")],
        site_events=[
            *clicks("back", 601, 2000),
            *clicks("back", 1100),
            *clicks("gone", 599, 2000),
            *clicks("later", 1200, 2000),
            *clicks("slow", 610, 999),
            *clicks("slow", 900, 999),
        ],
    )
    assert rows_of(ban_relapses(spark, data_dir)) == [
        ("back", at(), at(600), 1000, 2001, True, at(610)),
        ("gone", at(), at(600), None, 0, False, None),
        ("later", at(), at(600), None, 0, False, None),
        ("slow", at(), at(600), 10_000, 1998, False, None),
    ]


def test_counts_blocked_events_by_latest_ip_label(spark, tmp_path):
    blocked_events = [
        *clicks("bot", 0, 5),
        *clicks("cleared", 599, 3),
        *clicks("unknown", 9, 2),
    ]
    allowed_events = [
        *clicks("cleared", 600),
        *clicks("free", 5),
        *clicks("bot", 5, site="unserved"),
    ]
    data_dir = write_tables(
        tmp_path,
        site_events=blocked_events + allowed_events,
        site_list=[("a.example",)],
        registry_entries=[
            (ip, at(), at()) for ip in ("bot", "bot", "cleared", "unknown")
        ],
        ip_labels=[
            ("bot", True, at()),
            ("cleared", True, at()),
            ("cleared", False, at(1)),
        ],
    )
    assert rows_of(ban_collateral(spark, data_dir)) == [
        ("a.example", date(2024, 3, 5), 5, 3, 2, 1)
    ]


def test_handover_delay_flags_buffering_but_not_clock_skew(spark, tmp_path):
    def make_spool_file_row(
        site: str, sequence_number: int, arrival_offset_s: int, event_offsets_s
    ) -> tuple:
        return (
            f"{site}_{RUN_ID}_{sequence_number}",
            at(arrival_offset_s),
            "\n".join(message("a", s) for s in event_offsets_s),
        )

    spool_files = [
        make_spool_file_row("buffering", 1, 541, range(0, 541, 60)),
        make_spool_file_row("buffering", 2, 1081, range(540, 1081, 60)),
        make_spool_file_row("prompt", 1, 30, [10, 20, -NOON_S, 31]),
        make_spool_file_row("prompt", 2, 60, [55, -3000]),
        make_spool_file_row("prompt", 4, 150, [145]),
        make_spool_file_row("silent", 1, 0, []),
    ]
    delays_df = spool_handover_delay(
        spark, write_tables(tmp_path, spool_files=spool_files)
    )
    assert rows_of(delays_df.drop("hour_start")) == [
        ("buffering", 2, 540, 540, 20, 0, 0, 241, 541, True),
        ("prompt", 3, 30, 30, 5, 1, 2, 10, 3060, False),
        ("silent", 1, None, None, 0, 0, 0, None, None, False),
    ]


def test_forecast_uses_full_history(spark, tmp_path):
    """Verify that 40 days of traffic outweigh the following 30 days with no events."""
    hourly_offsets_s = [
        day * DAY_S + hour * HOUR_S for day in range(-70, -30) for hour in range(24)
    ]
    events = [
        event
        for offset_s in hourly_offsets_s
        for ip in "abc"
        for event in clicks(ip, offset_s)
    ]
    data_dir = write_tables(tmp_path, site_events=events, site_list=[("a.example",)])
    assert (
        rows_of(site_traffic_forecast(spark, data_dir).select("forecast_ips"))
        == [(3.0,)] * 24
    )
