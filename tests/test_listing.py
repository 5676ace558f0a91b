"""Tests for the detection loop: rate check, edge cases and parity with per-tick evaluation."""

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.limits import over_limit, rate_per_ms
from clickwarden.functions.times import NEVER
from clickwarden.operators.listing import Step, generate_ip_listings
from clickwarden.plans.listings import replay_listings
from clickwarden.services.detection import detect_bots_stream
from tests.support.rules import evaluate_ticks
from tests.support.tables import NOON_S, at, message, rows_of, write_tables

# (window event count, span in seconds, whether it exceeds the production limit)
RATE_BOUNDARY_CASES = [
    (999, 0, False),
    (1000, 0, True),
    (1000, 59, True),
    (1000, 60, False),
    (1001, 60, True),
    (9999, 599, True),
    (10_000, 600, False),
    (10_000, 2 * 10**15, False),
]


def burst(start_s: int, count: int = 1000, seconds: int = 50) -> list[tuple[int, int]]:
    """Generate on-time events as (event time, arrival time) pairs, in seconds."""
    return [(start_s + round(n * seconds / (count - 1)),) * 2 for n in range(count)]


# Maps each sender to its events and its expected (tick, count) listings.
SENDER_CASES = {
    "burst": (burst(0), [(60, 1000)]),
    "one short": (burst(0, count=999), []),
    "slow": (burst(0, seconds=590), []),
    "all in one second": (burst(0, seconds=0), [(10, 1000)]),
    "listed when an old event leaves": ([(5, 5), *burst(400)], [(610, 1000)]),
    "hidden by a late event": ([(-7200, 395), *burst(400)], [(1000, 1000)]),
    "ignored while listed": (burst(0) + burst(590), [(60, 1000)]),
    "listed again at expiry": (
        burst(0) + burst(650, seconds=5),
        [(60, 1000), (660, 1000)],
    ),
}


def test_rate_check_is_strict_and_does_not_overflow(spark):
    windows = spark.createDataFrame(
        [(cnt, -5, span_s - 5) for cnt, span_s, _ in RATE_BOUNDARY_CASES],
        "cnt long, first_s long, last_s long",
    )
    results = windows.select(over_limit(PRODUCTION), rate_per_ms()).collect()
    for (cnt, span_s, expected), (actual, rate) in zip(
        RATE_BOUNDARY_CASES, results, strict=True
    ):
        assert actual == PRODUCTION.is_over_limit(cnt, span_s) == expected
        assert rate == (cnt / (1000 * span_s) if span_s else math.inf)


@pytest.mark.parametrize(
    "job", [replay_listings, detect_bots_stream], ids=lambda job: job.__name__
)
def test_typical_senders_are_listed_at_expected_ticks(spark, tmp_path, job):
    all_events = [
        (ip, *event) for ip, (events, _) in SENDER_CASES.items() for event in events
    ]
    event_types = ["click", "impression"]
    data_dir = write_tables(
        tmp_path,
        site_events=[
            (ip, event_types[s % 2], at(s), "u", at(arrival))
            for ip, s, arrival in all_events
        ],
        topic_messages=[
            (0, offset, None, message(ip, s, event_types[s % 2]), at(arrival))
            for offset, (ip, s, arrival) in enumerate(all_events)
        ],
    )
    expected = [
        (ip, NOON_S + tick_s, NOON_S + tick_s + 600, cnt)
        for ip, (_, listings) in SENDER_CASES.items()
        for tick_s, cnt in listings
    ]
    assert rows_of(job(spark, data_dir).drop("last_seen_s")) == sorted(expected)


TICK_STRATEGY = st.integers(-5, 30).map(lambda n: 2 * n)


@settings(max_examples=500, deadline=None, database=None)
@given(
    arrivals=st.lists(st.tuples(TICK_STRATEGY, st.integers(-8, 3)), max_size=60),
    ban_starts=st.sets(TICK_STRATEGY, max_size=2),
    expiry_s=st.integers(8, 13),
    threshold=st.integers(1, 12),
    min_count=st.integers(1, 5),
)
def test_incremental_evaluation_matches_per_tick_evaluation(
    arrivals, ban_starts, expiry_s, threshold, min_count
):
    profile = Profile("any", 8, 2, expiry_s, threshold, min_count)
    events = [(tick_s, tick_s + lag) for tick_s, lag in arrivals]
    bans = {start: start + expiry_s for start in ban_starts}
    times_by_tick = defaultdict(list, {start: [] for start in bans})
    for tick_s, event_time_s in events:
        times_by_tick[tick_s].append(event_time_s)
    tick_inputs = [
        Step(
            tick_s,
            len(times),
            min(times, default=0),
            max(times, default=0),
            bans.get(tick_s, NEVER),
        )
        for tick_s, times in sorted(times_by_tick.items())
    ]

    expected = [
        (tick_s, tick_s + expiry_s, cnt, last_s)
        for tick_s, cnt, _, last_s, triggers_listing in evaluate_ticks(
            events, profile, bans.items()
        )
        if triggers_listing
    ]
    assert [
        listing[:4] for listing in generate_ip_listings(iter(tick_inputs), profile)
    ] == expected
