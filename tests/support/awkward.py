"""Small random tables covering edge cases. All data, including malformed messages, is synthetic."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support.tables import NOON, at, message

SITES = [
    "a.example",
    "b_c.example",
    "Z.example",
    "é/..%2F=\n.example",
    "",
    "idle.example",
]
URLS = [*SITES[:-1], *SITES[:2], "A.example", " a.example", None]
BOT_IPS = ["10.0.0.1", "10.0.0.2", "10.0.1.255", "", "nul\x00a", "nul\x00b"]
OTHER_IPS = [
    *(f"10.0.0.{host}" for host in range(3, 12)),
    " 10.0.0.1",
    '"10.0.0.2"',
    "010.000.0.01",
    "0010.0.0.1",
    "::FFff:10.0.0.3:80",
    "10.0.0.1, 10.0.0.2",
    "10.0.0.1\n",
    "10.0.0.256",
    "١٠.0.0.1",
    "2001:db8::1",
    'back\\slash\t"\x1f\x7f',
    "￮",
    "\U0001f600",
]

_VALID_MESSAGE = message("10.0.0.5")
EDGE_CASE_MESSAGES = [
    None,
    "",
    " \t\r",
    "﻿" + _VALID_MESSAGE,
    "\x0c" + _VALID_MESSAGE,
    f" {_VALID_MESSAGE}\r",
    *(
        _VALID_MESSAGE + suffix
        for suffix in (
            ",",
            "]",
            "] }",
            " x",
            _VALID_MESSAGE,
            ',"r":1',
            ',{"end":null}]}',
        )
    ),
    *(_VALID_MESSAGE[:end] for end in (1, 9, 30, -2, -1)),
    *(
        f"{_VALID_MESSAGE[:-1]},{extra_fields}}}"
        for extra_fields in (
            "",
            '"x":NaN',
            '"x":01',
            '"x":[1,]',
            '"x":1e999',
            '"x":"\t"',
            '"x":"\\q"',
            '"":false',
            '"x":{"ip":1,"ip":2}',
            '"x":1,"x":null',
            '"ip":"10.0.0.6"',
            '"\\u0069p":"\\u0031"',
            '"ip":null',
            '"ip":7',
            '"url":["s"]',
            '"type":"Click"',
            '"unix_time":"+7"',
            '"unix_time":"-999999999999999"',
            '"unix_time":"9999999999999999"',
            '"unix_time":"1\\n"',
            '"unix_time":"١"',
            '"arrived_us":"5"',
        )
    ),
    _VALID_MESSAGE.replace('"', "'"),
    f"[{_VALID_MESSAGE}]",
    "{}",
    "null",
    '"end"',
    "-0.5E+3",
    "1,2",
]

# Offsets from NOON in seconds: noon, the next midnight, and 23:00 on the previous day.
_ANCHORS_S = (0, 12 * 3600, -13 * 3600)


def _generate_timestamp(rng: Random) -> datetime:
    """Generate a timestamp, usually within a microsecond of a round time, to test boundaries."""
    step = rng.choice([600, 60, 10, 1])
    seconds = rng.choice(_ANCHORS_S) + rng.randrange(-1800, 1801, step)
    return at(seconds, rng.choice([0, 0, 0, 1, -1, rng.randrange(10**6)]))


def _generate_burst_events(rng: Random) -> list[tuple]:
    """Generate bursts above and below the detection thresholds, some with one very late event."""
    events = []
    for ip in [*BOT_IPS, *BOT_IPS, *BOT_IPS[:2] * 4]:
        start = _generate_timestamp(rng)
        duration_s = rng.choice([1, 20, 55, 61, 70, 700])
        delay = timedelta(seconds=rng.choice([0, 0, 3, 900]))
        for _ in range(rng.choice([600, 999, 1000, 1300, 2500])):
            event_time = start + timedelta(
                milliseconds=rng.randrange(0, duration_s * 1000, 50)
            )
            event_type = rng.choice(["click", "click", "impression"])
            events.append(
                (ip, event_type, event_time, rng.choice(SITES[:2]), event_time + delay)
            )
        if rng.random() < 0.4:
            late_event_time = start - timedelta(hours=5)
            events.append(
                (
                    ip,
                    "click",
                    late_event_time,
                    SITES[0],
                    start + delay - timedelta(seconds=200),
                )
            )
    for host in range(20):
        events += [
            (f"10.9.9.{host}", "click", at(i / 2), SITES[0], at(i / 2))
            for i in range(60)
        ]
    return events


def _generate_scattered_events(rng: Random) -> list[tuple]:
    events = []
    for _ in range(2500):
        arrival_time = _generate_timestamp(rng)
        near_arrival = arrival_time + timedelta(
            seconds=rng.choice([0, -1, -600, 600, -601])
        )
        before_epoch = datetime(
            1969, 12, 31, 23, 59, 58, rng.randrange(10**6), tzinfo=UTC
        )
        event_time = rng.choice(
            [
                near_arrival,
                near_arrival,
                near_arrival,
                _generate_timestamp(rng),
                before_epoch,
                None,
            ]
        )
        event_type = rng.choice(["click", "impression", "impression", "Click", None])
        event = (
            rng.choice([*OTHER_IPS, None]),
            event_type,
            event_time,
            rng.choice(URLS),
        )
        for delay_s in rng.choice([[0], [0], [0, 0], [0, 300, 600, 900, 1199, 1200]]):
            events.append((*event, arrival_time + timedelta(seconds=delay_s)))
    return events


def _generate_lockstep_events(rng: Random) -> list[tuple]:
    """Generate lockstep clicks: a long chain of IP pairs, a few cliques and sub-threshold links."""
    hosts = rng.sample(range(200), 60)
    cliques = [hosts[i : i + 2] for i in range(30)] + [
        rng.sample(hosts[35:], 4) for _ in range(8)
    ]
    events = []
    for minute, clique in enumerate(cliques + cliques[-3:]):
        for second in rng.sample(range(60), 4 if minute == 20 else rng.choice([5, 9])):
            event_time, url = at(60 * minute + second), rng.choice(SITES[:3])
            events += [
                (f"10.7.0.{host}", "click", event_time, url, event_time)
                for host in clique
            ]
    return events


def _generate_lines(rng: Random) -> list[tuple[str | None, str | None, datetime]]:
    lines = [
        (
            ip,
            message(ip, (event_time - NOON) // timedelta(seconds=1), event_type, url),
            arrival_time,
        )
        for ip, event_type, event_time, url, arrival_time in _generate_burst_events(rng)
    ]
    for value in EDGE_CASE_MESSAGES * 6:
        lines.append(
            (rng.choice(["10.0.0.5", "", None]), value, _generate_timestamp(rng))
        )
    timestamp_overflow_message = message("10.8.8.8", 9 * 10**14)
    lines += [("10.8.8.8", timestamp_overflow_message, at(5))] * 1000
    return sorted(lines, key=lambda line: line[2])


def _generate_topic_data(rng: Random) -> tuple[list[tuple], list[tuple]]:
    offsets = [0, 2**20 - 50, 2**40 - 50, 7]
    messages = []
    commits = []
    for key, value, arrival_time in _generate_lines(rng):
        partition = rng.randrange(4) if rng.random() < 0.1 else len(key or "") % 3
        offsets[partition] += rng.choice([1] * 50 + [3, 2**21])
        arrival_time -= timedelta(seconds=rng.choice([0] * 20 + [15]))
        messages.append((partition, offsets[partition], key, value, arrival_time))
        if rng.random() < 0.02 and arrival_time < at(-600) and partition != 3:
            for _ in range(rng.choice([1, 2])):
                consumer_group = rng.choice(["app_group", "test_group"])
                committed_offset = offsets[partition] + rng.choice([1, -(2**22)])
                commits.append(
                    (consumer_group, partition, committed_offset, arrival_time)
                )
    return messages, [
        *commits,
        ("app_group", 9, 0, at()),
        ("test_group", 0, 5, at(-(10**6))),
    ]


def _spool(rng: Random) -> list[tuple]:
    lines = _generate_lines(rng)
    sequence_by_run = {
        f"{site}_{uuid.UUID(int=rng.getrandbits(128))}": 0 for site in SITES * 2
    }
    files = []
    while lines:
        n_lines, run_id = rng.choice([0, 1, 5, 150]), rng.choice(list(sequence_by_run))
        sequence_by_run[run_id] += rng.choice([1] * 8 + [2, 10**15])
        text = "\n".join(value or "" for _, value, _ in lines[:n_lines])
        text += rng.choice(["", "", "\n", "\n\n", "\r\n"])
        files.append((f"{run_id}_{sequence_by_run[run_id]}", lines[0][2], text))
        if rng.random() < 0.1:
            files.append((f"{run_id}_0{sequence_by_run[run_id]}", lines[0][2], text))
        lines = lines[n_lines:]
    return files


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows in random order for every input table, keyed by table name."""
    rng = Random(seed)
    events = (
        _generate_burst_events(rng)
        + _generate_scattered_events(rng)
        + _generate_lockstep_events(rng)
    )
    messages, commits = _generate_topic_data(rng)

    listed_ips = [
        *BOT_IPS[:2] * 3,
        *BOT_IPS,
        *OTHER_IPS * 4,
        *(f"10.7.0.{host}" for host in range(0, 200, 15)),
    ]
    entries = [
        (ip, _generate_timestamp(rng), _generate_timestamp(rng)) for ip in listed_ips
    ]
    entries += [
        (ip, at(n), at(s))
        for ip in OTHER_IPS[:2]
        for n in (1, 2)
        for s in (-600, -5, 0, 660)
    ]
    for range_start in (2**16 - 5, 0, 2**32 - 21):
        for ip_int in range(range_start, range_start + 21):
            entries.append((".".join(map(str, ip_int.to_bytes(4))), at(), at(40)))
    writes = [
        (
            rng.choice(OTHER_IPS[:5] + BOT_IPS),
            at(rng.randrange(3)),
            _generate_timestamp(rng),
        )
        for _ in range(900)
    ]

    ips = sorted({event[0] for event in events} - {None}) + ["10.5.5.5"]
    labels = [
        (
            ip,
            rng.choice([True, False, None]),
            at(3600 * rng.choice([60, 107, 108, 120])),
        )
        for ip in ips * 2
    ]
    profiles = [
        ("production", 600, 10, 600, 10_000, 1000),
        ("prime", 21, 7, 25, 1, 3),
        ("single_tick", 60, 60, 60, 5, 1),
        ("unreachable", 600, 30, 2**31 - 1, 2**31 - 1, 2**31 - 1),
        ("negative", -600, 10, 600, 1, 1),
        ("no_slide", 600, 0, 600, 1, 1),
        ("short_ban", 600, 10, 599, 1, 1),
        ("draft", 600, 10, 600, None, 1),
    ]
    rows_by_table = {
        "site_events": events,
        "topic_messages": messages,
        "spool_files": _spool(rng),
        "registry_entries": entries + entries[::5],
        "registry_writes": writes + writes[::5],
        "offset_commits": commits + commits[::5],
        "ip_labels": labels,
        "detector_profiles": profiles,
        "site_list": [(site,) for site in SITES],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
