"""Slow, pure-Python reference implementations of the detection rules and the wire format."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from clickwarden.config import Profile


def evaluate_ticks(
    events: Sequence[tuple[int, int]],
    profile: Profile,
    bans: Sequence[tuple[int, int]] = (),
) -> list[tuple]:
    """Evaluate every tick for one IP's ``(tick_s, event_s)`` events and ``(start, end)`` bans.

    Return ``(tick_s, cnt, first_s, last_s, triggers_ban)`` for each non-empty window, skipping
    ticks that fall within a ban.
    """
    ticks = [tick_s for tick_s, _ in events] or [0]
    bans, accepted_events, windows = list(bans), [], []
    for now in range(min(ticks), max(ticks) + profile.window_s, profile.slide_s):
        if any(start <= now < end for start, end in bans):
            continue
        accepted_events += [event for event in events if event[0] == now]
        event_times = [
            event_s
            for tick_s, event_s in accepted_events
            if tick_s > now - profile.window_s
        ]
        if not event_times:
            continue
        cnt = len(event_times)
        span_s = max(event_times) - min(event_times)
        exceeds_rate = cnt * profile.window_s > profile.window_threshold * span_s
        triggers_ban = cnt >= profile.min_count and exceeds_rate
        windows.append((now, cnt, min(event_times), max(event_times), triggers_ban))
        if triggers_ban:
            bans.append((now, now + profile.expiry_s))
    return windows


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_message(text: str | None) -> tuple | str:
    """Return ``(event_type, ip, unix_time, url)`` for a valid message, or the rejection reason."""
    if not (text or "").strip(" \t\r\n"):
        return "empty"
    try:
        payload = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return "not_json"
    if not isinstance(payload, dict):
        return "not_object"
    values = [payload.get(name) for name in ("type", "ip", "unix_time", "url")]
    if None in values:
        return "missing_field"
    if not all(isinstance(value, str) for value in values):
        return "not_string"
    event_type, ip, unix_time, url = values
    if event_type not in ("click", "impression"):
        return "bad_type"
    if not re.fullmatch("[+-]?[0-9]{1,15}", unix_time):
        return "bad_time"
    return event_type, ip, int(unix_time), url


def split_spool_lines(text: str) -> list[str]:
    """Split a spool file into lines, ignoring a single trailing newline."""
    lines = text.split("\n")
    return lines if lines[-1] else lines[:-1]


def get_routing_key(line: str) -> str | None:
    """Return the routing key (the first quoted string after ``"ip":``), or None if absent."""
    parts = line.partition('"ip":')[2].split('"')
    return parts[1] if len(parts) > 2 else None
