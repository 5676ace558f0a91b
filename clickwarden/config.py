"""Detector settings."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

SETTINGS = ("window_s", "slide_s", "expiry_s", "window_threshold", "min_count")

# Optional service settings that a profile can define, mapped to their expected types.
SERVICE_SETTINGS = {
    "master": str,
    "topic": str,
    "group": str,
    "spool": str,
    "archive": str,
    "out": str,
    "registry": str,
    "reports": bool,
}

DEFAULT_GROUP = "app_group"


class ProfileError(ValueError):
    """Raised when a detector profile is invalid or cannot be loaded."""


@dataclass(frozen=True)
class Profile:
    """Bot detection thresholds and deny list TTL.

    Every ``slide_s`` seconds (a *tick*) the detector evaluates the events that arrived from each
    IP in the last ``window_s`` seconds. An IP with at least ``min_count`` events, at a rate above
    ``window_threshold`` per ``window_s``, is added to the deny list for ``expiry_s`` seconds.

    ``service`` holds defaults for service options that are not set on the command line.
    """

    name: str
    window_s: int
    slide_s: int
    expiry_s: int
    window_threshold: int
    min_count: int
    service: Mapping[str, str | bool] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        for setting in SETTINGS:
            value = getattr(self, setting)
            if type(value) is not int or value <= 0:
                raise ProfileError(
                    f"{setting} must be a positive integer, not {value!r}"
                )
        if self.window_s % self.slide_s:
            raise ProfileError("slide_s must divide window_s")
        if self.expiry_s < self.window_s:
            raise ProfileError(
                "expiry_s must be at least window_s, or old events would list again"
            )
        for setting, value in self.service.items():
            if not isinstance(value, expected_type := SERVICE_SETTINGS[setting]):
                raise ProfileError(
                    f"{setting} must be of type {expected_type.__name__}, not {value!r}"
                )

    @property
    def horizon_s(self) -> int:
        """Maximum time after arrival, in seconds, during which an event can affect results."""
        return self.slide_s + self.window_s + self.expiry_s

    def is_over_limit(self, event_count: int, span_s: int) -> bool:
        """Return whether ``event_count`` events spanning ``span_s`` seconds exceed the limit."""
        return (
            event_count >= self.min_count
            and event_count * self.window_s > self.window_threshold * span_s
        )


PRODUCTION = Profile(
    "production",
    window_s=600,
    slide_s=10,
    expiry_s=600,
    window_threshold=10_000,
    min_count=1000,
    service={
        "topic": "kafka://localhost:9092/clicks",
        "group": DEFAULT_GROUP,
        "reports": False,
    },
)
TEST = Profile(
    "test",
    window_s=60,
    slide_s=10,
    expiry_s=60,
    window_threshold=1000,
    min_count=1000,
    service={
        "topic": "kafka://localhost:9092/user_clicks",
        "group": "test_group",
        "reports": True,
    },
)


def load_profile(source: str | Profile) -> Profile:
    """Load a profile by built-in name or TOML file path. A ``Profile`` is returned unchanged."""
    if isinstance(source, Profile):
        return source
    for profile in (PRODUCTION, TEST):
        if profile.name == source:
            return profile
    path = Path(source)
    try:
        config = tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ProfileError(f"cannot read profile {source!r}: {error}") from error
    if unknown_keys := sorted(set(config) - {*SETTINGS, *SERVICE_SETTINGS}):
        raise ProfileError(f"unknown settings: {', '.join(unknown_keys)}")
    limits = {setting: config.pop(setting, None) for setting in SETTINGS}
    return Profile(path.stem, **limits, service=config)
