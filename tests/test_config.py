"""Tests for profile loading and validation before detector startup."""

import dataclasses

import pytest

from clickwarden.config import PRODUCTION, TEST, Profile, ProfileError, load_profile

SETTINGS_TOML = (
    "window_s = 30\nslide_s = 5\nexpiry_s = 90\nwindow_threshold = 7\nmin_count = 3\n"
)


def test_loads_built_in_profiles_by_name():
    assert load_profile("production") == Profile(
        "production", 600, 10, 600, 10_000, 1000
    )
    assert load_profile("test") == Profile("test", 60, 10, 60, 1000, 1000)
    assert load_profile(TEST) is TEST


def test_loads_profile_from_file(tmp_path):
    (tmp_path / "strict.toml").write_text(SETTINGS_TOML)
    assert load_profile(str(tmp_path / "strict.toml")) == Profile(
        "strict", 30, 5, 90, 7, 3
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (SETTINGS_TOML + "windows_s = 1", "unknown settings: windows_s"),
        (
            SETTINGS_TOML.replace("min_count = 3", ""),
            "min_count must be a positive integer",
        ),
        (SETTINGS_TOML + 'reports = "yes"', "reports must be of type bool"),
        ("window_s =", "cannot read profile"),
    ],
)
def test_rejects_invalid_profile_file(tmp_path, text, complaint):
    (tmp_path / "faulty.toml").write_text(text)
    with pytest.raises(ProfileError, match=complaint):
        load_profile(str(tmp_path / "faulty.toml"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"slide_s": 0}, "slide_s must be a positive integer"),
        ({"min_count": True}, "min_count must be a positive integer"),
        ({"window_threshold": 1.5}, "window_threshold must be a positive integer"),
        ({"slide_s": 7}, "slide_s must divide window_s"),
        ({"expiry_s": 599}, "expiry_s must be at least window_s"),
    ],
)
def test_rejects_invalid_settings(change, complaint):
    with pytest.raises(ProfileError, match=complaint):
        dataclasses.replace(PRODUCTION, **change)
