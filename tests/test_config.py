"""Tests for config loading and process date parsing."""

from datetime import date
from pathlib import Path

import pytest

from trawlwatch import Config, Thresholds, load_config
from trawlwatch.dates import requested_dates

EXAMPLE_CONFIG_DIR = Path(__file__).parents[1] / "config"


def test_later_config_files_override_individual_keys(tmp_path):
    base_path = tmp_path / "base.toml"
    override_path = tmp_path / "trial.toml"
    base_path.write_text(
        '[thresholds]\nunique_paths = 5\n[known_bots]\ndomains = ["a.example"]'
    )
    override_path.write_text(
        'session_timeout_seconds = 60\n[thresholds]\nstatus_4xx_ratio = "off"'
    )
    config = load_config(base_path, override_path)
    assert (config.session_timeout_seconds, config.known_bots.domains) == (
        60,
        ("a.example",),
    )
    assert config.thresholds == Thresholds(unique_paths=5, status_4xx_ratio=None)


def test_example_configs_load_and_base_matches_defaults():
    assert load_config(EXAMPLE_CONFIG_DIR / "base.toml") == Config()
    assert load_config(
        EXAMPLE_CONFIG_DIR / "base.toml", EXAMPLE_CONFIG_DIR / "trial.toml"
    ).sampling.enabled


@pytest.mark.parametrize(
    "text",
    [
        "[thresholds]\nunique_path = 5",
        '[thresholds]\nunique_paths = "many"',
        '[known_bots]\ndomains = "a.example"',
        "thresholds = 5",
        "session_timeout_seconds = 0",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(ValueError):
        load_config(tmp_path / "bad.toml")


def test_date_range_is_inclusive():
    dates = requested_dates(start_date="2024-02-28", end_date=date(2024, 3, 1))
    assert dates == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


@pytest.mark.parametrize(
    "given",
    [
        (None, None, None),
        (None, "2025-03-03", None),
        (None, "2025-03-04", "2025-03-03"),
        ("2025-03-03", "2025-03-03", "2025-03-04"),
        ("2025-02-30", None, None),
    ],
)
def test_rejects_invalid_date_arguments(given):
    with pytest.raises(ValueError):
        requested_dates(*given)
