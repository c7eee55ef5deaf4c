"""Detection pipeline configuration. TOML files override these defaults per environment."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path


@dataclass(frozen=True)
class Thresholds:
    """Threshold for each detection rule, named after its feature. ``None`` disables the rule."""

    requests_per_minute: float | None = 30
    unique_paths: float | None = 20
    unique_path_templates: float | None = 20
    missing_referer_ratio: float | None = 0.8
    html_to_asset_ratio: float | None = 3.0
    status_4xx_ratio: float | None = 0.3
    mean_inter_request_gap: float | None = 2


@dataclass(frozen=True)
class RiskBands:
    """Minimum rule score for each risk band; scores below the low band are benign."""

    high_min_score: int = 4
    medium_min_score: int = 2
    low_min_score: int = 1


@dataclass(frozen=True)
class KnownBots:
    """Literal patterns for known crawlers. Matches add context but never raise the score."""

    # Reverse DNS domains and user-agent names of the major public crawlers.
    domains: tuple[str, ...] = (
        "googlebot.com",
        "google.com",
        "googleusercontent.com",
        "search.msn.com",
        "bing.com",
        "crawl.facebook.com",
        "baidu.com",
        "baidu.jp",
    )
    user_agents: tuple[str, ...] = (
        "googlebot",
        "bingbot",
        "ahrefsbot",
        "yandexbot",
        "duckduckbot",
        "semrushbot",
        "mj12bot",
        "baiduspider",
    )


@dataclass(frozen=True)
class Sampling:
    """Limits sessionization to the first ``rows_per_day`` requests of each day, for trial runs."""

    enabled: bool = False
    rows_per_day: int = 100_000


@dataclass(frozen=True)
class CompactionLimits:
    """Compaction thresholds and target file size for a date partition.

    A partition may hold ``few_files`` files, or more if they average at least ``min_mean_bytes``.
    No file may exceed ``max_bytes``.
    """

    few_files: int = 10
    min_mean_bytes: int = 32 * 2**20
    target_bytes: int = 128 * 2**20
    max_bytes: int = 512 * 2**20


@dataclass(frozen=True)
class Config:
    """All settings for a pipeline run, except data paths."""

    session_timeout_seconds: int = 1800
    exclude_boundary_gap: bool = False
    dates_per_batch: int = 14
    thresholds: Thresholds = Thresholds()
    risk_bands: RiskBands = RiskBands()
    known_bots: KnownBots = KnownBots()
    sampling: Sampling = Sampling()
    file_limits: CompactionLimits = CompactionLimits()

    def __post_init__(self) -> None:
        if self.session_timeout_seconds < 1:
            raise ValueError("session_timeout_seconds must be at least 1")
        if self.dates_per_batch < 1:
            raise ValueError("dates_per_batch must be at least 1")


DEFAULTS = Config()


def load_config(*paths: str | Path) -> Config:
    """Apply TOML overrides to the defaults in order, e.g. a base file, then an environment file."""
    config = DEFAULTS
    for path in paths:
        config = _apply_overrides(
            config, tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    return config


def _apply_overrides(section, overrides: dict):
    unknown_keys = overrides.keys() - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"unknown {type(section).__name__} settings: {sorted(unknown_keys)}"
        )
    return replace(
        section,
        **{name: _parse_setting(section, name, overrides[name]) for name in overrides},
    )


def _parse_setting(section, name: str, value):
    current = getattr(section, name)
    if isinstance(section, Thresholds) and (
        value == "off" or type(value) in (int, float)
    ):
        return None if value == "off" else value
    if is_dataclass(current) and isinstance(value, dict):
        return _apply_overrides(current, value)
    if isinstance(current, tuple) and isinstance(value, list):
        return tuple(value)
    if type(value) is type(current):
        return value
    raise ValueError(f"{value!r} is not a valid value for {name}")
