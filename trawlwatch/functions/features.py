"""Session feature definitions and their valid ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct


@dataclass(frozen=True)
class Feature:
    """A behavioural session metric. All features are non-negative."""

    name: str
    meaning: str
    maximum: float | None = None
    nullable: bool = False

    def out_of_range(self) -> Column:
        value = col(self.name)
        return value < 0 if self.maximum is None else ~value.between(0, self.maximum)


FEATURES = (
    Feature(
        "requests_per_minute", "Pace; a session within one second counts as one minute."
    ),
    Feature("session_duration_sec", "Seconds from the first request to the last."),
    Feature("unique_paths", "How much of the site was fetched."),
    Feature("unique_path_templates", "How many kinds of endpoint were fetched."),
    Feature(
        "missing_referer_ratio", "Share of requests that followed no link.", maximum=1
    ),
    Feature(
        "html_to_asset_ratio",
        "Other requests per static asset, which scripts tend to skip; null without assets.",
        nullable=True,
    ),
    Feature(
        "status_4xx_ratio",
        "Share of client errors, typical of guessed URLs.",
        maximum=1,
    ),
    Feature(
        "mean_inter_request_gap",
        "Mean seconds since the visitor's previous request; null if there was none.",
        nullable=True,
    ),
)
FEATURE_NAMES = [feature.name for feature in FEATURES]


def feature_rows(feature_names: list[str] = FEATURE_NAMES) -> Column:
    """Return a generator expression that unpivots to ``(feature, value)`` rows, keeping nulls."""
    feature_structs = [
        struct(lit(name).alias("feature"), col(name).cast("double").alias("value"))
        for name in feature_names
    ]
    return inline(array(*feature_structs))
