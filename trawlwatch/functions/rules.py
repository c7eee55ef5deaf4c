"""Detection rules and expressions for a session's score, risk band, reasons and context tag."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    lit,
    when,
)

from trawlwatch.config import DEFAULTS, RiskBands, Thresholds

# Risk bands in descending order of severity, and context tags in order of precedence.
FLAGGED_BANDS = ("high", "medium", "low")
RISK_BANDS = (*FLAGGED_BANDS, "benign")
CONTEXT_TAGS = ("known_bot_candidate", "unresolved_host", "no_context_signal")


@dataclass(frozen=True)
class Rule:
    """A rule that fires when a session feature reaches its threshold. It never fires on null."""

    reason: str
    feature: str
    fires_below: bool = False

    def fires(self, thresholds: Thresholds = DEFAULTS.thresholds) -> Column:
        value = col(self.feature)
        limit = getattr(thresholds, self.feature)
        if limit is None:
            return lit(False)
        return coalesce(
            value <= limit if self.fires_below else value >= limit, lit(False)
        )


# Each rule pairs a reported reason code with the feature it tests.
RULES = (
    Rule("high_requests_per_minute", "requests_per_minute"),
    Rule("high_unique_paths", "unique_paths"),
    Rule("high_unique_path_templates", "unique_path_templates"),
    Rule("high_missing_referer_ratio", "missing_referer_ratio"),
    Rule("high_html_to_asset_ratio", "html_to_asset_ratio"),
    Rule("high_4xx_ratio", "status_4xx_ratio"),
    Rule("low_mean_inter_request_gap", "mean_inter_request_gap", fires_below=True),
)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a non-null array of the names whose condition is true, in input order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def rule_score(thresholds: Thresholds = DEFAULTS.thresholds) -> Column:
    """Count the rules that fire for a session."""
    first, *rest = (rule.fires(thresholds).cast("int") for rule in RULES)
    return sum(rest, first)


def fired_reasons(thresholds: Thresholds = DEFAULTS.thresholds) -> Column:
    return true_condition_names({rule.reason: rule.fires(thresholds) for rule in RULES})


def risk_band(score: Column, bands: RiskBands = DEFAULTS.risk_bands) -> Column:
    return (
        when(score >= bands.high_min_score, "high")
        .when(score >= bands.medium_min_score, "medium")
        .when(score >= bands.low_min_score, "low")
        .otherwise("benign")
    )


def severity_rank() -> Column:
    """Map the ``risk_band`` column to a rank from 1 (high) to 4 (benign)."""
    return array_position(lit(list(RISK_BANDS)), col("risk_band")).cast("int")


def is_elevated() -> Column:
    """Check for medium or high risk. Investigations skip low, as one rule can fire by chance."""
    return col("risk_band").isin("high", "medium")


def context_tag() -> Column:
    """Tag the client by bot and hostname signals. The tag never affects the risk classification."""
    known_bot, unresolved, no_signal = CONTEXT_TAGS
    return (
        when(col("is_known_bot_domain") | col("is_known_bot_ua"), known_bot)
        .when(~col("has_hostname"), unresolved)
        .otherwise(no_signal)
    )
