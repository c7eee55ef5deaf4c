"""Session feature preprocessing, expressed as SQL that is saved with each model."""

from trawlwatch.functions.features import FEATURE_NAMES

BEHAVIOUR_FEATURES = ["request_count", *FEATURE_NAMES]
CONTEXT_FLAGS = ["has_hostname", "is_known_bot_domain", "is_known_bot_ua"]


def log_scaled(feature: str) -> str:
    """Return SQL that log-scales a long-tailed feature, treating nulls and negatives as 0."""
    return f"log1p(greatest({feature}, 0))"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without loss of precision."""
    return f"{float(value)!r}D"
