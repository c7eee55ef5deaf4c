"""Rule-based risk scoring of session features, with the reasons for each score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.functions.rules import context_tag, fired_reasons, risk_band, rule_score
from trawlwatch.sources.layers import SUSPICIOUS_SESSIONS


def with_risk(sessions: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Add ``rule_score`` and ``risk_band``, which depend only on behavioural features."""
    return sessions.withColumn("rule_score", rule_score(config.thresholds)).withColumn(
        "risk_band", risk_band(col("rule_score"), config.risk_bands)
    )


def score_sessions(sessions: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Return the score, risk band, triggered rules and context tag for each enriched session."""
    explanation = {
        "context_tag": context_tag(),
        "top_reasons": fired_reasons(config.thresholds),
    }
    return (
        with_risk(sessions, config)
        .withColumns(explanation)
        .select(SUSPICIOUS_SESSIONS.columns)
    )
