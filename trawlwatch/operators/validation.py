"""Data quality checks on daily run metrics. Errors fail the day; warnings flag it for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size, zeroifnull

from trawlwatch.functions.rules import true_condition_names
from trawlwatch.sources.layers import RUN_METRICS

# Duplicate log lines are normal. Any other duplicate, null or invalid value is a defect.
_DEFECT_METRICS = [
    metric
    for metric in RUN_METRICS
    if {"duplicate", "null", "invalid"} & set(metric.split("_"))
    and metric != "normalized_duplicate_rows"
]

# Rule names as they appear in manifests. Most are also the rule's SQL predicate.
ERROR_RULES = (
    "normalized_rows > raw_partition_rows",
    "quarantined_raw_lines > raw_partition_rows",
    "session_feature_enriched_rows != session_feature_rows",
    "session_feature_rows > sessionized_rows",
    "suspicious_session_rows > session_feature_rows",
    "suspicious_session_rows > session_feature_enriched_rows",
    "flagged_session_rows > suspicious_session_rows",
    "summary_rows must be 0 or 1",
    *[f"{metric} > 0" for metric in _DEFECT_METRICS],
)
WARNING_RULES = (
    "normalized_duplicate_rows > 0",
    "quarantined_raw_lines > 0",
    "parse_error_rows > 0",
    "flagged_ratio > 0.9",
    "benign_rows == 0",
)
_CONDITIONS = {
    "summary_rows must be 0 or 1": "summary_rows NOT IN (0, 1)",
    "parse_error_rows > 0": "parse_error_raw_events > 0",
    "flagged_ratio > 0.9": "try_divide(flagged_session_rows, session_feature_rows) > 0.9",
    "benign_rows == 0": "session_feature_rows > 0 AND benign_rows = 0",
}


def with_validation(metrics: DataFrame) -> DataFrame:
    """Add ``errors`` and ``warnings``, listing the violated rules, and the ``dq_passed`` flag.

    Null or missing metrics default to 0.
    """
    metric_cols = dict.fromkeys(RUN_METRICS, lit(0))
    metric_cols |= {
        name: zeroifnull(name) for name in metrics.columns if name in RUN_METRICS
    }
    violations = {
        column: true_condition_names(
            {rule: expr(_CONDITIONS.get(rule, rule)) for rule in rules}
        )
        for column, rules in (("errors", ERROR_RULES), ("warnings", WARNING_RULES))
    }
    validated = metrics.withColumns(metric_cols).withColumns(violations)
    return validated.withColumn("dq_passed", size("errors") == 0)
