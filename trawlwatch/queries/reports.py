"""Queries that report on scored sessions, audit data quality and evaluate the detection rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trawlwatch.analytics import (
    audits,
    blocking,
    offenders,
    reports,
    rule_tuning,
    traffic,
)
from trawlwatch.operators.features import session_features
from trawlwatch.operators.parse import with_path_classes
from trawlwatch.operators.scoring import score_sessions, with_risk
from trawlwatch.operators.sessions import sessionize_daily
from trawlwatch.plans.cases import ANALYST_CASES, queue_cases
from trawlwatch.queries.shared import (
    read_session_archive,
    enrich_session_archive,
    requests,
    reviews,
    score_session_archive,
    create_scratch_warehouse,
)
from trawlwatch.sources.inputs import read_table
from trawlwatch.sources.layers import SUSPICIOUS_SESSIONS
from trawlwatch.sources.scratch import materialize


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of sessions across risk bands."""
    return reports.risk_band_distribution(score_session_archive(spark, data_dir))


def context_tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's sessions from known crawlers, unresolved hosts and all others."""
    return reports.context_tag_distribution(
        score_sessions(enrich_session_archive(spark, data_dir))
    )


def top_suspicious_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most suspicious sessions per day for analyst review."""
    return reports.top_suspicious_sessions(
        score_session_archive(spark, data_dir)
    ).select(
        "session_date",
        "session_rank",
        "session_id",
        "src_ip",
        "user_agent",
        "session_start_ts",
        "request_count",
        "requests_per_minute",
        "rule_score",
        "risk_band",
    )


def benign_vs_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average behaviour of benign and high-risk sessions."""
    return reports.benign_vs_high_risk(score_session_archive(spark, data_dir))


def context_signals_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize known crawlers and unresolved hosts by risk band."""
    return reports.context_signals_by_band(
        score_sessions(enrich_session_archive(spark, data_dir))
    )


def suspicious_ip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket IP addresses by their number of medium- and high-risk sessions."""
    return reports.suspicious_ip_distribution(score_session_archive(spark, data_dir))


def session_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten requests of every high-risk session."""
    sessionized, scored = _scored_requests(spark, data_dir)
    return reports.trace_sessions(
        sessionized, scored.filter(col("risk_band") == "high")
    )


def endpoint_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each endpoint's traffic from medium- and high-risk sessions."""
    return traffic.compute_endpoint_exposure(*_scored_requests(spark, data_dir))


def session_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the archive has one row per session and date."""
    return audits.check_session_grain(read_session_archive(spark, data_dir))


def request_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls and invalid values in each day's input requests."""
    return audits.audit_request_quality(requests(spark, data_dir))


def feature_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate archived features against their range and nullability constraints."""
    return audits.feature_range_audit(read_session_archive(spark, data_dir))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each candidate rule set would move sessions between risk bands."""
    rule_sets = read_table(spark, data_dir, "rule_sets")
    return rule_tuning.compare_rule_sets(
        score_session_archive(spark, data_dir), rule_sets
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of rules fires together, to identify redundant rules."""
    return rule_tuning.compute_rule_cooccurrence(read_session_archive(spark, data_dir))


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule fires per day and how many verdicts depend on it."""
    return rule_tuning.compute_rule_impact(score_session_archive(spark, data_dir))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule score against analyst labels at every threshold."""
    return rule_tuning.evaluate_rule_accuracy(
        score_session_archive(spark, data_dir), reviews(spark, data_dir)
    )


def fit_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold at which each rule best separates labelled scrapers from the rest."""
    return rule_tuning.fit_rule_thresholds(
        read_session_archive(spark, data_dir), reviews(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feature's distribution in the latest week."""
    return rule_tuning.feature_drift(read_session_archive(spark, data_dir))


def flagged_ip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IP addresses by flagged session count, with their cumulative share of the total."""
    return offenders.flagged_ip_concentration(score_session_archive(spark, data_dir))


def ip_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over the preceding week for each IP address and date."""
    return offenders.ip_history_features(score_session_archive(spark, data_dir))


def repeat_offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that are flagged on consecutive days."""
    return offenders.repeat_offender_streaks(score_session_archive(spark, data_dir))


def analyst_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's flagged IPs as cases, with reasons, network, blocklist entries and history."""
    scored = score_sessions(enrich_session_archive(spark, data_dir))
    warehouse = create_scratch_warehouse(spark).with_external(
        SUSPICIOUS_SESSIONS, scored
    )
    lookup_tables = [
        read_table(spark, data_dir, name)
        for name in ("network_ranges", "ip_reputation")
    ]
    queue_cases(warehouse, *lookup_tables)
    return warehouse.read(ANALYST_CASES)


def blocking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six blocking policies on the archive, counting the traffic each would block."""
    return blocking.backtest_blocking_policies(
        score_session_archive(spark, data_dir), reviews(spark, data_dir)
    )


def _scored_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return requests sessionized by day (materialized for reuse) and the scored sessions."""
    unused_columns = (
        "method",
        "query_string",
        "protocol",
        "ingested_at",
        "source_file",
    )
    sessionized = sessionize_daily(requests(spark, data_dir).drop(*unused_columns))
    sessionized = materialize(with_path_classes(sessionized))
    return sessionized, with_risk(session_features(sessionized))
