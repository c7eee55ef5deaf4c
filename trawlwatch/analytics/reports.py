"""The standard reports that analysts read after a run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from trawlwatch.functions.rules import CONTEXT_TAGS, is_elevated, severity_rank
from trawlwatch.operators.ingest import undated_reason, with_line_date
from trawlwatch.operators.parse import (
    PARSE_ERROR_MESSAGES,
    validate_lines,
    prefilter_parse_failures,
)
from trawlwatch.operators.sessions import SESSION_KEY

# The features that best distinguish high-risk sessions, keyed by report label.
COMPARED_FEATURES = {
    "Requests per minute": "requests_per_minute",
    "Inter-request gap (sec)": "mean_inter_request_gap",
    "Unique paths": "unique_paths",
    "Missing referer ratio": "missing_referer_ratio",
}
# Inclusive upper bound of each sessions-per-address bucket. Higher counts fall into "20+".
SESSION_BUCKETS = {"1": 1, "2-5": 5, "6-10": 10, "11-20": 20}


def _percentage(count: Column, total: Column) -> Column:
    return F.round(100 * count / total, 2)


def risk_band_distribution(scored: DataFrame) -> DataFrame:
    """Return the daily session count and share for each risk band."""
    session_count = F.count("*")
    daily_total = F.sum(session_count).over(Window.partitionBy("session_date"))
    return scored.groupBy("session_date", "risk_band").agg(
        severity_rank().alias("severity_rank"),
        session_count.alias("session_count"),
        (session_count / daily_total).alias("session_share"),
    )


def context_tag_distribution(scored: DataFrame) -> DataFrame:
    """Count sessions per day and context tag."""
    return scored.groupBy("session_date", "context_tag").agg(
        F.count("*").alias("session_count")
    )


def top_suspicious_sessions(
    scored: DataFrame, per_day: int = 10, include_benign: bool = False
) -> DataFrame:
    """Return each day's top-scoring sessions with ``session_rank``; ties go to the fastest."""
    candidates = (
        scored if include_benign else scored.filter(col("risk_band") != "benign")
    )
    rank_window = Window.partitionBy("session_date").orderBy(
        desc("rule_score"), desc_nulls_last("requests_per_minute"), "session_id"
    )
    ranked = candidates.withColumn("session_rank", row_number().over(rank_window))
    return ranked.filter(col("session_rank") <= per_day)


def benign_vs_high_risk(scored: DataFrame) -> DataFrame:
    """Return the mean of each compared feature for benign and high-risk sessions."""

    def mean_for_band(band: str, feature: str) -> Column:
        return F.round(avg(when(col("risk_band") == band, col(feature))), 2)

    comparisons = [
        struct(
            lit(label).alias("feature"),
            mean_for_band("benign", feature).alias("benign"),
            mean_for_band("high", feature).alias("high_risk"),
        )
        for label, feature in COMPARED_FEATURES.items()
    ]
    return scored.agg(array(*comparisons).alias("comparisons")).select(
        inline("comparisons")
    )


def context_signals_by_band(scored: DataFrame) -> DataFrame:
    """Return the count and percentage of sessions with each context tag, per risk band."""
    session_count = F.count("*")
    agg_exprs = [session_count.alias("total_sessions")]
    for tag in CONTEXT_TAGS:
        tag_count = count_if(col("context_tag") == tag)
        pct = _percentage(tag_count, session_count).alias(
            f"{tag.removesuffix('_candidate')}_pct"
        )
        agg_exprs += [tag_count.alias(tag), pct]
    return scored.groupBy("risk_band").agg(*agg_exprs).sort(severity_rank())


def suspicious_ip_distribution(scored: DataFrame) -> DataFrame:
    """Count addresses, bucketed by their number of medium- and high-risk sessions."""
    labels = [*SESSION_BUCKETS, "20+"]
    cases = [
        when(col("count") <= bound, label) for label, bound in SESSION_BUCKETS.items()
    ]
    ip_count = F.count("*")
    total_ips = F.sum(ip_count).over(Window.partitionBy())
    return (
        scored.filter(is_elevated())
        .groupBy("src_ip")
        .count()
        .groupBy(coalesce(*cases, lit(labels[-1])).alias("suspicious_sessions_bucket"))
        .agg(
            ip_count.alias("ip_count"),
            _percentage(ip_count, total_ips).alias("percentage"),
        )
        .sort(array_position(lit(labels), col("suspicious_sessions_bucket")))
    )


def trace_sessions(
    sessionized: DataFrame, selected_sessions: DataFrame, max_requests: int = 10
) -> DataFrame:
    """Return the first requests of each selected session as evidence for its score."""
    return (
        sessionized.filter(col("event_order_in_session") <= max_requests)
        .join(selected_sessions.select(*SESSION_KEY, "rule_score"), SESSION_KEY)
        .select(
            *SESSION_KEY,
            col("event_order_in_session").cast("int"),
            "rule_score",
            "event_id",
            "event_time",
            "path_template",
            "status_code",
            "referer",
        )
    )


def quarantine_stats(lines: DataFrame) -> DataFrame:
    """Count quarantined log lines and their distinct source files per stage and reason."""
    is_undated = col("dt").isNull()
    outcome = col("outcome")
    stage = when(is_undated, "ingest").otherwise("parse")
    reason = when(is_undated, undated_reason()).otherwise(outcome)
    return (
        validate_lines(prefilter_parse_failures(with_line_date(lines)))
        .filter(is_undated | outcome.isin(*PARSE_ERROR_MESSAGES))
        .groupBy(stage.alias("stage"), reason.alias("reason"))
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("source_file").alias("source_file_count"),
        )
        .withColumn(
            "line_share", col("line_count") / lines.select(F.count("*")).scalar()
        )
    )
