"""Definitions of the datasets written by a detection run, from raw logs to manifests."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Layer:
    """A stored dataset, defined by its folder name, DDL schema and date partition column.

    Set ``rebalanced`` for layers that would otherwise get one small file per task and date. Their
    rows are rebalanced by date before writing, so a partition's file count scales with its size.
    """

    name: str
    schema: str
    date_column: str | None
    file_format: str = "parquet"
    rebalanced: bool = False

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


RAW_LOGS = Layer(
    "raw_logs", "line_id bigint, raw_line string, dt date, source_file string", "dt"
)

QUARANTINED_RAW_LINES = Layer(
    "quarantined_raw_lines",
    """line_id bigint, raw_line string, raw_timestamp string, error_type string,
    error_message string, source_file string""",
    None,
    rebalanced=True,
)

NORMALIZED_EVENTS = Layer(
    "normalized_events",
    """line_id bigint, event_time timestamp, event_date date, src_ip string, method string,
    raw_path string, path string, path_template string, query_string string, protocol string,
    status_code int, bytes_sent bigint, referer string, user_agent string, is_asset boolean,
    asset_type string, is_robots_request boolean, source_file string, line_hash string,
    ingested_at timestamp""",
    "event_date",
)

QUARANTINED_RAW_EVENTS = Layer(
    "quarantined_raw_events",
    """line_id bigint, process_date date, raw_line string, error_type string, error_code string,
    error_message string, source_file string, line_hash string, ingested_at timestamp""",
    "process_date",
    rebalanced=True,
)

PARSE_FAILURE_SUMMARY = Layer(
    "parse_failure_summary",
    "process_date date, error_type string, error_code string, error_count bigint",
    "process_date",
)

SESSIONIZED_EVENTS = Layer(
    "sessionized_events",
    """session_date date, session_id string, event_order_in_session bigint, event_id bigint,
    src_ip string, user_agent string, event_time timestamp, prev_event_time timestamp,
    gap_from_prev_request_sec bigint, is_new_session int, session_sequence bigint,
    session_event_count bigint, session_start_ts timestamp, session_end_ts timestamp,
    session_duration_sec bigint, method string, raw_path string, path string, path_template string,
    query_string string, protocol string, status_code int, bytes_sent bigint, referer string,
    is_asset boolean, asset_type string, is_robots_request boolean, source_file string,
    line_hash string, ingested_at timestamp""",
    "session_date",
)

SESSION_FEATURES = Layer(
    "session_features",
    """session_id string, session_date date, src_ip string, user_agent string,
    session_start_ts timestamp, request_count bigint, requests_per_minute double,
    session_duration_sec bigint, unique_paths bigint, unique_path_templates bigint,
    missing_referer_ratio double, html_to_asset_ratio double, status_4xx_ratio double,
    mean_inter_request_gap double""",
    "session_date",
    rebalanced=True,
)

SESSION_FEATURES_ENRICHED = Layer(
    "session_features_enriched",
    f"""{SESSION_FEATURES.schema}, hostname string, has_hostname boolean,
    is_known_bot_domain boolean, is_known_bot_ua boolean""",
    "session_date",
    rebalanced=True,
)

# Contains a verdict for every session, including benign ones.
SUSPICIOUS_SESSIONS = Layer(
    "suspicious_sessions",
    f"""{SESSION_FEATURES.schema}, hostname string, has_hostname boolean,
    is_known_bot_domain boolean, context_tag string, rule_score int, risk_band string,
    top_reasons array<string>""",
    "session_date",
    rebalanced=True,
)

DAILY_ABUSE_SUMMARY = Layer(
    "daily_abuse_summary",
    """event_date date, suspicious_session_count bigint, high_risk_session_count bigint,
    medium_risk_session_count bigint, low_risk_session_count bigint,
    top_flagged_ips array<struct<src_ip: string, session_count: bigint>>,
    risk_band_distribution array<struct<risk_band: string, session_count: bigint>>""",
    "event_date",
)

# Metrics collected for each process date, in reporting order.
RUN_METRICS = (
    "raw_partition_rows",
    "normalized_rows",
    "quarantined_raw_lines",
    "parse_error_raw_events",
    "parse_error_type_count",
    "other_date_rows",
    "beyond_calendar_lines",
    "sessionized_rows",
    "session_feature_rows",
    "session_feature_enriched_rows",
    "suspicious_session_rows",
    "flagged_session_rows",
    "non_benign_ratio_pct",
    "high_risk_rows",
    "medium_risk_rows",
    "low_risk_rows",
    "benign_rows",
    "normalized_duplicate_rows",
    "session_feature_duplicate_rows",
    "session_feature_enriched_duplicate_rows",
    "suspicious_duplicate_rows",
    "normalized_null_event_time_rows",
    "normalized_null_src_ip_rows",
    "normalized_null_method_rows",
    "normalized_null_path_rows",
    "sessionized_null_session_id_rows",
    "invalid_missing_referer_ratio_rows",
    "invalid_status_4xx_ratio_rows",
    "invalid_html_to_asset_ratio_rows",
    "invalid_requests_per_minute_rows",
    "invalid_session_duration_sec_rows",
    "invalid_mean_inter_request_gap_rows",
    "invalid_risk_band_rows",
    "invalid_context_tag_rows",
    "summary_rows",
)

METRICS_SCHEMA = ", ".join(
    f"{name} {'double' if name.endswith('_pct') else 'bigint'}" for name in RUN_METRICS
)

MANIFESTS = Layer(
    "manifests",
    f"""process_date date, run_id string, status string, failure string, started_at string,
    completed_at string, duration_sec bigint, dates_in_batch int, dq_passed boolean,
    validation_errors string, validation_warnings string, run_warnings string,
    error_message string, {METRICS_SCHEMA}""",
    "process_date",
    file_format="json",
)

LAYERS = (
    RAW_LOGS,
    QUARANTINED_RAW_LINES,
    NORMALIZED_EVENTS,
    QUARANTINED_RAW_EVENTS,
    PARSE_FAILURE_SUMMARY,
    SESSIONIZED_EVENTS,
    SESSION_FEATURES,
    SESSION_FEATURES_ENRICHED,
    SUSPICIOUS_SESSIONS,
    DAILY_ABUSE_SUMMARY,
    MANIFESTS,
)
