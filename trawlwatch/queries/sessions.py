"""Queries that sessionize requests, compute features and score sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trawlwatch.analytics import session_studies
from trawlwatch.config import DEFAULTS
from trawlwatch.operators import enrich, sampling, sessions
from trawlwatch.operators.parse import normalize_requests
from trawlwatch.plans import stages
from trawlwatch.queries.shared import (
    read_session_archive,
    enrich_session_archive,
    read_hostname_lookup,
    requests,
    score_session_archive,
    create_scratch_warehouse,
    load_site_config,
)
from trawlwatch.sources import layers
from trawlwatch.sources.warehouse import Warehouse

_REQUEST_COLUMNS = ["event_id", "src_ip", "user_agent", "event_time"]


def sessionize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each day's requests with a previous-day look-back, and write the result."""
    return (
        _build_sessionized_warehouse(spark, data_dir)
        .read(layers.SESSIONIZED_EVENTS)
        .select(
            *sessions.SESSION_KEY,
            col("event_order_in_session").cast("int"),
            *_REQUEST_COLUMNS,
            "prev_event_time",
            "gap_from_prev_request_sec",
            "is_new_session",
            "session_sequence",
            "session_event_count",
            "session_start_ts",
            "session_end_ts",
            "session_duration_sec",
            "path",
            "status_code",
            "referer",
        )
    )


def sessionize_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full history at once so that sessions are not split at midnight."""
    return sessions.sessionize_continuous(
        requests(spark, data_dir).select(_REQUEST_COLUMNS)
    ).select(
        "session_id",
        col("event_order_in_session").cast("int"),
        *_REQUEST_COLUMNS,
        "session_sequence",
        "session_date",
        "session_start_ts",
        "session_end_ts",
        "session_event_count",
    )


def session_input_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sessionization input size for each day and its look-back window."""
    return sessions.daily_input_sizes(requests(spark, data_dir))


def daily_request_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of each day's first requests used in sampled runs."""
    columns = ["event_id", "event_time", "src_ip", "user_agent", "path"]
    rows_per_day = DEFAULTS.sampling.rows_per_day
    sample = sampling.first_requests_of_day(requests(spark, data_dir), rows_per_day)
    return sample.select("event_date", "sample_rank", *columns)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features for each day's stored sessions."""
    warehouse = _build_sessionized_warehouse(spark, data_dir)
    stages.compute_features(warehouse)
    return warehouse.read(layers.SESSION_FEATURES)


def clean_hostname_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reverse DNS lookups to one hostname per IP address, counting dropped records."""
    return enrich.clean_lookup(read_hostname_lookup(spark, data_dir))


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hostnames and known-crawler signals to the archived sessions."""
    features = read_session_archive(spark, data_dir)
    warehouse = create_scratch_warehouse(spark).with_external(
        layers.SESSION_FEATURES, features
    )
    stages.enrich(
        warehouse,
        read_hostname_lookup(spark, data_dir),
        config=load_site_config(spark, data_dir),
    )
    return warehouse.read(layers.SESSION_FEATURES_ENRICHED)


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score, risk band, reasons and context tag for every archived session."""
    enriched = enrich_session_archive(spark, data_dir)
    warehouse = create_scratch_warehouse(spark).with_external(
        layers.SESSION_FEATURES_ENRICHED, enriched
    )
    stages.score(warehouse)
    return warehouse.read(layers.SUSPICIOUS_SESSIONS)


def daily_abuse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archived day's flagged sessions by risk band and by IP address."""
    scored = score_session_archive(spark, data_dir)
    warehouse = create_scratch_warehouse(spark).with_external(
        layers.SUSPICIOUS_SESSIONS, scored
    )
    stages.summarize_abuse(warehouse)
    return warehouse.read(layers.DAILY_ABUSE_SUMMARY)


def timeout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the inactivity timeout affects the number and size of sessions."""
    return session_studies.compute_timeout_sensitivity(requests(spark, data_dir))


def midnight_session_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that daily runs drop because their session began the day before."""
    return session_studies.compute_midnight_session_loss(requests(spark, data_dir))


def session_timing_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure request interval regularity in longer sessions; low variance indicates automation."""
    return session_studies.compute_session_timing_regularity(requests(spark, data_dir))


def _build_sessionized_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    normalized = normalize_requests(requests(spark, data_dir))
    warehouse = create_scratch_warehouse(spark).with_external(
        layers.NORMALIZED_EVENTS, normalized
    )
    stages.sessionize(warehouse)
    return warehouse
