"""Queries that run the daily pipeline end to end from raw log lines and inspect its output."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from trawlwatch.dates import requested_dates
from trawlwatch.operators.ingest import with_line_date
from trawlwatch.operators.validation import with_validation
from trawlwatch.plans import lineage, monitoring, stages
from trawlwatch.plans.replay import arrived_late, replay_lines
from trawlwatch.queries.shared import (
    run_pipeline_in_new_warehouse,
    run_dates_and_get_manifests,
    read_access_log,
    read_hostname_lookup,
    raise_on_stage_failure,
    create_scratch_warehouse,
    load_site_config,
)
from trawlwatch.sources.layers import (
    MANIFESTS,
    RAW_LOGS,
    RUN_METRICS,
    SUSPICIOUS_SESSIONS,
)
from trawlwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Diagnostic metrics stored in manifests but excluded from the standard metrics report.
_MANIFEST_ONLY_METRICS = (
    "other_date_rows",
    "beyond_calendar_lines",
    "invalid_requests_per_minute_rows",
    "invalid_session_duration_sec_rows",
    "invalid_mean_inter_request_gap_rows",
)


def daily_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every logged date, writing each layer, and return scored sessions with reasons."""
    return run_pipeline_in_new_warehouse(
        spark, data_dir, read_access_log(spark, data_dir)
    ).read(SUSPICIOUS_SESSIONS)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run metrics computed from each date's stored layers."""
    manifests = _manifests(spark, data_dir)
    return manifests.select("process_date", *RUN_METRICS).drop(*_MANIFEST_ONLY_METRICS)


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each date's metrics, listing every error and warning."""
    validated = with_validation(_manifests(spark, data_dir))
    return validated.select("process_date", "dq_passed", "errors", "warnings")


def run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's manifest: status, timing, validation messages and key row counts."""
    manifests = _manifests(spark, data_dir)
    return manifests.select(
        *manifests.drop(
            "failure", "dates_in_batch", "run_warnings", *RUN_METRICS
        ).columns,
        "raw_partition_rows",
        "normalized_rows",
        "suspicious_session_rows",
        "flagged_session_rows",
    )


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every date from the first logged date to the last, and report on each."""
    warehouse = create_scratch_warehouse(spark)
    stages.ingest(warehouse, read_access_log(spark, data_dir))
    logged_dates = warehouse.stored_dates(RAW_LOGS)
    backfill_dates = (
        requested_dates(start_date=logged_dates[0], end_date=logged_dates[-1])
        if logged_dates
        else []
    )
    return run_dates_and_get_manifests(warehouse, data_dir, backfill_dates).selectExpr(
        "process_date",
        "status",
        "failure",
        "raw_partition_rows AS raw_lines",
        "suspicious_session_rows AS session_count",
        "flagged_session_rows AS flagged_session_count",
        "high_risk_rows AS high_risk_session_count",
    )


def replay_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process on-time lines, replay late-arriving ones, and compare each date's session counts."""
    lines = with_line_date(read_access_log(spark, data_dir))
    warehouse = run_pipeline_in_new_warehouse(
        spark, data_dir, lines.filter(~arrived_late())
    )
    before = materialize(warehouse.read(MANIFESTS))
    late_lines = lines.filter(arrived_late())
    hostnames = read_hostname_lookup(spark, data_dir)
    config = load_site_config(spark, data_dir)
    raise_on_stage_failure(replay_lines(warehouse, hostnames, late_lines, config))

    def get_metric_before_replay(metric: str) -> Column:
        return zeroifnull(before[metric])

    after = warehouse.read(MANIFESTS)
    return after.join(before, "process_date", "left").select(
        "process_date",
        (
            after.raw_partition_rows - get_metric_before_replay("raw_partition_rows")
        ).alias("late_lines"),
        (~after.run_id.eqNullSafe(before.run_id)).alias("replayed"),
        get_metric_before_replay("suspicious_session_rows").alias("sessions_before"),
        get_metric_before_replay("flagged_session_rows").alias("flagged_before"),
        after.suspicious_session_rows.alias("sessions_after"),
        after.flagged_session_rows.alias("flagged_after"),
    )


def inspect_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per stored layer and date, and check the grain of the session layers."""
    warehouse = run_pipeline_in_new_warehouse(
        spark, data_dir, read_access_log(spark, data_dir)
    )
    return monitoring.inspect_layers(warehouse).drop("is_stored")


def line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every log line to its scored session or to the stage that dropped it."""
    warehouse = run_pipeline_in_new_warehouse(
        spark, data_dir, read_access_log(spark, data_dir)
    )
    if untraceable_count := lineage.untraceable_verdicts(warehouse).count():
        log.warning(
            "%d verdicts count other requests than their lines show", untraceable_count
        )
    event_order = col("event_order_in_session").cast("int")
    return lineage.line_lineage(warehouse).withColumn(
        "event_order_in_session", event_order
    )


def _manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline_in_new_warehouse(
        spark, data_dir, read_access_log(spark, data_dir)
    ).read(MANIFESTS)
