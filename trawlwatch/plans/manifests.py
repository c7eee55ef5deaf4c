"""Manifests for each date's latest run: status, timing, validation messages and all metrics."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat, lit, when

from trawlwatch.functions.text import map_lookup
from trawlwatch.operators.validation import with_validation
from trawlwatch.sources.layers import MANIFESTS

# Failure types recorded in a manifest. Stage failures supply their own error message.
STAGE_FAILURE = "stage"
FAILURE_MESSAGES = {
    "missing_input": "no raw log lines for this date",
    "validation": "run-level validation failed",
}
INCOMPLETE_LOOK_BACK = (
    "the look-back lacks files of the day before that could not be read"
)


@dataclass(frozen=True)
class BatchTiming:
    """Start and end times of a batch, and the number of dates it covers."""

    started: datetime
    completed: datetime
    dates: int


def build_manifests(
    metrics: DataFrame,
    timing: BatchTiming,
    stage_error: str | None = None,
    incomplete_look_backs: Collection[date] = (),
) -> DataFrame:
    """Build one manifest per metrics row. ``stage_error`` is the failed stage's message, if any."""
    day = col("process_date").cast("string")
    stage_error_col = lit(stage_error).cast("string")
    failure_type = (
        when(stage_error_col.isNotNull(), STAGE_FAILURE)
        .when(col("raw_partition_rows") == 0, "missing_input")
        .when(~col("dq_passed"), "validation")
    )
    # Avoid a negative duration if the wall clock is set back during a run.
    started = timing.started
    completed = max(timing.started, timing.completed)
    has_incomplete_look_back = day.isin([*map(str, incomplete_look_backs)])
    manifest_columns = {
        "run_id": concat(day, lit(f"__{_format_timestamp(started)}")),
        "status": when(failure_type.isNull(), "success").otherwise("failed"),
        "failure": failure_type,
        "started_at": lit(_format_timestamp(started)),
        "completed_at": lit(_format_timestamp(completed)),
        "duration_sec": lit(int((completed - started).total_seconds())).cast("bigint"),
        "dates_in_batch": lit(timing.dates),
        "dq_passed": col("dq_passed") & stage_error_col.isNull(),
        "validation_errors": array_join("errors", ","),
        "validation_warnings": array_join("warnings", ","),
        "run_warnings": when(has_incomplete_look_back, INCOMPLETE_LOOK_BACK).otherwise(
            ""
        ),
        "error_message": coalesce(
            stage_error_col, map_lookup(FAILURE_MESSAGES, failure_type), lit("")
        ),
    }
    return (
        with_validation(metrics).withColumns(manifest_columns).select(MANIFESTS.columns)
    )


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat(timespec="microseconds")
