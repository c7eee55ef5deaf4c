"""Extract dates from raw log lines so they can be partitioned by day before full parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trawlwatch.functions.clock import utc_date
from trawlwatch.functions.log_format import (
    TIMESTAMP_FORMAT,
    first_bracket_token,
    parse_log_timestamp,
)
from trawlwatch.functions.text import with_pushdown_barrier, map_lookup
from trawlwatch.sources.layers import QUARANTINED_RAW_LINES, RAW_LOGS

# Error types for lines without a date, mapped to the error message stored for each.
UNDATED_MESSAGES = {
    "timestamp_missing": "Could not extract timestamp token from raw line.",
    "timestamp_parse_failed": f"Failed to parse timestamp using format {TIMESTAMP_FORMAT}.",
}


def with_line_date(lines: DataFrame) -> DataFrame:
    """Add ``raw_timestamp`` (the first bracketed token) and its UTC date ``dt``, null if invalid.

    The input is returned unchanged if it already has both columns.
    """
    if {"raw_timestamp", "dt"}.issubset(lines.columns):
        return lines
    return lines.withColumn(
        "raw_timestamp", first_bracket_token(col("raw_line"))
    ).withColumn(
        "dt", with_pushdown_barrier(utc_date(parse_log_timestamp(col("raw_timestamp"))))
    )


def undated_reason() -> Column:
    """Return the error type for a ``with_line_date`` row whose date is null."""
    has_token = col("raw_timestamp") != ""
    return when(has_token, "timestamp_parse_failed").otherwise("timestamp_missing")


def dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have a valid timestamp, unchanged, with their date."""
    return with_line_date(lines).filter(col("dt").isNotNull()).select(RAW_LOGS.columns)


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that lack a valid timestamp, with an error type and message."""
    return (
        with_line_date(lines)
        .filter(col("dt").isNull())
        .withColumn("error_type", undated_reason())
        .withColumn("error_message", map_lookup(UNDATED_MESSAGES, col("error_type")))
        .select(QUARANTINED_RAW_LINES.columns)
    )
