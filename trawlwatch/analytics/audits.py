"""Daily data quality checks on ingested requests and archived sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from trawlwatch.functions.clock import utc_date
from trawlwatch.functions.features import FEATURES
from trawlwatch.operators.sessions import SESSION_KEY

# Standard HTTP request methods.
HTTP_METHODS = (
    "GET",
    "HEAD",
    "POST",
    "PUT",
    "DELETE",
    "CONNECT",
    "OPTIONS",
    "TRACE",
    "PATCH",
)
REQUIRED_FIELDS = ("event_time", "src_ip", "method", "path")


def check_session_grain(sessions: DataFrame) -> DataFrame:
    """Check that session IDs are unique per date, and count IDs reused from earlier dates."""
    first_seen_date = F.min("session_date").over(Window.partitionBy("session_id"))
    per_session = sessions.groupBy(SESSION_KEY).agg(
        count("*").alias("copies"), first_seen_date.alias("first_use")
    )
    row_count = F.sum("copies")
    distinct_count = count("*")
    return per_session.groupBy("session_date").agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_sessions"),
        (row_count - distinct_count).alias("duplicate_rows"),
        (row_count == distinct_count).alias("grain_ok"),
        count_if(col("copies") > 1).alias("duplicated_sessions"),
        count_if(col("first_use") < col("session_date")).alias("reused_ids"),
    )


def audit_request_quality(requests: DataFrame) -> DataFrame:
    """Count duplicates, nulls and invalid values per ingestion date. Only nulls fail the audit."""
    null_checks = {
        f"null_{field}_rows": col(field).isNull() for field in REQUIRED_FIELDS
    }
    checks = {
        **null_checks,
        "invalid_method_rows": ~col("method").isin(*HTTP_METHODS),
        "invalid_status_rows": ~col("status_code").between(100, 599),
        "negative_bytes_rows": col("bytes_sent") < 0,
    }
    row_count = count("*")
    return (
        requests.groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            row_count.alias("row_count"),
            (row_count - count_distinct("event_id")).alias("duplicate_rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .withColumn("dq_passed", greatest(*null_checks) == 0)
    )


def feature_range_audit(sessions: DataFrame) -> DataFrame:
    """Validate each feature per date against its range and nullability in the feature catalog."""
    row_count = count("*")
    audits = []
    for feature in FEATURES:
        nulls = row_count - count(feature.name)
        out_of_range = count_if(feature.out_of_range())
        violations = out_of_range if feature.nullable else out_of_range + nulls
        audits.append(
            struct(
                lit(feature.name).alias("feature"),
                row_count.alias("row_count"),
                nulls.alias("null_rows"),
                out_of_range.alias("out_of_range_rows"),
                F.min(feature.name).cast("double").alias("min_value"),
                F.max(feature.name).cast("double").alias("max_value"),
                (violations == 0).alias("passed"),
            )
        )
    per_date = sessions.groupBy("session_date").agg(array(*audits).alias("audits"))
    return per_date.select("session_date", inline("audits"))
