"""Queries that parse raw log lines into typed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trawlwatch.analytics import reports
from trawlwatch.operators import parse
from trawlwatch.operators.ingest import dated_lines, undated_lines
from trawlwatch.plans import stages
from trawlwatch.queries.shared import (
    read_access_log,
    requests,
    create_scratch_warehouse,
)
from trawlwatch.sources import layers


def prepare_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log lines to UTC date partitions, quarantine undated lines, and return the rest."""
    warehouse = create_scratch_warehouse(spark)
    stages.ingest(warehouse, read_access_log(spark, data_dir))
    return warehouse.read(layers.RAW_LOGS)


def raw_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines without a valid date, with the failure reason."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(
        layers.QUARANTINED_RAW_LINES, undated_lines(read_access_log(spark, data_dir))
    )
    return warehouse.read(layers.QUARANTINED_RAW_LINES)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw log partitions and return the typed requests."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(layers.RAW_LOGS, dated_lines(read_access_log(spark, data_dir)))
    stages.parse(warehouse)
    return warehouse.read(layers.NORMALIZED_EVENTS).drop("ingested_at")


def parse_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return dated lines that fail parsing, each with its first failed check."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(layers.QUARANTINED_RAW_EVENTS, _parse_failures(spark, data_dir))
    return warehouse.read(layers.QUARANTINED_RAW_EVENTS).drop("ingested_at")


def parse_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines by date and failure type."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(layers.QUARANTINED_RAW_EVENTS, _parse_failures(spark, data_dir))
    stages.summarize_failures(warehouse)
    return warehouse.read(layers.PARSE_FAILURE_SUMMARY)


def log_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every line into the raw fields of the combined log format."""
    return parse.extract_log_fields(read_access_log(spark, data_dir))


def request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every logged request line into method, path, query and protocol."""
    return parse.extract_request_fields(read_access_log(spark, data_dir))


def path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every requested path to its endpoint template."""
    return _classified_paths(spark, data_dir).select(
        "path", "path_template", "request_count"
    )


def asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every requested path as a page, API call, crawler file or specific asset type."""
    paths = _classified_paths(spark, data_dir)
    return paths.select(
        "path", "asset_type", "is_asset", "is_robots_request", "request_count"
    )


def quarantine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines by reason across all dates."""
    return reports.quarantine_stats(read_access_log(spark, data_dir))


def _parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_failures(dated_lines(read_access_log(spark, data_dir)))


def _classified_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_by_path = (
        requests(spark, data_dir).filter(col("path").isNotNull()).groupBy("path")
    )
    return parse.with_path_classes(
        requests_by_path.agg(count("*").alias("request_count"))
    )
