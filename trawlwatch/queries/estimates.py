"""Approximate queries that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.analytics import newcomers, sketches
from trawlwatch.queries.shared import (
    read_session_archive,
    requests,
    score_session_archive,
    create_scratch_warehouse,
)
from trawlwatch.sources.scratch import new_scratch_path


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of IP addresses, visitors and paths, per day and overall."""
    return sketches.estimate_daily_uniques(requests(spark, data_dir))


def approx_rolling_flagged_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of flagged IPs and merge them into weekly and cumulative estimates."""
    warehouse = create_scratch_warehouse(spark)
    sketches.store_flagged_ip_sketches(
        warehouse, score_session_archive(spark, data_dir)
    )
    return sketches.estimate_rolling_flagged_ips(warehouse)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of each feature."""
    return sketches.estimate_feature_quantiles(read_session_archive(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, user agents and paths that account for at least 0.5% of traffic."""
    return sketches.find_heavy_hitters(requests(spark, data_dir))


def approx_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of archived IP addresses and return the source IPs not found in it."""
    filter_path = f"{new_scratch_path(spark, 'history')}/address_filter"
    newcomers.write_address_bloom_filter(
        read_session_archive(spark, data_dir), filter_path
    )
    return newcomers.find_new_addresses(requests(spark, data_dir), filter_path)
