"""Queries for site traffic metrics and evasion detection."""

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.analytics import evasion, robots, traffic, walks
from trawlwatch.queries.shared import SHOP_ORIGIN, requests
from trawlwatch.sources.inputs import read_table


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, IPs, bytes and errors by hour, including hours with no traffic."""
    return traffic.aggregate_hourly_traffic(requests(spark, data_dir))


def peak_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-second window per IP and day."""
    return traffic.compute_peak_request_rates(requests(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic spikes by site section, with the top contributing IP for each."""
    return traffic.detect_traffic_spikes(requests(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per server to determine when a date is safe to process."""
    return traffic.compute_ingestion_lag(requests(spark, data_dir))


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps of 15 minutes or more in each server's log, where requests may be missing."""
    return traffic.detect_server_log_gaps(requests(spark, data_dir))


def user_agent_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that split their activity by rotating user agents."""
    return evasion.detect_user_agent_rotation(requests(spark, data_dir))


def subnet_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraping distributed across IPs that share a subnet and user agent."""
    return evasion.detect_subnet_swarms(requests(spark, data_dir))


def sequential_id_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that enumerate consecutive product IDs."""
    return walks.detect_sequential_id_walks(requests(spark, data_dir))


def forged_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose referers point to shop pages they never requested."""
    return evasion.detect_forged_referers(requests(spark, data_dir), SHOP_ORIGIN)


def robots_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every visitor that fetched robots.txt against the shop's crawling rules."""
    rules_df = read_table(spark, data_dir, "robots_rules")
    return robots.find_robots_violations(requests(spark, data_dir), rules_df)
