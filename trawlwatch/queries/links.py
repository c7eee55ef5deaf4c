"""Queries on graphs built from visit tokens, referers and shared paths."""

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.analytics import campaigns, navigation, similarity
from trawlwatch.queries.shared import SHOP_ORIGIN, requests
from trawlwatch.sources.inputs import read_table


def campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns as connected components of IP addresses linked by shared visit tokens."""
    return campaigns.find_campaign_components(requests(spark, data_dir))


def reputation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate reputation from blocklisted IP addresses to those sharing visit tokens with them."""
    blocklist_entries = read_table(spark, data_dir, "ip_reputation")
    return campaigns.propagate_reputation(requests(spark, data_dir), blocklist_entries)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's click depth from the home page."""
    return navigation.compute_click_depth(requests(spark, data_dir), SHOP_ORIGIN)


def navigation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each request to its referring page view and its landing request."""
    return navigation.build_navigation_chains(requests(spark, data_dir), SHOP_ORIGIN)


def similar_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IP addresses that request nearly identical sets of paths."""
    return similarity.find_similar_addresses(requests(spark, data_dir))
