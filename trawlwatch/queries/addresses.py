"""Queries that join source IP addresses with hostnames, networks and blocklists."""

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.analytics import context, offenders
from trawlwatch.plans.hostnames import HostnameTable
from trawlwatch.queries.shared import (
    read_hostname_lookup,
    requests,
    score_session_archive,
)
from trawlwatch.sources.inputs import (
    group_crawlers_by_name,
    read_table,
    collect_setting_rows,
)
from trawlwatch.sources.scratch import new_scratch_path
from trawlwatch.streaming.playback import split_into_deliveries


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily traffic covered by the hostname lookup."""
    return context.compute_lookup_coverage(
        requests(spark, data_dir), read_hostname_lookup(spark, data_dir)
    )


def crawler_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each self-identified known crawler against the hostname of its IP address."""
    signatures = read_table(spark, data_dir, "bot_signatures")
    hostnames = read_hostname_lookup(spark, data_dir)
    return context.verify_crawlers(requests(spark, data_dir), hostnames, signatures)


def network_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each source IP address with the network that announces it."""
    ranges = read_table(spark, data_dir, "network_ranges")
    return context.enrich_addresses_with_network(requests(spark, data_dir), ranges)


def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize medium- and high-risk sessions by source network."""
    ranges = read_table(spark, data_dir, "network_ranges")
    return context.summarize_network_risk(
        score_session_archive(spark, data_dir), ranges
    )


def blocklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate IP addresses to block, excluding shared gateways and verified crawlers."""
    crawlers = group_crawlers_by_name(
        collect_setting_rows(read_table(spark, data_dir, "bot_signatures"))
    )
    scored = score_session_archive(spark, data_dir)
    hostnames = read_hostname_lookup(spark, data_dir)
    return offenders.find_blocklist_candidates(scored, hostnames, crawlers)


def reputation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify requests made while their IP address was on a blocklist."""
    blocklist_entries = read_table(spark, data_dir, "ip_reputation")
    return context.find_reputation_matches(requests(spark, data_dir), blocklist_entries)


def hostname_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the hostname of its IP address as of the request time."""
    updates = read_table(spark, data_dir, "hostname_updates")
    return context.join_hostname_as_of(
        requests(spark, data_dir), read_hostname_lookup(spark, data_dir), updates
    )


def hostname_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup into a table, upsert the change feed in batches, and return the table."""
    table = HostnameTable(spark, new_scratch_path(spark, "hostnames"))
    table.load(read_hostname_lookup(spark, data_dir))
    for batch in split_into_deliveries(
        read_table(spark, data_dir, "hostname_updates"), "resolved_at"
    ):
        table.apply(batch)
    return table.read()
