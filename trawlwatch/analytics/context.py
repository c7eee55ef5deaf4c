"""Enrich source IPs with external hostname, network and blocklist data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from trawlwatch.functions.addresses import (
    hostname_after_update,
    ipv4_number,
    is_within_domain,
    usable_hostname,
)
from trawlwatch.functions.clock import ceil_epoch_second, utc_date
from trawlwatch.functions.requests import has_ip_and_event_time
from trawlwatch.functions.rules import is_elevated, true_condition_names
from trawlwatch.functions.text import contains_any
from trawlwatch.operators.copies import deduplicate_requests, deduplicate_sessions
from trawlwatch.operators.enrich import clean_lookup, with_hostname
from trawlwatch.operators.intervals import (
    BLOCK_KEY,
    with_enclosing_blocks,
    with_covering_blocks,
)
from trawlwatch.operators.ordering import running_totals, with_previous_value
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.inputs import (
    group_crawlers_by_name,
    known_bots,
    collect_setting_rows,
)
from trawlwatch.sources.scratch import materialize

IPV4_ADDRESS_COUNT = 2**32
# Sentinel beyond any valid timestamp, for open-ended listings and (negated) undated lookups.
MAX_EPOCH_SECOND = 2**48


def compute_lookup_coverage(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count IPs and requests per day by hostname lookup status: resolved, unusable or absent."""
    status = when(count(usable_hostname()) > 0, "resolved").otherwise("unusable")
    statuses = lookup.groupBy(col("client").alias("src_ip")).agg(status.alias("status"))
    dated_requests = deduplicate_requests(
        requests.filter(has_ip_and_event_time()),
        "src_ip",
        utc_date("event_time").alias("event_date"),
    )
    total = F.sum("count")
    return (
        dated_requests.groupBy("src_ip", "event_date")
        .count()
        .join(statuses, "src_ip", "left")
        .groupBy("event_date", coalesce("status", lit("absent")).alias("lookup_status"))
        .agg(
            count("*").alias("ip_count"),
            total.alias("request_count"),
            (total / F.sum(total).over(Window.partitionBy("event_date"))).alias(
                "request_share"
            ),
        )
    )


def verify_crawlers(
    requests: DataFrame, lookup: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Check the hostname of each IP with a crawler user agent against that crawler's domains."""
    rows = collect_setting_rows(signatures)
    crawlers = group_crawlers_by_name(rows)
    agent = col("user_agent")
    hostname = col("hostname")
    claimed = col("crawler_name")
    agent_matches = true_condition_names(
        {
            name: contains_any(agent, crawler.user_agents)
            for name, crawler in crawlers.items()
        }
    )
    domain_matches = true_condition_names(
        {
            name: is_within_domain(hostname, crawler.domains)
            for name, crawler in crawlers.items()
        }
    )
    verdict = (
        when(
            ~claimed.isin([name for name, c in crawlers.items() if c.domains]),
            "unverifiable",
        )
        .when(hostname.isNull(), "unresolved")
        .when(array_contains(domain_matches, claimed), "verified")
        .otherwise("spoofed")
    )
    is_candidate = col("src_ip").isNotNull() & contains_any(
        agent, known_bots(rows).user_agents
    )
    claim_counts = (
        deduplicate_requests(requests.filter(is_candidate), "src_ip", "user_agent")
        .groupBy("src_ip", "user_agent")
        .count()
        .withColumn("crawler_name", explode(agent_matches))
        .groupBy("src_ip", "crawler_name")
        .agg(F.sum("count").alias("request_count"))
    )
    return with_hostname(claim_counts, lookup).withColumn("verdict", verdict)


def enrich_addresses_with_network(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each source IP with its request count and the network that announces it."""
    addresses = (
        deduplicate_requests(requests.filter(col("src_ip").isNotNull()), "src_ip")
        .groupBy("src_ip")
        .agg(count("*").alias("request_count"))
    )
    return with_network(addresses, ranges)


def summarize_network_risk(scored_sessions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count total and flagged (medium or high risk) IPs and sessions per network.

    This surfaces bot farms that keep their per-IP volume low. IPs outside any announced range
    are grouped under a null network.
    """
    addresses = (
        deduplicate_sessions(
            scored_sessions, "src_ip", is_elevated().alias("is_flagged")
        )
        .groupBy("src_ip")
        .agg(count("*").alias("sessions"), count_if("is_flagged").alias("flagged"))
    )
    return (
        with_network(addresses, ranges)
        .groupBy("asn", "network_name", "network_kind")
        .agg(
            count("*").alias("ip_count"),
            count_if(col("flagged") > 0).alias("flagged_ips"),
            F.sum("sessions").alias("session_count"),
            F.sum("flagged").alias("flagged_sessions"),
            (F.sum("flagged") / F.sum("sessions")).alias("flagged_share"),
        )
    )


def with_network(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``ip_number`` and the narrowest IPv4 range that contains each IP, if any.

    Expects one row per ``src_ip``.
    """
    network_cols = ["range_id", "asn", "network_name", "network_kind"]
    width = col("last_ip").cast("decimal(20, 0)") - col("first_ip")
    intervals = ranges.select(
        greatest("first_ip", lit(0)).alias("span_start"),
        (least("last_ip", lit(IPV4_ADDRESS_COUNT - 1)) + 1).alias("span_end"),
        struct(width, *network_cols).alias("network"),
    )
    narrowest = F.min("network").alias("network")
    blocks = (
        with_covering_blocks(intervals, "span_start", "span_end")
        .groupBy(BLOCK_KEY)
        .agg(narrowest)
    )
    numeric_ips = addresses.withColumn("ip_number", ipv4_number(col("src_ip")))
    probes = with_enclosing_blocks(numeric_ips, "ip_number", lit(IPV4_ADDRESS_COUNT))
    # Keep unmatched probe rows only at level 0; one is enough to retain an IP with no range.
    return (
        skew_join(probes, blocks, BLOCK_KEY, "left")
        .filter(col("network").isNotNull() | (col("block_level") == 0))
        .groupBy(numeric_ips.columns)
        .agg(narrowest)
        .select(*numeric_ips.columns, *[f"network.{name}" for name in network_cols])
    )


def join_hostname_as_of(
    requests: DataFrame, lookup: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each request to its IP's hostname as of the event time and the update that set it."""
    initial_state = clean_lookup(lookup).select(
        "src_ip",
        lit(-MAX_EPOCH_SECOND).alias("second"),
        struct(lit(None).cast("bigint").alias("update_id"), "hostname").alias("state"),
    )
    update = struct("update_id", hostname_after_update().alias("hostname"))
    changes = updates.groupBy(
        col("client").alias("src_ip"), ceil_epoch_second("resolved_at").alias("second")
    ).agg(max_by(update, struct("resolved_at", "update_id")).alias("state"))
    return _join_state_as_of(
        requests, materialize(initial_state.unionByName(changes).dropna())
    )


def find_reputation_matches(requests: DataFrame, reputation: DataFrame) -> DataFrame:
    """Return requests made while their IP was blocklisted, with the highest-confidence listing.

    Listings are first flattened into a timeline per IP, so each request matches a single row
    even when listings overlap.
    """
    listed = skew_join(
        requests, reputation.select("src_ip").distinct(), ["src_ip"], "left_semi"
    )
    timeline = materialize(_build_listing_timeline(reputation))
    return _join_state_as_of(listed, timeline).filter(col("active_reports") > 0)


def _build_listing_timeline(reputation: DataFrame) -> DataFrame:
    """Summarize each IP's active listings at every second when a listing starts or expires."""
    confidence = col("confidence").cast("bigint")
    report = struct(
        confidence.isNull(), -confidence, "report_id", "confidence", "category"
    )
    start = ceil_epoch_second("listed_at")
    end = coalesce(ceil_epoch_second("expires_at"), lit(MAX_EPOCH_SECOND))
    boundaries = reputation.filter(col("src_ip").isNotNull() & (start < end)).select(
        "src_ip",
        "feed",
        report.alias("report"),
        explode(array(start, end)).alias("second"),
    )
    # Index by change point instead of by second so that most listings fit in a single block.
    change_points = boundaries.select("src_ip", "second").distinct()
    indexed_changes = running_totals(
        change_points, ["src_ip"], ["second"], {"change": lit(1)}
    )
    listings = (
        skew_join(boundaries, indexed_changes, ["src_ip", "second"])
        .groupBy("src_ip", "feed", "report")
        .agg(F.min("change").alias("opens"), F.max("change").alias("closes"))
    )
    blocks = (
        with_covering_blocks(listings, "opens", "closes")
        .groupBy("src_ip", *BLOCK_KEY, "feed")
        .agg(count("*").alias("reports"), F.min("report").alias("report"))
    )
    top_report = F.min("report")
    state = struct(
        zeroifnull(F.sum("reports")).alias("active_reports"),
        count_distinct("feed").alias("active_feeds"),
        *[
            top_report[name].alias(f"top_{name}")
            for name in ("report_id", "confidence", "category")
        ],
    )
    probes = with_enclosing_blocks(indexed_changes, "change", col("totals.change"))
    return (
        skew_join(probes, blocks, ["src_ip", *BLOCK_KEY], "left")
        .groupBy("src_ip", "second")
        .agg(state.alias("state"))
    )


def _join_state_as_of(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join each request to its IP's latest ``state`` at or before the event's second."""
    events = requests.filter(has_ip_and_event_time()).select(
        "event_id", "src_ip", unix_seconds("event_time").alias("second")
    )
    # State changes have a null event_id, so they sort before requests in the same second.
    merged = events.unionByName(timeline, allowMissingColumns=True)
    return (
        with_previous_value(merged, ["src_ip"], ["event_id"], "state")
        .filter(col("event_id").isNotNull())
        .selectExpr(
            "event_id",
            "src_ip",
            "timestamp_seconds(second) AS event_time",
            "previous.*",
        )
    )
