"""Reconstruct how visitors navigate the site from request referers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, struct, unix_seconds, when

from trawlwatch.functions.paths import referring_page
from trawlwatch.functions.requests import (
    agent_key,
    has_ip_and_event_time,
    lacks_referer,
)
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.graphs import forest_roots, hop_distances
from trawlwatch.operators.ordering import with_previous_value
from trawlwatch.operators.sessions import TIMEOUT, VISITOR_KEY

HOME_PAGE = "/"


def compute_click_depth(requests: DataFrame, origin: str) -> DataFrame:
    """Return the minimum clicks from the home page to each path, or null if it is unreachable."""
    with_path = requests.filter(col("path").isNotNull())
    referer_page = referring_page(col("referer"), origin)
    edges = (
        with_path.filter(col("status_code").between(200, 399))
        .select(referer_page.alias("source"), col("path").alias("target"))
        .filter(col("source").isNotNull())
    )
    return (
        deduplicate_requests(with_path, "path", lacks_referer().alias("is_direct"))
        .groupBy("path")
        .agg(
            count("*").alias("request_count"),
            count_if("is_direct").alias("direct_requests"),
        )
        .join(
            hop_distances(edges, HOME_PAGE).toDF("path", "click_depth"), "path", "left"
        )
        .select("path", "click_depth", "request_count", "direct_requests")
    )


def build_navigation_chains(
    requests: DataFrame, origin: str, max_age: int = TIMEOUT
) -> DataFrame:
    """Return each request's parent page view, root (landing) request and chain depth.

    Each request is unpivoted into a view of its own path and, if it has an internal referer, a
    lookup row for that page. The lookup resolves to the visitor's latest earlier view of the page
    within ``max_age`` seconds, as in an as-of join.
    """
    events = requests.filter(has_ip_and_event_time()).select(
        "event_id",
        "src_ip",
        agent_key().alias("agent_key"),
        unix_seconds("event_time").alias("second"),
        "path",
        referring_page(col("referer"), origin).alias("cited"),
    )
    is_view = col("is_view")
    lacks_internal_referer = col("cited").isNull()
    timeline = (
        events.select(
            "*", expr("stack(2, false, cited, true, path) AS (is_view, page)")
        )
        .filter(is_view | ~lacks_internal_referer)
        .select(
            *VISITOR_KEY,
            "page",
            "second",
            "event_id",
            "is_view",
            (~is_view | lacks_internal_referer).alias("speaks_for_request"),
            when(is_view, struct("second", "event_id")).alias("view"),
        )
    )
    prev_view = col("previous")
    parent = when(
        ~is_view & (col("second") - prev_view.second <= max_age), prev_view.event_id
    )
    nodes = (
        with_previous_value(
            timeline, [*VISITOR_KEY, "page"], ["event_id", "is_view"], "view"
        )
        .filter("speaks_for_request")
        .select(col("event_id").alias("node"), parent.alias("parent"))
    )
    return forest_roots(nodes).toDF(
        "event_id", "parent_event_id", "root_event_id", "chain_depth"
    )
