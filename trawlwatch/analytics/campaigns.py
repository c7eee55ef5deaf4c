"""Graph analysis of IP addresses linked by shared visit tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from trawlwatch.functions.paths import visit_token
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.graphs import connected_components
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize

PROPAGATION_STEPS = 10
_STEPS_PER_CHECKPOINT = 2


def build_ip_token_edges(requests: DataFrame) -> DataFrame:
    """Build and materialize the ``(src_ip, token, requests)`` edges between IPs and tokens."""
    with_token = requests.filter(
        col("src_ip").isNotNull() & col("query_string").contains("sid=")
    )
    return materialize(
        deduplicate_requests(
            with_token, "src_ip", visit_token(col("query_string")).alias("token")
        )
        .filter(col("token").isNotNull())
        .groupBy("src_ip", "token")
        .agg(count("*").alias("requests"))
    )


def find_campaign_components(requests: DataFrame) -> DataFrame:
    """Return the campaign ID and size for each IP connected to another through shared tokens.

    Each IP that sends a token is linked only to that token's minimum IP, so the edge count grows
    linearly rather than quadratically with the number of IPs per token.
    """
    ip_tokens = build_ip_token_edges(requests)
    tokens = ip_tokens.groupBy("token").agg(
        F.min("src_ip").alias("neighbour"), F.sum("requests").alias("token_requests")
    )
    edges = skew_join(ip_tokens, tokens, ["token"]).select(
        col("src_ip").alias("node"), "neighbour"
    )
    members = connected_components(edges.filter(col("node") != col("neighbour")))
    node_totals = tokens.groupBy(col("neighbour").alias("node")).agg(
        count("*").alias("tokens"), F.sum("token_requests").alias("requests")
    )
    campaigns = (
        members.join(node_totals, "node", "left")
        .groupBy("component")
        .agg(
            count("*").alias("campaign_ips"),
            F.sum("tokens").alias("campaign_tokens"),
            F.sum("requests").alias("campaign_requests"),
        )
    )
    return skew_join(members, campaigns, ["component"]).select(
        col("node").alias("src_ip"),
        col("component").alias("campaign_id"),
        "campaign_ips",
        "campaign_tokens",
        "campaign_requests",
    )


def propagate_reputation(
    requests: DataFrame, reputation: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Propagate blocklist confidence from listed IPs to the IPs that share tokens with them.

    In each step, a token's score is the mean score of its IPs, and an IP's score is half its own
    blocklist score plus half the mean score of its tokens. IPs that share no token keep their
    blocklist score, so they are excluded from the iteration.
    """
    ip_tokens = build_ip_token_edges(requests).drop("requests")
    listings = reputation.groupBy("src_ip").agg(
        (F.max("confidence") / 100).alias("listed_score")
    )
    addresses = materialize(
        skew_join(ip_tokens, ip_tokens.groupBy("token").count(), ["token"])
        .groupBy("src_ip")
        .agg(count("*").alias("token_count"), (F.max("count") > 1).alias("shares"))
        .join(listings, "src_ip", "left")
        .fillna({"listed_score": 0.0})
    )
    connected_ips = addresses.filter("shares").select("src_ip", "listed_score")
    edges = materialize(skew_join(ip_tokens, connected_ips, ["src_ip"]))
    scores = connected_ips.withColumnRenamed("listed_score", "score")
    for step in range(1, steps + 1):
        scored_edges = skew_join(edges, scores, ["src_ip"])
        token_scores = scored_edges.groupBy("token").agg(avg("score").alias("score"))
        blended_score = ((F.max("listed_score") + avg("score")) / 2).alias("score")
        scores = (
            skew_join(edges, token_scores, ["token"])
            .groupBy("src_ip")
            .agg(blended_score)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return addresses.join(scores, "src_ip", "left").select(
        "src_ip",
        "token_count",
        "listed_score",
        coalesce("score", "listed_score").alias("spread_score"),
    )
