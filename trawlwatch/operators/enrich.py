"""Enrich sessions with the client hostname and known-crawler flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from trawlwatch.config import DEFAULTS, KnownBots
from trawlwatch.functions.addresses import loosely_matches_domain, usable_hostname
from trawlwatch.functions.text import contains_any
from trawlwatch.operators.skew import skew_join


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Return the smallest usable hostname per resolved IP address, with row and hostname counts.

    Column pruning skips the counts for jobs that select only the hostname.
    """
    hostname = col("name")
    return (
        lookup.filter(col("client").isNotNull())
        .select(col("client").alias("src_ip"), usable_hostname().alias("name"))
        .groupBy("src_ip")
        .agg(
            F.min(hostname).alias("hostname"),
            count(hostname).alias("usable_rows"),
            count_if(hostname.isNull()).alias("dropped_rows"),
            count_distinct(hostname).alias("hostname_count"),
        )
        .filter(col("hostname").isNotNull())
    )


def with_hostname(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the hostname of ``src_ip`` as the last column, keeping every row exactly once.

    The lookup table grows with the number of addresses, so it is broadcast only if small enough.
    """
    hostnames = clean_lookup(lookup).select("src_ip", "hostname")
    return skew_join(df, hostnames, ["src_ip"], "left").select(*df.columns, "hostname")


def enrich_sessions(
    sessions: DataFrame, lookup: DataFrame, bots: KnownBots = DEFAULTS.known_bots
) -> DataFrame:
    """Add the hostname and three non-null context flags."""
    hostname = col("hostname")
    false_literal = lit(False)
    return with_hostname(sessions, lookup).withColumns(
        {
            "has_hostname": hostname.isNotNull(),
            "is_known_bot_domain": coalesce(
                loosely_matches_domain(hostname, bots.domains), false_literal
            ),
            "is_known_bot_ua": coalesce(
                contains_any(col("user_agent"), bots.user_agents), false_literal
            ),
        }
    )
