"""Track addresses across days of scored sessions. "Flagged" means medium or high risk.

Sessions are first aggregated to one row per address and day, so the size of an address's window
partition is bounded by the number of days rather than by its traffic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from trawlwatch.config import KnownBots
from trawlwatch.functions.addresses import is_within_domain
from trawlwatch.functions.rules import is_elevated, true_condition_names
from trawlwatch.functions.text import contains_any
from trawlwatch.operators.copies import deduplicate_sessions
from trawlwatch.operators.enrich import with_hostname
from trawlwatch.operators.labels import latest_date
from trawlwatch.operators.ordering import (
    rows_before_current,
    running_totals,
    rows_through_current,
)


def flagged_ip_concentration(scored: DataFrame) -> DataFrame:
    """Rank flagged addresses and compute their cumulative share of flagged sessions."""
    per_address = (
        deduplicate_sessions(scored.filter(is_elevated()), "src_ip")
        .groupBy("src_ip")
        .agg(count("*").alias("flagged_sessions"))
    )
    measures = {"ip_rank": lit(1), "sessions": col("flagged_sessions")}
    return running_totals(
        per_address, [], [desc("flagged_sessions"), "src_ip"], measures
    ).select(
        "src_ip",
        "flagged_sessions",
        "ip_rank",
        (col("sessions") / col("totals.sessions")).alias("cumulative_session_share"),
        (col("ip_rank") / col("totals.ip_rank")).alias("cumulative_ip_share"),
    )


def ip_history_features(scored: DataFrame, prior_days: int = 7) -> DataFrame:
    """Compute point-in-time history features per address and day; later days never change a row."""
    per_day = (
        deduplicate_sessions(scored, "src_ip", is_elevated().alias("flagged"))
        .groupBy("src_ip", "session_date")
        .agg(
            count("*").alias("session_count"),
            count_if("flagged").alias("flagged_count"),
        )
        .withColumn("day", unix_date("session_date"))
    )
    ip_window = Window.partitionBy("src_ip").orderBy("day")
    lookback_window = ip_window.rangeBetween(-prior_days, -1)
    last_flagged = F.max(when(col("flagged_count") > 0, col("day"))).over(
        rows_before_current(ip_window)
    )
    history_features = {
        "prior_sessions": zeroifnull(F.sum("session_count").over(lookback_window)),
        "prior_flagged": zeroifnull(F.sum("flagged_count").over(lookback_window)),
        "prior_active_days": count("*").over(lookback_window).cast("int"),
        "first_seen_date": F.min("session_date").over(rows_through_current(ip_window)),
        "days_since_flagged": col("day") - last_flagged,
    }
    return per_day.withColumns(history_features).drop("day")


def repeat_offender_streaks(scored: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which an address was flagged."""
    row_number = F.row_number().over(
        Window.partitionBy("src_ip").orderBy("session_date")
    )
    flagged_days = (
        deduplicate_sessions(scored.filter(is_elevated()), "src_ip", "rule_score")
        .groupBy("src_ip", "session_date")
        .agg(
            count("*").alias("sessions"),
            F.max("rule_score").alias("score"),
            date_sub("session_date", row_number).alias("streak"),
        )
    )
    return (
        flagged_days.groupBy("src_ip", "streak")
        .agg(
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("sessions").alias("flagged_sessions"),
            F.max("score").alias("max_score"),
        )
        .filter(col("streak_days") >= min_days)
        .withColumn("is_ongoing", col("last_date") == latest_date(scored))
        .drop("streak")
    )


def find_blocklist_candidates(
    scored: DataFrame,
    hostname_lookup: DataFrame,
    crawlers: Mapping[str, KnownBots],
    min_days: int = 3,
    min_flagged_share: float = 0.8,
) -> DataFrame:
    """Return addresses that are high-risk on several days and have few unflagged sessions.

    Shared gateways are excluded by their low flagged share. A known crawler is excluded only if
    all its high-risk sessions use its user agent and its hostname is within its domain. Both checks
    are needed: user agents can be spoofed, and a crawler's owner may rent out machines under the
    same domain.
    """
    is_high = col("risk_band") == "high"
    agent = col("user_agent")
    hostname = col("hostname")
    agent_matches = {
        name: bool_and(
            ~is_high | contains_any(agent, crawler.user_agents).eqNullSafe(True)
        )
        for name, crawler in crawlers.items()
    }
    domain_matches = {
        name: is_within_domain(hostname, bots.domains)
        for name, bots in crawlers.items()
    }
    candidates = (
        deduplicate_sessions(
            scored, "src_ip", "user_agent", "risk_band", "request_count"
        )
        .groupBy("src_ip")
        .agg(
            count("*").alias("session_count"),
            (count_if(is_elevated()) / count("*")).alias("flagged_share"),
            count_distinct(when(is_high, col("session_date"))).alias("high_risk_days"),
            F.sum(when(is_high, col("request_count"))).alias("high_risk_requests"),
            F.max("session_date").alias("last_seen_date"),
            true_condition_names(agent_matches).alias("claims"),
        )
        .filter(col("high_risk_days") >= min_days)
        .filter(col("flagged_share") >= min_flagged_share)
    )
    is_verified = arrays_overlap("claims", true_condition_names(domain_matches))
    return (
        with_hostname(candidates, hostname_lookup).filter(~is_verified).drop("claims")
    )
