"""Daily analyst queue: one ranked case per IP address with medium- or high-risk sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, min_by, struct

from trawlwatch.analytics.context import with_network
from trawlwatch.analytics.offenders import ip_history_features
from trawlwatch.dates import ProcessDates, as_dates, shift_dates
from trawlwatch.functions.rules import is_elevated
from trawlwatch.operators.copies import deduplicate_sessions
from trawlwatch.operators.ordering import running_totals
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.layers import SUSPICIOUS_SESSIONS, Layer
from trawlwatch.sources.scratch import materialize
from trawlwatch.sources.warehouse import Warehouse

ANALYST_CASES = Layer(
    "analyst_cases",
    """session_date date, src_ip string, queue_rank bigint, flagged_sessions bigint,
    flagged_requests bigint, session_id string, rule_score int, top_reasons array<string>,
    hostname string, context_tag string, asn bigint, network_kind string, active_feeds bigint,
    prior_flagged bigint""",
    "session_date",
    rebalanced=True,
)
HISTORY_DAYS = 7
_CASE_KEY = ["src_ip", "session_date"]


def queue_cases(
    warehouse: Warehouse,
    ip_ranges: DataFrame,
    reputation: DataFrame,
    dates: ProcessDates = None,
) -> None:
    """Overwrite ``analyst_cases`` for the given dates, using their verdicts and the prior week's.

    Cases are selected and ranked on behaviour alone. Hostname, network, blocklist and history
    columns only provide context for the analyst.
    """
    cases = materialize(_rank_cases(warehouse.read(SUSPICIOUS_SESSIONS, dates)))
    history_dates = (
        None
        if dates is None
        else shift_dates(as_dates(dates), *range(-HISTORY_DAYS, 1))
    )
    flagged = warehouse.read(SUSPICIOUS_SESSIONS, history_dates).filter(is_elevated())
    history = ip_history_features(flagged, HISTORY_DAYS).select(
        *_CASE_KEY, "prior_flagged"
    )
    enriched = (
        cases.join(history, _CASE_KEY)
        .join(_active_feeds(cases, reputation), _CASE_KEY, "left")
        .join(with_network(cases.select("src_ip").distinct(), ip_ranges), "src_ip")
    )
    warehouse.write(ANALYST_CASES, enriched.fillna({"active_feeds": 0}), dates)


def _rank_cases(verdicts: DataFrame) -> DataFrame:
    """Aggregate flagged sessions into cases and rank them within each date.

    A case's lead session is the one with the highest score, with ties broken by earliest start.
    """
    detail_columns = ["rule_score", "top_reasons", "hostname", "context_tag"]
    flagged = deduplicate_sessions(
        verdicts.filter(is_elevated()),
        "src_ip",
        "request_count",
        "session_start_ts",
        *detail_columns
    )
    lead_order = struct(-col("rule_score"), "session_start_ts", "session_id")
    cases = flagged.groupBy(_CASE_KEY).agg(
        count("*").alias("flagged_sessions"),
        F.sum("request_count").alias("flagged_requests"),
        min_by(
            struct("session_id", "session_start_ts", *detail_columns), lead_order
        ).alias("lead"),
    )
    rank_order = [desc("rule_score"), desc("flagged_requests"), "src_ip"]
    cases = cases.select("*", "lead.*").drop("lead")
    return running_totals(cases, ["session_date"], rank_order, {"queue_rank": lit(1)})


def _active_feeds(cases: DataFrame, reputation: DataFrame) -> DataFrame:
    """Count the feeds that list each case's IP address at the start of its lead session.

    Each listing joins to at most one case per day.
    """
    start = col("session_start_ts")
    expiry = col("expires_at")
    return (
        skew_join(reputation, cases.select(*_CASE_KEY, start), ["src_ip"])
        .filter((col("listed_at") <= start) & (expiry.isNull() | (expiry > start)))
        .groupBy(_CASE_KEY)
        .agg(count_distinct("feed").alias("active_feeds"))
    )
