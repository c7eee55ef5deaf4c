"""Detect scraping that evades per-session rules: agent rotation, IP farms and forged referers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    try_divide,
    unix_seconds,
    when,
)

from trawlwatch.functions.addresses import is_ipv4, subnet_24
from trawlwatch.functions.clock import (
    DAY,
    HOUR,
    epoch_second_to_date,
    epoch_days_with_lookback,
    floor_time,
    time_slice,
    utc_date,
)
from trawlwatch.functions.paths import referring_page
from trawlwatch.functions.requests import (
    agent_key,
    decode_agent_key,
    has_ip_and_event_time,
)
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.ordering import rows_before_current, with_previous_value
from trawlwatch.operators.sessions import TIMEOUT
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize


def detect_user_agent_rotation(requests: DataFrame, min_agents: int = 5) -> DataFrame:
    """Return addresses with at least ``min_agents`` user agents in a day and their switch rate."""
    group_cols = ["src_ip", "event_date"]
    events = requests.filter(has_ip_and_event_time()).select(
        "event_id",
        "src_ip",
        utc_date("event_time").alias("event_date"),
        unix_seconds("event_time").alias("second"),
        agent_key().alias("agent"),
    )
    rotation_events = _filter_groups_by_distinct_count(
        events, group_cols, "agent", min_agents
    )
    request_count = count("*")
    switch_count = count_if(col("agent") != col("previous"))
    return (
        with_previous_value(rotation_events, group_cols, ["event_id"], "agent")
        .groupBy(group_cols)
        .agg(
            request_count.alias("request_count"),
            F.max("variety").alias("agent_count"),
            switch_count.alias("agent_switches"),
            try_divide(switch_count, request_count - 1).alias("switch_rate"),
        )
    )


def detect_subnet_swarms(requests: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Find hours in which many addresses in one /24 subnet used the same user agent."""
    group_cols = ["subnet", "agent_key", "hour_start"]
    events = requests.filter(has_ip_and_event_time() & is_ipv4(col("src_ip"))).select(
        "event_id",
        "src_ip",
        "path",
        subnet_24(col("src_ip")).alias("subnet"),
        agent_key().alias("agent_key"),
        floor_time("event_time", HOUR).alias("hour_start"),
    )
    address_and_path_counts = (
        _filter_groups_by_distinct_count(events, group_cols, "src_ip", min_addresses)
        .distinct()
        .groupingSets(
            [[*group_cols, "src_ip"], [*group_cols, "path"]],
            *group_cols,
            "src_ip",
            "path"
        )
        .count()
    )
    address_requests = when(col("src_ip").isNotNull(), col("count"))
    agent = decode_agent_key().alias("user_agent")
    return address_and_path_counts.groupBy("subnet", agent, "hour_start").agg(
        count("src_ip").alias("ip_count"),
        F.sum(address_requests).alias("request_count"),
        count("path").alias("path_count"),
        F.max(address_requests).alias("max_ip_requests"),
    )


def _filter_groups_by_distinct_count(
    df: DataFrame, group_cols: list[str], value_col: str, min_count: int
) -> DataFrame:
    """Keep rows in groups with at least ``min_count`` distinct values of ``value_col``.

    The distinct count is added as ``variety``. Few groups qualify and partial aggregation is
    effective, so most rows are never shuffled.
    """
    counts = df.groupBy(group_cols).agg(count_distinct(value_col).alias("variety"))
    return skew_join(
        df, materialize(counts.filter(col("variety") >= min_count)), group_cols
    )


def detect_forged_referers(
    requests: DataFrame, origin: str, max_age: int = TIMEOUT
) -> DataFrame:
    """Count internal referers with no recent matching page view, per address and day.

    Views of a page and referers naming it are aggregated per second into one timeline. This avoids
    a join and limits each window partition to one row per second of a day and its lookback.
    """
    events = deduplicate_requests(
        requests.filter(has_ip_and_event_time()),
        "src_ip",
        unix_seconds("event_time").alias("second"),
        "path",
        referring_page(col("referer"), origin).alias("cited"),
    )
    # A self-referring request counts as a page view, but cannot validate its own referer.
    view_and_referer_rows = expr(
        "stack(2, path, 1, 0, 0, cited, 0, 1, int(cited <=> path)) AS (page, views, cites, own)"
    )
    second, views = col("second"), col("views")
    prior_rows = rows_before_current(
        Window.partitionBy("src_ip", "page", "day").orderBy("second")
    )
    timeline = (
        events.select("src_ip", "second", view_and_referer_rows)
        .filter(col("page").isNotNull())
        .groupBy("src_ip", "page", "second")
        .agg(*[F.sum(name).alias(name) for name in ("views", "cites", "own")])
        .withColumn("day", explode(epoch_days_with_lookback(second, max_age)))
        .withColumn("last_view", F.max(when(views > 0, second)).over(prior_rows))
    )
    unbacked_count = (
        when((second - col("last_view") <= max_age) | (views > 1), 0)
        .when(views == 1, col("own"))
        .otherwise(col("cites"))
    )
    return (
        timeline.filter((col("cites") > 0) & (time_slice(second, DAY) == col("day")))
        .groupBy("src_ip", epoch_second_to_date(second).alias("event_date"))
        .agg(
            F.sum("cites").alias("internal_referers"),
            F.sum(unbacked_count).alias("unbacked_referers"),
            (F.sum(unbacked_count) / F.sum("cites")).alias("unbacked_share"),
        )
    )
