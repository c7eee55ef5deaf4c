"""Compute behavioural features per session. See ``functions.features`` for their definitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    size,
    try_divide,
    when,
)

from trawlwatch.functions.clock import MINUTE
from trawlwatch.functions.requests import is_client_error, lacks_referer
from trawlwatch.sources.layers import SESSION_FEATURES

MAX_COLLECTED_REQUESTS = 10_000


def session_features(
    sessionized: DataFrame,
    exclude_boundary_gap: bool = False,
    max_gathered: int = MAX_COLLECTED_REQUESTS,
) -> DataFrame:
    """Aggregate sessionized requests into one row of features per session.

    The mean gap includes the gap before a returning visitor's session, unless
    ``exclude_boundary_gap`` is set. The input should be read from storage, so that the check for
    large sessions can use file statistics.
    """
    session_columns = [
        "session_id",
        "session_date",
        "src_ip",
        "user_agent",
        "session_start_ts",
    ]
    gap = col("gap_from_prev_request_sec")
    mean_gap = avg(
        when(col("is_new_session") == 0, gap) if exclude_boundary_gap else gap
    )
    has_large_sessions = (
        sessionized.filter(col("session_event_count") > max_gathered).count() > 0
    )
    features = aggregate_session_features(
        sessionized, session_columns, mean_gap, has_large_sessions, max_gathered
    )
    return features.select(SESSION_FEATURES.columns)


def aggregate_session_features(
    requests: DataFrame,
    session_columns: list[str],
    mean_gap: Column,
    has_large_sessions: bool,
    max_gathered: int = MAX_COLLECTED_REQUESTS,
) -> DataFrame:
    """Compute features for requests grouped by ``session_columns``.

    Each request must have ``session_duration_sec`` and ``session_event_count``. The count determines
    how distinct paths are counted. Small sessions use ``collect_set``, which needs one shuffle of
    pre-aggregated rows. Large sessions are also shuffled by path to distribute them across the
    cluster. That requires a second scan, which runs only if ``has_large_sessions`` is true.
    """
    count, is_asset = F.count("*"), col("is_asset")
    duration_minutes = col("session_duration_sec") / MINUTE

    def compute_features(
        df: DataFrame, count_distinct_fn: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy(*session_columns, "session_duration_sec").agg(
            count.alias("request_count"),
            coalesce(try_divide(count, duration_minutes), count).alias(
                "requests_per_minute"
            ),
            count_distinct_fn("path").alias("unique_paths"),
            count_distinct_fn("path_template").alias("unique_path_templates"),
            (count_if(lacks_referer()) / count).alias("missing_referer_ratio"),
            try_divide(count_if(~is_asset), count_if(is_asset)).alias(
                "html_to_asset_ratio"
            ),
            (count_if(is_client_error()) / count).alias("status_4xx_ratio"),
            mean_gap.alias("mean_inter_request_gap"),
        )

    def count_distinct_via_set(column: str) -> Column:
        return size(collect_set(column)).cast("bigint")

    if not has_large_sessions:
        return compute_features(requests, count_distinct_via_set)
    is_large = col("session_event_count") > max_gathered
    large_session_features = compute_features(requests.filter(is_large), count_distinct)
    return large_session_features.union(
        compute_features(requests.filter(~is_large), count_distinct_via_set)
    )
