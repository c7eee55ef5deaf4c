"""Session analyses: timeout sensitivity, loss at day boundaries and timing regularity.

All analyses use the slice summaries of ``operators.sessions`` and never sort individual requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lag,
    lit,
    percentile,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from trawlwatch.functions.clock import epoch_second_to_date
from trawlwatch.functions.requests import decode_agent_key
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.ordering import rows_through_current
from trawlwatch.operators.sessions import (
    TIMEOUT,
    VISITOR_KEY,
    VISITOR_SLICE_KEY,
    assign_time_slices,
    link_slices,
    summarize_slices,
)

TRIAL_TIMEOUTS = (300, 900, 1800, 3600, 7200)


def compute_timeout_sensitivity(
    requests: DataFrame, timeouts: Sequence[int] = TRIAL_TIMEOUTS
) -> DataFrame:
    """Compute session counts and sizes for each timeout, sorting the slices only once."""
    window = Window.partitionBy(VISITOR_KEY).orderBy("slice")
    gap = col("first_second") - lag("last_second").over(window)
    session_indices = [
        struct(
            lit(timeout).alias("timeout_sec"),
            count_if(col("pause") > timeout)
            .over(rows_through_current(window))
            .alias("session"),
        )
        for timeout in timeouts
    ]
    sessions = (
        summarize_slices(assign_time_slices(requests, min(timeouts)))
        .withColumn("pause", gap)
        .withColumn("numberings", array(*session_indices))
        .select("*", inline("numberings"))
        .groupBy(*VISITOR_KEY, "timeout_sec", "session")
        .agg(
            F.sum("slice_rows").alias("requests"),
            (F.max("last_second") - F.min("first_second")).alias("duration"),
        )
    )
    return sessions.groupBy("timeout_sec").agg(
        F.count("*").alias("session_count"),
        count_if(col("requests") == 1).alias("single_request_sessions"),
        F.max("requests").alias("max_requests"),
        avg("requests").alias("mean_requests"),
        avg("duration").alias("mean_duration_sec"),
    )


def compute_midnight_session_loss(
    requests: DataFrame, timeout: int = TIMEOUT
) -> DataFrame:
    """Count requests per day that daily runs never score as their session began on a prior day."""
    event_date = epoch_second_to_date(col("first_second"))
    is_lost = epoch_second_to_date(col("start_second")) < event_date
    crosses_midnight = is_lost & (
        epoch_second_to_date(col("previous_second")) < event_date
    )
    total = F.sum("slice_rows")
    lost = F.sum(when(is_lost, col("slice_rows")).otherwise(0))
    return (
        link_slices(summarize_slices(assign_time_slices(requests, timeout)), timeout)
        .groupBy(event_date.alias("event_date"))
        .agg(
            total.alias("request_count"),
            lost.alias("lost_requests"),
            count_if(crosses_midnight).alias("cut_sessions"),
            (lost / total).alias("lost_share"),
        )
    )


def compute_session_timing_regularity(
    requests: DataFrame, timeout: int = TIMEOUT, min_requests: int = 10
) -> DataFrame:
    """Compute the mean, standard deviation and exact median of inter-request gaps per session.

    Only sessions with at least ``max(min_requests, 3)`` requests are included. Gaps are whole
    seconds up to the timeout, so a session of any size reduces to a small histogram. Each slice
    collects only its distinct seconds, of which there are at most 300.
    """
    events = deduplicate_requests(
        assign_time_slices(requests, timeout), *VISITOR_SLICE_KEY, "second"
    )
    slices = summarize_slices(
        events, sort_array(collect_set("second")).alias("seconds")
    )
    gaps_between_seconds = expr("""transform(seconds, (at, i) -> struct(
            at - coalesce(get(seconds, i - 1), previous_second) AS gap,
            if(at = start_second, 0L, 1L) AS times))""")
    zero_gaps = expr("struct(0L AS gap, slice_rows - size(seconds) AS times)")
    gaps = (
        link_slices(slices, timeout)
        .filter(col("session_event_count") >= max(min_requests, 3))
        .select("*", inline(array_append(gaps_between_seconds, zero_gaps)))
        .filter(col("times") > 0)
    )
    # Integer sums ensure the variance is exactly 0 when all gaps are equal.
    count, total, sum_sq = (
        expr(f"sum({term})").cast("decimal(18, 0)")
        for term in ("times", "times * gap", "times * gap * gap")
    )
    mean = total.cast("double") / count.cast("double")
    stddev = sqrt(
        (count * sum_sq - total * total).cast("double") / (count * (count - 1))
    )
    return (
        gaps.groupBy(*VISITOR_KEY, "start_second")
        .agg(
            F.max("session_event_count").alias("request_count"),
            mean.alias("mean_gap_sec"),
            stddev.alias("stddev_gap_sec"),
            percentile("gap", 0.5, col("times")).alias("median_gap_sec"),
        )
        .select(
            "src_ip",
            decode_agent_key().alias("user_agent"),
            timestamp_seconds("start_second").alias("session_start_ts"),
            "request_count",
            "mean_gap_sec",
            "stddev_gap_sec",
            "median_gap_sec",
            try_divide("stddev_gap_sec", "mean_gap_sec").alias("gap_variation"),
        )
    )
