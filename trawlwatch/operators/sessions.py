"""Sessionize each visitor's requests using an inactivity timeout.

A visitor is an IP address and user agent pair. Time is bucketed into slices no longer than the
timeout, so all of a visitor's requests in one slice share a session. Sessions are computed on the
pre-aggregated slices (at most 288 per visitor per day, regardless of request volume) and joined
back to the requests on a key that distributes a high-volume visitor across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    lag,
    sha2,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from trawlwatch.config import DEFAULTS
from trawlwatch.functions.clock import (
    DAY,
    epoch_second_to_date,
    epoch_days_with_lookback,
    near_midnight,
    time_slice,
)
from trawlwatch.functions.requests import (
    agent_key,
    decode_agent_key,
    has_ip_and_event_time,
)
from trawlwatch.operators.ordering import (
    MAX_SLICE_ROWS,
    SLICE_SECONDS,
    rows_before_current,
    order_within_slices,
    unbounded_frame,
    rows_through_current,
)

TIMEOUT = DEFAULTS.session_timeout_seconds
VISITOR_KEY = ["src_ip", "agent_key"]
VISITOR_SLICE_KEY = ["slice", *VISITOR_KEY]
# Session IDs restart with each daily run, so they are unique only within a date.
SESSION_KEY = ["session_date", "session_id"]


def slice_width(timeout: int) -> int:
    """Return the largest slice width that neither exceeds the timeout nor crosses midnight."""
    return max(
        width for width in range(1, min(timeout, SLICE_SECONDS) + 1) if DAY % width == 0
    )


def assign_time_slices(requests: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Keep requests with an IP and event time, adding ``second``, ``slice`` and ``agent_key``."""
    second = unix_seconds("event_time")
    key_cols = {
        "agent_key": agent_key(),
        "second": second,
        "slice": time_slice(second, slice_width(timeout)),
    }
    return (
        requests.filter(has_ip_and_event_time())
        .withColumns(key_cols)
        .drop("user_agent")
    )


def summarize_slices(sliced: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by visitor and slice: row count, first and last second, and any ``extra_aggs``."""
    return sliced.groupBy(VISITOR_SLICE_KEY).agg(
        count("*").alias("slice_rows"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *extra_aggs,
    )


def link_slices(
    slices: DataFrame, timeout: int = TIMEOUT, partition_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Assign slice summaries to sessions, separately for each value of ``partition_cols``.

    Adds ``previous_second`` (the visitor's last request before the slice), ``session_sequence``,
    ``rows_before`` (in the session), ``session_event_count``, ``start_second`` and ``end_second``.
    """
    visitor_window = Window.partitionBy(*VISITOR_KEY, *partition_cols).orderBy("slice")
    session_window = Window.partitionBy(
        *VISITOR_KEY, *partition_cols, "session_sequence"
    ).orderBy("slice")
    is_same_session = col("first_second") - col("previous_second") <= timeout
    return (
        slices.withColumn("previous_second", lag("last_second").over(visitor_window))
        .withColumn(
            "session_sequence",
            F.sum(when(is_same_session, 0).otherwise(1)).over(
                rows_through_current(visitor_window)
            ),
        )
        .withColumns(
            {
                "rows_before": zeroifnull(
                    F.sum("slice_rows").over(rows_before_current(session_window))
                ),
                "session_event_count": F.sum("slice_rows").over(
                    unbounded_frame(session_window)
                ),
                "start_second": F.min("first_second").over(
                    unbounded_frame(session_window)
                ),
                "end_second": F.max("last_second").over(
                    unbounded_frame(session_window)
                ),
            }
        )
    )


def sessionize_continuous(
    requests: DataFrame, timeout: int = TIMEOUT, max_slice_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Sessionize requests across the whole input, allowing sessions to span midnight."""
    sliced = assign_time_slices(requests, timeout)
    session_slices = link_slices(summarize_slices(sliced), timeout)
    return _with_sessions(sliced, session_slices, timeout, max_slice_rows)


def sessionize_daily(
    requests: DataFrame,
    timeout: int = TIMEOUT,
    prior_requests: DataFrame | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
    is_sample: bool = False,
) -> DataFrame:
    """Sessionize requests exactly as a separate run for each UTC date would.

    Each date uses its own requests plus a lookback of one timeout before midnight. The lookback
    reads ``requests`` and ``prior_requests`` (requests from other dates), or only
    ``prior_requests`` if ``is_sample`` is set. A date keeps only the sessions that start on it, so
    a written partition never changes when the next date runs. The trade-off is that the part of a
    session after midnight is not assigned to any date.
    """
    sliced = assign_time_slices(requests, timeout)
    last_second = col("last_second")
    day = time_slice(last_second, DAY)
    process_day = (
        day if is_sample else explode(epoch_days_with_lookback(last_second, timeout))
    )
    slices = summarize_slices(sliced).withColumn("day", process_day)
    if prior_requests is not None:
        lookback = assign_time_slices(prior_requests, timeout).filter(
            near_midnight(col("second"), timeout)
        )
        slices = slices.union(summarize_slices(lookback).withColumn("day", day + 1))
    session_slices = link_slices(slices, timeout, ("day",)).filter(
        col("start_second") >= col("day") * DAY
    )
    return _with_sessions(sliced, session_slices, timeout, max_slice_rows)


def _with_sessions(
    sliced: DataFrame, session_slices: DataFrame, timeout: int, max_slice_rows: int
) -> DataFrame:
    natural_key = concat_ws(
        "||", "src_ip", decode_agent_key(), col("session_sequence").cast("string")
    )
    slices = session_slices.withColumn("session_id", sha2(natural_key, 256))
    start = col("start_second")
    end = col("end_second")
    previous_second = coalesce("second_before", "previous_second")
    position = col("rows_before") + col("slice_position")
    day = time_slice(col("slice") * slice_width(timeout), DAY)
    ordered = order_within_slices(
        sliced, slices, VISITOR_SLICE_KEY, "event_id", max_slice_rows, day
    )
    return ordered.select(
        epoch_second_to_date(start).alias("session_date"),
        "session_id",
        position.alias("event_order_in_session"),
        *sliced.drop("agent_key", "second", "slice").columns,
        decode_agent_key().alias("user_agent"),
        timestamp_seconds(previous_second).alias("prev_event_time"),
        (col("second") - previous_second).alias("gap_from_prev_request_sec"),
        (position == 1).cast("int").alias("is_new_session"),
        "session_sequence",
        "session_event_count",
        timestamp_seconds(start).alias("session_start_ts"),
        timestamp_seconds(end).alias("session_end_ts"),
        (end - start).alias("session_duration_sec"),
    )


def daily_input_sizes(requests: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Return each date's sessionization input volume, from the date itself and its lookback."""
    second = unix_seconds("event_time")
    visitors = (
        requests.filter(has_ip_and_event_time())
        .withColumn("day", explode(epoch_days_with_lookback(second, timeout)))
        .groupBy(
            "day",
            epoch_second_to_date(second).alias("event_date"),
            "src_ip",
            "user_agent",
        )
        .agg(
            count("*").alias("requests"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    process_date = date_from_unix_date(col("day").cast("int")).alias("process_date")
    sizes = visitors.groupBy(process_date, "event_date").agg(
        F.sum("requests").alias("request_count"),
        count("*").alias("actor_count"),
        F.min("earliest").alias("first_event_time"),
        F.max("latest").alias("last_event_time"),
    )
    max_event_date = F.max("event_date").over(Window.partitionBy("process_date"))
    return (
        sizes.withColumn("has_own_requests", max_event_date == col("process_date"))
        .filter("has_own_requests")
        .drop("has_own_requests")
    )
