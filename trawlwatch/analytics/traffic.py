"""Traffic metrics by hour, section, endpoint and IP, plus ingestion lag and log gaps."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from trawlwatch.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_days_with_lookback,
    time_slice,
    utc_date,
)
from trawlwatch.functions.paths import site_section
from trawlwatch.functions.requests import (
    has_ip_and_event_time,
    is_client_error,
    is_server_error,
    lacks_referer,
    served_bytes,
    server,
)
from trawlwatch.functions.rules import is_elevated
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.ordering import exact_quantile
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.operators.skew import skew_join, explode_range
from trawlwatch.sources.scratch import materialize

SPIKE_BUCKET_SECONDS = 5 * MINUTE


def aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic per UTC hour from the first request to the last, zero-filling gaps."""
    flags = {
        "status_4xx_count": is_client_error(),
        "status_5xx_count": is_server_error(),
        "missing_referer_count": lacks_referer(),
    }
    deduplicated = deduplicate_requests(
        requests.filter(col("event_time").isNotNull()),
        time_slice(unix_seconds("event_time"), HOUR).alias("hour"),
        "src_ip",
        served_bytes().alias("bytes"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    hourly_totals = deduplicated.groupBy("hour").agg(
        count("*").alias("request_count"),
        count_distinct("src_ip").alias("ip_count"),
        F.sum("bytes").alias("bytes_total"),
        *[count_if(name).alias(name) for name in flags],
    )
    hourly_totals = materialize(hourly_totals)
    bounds = hourly_totals.select(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    hour_spine = explode_range(bounds, "hour", col("first"), col("last"))
    return hour_spine.join(hourly_totals, "hour", "left").select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        *[zeroifnull(name).alias(name) for name in hourly_totals.columns[1:]],
    )


def compute_peak_request_rates(
    requests: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute each IP's daily peak request count over a sliding window.

    This exposes bursts that session averages hide. Requests are pre-aggregated per second, so an
    IP has at most 86,400 rows per day. Each day's last seconds are replicated into the next day's
    partition so that windows can span midnight.
    """
    lookback = window_seconds - 1
    second = col("second")
    sliding_window = (
        Window.partitionBy("src_ip", "day").orderBy("second").rangeBetween(-lookback, 0)
    )
    deduplicated = deduplicate_requests(
        requests.filter(has_ip_and_event_time()),
        "src_ip",
        unix_seconds("event_time").alias("second"),
    )
    rolling_counts = (
        deduplicated.groupBy("src_ip", "second")
        .count()
        .withColumn("day", explode(epoch_days_with_lookback(second, lookback)))
        .withColumn("load", F.sum("count").over(sliding_window))
        .filter(time_slice(second, DAY) == col("day"))
    )
    return (
        rolling_counts.groupBy("src_ip", "day")
        .agg(
            date_from_unix_date(col("day").cast("int")).alias("event_date"),
            F.sum("count").alias("request_count"),
            F.max("load").alias("peak_requests"),
            timestamp_seconds(max_by(second, struct("load", -second))).alias(
                "peak_time"
            ),
        )
        .drop("day")
    )


def detect_traffic_spikes(
    requests: DataFrame, min_requests: int = 20, factor: int = 4
) -> DataFrame:
    """Find five-minute buckets where a section exceeds ``factor`` times its prior hour's rate."""
    buckets_per_hour = HOUR // SPIKE_BUCKET_SECONDS
    deduplicated = deduplicate_requests(
        requests.filter(has_ip_and_event_time() & col("path").isNotNull()),
        site_section(col("path")).alias("section"),
        time_slice(unix_seconds("event_time"), SPIKE_BUCKET_SECONDS).alias("bucket"),
        "src_ip",
    )
    prior_hour_window = (
        Window.partitionBy("section")
        .orderBy("bucket")
        .rangeBetween(-buckets_per_hour, -1)
    )
    current_count = col("request_count")
    prior_count = col("prior_hour_count")
    return (
        deduplicated.groupBy("section", "bucket", "src_ip")
        .count()
        .groupBy("section", "bucket")
        .agg(
            timestamp_seconds(col("bucket") * SPIKE_BUCKET_SECONDS).alias(
                "bucket_start"
            ),
            F.sum("count").alias("request_count"),
            zeroifnull(F.sum(F.sum("count")).over(prior_hour_window)).alias(
                "prior_hour_count"
            ),
            count("*").alias("ip_count"),
            min_by("src_ip", struct(-col("count"), "src_ip")).alias("top_ip"),
            F.max("count").alias("top_ip_requests"),
        )
        .filter(
            (current_count >= min_requests)
            & (current_count * buckets_per_hour > prior_count * factor)
        )
        .drop("bucket")
    )


def compute_endpoint_exposure(
    sessionized: DataFrame, scored_sessions: DataFrame
) -> DataFrame:
    """Aggregate requests, bytes and distinct IPs from medium- and high-risk sessions per endpoint.

    Requests are pre-aggregated by session and endpoint, so large sessions add few rows to the join.
    """
    session_endpoint_totals = (
        sessionized.filter(col("path_template").isNotNull())
        .groupBy(*SESSION_KEY, "path_template")
        .agg(count("*").alias("requests"), F.sum(served_bytes()).alias("bytes"))
    )
    flagged = scored_sessions.filter(is_elevated()).select(
        *SESSION_KEY, col("src_ip").alias("flagged_ip")
    )
    flagged_requests, flagged_bytes = (
        F.sum(when(col("flagged_ip").isNotNull(), col(metric)).otherwise(0))
        for metric in ("requests", "bytes")
    )
    return (
        skew_join(session_endpoint_totals, flagged, SESSION_KEY, "left")
        .groupBy("path_template")
        .agg(
            F.sum("requests").alias("request_count"),
            flagged_requests.alias("flagged_requests"),
            flagged_bytes.alias("flagged_bytes"),
            count_distinct("flagged_ip").alias("flagged_ips"),
            (flagged_requests / F.sum("requests")).alias("flagged_share"),
        )
    )


def compute_ingestion_lag(
    requests: DataFrame, late_seconds: int = 2 * HOUR
) -> DataFrame:
    """Compute ingestion lag metrics per server and event date, including the exact p95."""
    group_keys = ["server", "event_date"]
    lag = col("lag")
    lags = deduplicate_requests(
        requests.filter(col("event_time").isNotNull()),
        server().alias("server"),
        utc_date("event_time").alias("event_date"),
        (unix_micros("ingested_at") - unix_micros("event_time")).alias("lag"),
        (utc_date("ingested_at") > utc_date("event_time")).alias("after_day"),
    )
    lags = materialize(lags.drop("event_id"))
    lag_stats = lags.groupBy(group_keys).agg(
        count("*").alias("request_count"),
        count_if(lag < 0).alias("early_count"),
        count_if(lag > late_seconds * MICROS_PER_SECOND).alias("late_count"),
        count_if("after_day").alias("after_day_count"),
        (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_sec"),
    )
    p95 = exact_quantile(
        lags, group_keys, "lag", Fraction(95, 100), bin_width=MICROS_PER_SECOND
    )
    p95 = p95.select(
        *group_keys, (col("quantile") / MICROS_PER_SECOND).alias("p95_lag_sec")
    )
    return lag_stats.join(p95, group_keys)


def detect_server_log_gaps(requests: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Find gaps in each server's logs, which indicate an outage or missing log files.

    Both truncate sessions and hide requests from the detection rules. A leading gap has a null
    ``last_request_time`` and a trailing gap has a null ``next_request_time``; these are measured
    against the first and last request across all servers. Requests are pre-aggregated, so each
    server's window partition holds one row per minute.
    """
    second = unix_seconds("event_time")
    server_window = Window.partitionBy("server").orderBy("minute")
    minute_bounds = materialize(
        requests.filter(col("event_time").isNotNull())
        .groupBy(server().alias("server"), time_slice(second, MINUTE).alias("minute"))
        .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest"))
    )
    closed_gaps = minute_bounds.select(
        "server", F.lag("latest").over(server_window), "earliest"
    )
    open_gaps = minute_bounds.groupBy("server").agg(F.max("latest"), lit(None))
    gap_start = coalesce(
        "last_request_time", minute_bounds.select(F.min("earliest")).scalar()
    )
    gap_end = coalesce(
        "next_request_time", minute_bounds.select(F.max("latest")).scalar()
    )
    return (
        closed_gaps.union(open_gaps)
        .toDF("server", "last_request_time", "next_request_time")
        .withColumn("silent_sec", unix_seconds(gap_end) - unix_seconds(gap_start))
        .filter(col("silent_sec") >= min_gap_minutes * MINUTE)
    )
