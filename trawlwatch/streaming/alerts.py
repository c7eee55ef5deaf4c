"""Alerts for IPs that send too many requests per minute."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trawlwatch.functions.clock import MINUTE
from trawlwatch.functions.requests import is_client_error, lacks_referer
from trawlwatch.streaming.gate import LateDataFilter
from trawlwatch.streaming.job import Sink, StreamJob

ALERT_REQUESTS = 30
COOLDOWN_MINUTES = 15
_OPEN_ALERT_SCHEMA = "second bigint, request_count bigint, suppressed_breaches int"


def rate_alerts_job(
    requests: DataFrame, folder: str, min_requests: int = ALERT_REQUESTS
) -> StreamJob:
    """Append an alert per 60-second window (30-second slide) where an IP hits ``min_requests``."""
    columns = [
        "event_id",
        "event_time",
        "src_ip",
        "status_code",
        lacks_referer().alias("is_direct"),
    ]
    late_filter = LateDataFilter(requests, folder, lambda df: df.select(columns))
    alerts_df = (
        late_filter.stream()
        .groupBy("src_ip", window("event_time", "60 seconds", "30 seconds"))
        .agg(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            count("event_id").alias("request_count"),
            count_if(is_client_error()).alias("status_4xx_count"),
            count_if("is_direct").alias("missing_referer_count"),
        )
        .where(col("request_count") >= min_requests)
        .drop("window")
    )
    sink = Sink(alerts_df, folder, "rate_alerts")
    return StreamJob(
        requests.sparkSession, [[late_filter.writer()], [sink.writer()]], sink.read
    )


def alert_cooldown_job(
    requests: DataFrame,
    folder: str,
    min_requests: int = ALERT_REQUESTS,
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> StreamJob:
    """Append at most one alert per IP and cooldown period, with a count of suppressed breaches.

    A built-in aggregation first counts requests per minute, so the state function sees at most one
    row per IP and minute. Each minute also emits a heartbeat row with a null IP, which advances the
    downstream watermark when there are no breaches.
    """
    late_filter = LateDataFilter(
        requests, folder, lambda df: df.select("event_time", "src_ip")
    )
    breaches_df = (
        late_filter.stream()
        .withColumn("src_ip", explode(array("src_ip", lit(None))))
        .groupBy("src_ip", window("event_time", "1 minute"))
        .agg(
            unix_seconds("window.start").alias("second"),
            count("*").alias("request_count"),
        )
        .where(col("src_ip").isNull() | (col("request_count") >= min_requests))
        .drop("window")
    )
    breaches_sink = Sink(breaches_df, folder, "breaches")
    alerts_df = (
        breaches_sink.stream()
        .withColumn("minute", timestamp_seconds("second"))
        .withWatermark("minute", "0 seconds")
        .groupBy("src_ip")
        .applyInPandasWithState(
            _make_cooldown_state_func(cooldown_minutes * MINUTE),
            outputStructType=f"src_ip string, {_OPEN_ALERT_SCHEMA}",
            stateStructType=_OPEN_ALERT_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("second", timestamp_seconds("second"))
        .withColumnRenamed("second", "alert_minute")
    )
    alerts_sink = Sink(alerts_df, folder, "alerts")
    steps = [[late_filter.writer()], [breaches_sink.writer()], [alerts_sink.writer()]]
    return StreamJob(requests.sparkSession, steps, alerts_sink.read)


def _make_cooldown_state_func(
    cooldown_seconds: int,
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build a state function that keeps one open alert per IP and emits it after its cooldown."""

    def update_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        (src_ip,) = key
        breaches = sorted(
            breach
            for batch in batches
            for breach in zip(batch["second"].tolist(), batch["request_count"].tolist())
        )
        if src_ip is None:
            return
        alerts = [list(state.get)] if state.exists else []
        for window_start_sec, request_count in breaches:
            if alerts and window_start_sec < alerts[-1][0] + cooldown_seconds:
                alerts[-1][2] += 1
            else:
                alerts.append([window_start_sec, request_count, 0])
        if state.hasTimedOut:
            state.remove()
        else:
            open_alert = alerts.pop()
            state.update(tuple(open_alert))
            last_suppressed_window_sec = open_alert[0] + cooldown_seconds - MINUTE
            state.setTimeoutTimestamp(last_suppressed_window_sec * 1000 - 1)
        if alerts:
            columns = ["second", "request_count", "suppressed_breaches"]
            yield pd.DataFrame(alerts, columns=columns).assign(src_ip=src_ip)

    return update_state
