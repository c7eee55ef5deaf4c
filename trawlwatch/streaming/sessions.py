"""Near-real-time sessions and their verdicts, each written once when the session closes."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    session_window,
    try_divide,
    unix_micros,
    unix_seconds,
)

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.functions.clock import MICROS_PER_SECOND, time_slice, utc_date
from trawlwatch.functions.requests import agent_key, decode_agent_key, served_bytes
from trawlwatch.operators.features import (
    MAX_COLLECTED_REQUESTS,
    aggregate_session_features,
)
from trawlwatch.operators.parse import with_path_classes
from trawlwatch.operators.scoring import with_risk
from trawlwatch.operators.sessions import (
    TIMEOUT,
    VISITOR_KEY,
    VISITOR_SLICE_KEY,
    assign_time_slices,
    slice_width,
)
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.gate import LateDataFilter
from trawlwatch.streaming.job import Sink, StreamJob, batch_writer

SESSION_VERDICTS = Layer(
    "session_verdicts",
    """session_date date, src_ip string, user_agent string, session_start_ts timestamp,
    request_count bigint, requests_per_minute double, unique_paths bigint, rule_score int,
    risk_band string, is_settled boolean""",
    "session_date",
    rebalanced=True,
)
VISITOR_BUCKETS = 4096
_SESSION_COLUMNS = ["event_id", "event_time", "src_ip", "user_agent", "bytes_sent"]


def build_closed_sessions(
    late_filter: LateDataFilter, timeout: int = TIMEOUT
) -> DataFrame:
    """Return a stream of closed sessions, which no on-time request can extend.

    The state of an open session is four aggregate values, regardless of its size.
    """
    return (
        late_filter.stream()
        .groupBy(
            "src_ip", "user_agent", session_window("event_time", f"{timeout} seconds")
        )
        .agg(
            F.min("event_time").alias("session_start_ts"),
            F.max("event_time").alias("session_end_ts"),
            count("event_id").alias("request_count"),
            F.sum(served_bytes()).alias("bytes_total"),
        )
        .filter(col("request_count") > 0)
        .drop("session_window")
    )


def sessions_job(requests: DataFrame, folder: str, timeout: int = TIMEOUT) -> StreamJob:
    """Append each closed session to the table ``sessions``."""
    late_filter = LateDataFilter(
        requests, folder, lambda df: df.select(_SESSION_COLUMNS)
    )
    sink = Sink(build_closed_sessions(late_filter, timeout), folder, "sessions")
    return StreamJob(
        requests.sparkSession, [[late_filter.writer()], [sink.writer()]], sink.read
    )


def session_verdicts_job(
    requests: DataFrame, folder: str, config: Config = DEFAULTS
) -> StreamJob:
    """Score each closed session with the detection rules and append it to ``session_verdicts``.

    Exact distinct counts would require keeping every path of an open session in state, which is
    unbounded for a crawler. Features are instead computed after a session closes, from the requests
    stored by the late-data filter. Its files are sorted by visitor bucket, so only buckets with
    long sessions need a long lookback.
    """
    warehouse = Warehouse(requests.sparkSession, folder)
    timeout = config.session_timeout_seconds
    required_columns = [
        *_SESSION_COLUMNS,
        "path",
        "status_code",
        "referer",
        _visitor_bucket(),
    ]
    late_filter = LateDataFilter(
        requests,
        folder,
        lambda df: df.select(required_columns).sortWithinPartitions("bucket"),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = batch_df.persist()
        try:
            if (
                features := _compute_batch_features(late_filter, sessions, timeout)
            ) is not None:
                verdicts = with_risk(features, config).withColumn(
                    "is_settled", lit(False)
                )
                warehouse.append_batch(SESSION_VERDICTS, verdicts, batch_id)
        finally:
            sessions.unpersist()

    verdicts_writer = batch_writer(
        build_closed_sessions(late_filter, timeout), folder, "verdicts", score_batch
    )
    return StreamJob(
        warehouse.spark,
        [[late_filter.writer()], [verdicts_writer]],
        lambda: warehouse.read(SESSION_VERDICTS).drop("session_date", "is_settled"),
    )


def _visitor_bucket() -> Column:
    return pmod(F.hash("src_ip", "user_agent"), lit(VISITOR_BUCKETS)).alias("bucket")


def _compute_batch_features(
    late_filter: LateDataFilter, sessions: DataFrame, timeout: int
) -> DataFrame | None:
    """Return the features of a batch of closed sessions, or ``None`` if the batch is empty."""
    bucket_stats = sessions.groupBy(_visitor_bucket()).agg(
        F.min(unix_micros("session_start_ts")).alias("first"),
        F.max(unix_micros("session_end_ts")).alias("last"),
        F.max("request_count").alias("largest"),
    )
    if not (rows := bucket_stats.collect()):
        return None
    bucket_starts = {row.bucket: row.first for row in rows}
    end_micros = max(row.last for row in rows)
    requests = late_filter.read(min(bucket_starts.values()), end_micros).filter(
        _bucket_pushdown_filter(bucket_starts, end_micros, timeout)
    )
    has_large_sessions = any(row.largest > MAX_COLLECTED_REQUESTS for row in rows)
    return _compute_session_features(sessions, requests, timeout, has_large_sessions)


def _bucket_pushdown_filter(
    bucket_starts: Mapping[int, int], end_micros: int, timeout: int
) -> Column:
    """Build a Parquet pushdown predicate for each bucket's requests since its start time.

    Buckets are grouped into power-of-two age ranges, which keeps the predicate short and at most
    doubles the lookback.
    """
    buckets_by_age = defaultdict(list)
    for bucket, start_micros in bucket_starts.items():
        buckets_by_age[
            ((end_micros - start_micros) // (timeout * MICROS_PER_SECOND)).bit_length()
        ].append(bucket)
    predicates = (
        f"bucket IN ({', '.join(map(str, buckets))})"
        f" AND event_time >= timestamp_micros({min(map(bucket_starts.get, buckets))})"
        for buckets in buckets_by_age.values()
    )
    return expr(" OR ".join(predicates))


def _compute_session_features(
    sessions: DataFrame, requests: DataFrame, timeout: int, has_large_sessions: bool
) -> DataFrame:
    """Compute features for closed sessions. A visitor's time slice maps to at most one session."""
    start = unix_seconds("session_start_ts")
    end = unix_seconds("session_end_ts")
    width = slice_width(timeout)
    slices = sessions.select(
        explode(sequence(time_slice(start, width), time_slice(end, width))).alias(
            "slice"
        ),
        "src_ip",
        agent_key().alias("agent_key"),
        "session_start_ts",
        (end - start).alias("session_duration_sec"),
        col("request_count").alias("session_event_count"),
    )
    session_requests = with_path_classes(
        assign_time_slices(requests, timeout).join(slices, VISITOR_SLICE_KEY)
    )
    mean_gap = try_divide("session_duration_sec", count("*") - 1)
    features = aggregate_session_features(
        session_requests,
        [*VISITOR_KEY, "session_start_ts"],
        mean_gap,
        has_large_sessions,
    )
    return features.withColumns(
        {"session_date": utc_date("session_start_ts"), "user_agent": decode_agent_key()}
    )
