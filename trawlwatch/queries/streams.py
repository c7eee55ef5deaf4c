"""Queries that replay the input tables through a streaming job in arrival order.

The job restarts from its checkpoint between deliveries. Each query returns the final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.operators.scoring import with_risk
from trawlwatch.plans.settlement import reconcile_verdicts
from trawlwatch.queries.sessions import session_features
from trawlwatch.sources.inputs import SCHEMAS, read_table
from trawlwatch.sources.scratch import new_scratch_path
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.catalogue import ARRIVAL_COLUMNS, STREAM_JOBS
from trawlwatch.streaming.feed import Feed
from trawlwatch.streaming.playback import replay_deliveries, with_delivery_number


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines as they arrive, routing each to the event table or a quarantine table."""
    return _replay_stream_job(spark, data_dir, "log_ingest")


def stream_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests that the log shipper delivers more than once."""
    return _replay_stream_job(spark, data_dir, "request_dedup")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests that arrive out of order."""
    return _replay_stream_job(spark, data_dir, "sessions")


def stream_session_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session as it closes."""
    return _replay_stream_job(spark, data_dir, "session_verdicts")


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each one-minute sliding window with 30 or more requests from one IP."""
    return _replay_stream_job(spark, data_dir, "rate_alerts")


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on request bursts at most once per IP every 15 minutes."""
    return _replay_stream_job(spark, data_dir, "alert_cooldown")


def stream_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile for each IP."""
    return _replay_stream_job(spark, data_dir, "ip_profiles")


def stream_reputation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests from each newly blocklisted IP around the time it was listed."""
    return _replay_stream_job(spark, data_dir, "reputation_alerts")


def settle_stream_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace streaming verdicts with daily batch verdicts and report the outcome for each."""
    stream_warehouse = Warehouse(spark, new_scratch_path(spark, "stream"))
    _replay_stream_job(spark, data_dir, "session_verdicts", stream_warehouse.root)
    return reconcile_verdicts(
        stream_warehouse, with_risk(session_features(spark, data_dir))
    )


def _replay_stream_job(
    spark: SparkSession, data_dir: str, job_name: str, folder: str | None = None
) -> DataFrame:
    build_job, table_names = STREAM_JOBS[job_name]
    folder = folder or new_scratch_path(spark, "stream")
    feeds = [
        Feed(
            spark,
            f"{folder}/feeds/{table_name}",
            SCHEMAS[table_name],
            max_batch_bytes=None,
        )
        for table_name in table_names
    ]
    deliveries = [
        with_delivery_number(
            read_table(spark, data_dir, table_name),
            ARRIVAL_COLUMNS[table_name],
            run_out_clock=table_name == "request_events",
        )
        for table_name in table_names
    ]
    job = build_job(*[feed.stream() for feed in feeds], folder)
    return replay_deliveries(job, *zip(feeds, deliveries))
