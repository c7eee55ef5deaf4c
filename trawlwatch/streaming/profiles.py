"""A running profile of every IP address, upserted from the request stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trawlwatch.functions.requests import (
    has_ip_and_event_time,
    is_client_error,
    served_bytes,
)
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.merged_table import MergedTable
from trawlwatch.streaming.job import StreamJob, batch_writer

_SCHEMA = """
    src_ip string, first_seen timestamp, last_seen timestamp, request_count bigint,
    status_4xx_count bigint, bytes_total bigint, last_event_id bigint, last_user_agent string,
    last_path string"""
_LATEST_REQUEST_COLUMNS = ("last_event_id", "last_user_agent", "last_path")


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", *_LATEST_REQUEST_COLUMNS))
    return profiles.groupBy("src_ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[
            F.sum(name).alias(name)
            for name in ("request_count", "status_4xx_count", "bytes_total")
        ],
        *[latest[name].alias(name) for name in _LATEST_REQUEST_COLUMNS],
    )


def ip_profiles_job(requests: DataFrame, folder: str) -> StreamJob:
    """Upsert each batch into ``profiles``. The query is stateless, so late requests are kept."""
    table_dir = Folder(requests.sparkSession, folder) / "profiles"
    table = MergedTable(table_dir, _SCHEMA, _merge_profiles)
    single_request_profiles = requests.filter(has_ip_and_event_time()).select(
        "src_ip",
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        lit(1).alias("request_count"),
        when(is_client_error(), 1).otherwise(0).alias("status_4xx_count"),
        served_bytes().alias("bytes_total"),
        col("event_id").alias("last_event_id"),
        col("user_agent").alias("last_user_agent"),
        col("path").alias("last_path"),
    )
    writer = batch_writer(single_request_profiles, folder, "profiles", table.upsert)
    return StreamJob(
        requests.sparkSession, [[writer]], lambda: table.read().drop("last_event_id")
    )
