"""Streaming Parquet file sources, with heartbeats and lateness checks for requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_micros, when

from trawlwatch.functions.clock import HOUR, MICROS_PER_SECOND
from trawlwatch.functions.requests import has_ip_and_event_time
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.frames import create_small_dataframe

ALLOWED_LATENESS_SECONDS = 2 * HOUR
MAX_BATCH_BYTES = 2**35


@dataclass(frozen=True)
class Feed:
    """A landing folder where a shipper writes files, optionally in subfolders, in arrival order.

    A backlog is read oldest file first, in micro-batches of at most ``max_batch_bytes``.
    """

    spark: SparkSession
    path: str
    schema: str
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        # The default maxFileAge would skip late files over a week older than the newest file.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.max_batch_bytes is not None:
            options["maxBytesPerTrigger"] = self.max_batch_bytes
        return self.spark.readStream.load(self.path, "parquet", self.schema, **options)


def create_heartbeats(spark: SparkSession, *epoch_seconds: int) -> DataFrame:
    """Create timestamp-only rows that advance the watermark to close windows on an idle feed."""
    heartbeats_df = create_small_dataframe(
        spark, "at bigint", [{"at": second} for second in epoch_seconds]
    )
    timestamp = timestamp_seconds("at")
    return heartbeats_df.select(
        timestamp.alias("event_time"), timestamp.alias("ingested_at")
    )


def is_heartbeat() -> Column:
    return col("event_id").isNull()


def is_on_time() -> Column:
    """Check that a request has an IP and event time and arrived within the allowed lateness.

    The check uses only the row itself, not the watermark, so results do not depend on micro-batch
    boundaries.
    """
    lag_micros = unix_micros("ingested_at") - unix_micros("event_time")
    return has_ip_and_event_time() & lag_micros.between(
        0, ALLOWED_LATENESS_SECONDS * MICROS_PER_SECOND
    )


def left_out(
    requests: DataFrame, is_within_watermark: Column | bool = True
) -> DataFrame:
    """Return requests that fail ``is_on_time`` or are behind the watermark, with the reason."""
    reason = (
        when(~has_ip_and_event_time(), "incomplete")
        .when(col("ingested_at") < col("event_time"), "ahead_of_arrival")
        .when(~is_on_time().eqNullSafe(True), "late")
        .when(~lit(is_within_watermark), "behind_watermark")
    )
    return (
        requests.filter(~is_heartbeat())
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
