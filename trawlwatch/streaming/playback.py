"""Replay historical data through a streaming job in arrival order to backfill its tables."""

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, unix_micros, zeroifnull

from trawlwatch.functions.clock import DAY, MICROS_PER_SECOND
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.scratch import new_scratch_path
from trawlwatch.sources.writing import save
from trawlwatch.streaming.feed import Feed, create_heartbeats
from trawlwatch.streaming.job import StreamJob

DEFAULT_NUM_DELIVERIES = 3
ROWS_PER_DELIVERY = 500_000_000


def with_delivery_number(
    df: DataFrame,
    arrival_col: str,
    deliveries: int | None = None,
    run_out_clock: bool = False,
) -> DataFrame:
    """Add a non-null ``delivery`` number by bucketing ``arrival_col`` into equal time ranges.

    ``deliveries`` defaults to ``DEFAULT_NUM_DELIVERIES``, or more for large inputs.
    ``run_out_clock`` appends heartbeats to a request feed to flush any open state: one to close the
    last windows, and a later one to propagate that watermark to the job's next step. This advances
    the job's event time by two days, so leave it disabled if live requests will follow.
    """
    arrival_micros = unix_micros(arrival_col)
    agg_exprs = (
        zeroifnull(F.min(arrival_micros)),
        zeroifnull(F.max(arrival_micros)),
        count("*"),
    )
    start, end, row_count = df.select(*agg_exprs).first()
    deliveries = deliveries or max(
        DEFAULT_NUM_DELIVERIES, math.ceil(row_count / ROWS_PER_DELIVERY)
    )
    if run_out_clock:
        heartbeats = create_heartbeats(
            df.sparkSession,
            end // MICROS_PER_SECOND + DAY,
            end // MICROS_PER_SECOND + 2 * DAY,
        )
        df = df.unionByName(heartbeats, allowMissingColumns=True)
    bucket = expr(
        f"(unix_micros({arrival_col}) - {start}) div {(end - start) // deliveries + 1}"
    )
    return df.withColumn("delivery", least(bucket, lit(deliveries - 1)))


def split_into_deliveries(
    df: DataFrame,
    arrival_col: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    run_out_clock: bool = False,
) -> list[DataFrame]:
    """Return one DataFrame per delivery, as assigned by ``with_delivery_number``."""
    numbered_df = with_delivery_number(df, arrival_col, deliveries, run_out_clock)
    return [
        numbered_df.filter(col("delivery") == n).drop("delivery")
        for n in range(deliveries)
    ]


def replay_deliveries(job: StreamJob, *schedules: tuple[Feed, DataFrame]) -> DataFrame:
    """Replay each feed's deliveries in order, resuming the job after each, and return its result.

    All deliveries are staged in one scan, and each is moved into its feed as a whole. Its files are
    unordered, so the feeds must not have a size limit that would split it across batches.
    """
    spark = job.spark
    moves_by_delivery = defaultdict(list)
    for feed, df in schedules:
        staging_dir = Folder(spark, new_scratch_path(spark, "deliveries")) / "rows"
        save(df, staging_dir.path, partitionBy="delivery")
        for delivery in staging_dir.partition_values("delivery"):
            target_dir = Folder(spark, feed.path) / f"delivery-{uuid.uuid4().hex}"
            moves_by_delivery[int(delivery)].append(
                (staging_dir / f"delivery={delivery}", target_dir)
            )
    for delivery in sorted(moves_by_delivery):
        for source_dir, target_dir in moves_by_delivery[delivery]:
            source_dir.move_to(target_dir)
        job.catch_up()
    return job.result()
