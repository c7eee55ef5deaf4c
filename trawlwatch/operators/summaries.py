"""Daily aggregates that a run writes alongside its detailed layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from trawlwatch.functions.rules import FLAGGED_BANDS

TOP_ADDRESSES = 5


def daily_abuse_summary(
    scored_sessions: DataFrame, top_n: int = TOP_ADDRESSES
) -> DataFrame:
    """Return session counts by risk band and the top IPs for each day with flagged sessions.

    Both are derived from one aggregation by day and IP. Spark applies the rank limit within each
    task before the shuffle, so no single task receives all of a day's IPs.
    """
    ip_counts = (
        scored_sessions.filter(col("risk_band") != "benign")
        .groupBy(col("session_date").alias("event_date"), "src_ip")
        .agg(
            *[count_if(col("risk_band") == band).alias(band) for band in FLAGGED_BANDS]
        )
        .withColumn("session_count", col("high") + col("medium") + col("low"))
    )
    totals = ip_counts.groupBy("event_date").agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in ("session_count", *FLAGGED_BANDS)
        ]
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("session_count"), "src_ip"
    )
    ranked_entry = struct("rank", struct("src_ip", "session_count").alias("entry"))
    top_ips = (
        ip_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .groupBy("event_date")
        .agg(sort_array(collect_list(ranked_entry))["entry"].alias("top_flagged_ips"))
    )
    band_counts = [
        struct(lit(band).alias("risk_band"), col(band).alias("session_count"))
        for band in FLAGGED_BANDS
    ]
    non_empty_bands = F.filter(array(*band_counts), lambda band: band.session_count > 0)
    return totals.join(top_ips, "event_date").select(
        "event_date",
        col("session_count").alias("suspicious_session_count"),
        *[col(band).alias(f"{band}_risk_session_count") for band in FLAGGED_BANDS],
        "top_flagged_ips",
        non_empty_bands.alias("risk_band_distribution"),
    )


def parse_failure_summary(failures: DataFrame) -> DataFrame:
    """Count parse failures by date, error type and error code."""
    grouped = failures.groupBy("process_date", "error_type", "error_code")
    return grouped.agg(count("*").alias("error_count"))
