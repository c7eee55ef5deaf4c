"""Detect IPs that enumerate the catalogue by requesting consecutive product numbers.

To limit skew, a hot IP's requests are split into equal-sized slices and runs are first found
within each slice. Only a slice's last run can continue, and only into the first run of that IP's
next slice, so the per-IP window processes at most two rows per slice.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lag,
    lead,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from trawlwatch.functions.paths import product_number
from trawlwatch.functions.requests import has_ip_and_event_time
from trawlwatch.operators.ordering import split_hot_keys, rows_through_current
from trawlwatch.operators.sessions import TIMEOUT
from trawlwatch.operators.skew import MAX_KEY_ROWS


def detect_sequential_id_walks(
    requests: DataFrame,
    min_length: int = 10,
    max_gap_seconds: int = TIMEOUT,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return one row per run of requests whose product numbers increment by one."""
    is_first = col("opens")
    is_last = col("closes")
    meets_min_length = col("length") >= min_length
    slice_runs = _merge_adjacent_runs(
        _build_initial_runs(requests, max_key_rows), lit(True), max_gap_seconds
    )
    # Set the slice to null on boundary runs so they share one window partition per IP.
    regrouped = slice_runs.filter(is_first | is_last | meets_min_length).withColumn(
        "slice", when(~is_first & ~is_last, col("slice"))
    )
    walks = _merge_adjacent_runs(
        regrouped, lag(is_last).over(_slice_window()) & is_first, max_gap_seconds
    )
    return walks.filter(meets_min_length).select(
        "src_ip",
        timestamp_seconds("first_second").alias("start_time"),
        "first_product",
        timestamp_seconds("last_second").alias("end_time"),
        "last_product",
        col("length").alias("walk_length"),
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("src_ip", "slice").orderBy(
        "first_second", "first_product"
    )


def _build_initial_runs(requests: DataFrame, max_key_rows: int) -> DataFrame:
    """Convert each distinct product request into a run of length 1."""
    second = unix_seconds("event_time")
    product = product_number(col("path"))
    product_requests = (
        requests.filter(has_ip_and_event_time() & col("path").contains("/product/"))
        .select("src_ip", second.alias("first_second"), product.alias("first_product"))
        .dropna()
    )
    product_requests, hot_rows = split_hot_keys(
        product_requests, ["src_ip"], ["first_second", "first_product"], max_key_rows
    )
    if hot_rows is not None:
        product_requests = product_requests.unionByName(hot_rows)
    return product_requests.withColumnRenamed("order_range", "slice").withColumns(
        {
            "last_second": col("first_second"),
            "last_product": col("first_product"),
            "length": lit(1),
            "opens": lag("first_second").over(_slice_window()).isNull(),
            "closes": lead("first_second").over(_slice_window()).isNull(),
        }
    )


def _merge_adjacent_runs(
    runs: DataFrame, is_adjacent: Column, max_gap_seconds: int
) -> DataFrame:
    """Merge adjacent runs with consecutive product numbers, at most ``max_gap_seconds`` apart."""
    expected_product = lag("last_product").over(_slice_window()) + 1
    gap = col("first_second") - lag("last_second").over(_slice_window())
    continues_run = (
        is_adjacent
        & (col("first_product") == expected_product)
        & (gap <= max_gap_seconds)
    )
    return (
        runs.withColumn("starts", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(rows_through_current(_slice_window())))
        .groupBy("src_ip", "slice", "run")
        .agg(
            *[F.min(name).alias(name) for name in ("first_second", "first_product")],
            *[F.max(name).alias(name) for name in ("last_second", "last_product")],
            *[bool_or(name).alias(name) for name in ("opens", "closes")],
            F.sum("length").alias("length"),
        )
    )
