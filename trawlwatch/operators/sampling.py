"""Deterministic sampling of each day's requests for trial runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, zeroifnull

from trawlwatch.functions.clock import time_slice, utc_date
from trawlwatch.operators.ordering import rows_before_current, order_within_slices

_SLICE_SECONDS = 10


def first_requests_of_day(requests: DataFrame, rows_per_day: int) -> DataFrame:
    """Return each UTC date's first requests by time and ID, with ``event_date`` and ``sample_rank``.

    Sampling the start of the day rather than random rows keeps sessions intact. Row counts per time
    slice determine the cutoff, so later requests are never sorted.
    """
    dated = requests.filter(col("event_time").isNotNull()).withColumn(
        "event_date", utc_date("event_time")
    )
    second = unix_seconds("event_time")
    sliced = dated.withColumns(
        {"second": second, "slice": time_slice(second, _SLICE_SECONDS)}
    )
    preceding_slices = rows_before_current(
        Window.partitionBy("event_date").orderBy("slice")
    )
    sample_slices = (
        sliced.groupBy("event_date", "slice")
        .agg(
            count("*").alias("slice_rows"),
            zeroifnull(F.sum(count("*")).over(preceding_slices)).alias("rows_before"),
        )
        .filter(col("rows_before") < rows_per_day)
        .drop("event_date")
    )
    rank = col("rows_before") + col("slice_position")
    return (
        order_within_slices(sliced, sample_slices, ["slice"], "event_id")
        .filter(rank <= rows_per_day)
        .select(rank.cast("int").alias("sample_rank"), *dated.columns)
    )
