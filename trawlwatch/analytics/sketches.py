"""Approximate dashboard metrics from mergeable sketches, whose size is independent of traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from trawlwatch.dates import ProcessDates
from trawlwatch.functions.clock import utc_date
from trawlwatch.functions.features import FEATURE_NAMES
from trawlwatch.functions.requests import agent_key, has_ip_and_event_time
from trawlwatch.functions.rules import is_elevated
from trawlwatch.operators.ordering import rows_through_current
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.warehouse import Warehouse

# 2^14 registers take 16 KB and give a standard error of 0.8 percent.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds the error in a frequent item's count to 0.03 percent of all rows.
MAX_TRACKED_ITEMS = 10_000
# Per-task sketches are merged in this many groups first, so that no single task merges them all.
MERGE_GROUPS = 32

FLAGGED_IP_SKETCHES = Layer(
    "flagged_ip_sketches", "session_date date, sketch binary", "session_date"
)


def _distinct_sketch(condition: Column, *cols: Column | str) -> Column:
    # Values are hashed first because the sketch skips empty strings and takes only one column.
    return hll_sketch_agg(when(condition, xxhash64(*cols)), HLL_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    # The self-union forces a register-only estimate, which is independent of insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def estimate_daily_uniques(requests: DataFrame) -> DataFrame:
    """Estimate distinct IPs, visitors and paths per day, plus an ``all`` row across all days."""
    sketches = {
        "approx_ips": _distinct_sketch(lit(True), "src_ip"),
        "approx_actors": _distinct_sketch(lit(True), "src_ip", agent_key()),
        "approx_paths": _distinct_sketch(col("path").isNotNull(), "path"),
    }
    return (
        _with_merge_group(requests.filter(has_ip_and_event_time()))
        .groupBy(utc_date("event_time").alias("day"), "merge_group")
        .agg(
            count("*").alias("requests"),
            *[agg.alias(name) for name, agg in sketches.items()],
        )
        .withColumn("period", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("requests").alias("request_count"),
            *[
                _estimate_cardinality(hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
    )


def store_flagged_ip_sketches(
    warehouse: Warehouse, scored_sessions: DataFrame, dates: ProcessDates = None
) -> None:
    """Write one HLL sketch of medium- and high-risk IPs per date, without reading other dates."""
    sketch = _distinct_sketch(is_elevated(), "src_ip").alias("sketch")
    warehouse.write(
        FLAGGED_IP_SKETCHES, scored_sessions.groupBy("session_date").agg(sketch), dates
    )


def estimate_rolling_flagged_ips(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct flagged IPs from daily sketches."""
    date_window = Window.orderBy(unix_date("session_date"))
    merged = hll_union_agg("sketch")
    return warehouse.read(FLAGGED_IP_SKETCHES).select(
        "session_date",
        _estimate_cardinality(col("sketch")).alias("approx_day"),
        _estimate_cardinality(merged.over(date_window.rangeBetween(-6, 0))).alias(
            "approx_week"
        ),
        _estimate_cardinality(merged.over(rows_through_current(date_window))).alias(
            "approx_to_date"
        ),
    )


def estimate_feature_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the daily median and tail percentiles of each feature."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in FEATURE_NAMES
    ]
    return (
        sessions.groupBy("session_date")
        .agg(array(*summaries).alias("summaries"))
        .select("session_date", inline("summaries"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    requests: DataFrame,
    dimensions: Sequence[str] = ("src_ip", "user_agent", "path"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows.

    Uses a frequent-items sketch, with a threshold of 90% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.9 * min_share
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})"
    unpivoted = requests.unpivot([], list(dimensions), "dimension", "value").dropna()
    return (
        _with_merge_group(unpivoted)
        .groupBy("dimension", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("total_count"),
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {int(2 / threshold)})"
            ).alias("top"),
        )
        .select(
            "dimension", inline("top").alias("value", "approx_count"), "total_count"
        )
        .filter(col("approx_count") >= threshold * col("total_count"))
    )
