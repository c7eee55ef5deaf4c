"""Tests that skew-handling operators return exact results and distribute work across partitions."""

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, spark_partition_id

from tests.comparison import assert_same_rows, rows
from tests.rows import make_dataframe, request
from trawlwatch.analytics.traffic import aggregate_hourly_traffic
from trawlwatch.functions.clock import HOUR
from trawlwatch.operators.enrich import with_hostname
from trawlwatch.operators.intervals import (
    BLOCK_KEY,
    with_enclosing_blocks,
    with_covering_blocks,
)
from trawlwatch.operators.ordering import (
    rows_before_current,
    exact_quantile,
    running_totals,
    rows_through_current,
    with_previous_value,
)
from trawlwatch.operators.sessions import sessionize_daily
from trawlwatch.operators.skew import find_hot_keys
from trawlwatch.sources.frames import create_small_dataframe

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def lopsided(spark):
    """Return one day of skewed requests, half of them from a single visitor."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "id AS event_id",
        "if(id % 2 = 0, 'hot', string(id % 501)) AS src_ip",
        "'agent' AS user_agent",
        "pmod(hash(id), 20000) + 1000000 AS second",
        "timestamp_seconds(second) AS event_time",
        "if(id % 97 < 2, id, NULL) AS sparse",
    )


def largest_task_share(df) -> float:
    sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


def test_find_hot_keys_flags_only_keys_above_threshold(lopsided):
    assert find_hot_keys(lopsided, ["src_ip"]) is None
    is_hot = find_hot_keys(lopsided, ["src_ip"], max_key_rows=100)
    assert rows(lopsided.where(is_hot).select("src_ip").distinct()) == [("hot",)]


@pytest.mark.parametrize("value", ["event_id", "sparse"])
def test_previous_value_for_hot_key_matches_window_function(lopsided, set_conf, value):
    set_conf(CLUSTER_LIKE_CONF)
    df = lopsided.withColumn("value", col(value))
    preceding_window = rows_before_current(
        Window.partitionBy("src_ip").orderBy("second", "event_id")
    )
    expected = df.select(
        "event_id", last("value", ignorenulls=True).over(preceding_window)
    )
    duplicated = df.union(df)
    actual = with_previous_value(
        duplicated, ["src_ip"], ["event_id"], "value", max_key_rows=100
    )
    assert_same_rows(actual.select("event_id", "previous"), expected)
    assert largest_task_share(actual) < 0.2


def test_ordering_of_single_second_burst_is_distributed(lopsided, set_conf):
    set_conf(CLUSTER_LIKE_CONF)
    burst = lopsided.selectExpr(
        "event_id", "'hot' AS src_ip", "7 AS second", "event_id AS value"
    )
    actual = with_previous_value(
        burst, ["src_ip"], ["event_id"], "value", max_key_rows=100
    )
    assert rows(actual.where("NOT previous <=> event_id - 1").select("event_id")) == [
        (0,)
    ]
    assert largest_task_share(actual) < 0.2


def test_hourly_gap_filling_for_outlier_timestamp_is_distributed(spark):
    requests = make_dataframe(
        spark, "request_events", [request(0), request(1_000_000 * HOUR)]
    )
    sizes = rows(
        aggregate_hourly_traffic(requests)
        .groupBy(spark_partition_id())
        .count()
        .select("count")
    )
    assert sum(size for (size,) in sizes) == 1_000_001 and len(sizes) > 4


def test_sessionization_of_hot_key_is_distributed(lopsided, set_conf):
    set_conf(CLUSTER_LIKE_CONF)
    assert largest_task_share(sessionize_daily(lopsided)) < 0.2


def test_sessionization_of_duplicate_rows_is_distributed(lopsided, set_conf):
    set_conf(CLUSTER_LIKE_CONF)
    duplicates = lopsided.selectExpr(
        "7L AS event_id",
        "'hot' AS src_ip",
        "user_agent",
        "timestamp_seconds(0) AS event_time",
    )
    sessionized = sessionize_daily(duplicates, max_slice_rows=1000)
    assert rows(sessionized.select("event_order_in_session")) == [
        (n,) for n in range(1, 20_001)
    ]
    assert largest_task_share(sessionized) < 0.3


def test_hostname_join_splits_skewed_join_key(lopsided, set_conf):
    set_conf(CLUSTER_LIKE_CONF)
    lookup = lopsided.selectExpr(
        "src_ip AS client", "src_ip AS hostname", "'[]' AS alias_list"
    )
    assert largest_task_share(with_hostname(lopsided, lookup)) < 0.2


def test_running_totals_match_window_function(lopsided, set_conf):
    set_conf(CLUSTER_LIKE_CONF)
    order_by = [desc("second"), "event_id"]
    amount = col("event_id") % 5
    window = Window.partitionBy("src_ip")
    expected = lopsided.select(
        "event_id",
        F.sum(amount).over(rows_through_current(window.orderBy(*order_by))),
        F.sum(amount).over(window),
    )
    actual = running_totals(lopsided, ["src_ip"], order_by, {"running": amount})
    assert_same_rows(
        actual.selectExpr("event_id", "running", "totals.running AS total"), expected
    )


@pytest.mark.parametrize("share", [Fraction(n, 1000) for n in (1, 500, 950, 1000)])
def test_quantiles_are_exact(spark, share):
    rng = Random(1)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)]
        for size in (1, 2, 20, 21, 300)
    }
    records = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    df = create_small_dataframe(spark, "key int, value int", records)
    quantiles = exact_quantile(df, ["key"], "value", share, bin_width=7)
    assert rows(quantiles) == [
        (
            key,
            min(
                v
                for v in values
                if sum(other <= v for other in values) >= share * len(values)
            ),
        )
        for key, values in groups.items()
    ]


def test_range_join_matches_each_point_to_each_containing_interval_once(spark):
    rng = Random(1)
    boundaries = [sign * 16**power for sign in (-1, 1) for power in range(9)]
    values = sorted(
        {boundary + offset for boundary in boundaries for offset in (-1, 0, 1)}
    )
    values += [rng.randint(-5000, 5000) for _ in range(20)]
    ranges = {(rng.choice(values), rng.choice(values)) for _ in range(200)}
    intervals = create_small_dataframe(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in ranges]
    )
    points = create_small_dataframe(spark, "x bigint", [{"x": x} for x in values])
    point_blocks = with_enclosing_blocks(points, "x", lit(2**34))
    joined = with_covering_blocks(intervals, "a", "b").join(point_blocks, BLOCK_KEY)
    expected = [(a, b, x) for a, b in ranges for x in values if a <= x < b]
    assert rows(joined.select("a", "b", "x")) == sorted(expected)
