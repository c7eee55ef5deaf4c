"""Exact order-dependent operations that avoid sorting all rows of a key in one task.

A plain window shuffles all rows of a key to one task, and one crawler can be a third of all
traffic. These operators split the sort order into ranges, process the ranges in parallel, and
propagate one summary row per range to the subsequent ranges.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from trawlwatch.operators.skew import (
    MAX_KEY_ROWS,
    find_hot_keys,
    repartition_by_group,
    skew_join,
)
from trawlwatch.runtime import get_advisory_partition_bytes, get_shuffle_partitions
from trawlwatch.sources.scratch import materialize, materialize_with_count

SLICE_SECONDS = 300
MAX_SLICE_ROWS = 1_000_000
RANGE_PARTITION_KEY = ["piece_hash", "order_range"]
# Approximate shuffle size of one request row.
_ROW_BYTES = 200


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running sums per key, including the current row, and the per-key sums as ``totals``.

    Rows are range-partitioned evenly regardless of skew, and each range is offset by the sums of
    the preceding ranges. Keys must not be null.
    """
    ranged = _with_order_range(df, keys, order_by)
    range_keys = [*keys, "order_range"]
    key_window = Window.partitionBy(*keys).orderBy("order_range")

    def sum_over(frame: WindowSpec) -> Column:
        sums = {
            name: F.sum(F.sum(amount)).over(frame) for name, amount in amounts.items()
        }
        return struct(*[zeroifnull(total).alias(name) for name, total in sums.items()])

    offsets = ranged.groupBy(range_keys).agg(
        sum_over(rows_before_current(key_window)).alias("offsets"),
        sum_over(unbounded_frame(key_window)).alias("totals"),
    )
    range_window = rows_through_current(
        Window.partitionBy(range_keys).orderBy(*order_by)
    )
    running_sums = {
        name: col("offsets")[name] + F.sum(amount).over(range_window)
        for name, amount in amounts.items()
    }
    # Hash partitioning on the range ID would give some partitions several ranges and others none.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned = ranged.join(offsets, range_keys).repartitionById(
        num_partitions, "order_range"
    )
    return repartitioned.withColumns(running_sums).drop("order_range", "offsets")


def _with_order_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add an increasing ``order_range``. Range bounds are sampled, so materialize before reuse."""
    ranged = df.repartitionByRange(*keys, *order_by)
    return materialize(ranged.withColumn("order_range", spark_partition_id()))


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_key_rows: int = MAX_KEY_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate and split rows into regular keys and hot keys (``None`` if no key is hot).

    Both get an ``order_range`` that increases with the sort order. A regular key is one range, and
    a hot key is split into equal-sized ranges, even if all its rows fall in the same second.
    """
    is_hot = find_hot_keys(df, keys, max_key_rows)
    deduplicated = df.distinct().withColumn("order_range", lit(0))
    if is_hot is None:
        return deduplicated, None
    return deduplicated.filter(~is_hot), _with_order_range(
        df.filter(is_hot).distinct(), keys, order_by
    )


def order_within_slices(
    df: DataFrame,
    slices: DataFrame,
    keys: list[str],
    tiebreaker: str,
    max_slice_rows: int = MAX_SLICE_ROWS,
    day: Column | None = None,
) -> DataFrame:
    """Join rows to their time slices and order each slice by ``second``, then ``tiebreaker``.

    Adds the 1-based ``slice_position`` and ``second_before``, the second of the slice's previous
    row. ``slices`` has one row per key, with its row count in ``slice_rows``. A slice larger than
    ``max_slice_rows`` is split by second. A second that still exceeds the limit, such as one row
    duplicated millions of times, is split into ranges.

    If ``day`` is given, it must be derived from the keys. Each day then gets dedicated partitions
    in proportion to its row count, so the result can be written by date in few files without
    another shuffle.
    """
    slices, regular_df, oversized_df = _split_large_groups(
        df, slices, keys, col("slice_rows") > max_slice_rows
    )
    partition_keys = keys
    if day is not None:
        partition_counts = _partitions_per_day(slices, day)
        partition_keys = [*keys, "lane"]
        regular_df, slices = (
            repartition_by_group(side, day, partition_counts, keys)
            for side in (regular_df, slices)
        )
    slice_window = Window.partitionBy(partition_keys).orderBy("second", tiebreaker)
    # Apply the window first to sort only once: the join can reuse its order, but not vice versa.
    numbered = regular_df.withColumns(
        {
            "slice_position": row_number().over(slice_window).cast("bigint"),
            "second_before": lag("second").over(slice_window),
        }
    )
    ordered = numbered.join(slices, partition_keys).drop("lane")
    if oversized_df is None:
        return ordered
    ordered_oversized = _order_large_slices(
        oversized_df, keys, tiebreaker, max_slice_rows
    )
    return ordered.union(ordered_oversized.select(ordered.columns))


def _partitions_per_day(slices: DataFrame, day: Column) -> dict[int, int]:
    spark = slices.sparkSession
    row_counts = dict(slices.groupBy(day).sum("slice_rows").collect())
    avg_partition_rows = sum(row_counts.values()) / get_shuffle_partitions(spark)
    target_rows = max(
        avg_partition_rows, get_advisory_partition_bytes(spark) / _ROW_BYTES
    )
    return {
        epoch_day: math.ceil(count / target_rows)
        for epoch_day, count in row_counts.items()
    }


def _order_large_slices(
    df: DataFrame, keys: list[str], tiebreaker: str, max_rows: int
) -> DataFrame:
    second_keys = [*keys, "second"]
    row_count = F.count("*")
    slice_window = Window.partitionBy(keys).orderBy("second")
    per_second = df.groupBy(second_keys).agg(
        row_count.alias("second_rows"),
        zeroifnull(F.sum(row_count).over(rows_before_current(slice_window))).alias(
            "earlier_rows"
        ),
        lag("second").over(slice_window).alias("earlier_second"),
    )
    per_second, regular_df, oversized_df = _split_large_groups(
        df, per_second, second_keys, col("second_rows") > max_rows
    )
    per_second_window = Window.partitionBy(second_keys).orderBy(tiebreaker)
    numbered = regular_df.join(per_second, second_keys).withColumn(
        "place", row_number().over(per_second_window)
    )
    if oversized_df is not None:
        # A unique ID lets range partitioning split duplicate rows across partitions.
        oversized_df = materialize(
            oversized_df.withColumn("serial", monotonically_increasing_id())
        )
        numbered_oversized = running_totals(
            oversized_df, second_keys, [tiebreaker, "serial"], {"place": lit(1)}
        )
        numbered = numbered.union(numbered_oversized.select(numbered.columns))
    position = col("place")
    return numbered.withColumns(
        {
            "slice_position": col("earlier_rows") + position,
            "second_before": when(position == 1, col("earlier_second")).otherwise(
                col("second")
            ),
        }
    )


def _split_large_groups(
    df: DataFrame, groups: DataFrame, keys: list[str], is_large: Column
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the materialized groups, small-group rows, and rows joined to large groups, if any."""
    groups, large_count = materialize_with_count(groups, is_large)
    if not large_count:
        return groups, df, None
    large_groups = materialize(groups.filter(is_large))
    return (
        groups,
        skew_join(df, large_groups, keys, "left_anti"),
        skew_join(df, large_groups, keys),
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    value_col: str,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Deduplicate and add ``previous``: the last non-null ``value_col`` in the key's earlier rows.

    Rows are ordered by ``second``, then by ``tiebreakers``. If every row has a value, this is
    ``lag``. Over the union of two tables where only one has values, it is an as-of join.
    A hot key is split into ranges, each seeded with an extra row carrying the last earlier value.
    The result can be grouped by the keys and the added ``RANGE_PARTITION_KEY`` columns without a
    shuffle.
    """
    order_by = ["second", *tiebreakers]
    ranged, hot_df = split_hot_keys(df, keys, order_by, max_key_rows)
    if hot_df is not None:
        last_value = F.max(
            when(col(value_col).isNotNull(), struct(*order_by, value_col))
        )[value_col]
        preceding_ranges = rows_before_current(
            Window.partitionBy(*keys).orderBy("order_range")
        )
        seed_rows = hot_df.groupBy("order_range", *keys).agg(
            last(last_value, ignorenulls=True).over(preceding_ranges).alias(value_col)
        )
        ranged = ranged.unionByName(hot_df).unionByName(
            seed_rows, allowMissingColumns=True
        )
    # Sorting by a hash first avoids most string comparisons. A seed row has a null second, so it
    # sorts first in its range.
    key_hash = F.hash(*keys).bitwiseAND(2**30 - 1)
    ranged = ranged.withColumn("piece_hash", key_hash + col("order_range"))
    if hot_df is not None:
        # The ranges of a key have consecutive hashes, so they go to different partitions.
        ranged = ranged.repartitionById(
            get_shuffle_partitions(df.sparkSession), "piece_hash"
        )
    preceding_rows = rows_before_current(
        Window.partitionBy(*RANGE_PARTITION_KEY, *keys).orderBy(*order_by)
    )
    previous = last(value_col, ignorenulls=True).over(preceding_rows)
    return ranged.withColumn("previous", previous).filter(col("second").isNotNull())


def exact_quantile(
    df: DataFrame, keys: list[str], value_col: str, fraction: Fraction, bin_width: int
) -> DataFrame:
    """Return each key's smallest integer ``value_col`` with ``fraction`` of values at or below it.

    A histogram locates the bin containing the target rank, so no task sorts more than ``bin_width``
    distinct values. The result has the key columns and ``quantile``.
    """
    binned = df.select(
        *keys, value_col, expr(f"{value_col} div {bin_width}").alias("bin")
    )
    row_count = F.count("*")
    histogram_window = Window.partitionBy(keys).orderBy("bin")
    rank = expr(
        f"(total * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(
            row_count.alias("inside"),
            zeroifnull(
                F.sum(row_count).over(rows_before_current(histogram_window))
            ).alias("below"),
            F.sum(row_count).over(unbounded_frame(histogram_window)).alias("total"),
        )
        .withColumn("rank_in_bin", rank - col("below"))
        .filter(col("rank_in_bin").between(1, col("inside")))
    )
    bin_window = rows_through_current(Window.partitionBy(keys).orderBy(value_col))
    return (
        binned.join(target_bins, [*keys, "bin"])
        .groupBy(*keys, "rank_in_bin", value_col)
        .agg(F.sum(row_count).over(bin_window).alias("reached"))
        .filter(col("reached") >= col("rank_in_bin"))
        .groupBy(keys)
        .agg(F.min(value_col).alias("quantile"))
    )
