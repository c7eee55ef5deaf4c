"""Utilities for handling data skew caused by hot keys."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trawlwatch.runtime import get_shuffle_partitions

KEY_BUCKETS = 2**16
MAX_KEY_ROWS = 100_000
RANGE_CHUNK = 2**16


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting the hot keys of ``left`` across tasks.

    Adaptive query execution broadcasts ``right`` if its runtime size allows, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which is not
    true of a side just aggregated by the join key. Also joining on the key's hash forces a shuffle.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    left, right = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_key_rows: int = MAX_KEY_ROWS
) -> Column | None:
    """Return a predicate matching all hot keys, or ``None`` if no key is hot.

    Rows are counted in a fixed number of hash buckets, so the shuffle is minimal and the result is
    bounded, at the cost of a few false positives. A bucket is hot if its count exceeds both
    ``max_key_rows`` and twice the average.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS})"
    counts = df.groupBy(expr(bucket_expr).alias("bucket")).count().toArrow().to_pandas()
    threshold = max(max_key_rows, 2 * counts["count"].sum() / KEY_BUCKETS)
    hot_buckets = counts["bucket"][counts["count"] > threshold]
    return (
        None
        if hot_buckets.empty
        else expr(f"{bucket_expr} IN ({', '.join(map(str, hot_buckets))})")
    )


def repartition_by_group(
    df: DataFrame,
    group: Column,
    partition_counts: Mapping[int, int],
    keys: Sequence[Column | str],
) -> DataFrame:
    """Give each ``group`` value the number of dedicated partitions set in ``partition_counts``.

    Rows are hashed by ``keys`` within their group, and the added ``lane`` column is the partition
    ID. Writing by group then produces one file per partition instead of one per task and group.
    """
    offsets = accumulate(partition_counts.values(), initial=0)
    map_entries = (
        f"{value}L, array({offset}, {partition_counts[value]})"
        for value, offset in zip(partition_counts, offsets)
    )
    partition_range = expr(f"map({', '.join(map_entries)})").cast(
        "map<bigint, array<int>>"
    )[group]
    partition_id = (
        partition_range[0] + pmod(xxhash64(*keys), partition_range[1])
    ).cast("int")
    return df.withColumn("lane", partition_id).repartitionById(
        max(1, sum(partition_counts.values())), "lane"
    )


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one per integer in ``[first, last]``, added as ``output_col``.

    Long ranges are chunked and repartitioned to avoid building one large array or skewing a task.
    """
    start = col("chunk_start")
    return (
        df.withColumn("chunk_start", explode(sequence(first, last, lit(RANGE_CHUNK))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, start)
        .withColumn(
            output_col, explode(sequence(start, least(start + RANGE_CHUNK - 1, last)))
        )
        .drop("chunk_start")
    )
