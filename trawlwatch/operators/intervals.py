"""Point-in-interval range joins on integers, implemented as equi-joins on aligned blocks.

An interval is decomposed into blocks of size 1, 16, 256, ..., much like an IP range into CIDR
blocks, and a point falls in one block of each size. A point is in an interval if and only if they
share a block, and they share at most one. Either side can therefore be pre-aggregated per block,
which avoids a join row for every point-interval pair, however much the intervals overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

BLOCK_KEY = ["block_level", "block"]


def with_covering_blocks(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode ``[start_col, end_col)`` into one row per block; drop empty or reversed intervals."""

    def start_block(level: str) -> Column:
        return expr(f"shiftright({start_col} - 1, 4 * ({level})) + 1")

    def end_block_exclusive(level: str) -> Column:
        return expr(f"shiftright({end_col}, 4 * ({level}))")

    # Keep only the fully contained blocks on either side of the next level's contained blocks.
    low = start_block("block_level")
    high = end_block_exclusive("block_level")
    left_end = least(start_block("block_level + 1") * 16, high)
    right_start = greatest(end_block_exclusive("block_level + 1") * 16, left_end)
    blocks = concat(_integer_range(low, left_end), _integer_range(right_start, high))
    length = col(end_col) - col(start_col)
    return (
        intervals.filter(col(start_col) < col(end_col))
        .withColumn("block_level", _explode_block_levels(length))
        .withColumn("block", explode(blocks))
    )


def with_enclosing_blocks(
    points: DataFrame, point_col: str, max_length: Column
) -> DataFrame:
    """Explode each point into the enclosing blocks that intervals up to ``max_length`` can use."""
    return points.withColumn(
        "block_level", _explode_block_levels(max_length)
    ).withColumn("block", expr(f"shiftright({point_col}, 4 * block_level)"))


def _explode_block_levels(length: Column) -> Column:
    return explode(sequence(lit(0), F.length(F.hex(length)) - 1))


def _integer_range(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())
