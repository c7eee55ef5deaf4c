"""Detect addresses absent from the archive without storing every known address.

Known addresses are summarized in a blocked Bloom filter stored as a table, one row per block. It is
built by an aggregation and probed by a join, so it never has to fit on one machine. About 0.1% of
new addresses are treated as known (false positives); there are no false negatives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from trawlwatch.functions.requests import has_ip_and_event_time
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize

BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# At 12 addresses per 256-bit block, the filter uses under three bytes per address.
ADDRESSES_PER_BLOCK = 12
_SCHEMA = "block_count bigint, block bigint, " + ", ".join(
    f"{word} bigint" for word in BLOOM_WORD_COLUMNS
)


def _block_index(block_count: Column) -> Column:
    return pmod(xxhash64("src_ip"), block_count)


def _word_bitmask(word: str) -> Column:
    """Return a mask of the two bits that an address sets in one word of its block."""
    hashed = f"xxhash64(src_ip, '{word}')"
    return expr(
        f"shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int({hashed} >> 6 & 63))"
    )


def write_address_bloom_filter(history: DataFrame, path: str) -> None:
    """Write a new Bloom filter of ``src_ip`` values, sized by their approximate distinct count."""
    addresses = history.select("src_ip").dropna()
    approx_count = addresses.select(approx_count_distinct("src_ip")).first()[0]
    block_count = lit(approx_count // ADDRESSES_PER_BLOCK + 1).cast("bigint")
    blocks = addresses.groupBy(_block_index(block_count).alias("block")).agg(
        block_count.alias("block_count"),
        *[bit_or(_word_bitmask(word)).alias(word) for word in BLOOM_WORD_COLUMNS],
    )
    blocks.write.parquet(path)


def find_new_addresses(requests: DataFrame, path: str) -> DataFrame:
    """Return source addresses that are definitely not in the Bloom filter stored at ``path``.

    Each address is probed once, and only requests from new addresses are counted.
    """
    blocks = requests.sparkSession.read.schema(_SCHEMA).parquet(path)
    block_count = blocks.select(F.max("block_count")).scalar()
    bits_set = [
        col(word).bitwiseAND(_word_bitmask(word)) == _word_bitmask(word)
        for word in BLOOM_WORD_COLUMNS
    ]
    requests = requests.filter(has_ip_and_event_time())
    probes = (
        requests.select("src_ip")
        .distinct()
        .withColumn("block", _block_index(block_count))
    )
    probed = skew_join(probes, blocks, ["block"], "left")
    new_ips = materialize(
        probed.filter(~reduce(and_, bits_set).eqNullSafe(True)).select("src_ip")
    )
    new_ip_requests = skew_join(requests, new_ips, ["src_ip"], "left_semi")
    return (
        deduplicate_requests(new_ip_requests, "src_ip", "event_time")
        .groupBy("src_ip")
        .agg(F.min("event_time").alias("first_seen"), count("*").alias("request_count"))
    )
