"""Bloom prefiltering to avoid shuffling texts that a join would discard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BLOOM_FILTER_WORDS = 2**20


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Use this before an exact join whose key set is too large to broadcast. Keys are hashed into a
    Bloom filter of at most ``num_words`` 64-bit words, with each key setting two bits in one word.
    At the default size, ten million keys give a false positive rate below 10%. More keys raise that
    rate, which increases runtime but does not change the join result.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 12), lit(num_words))
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == bloom_df.sieve_word) & (
        bloom_df.sieve_bits.bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain).drop(
        bloom_df.sieve_word, bloom_df.sieve_bits
    )
