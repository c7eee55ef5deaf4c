"""Find pairs of addresses that fetch nearly the same paths, suggesting a shared operator.

The set similarity join avoids comparing all pairs of addresses:

1. Addresses with identical path sets are deduplicated to one representative.
2. With paths ordered by ascending frequency, two similar sets must share a path in their prefixes
   (prefix filtering; Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
   Only sets that share a prefix path are candidates, which drops no qualifying pair.
3. Sets that share a path are self-joined in blocks of bounded size, where size and bitmap filters
   prune most false positives. Neither has false negatives, so every qualifying pair is reported.
4. Candidates are verified by counting their shared paths with a join, so all results are exact
   and no set is ever collected into a single row.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trawlwatch.operators.ordering import rows_before_current
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize

SETS_PER_BLOCK = 512
PARITY_WORDS = 4
PREFIX_SAMPLE_SIZE = 8


def find_similar_addresses(
    requests: DataFrame,
    min_jaccard: Fraction = Fraction(7, 10),
    min_paths: int = 20,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return pairs ``ip_a < ip_b`` whose path sets meet ``min_jaccard``, with exact overlaps."""
    ip_paths = materialize(requests.select("src_ip", "path").dropna().distinct())
    members = materialize(_group_identical_sets(ip_paths, min_paths))
    representatives = members.filter(col("src_ip") == col("set_id"))
    elements = materialize(
        ip_paths.join(representatives, "src_ip").select("set_id", "size", "path")
    )
    candidates = _generate_candidate_pairs(elements, min_jaccard, block_sets)
    self_pairs = representatives.filter(col("addresses") > 1).selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared_paths"
    )
    return _expand_to_address_pairs(
        _verify_candidate_pairs(candidates, elements, min_jaccard).unionByName(
            self_pairs
        ),
        members,
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _group_identical_sets(ip_paths: DataFrame, min_paths: int) -> DataFrame:
    """Return each address with its path set's size, ID (smallest address) and address count."""
    fingerprint = ["size", "digest_0", "digest_1"]
    sets = (
        ip_paths.groupBy("src_ip")
        .agg(
            F.count("*").alias("size"),
            bit_xor(xxhash64(lit(0), "path")).alias("digest_0"),
            bit_xor(xxhash64(lit(1), "path")).alias("digest_1"),
        )
        .filter(col("size") >= min_paths)
    )
    unique_sets = sets.groupBy(fingerprint).agg(
        F.min("src_ip").alias("set_id"), F.count("*").alias("addresses")
    )
    return skew_join(sets, unique_sets, fingerprint).select(
        "src_ip", "size", "set_id", "addresses"
    )


def _select_prefix_paths(elements: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Select each set's rarest paths until the remainder (``rest``) cannot meet ``min_jaccard``.

    The cutoff is computed from counts per path frequency, so no set's paths are sorted. All paths
    tied at the cutoff frequency are kept.
    """
    path_frequencies = elements.groupBy("path").agg(F.count("*").alias("popularity"))
    with_frequency = materialize(skew_join(elements, path_frequencies, ["path"]))
    prior_rows = rows_before_current(Window.partitionBy("set_id").orderBy("popularity"))
    prefix_frequencies = (
        with_frequency.groupBy("set_id", "size", "popularity")
        .agg(
            (col("size") - zeroifnull(F.sum(F.count("*")).over(prior_rows))).alias(
                "rest"
            )
        )
        .filter(
            (col("popularity") > 1)
            & _meets_min_ratio(col("rest"), col("size"), min_jaccard)
        )
    )
    return skew_join(
        with_frequency, prefix_frequencies, ["set_id", "size", "popularity"]
    )


def _build_parity_bitmaps(elements: DataFrame) -> DataFrame:
    """Build a parity bitmap for each set by XORing one bit per path.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    bit = pmod(xxhash64("path"), lit(64 * PARITY_WORDS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    words = [
        bit_xor(when(floor(bit / 64) == word, mask)) for word in range(PARITY_WORDS)
    ]
    return elements.groupBy("set_id").agg(
        array(*map(zeroifnull, words)).alias("parity")
    )


def _generate_candidate_pairs(
    elements: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    """Return set pairs that could meet ``min_jaccard``, evaluated at their rarest shared path.

    Each set includes a small sample of its prefix paths (``witnesses``). A pair whose samples share
    a rarer path was already evaluated there and is skipped, so few duplicate pairs are generated.
    """
    rank = struct("popularity", xxhash64("path").alias("path_hash"))
    prefixes = materialize(
        _select_prefix_paths(elements, min_jaccard).withColumn("rank", rank)
    )
    samples = (
        prefixes.groupBy("set_id", pmod("rank.path_hash", lit(PREFIX_SAMPLE_SIZE)))
        .agg(F.min("rank").alias("witness"))
        .groupBy("set_id")
        .agg(collect_list("witness").alias("witnesses"))
    )
    path_counts = prefixes.groupBy("path").count().filter("count > 1")
    rarer_hashes = F.filter("witnesses", lambda x: x < col("rank")).path_hash.alias(
        "rarer"
    )
    members = skew_join(
        skew_join(prefixes, path_counts, ["path"]),
        samples.join(_build_parity_bitmaps(elements), "set_id"),
        ["set_id"],
    ).select(
        "path",
        "count",
        struct("set_id", "size", "rest", "parity", rarer_hashes).alias("member"),
    )

    a, b = col("a"), col("b")
    size_sum = a.size + b.size
    hamming = sum(
        bit_count(a.parity[n].bitwiseXOR(b.parity[n])) for n in range(PARITY_WORDS)
    )
    max_overlap = least(a.rest, b.rest, shiftright(size_sum - hamming, 1))
    return (
        _self_join_in_blocks(members, block_sets)
        .filter(_meets_min_ratio(max_overlap, size_sum - max_overlap, min_jaccard))
        .filter(~arrays_overlap(a.rarer, b.rarer))
        .select(
            least(a.set_id, b.set_id).alias("set_a"),
            greatest(a.set_id, b.set_id).alias("set_b"),
            size_sum.alias("sizes"),
        )
        .distinct()
    )


def _self_join_in_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Pair each path's members as ``a`` and ``b`` by hashing them into blocks joined pairwise."""
    last_block = ceil(col("count") / block_sets) - 1
    block = pmod(xxhash64("member.set_id"), last_block + 1)
    high_ids = sequence(block, last_block)
    low_ids = sequence(lit(0), block)
    a = members.select("path", block, explode(high_ids), "member").toDF(
        "path", "low", "high", "a"
    )
    b = members.select("path", explode(low_ids), block, "member").toDF(
        *a.columns[:3], "b"
    )
    return a.join(b, ["path", "low", "high"]).filter(
        "low < high OR a.set_id < b.set_id"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, elements: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    paths_a, paths_b = (elements.selectExpr(f"set_id AS set_{x}", "path") for x in "ab")
    overlap = col("shared_paths")
    return (
        skew_join(paths_a, candidates, ["set_a"])
        .join(paths_b, ["set_b", "path"])
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared_paths"))
        .filter(_meets_min_ratio(overlap, col("sizes") - overlap, min_jaccard))
        .drop("sizes")
    )


def _expand_to_address_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matching set pairs into address pairs, which need no further similarity check."""
    a, b = (
        members.selectExpr(f"set_id AS set_{x}", f"struct(src_ip, size) AS {x}")
        for x in "ab"
    )
    first = least("a", "b")
    second = greatest("a", "b")
    overlap = col("shared_paths")
    expanded_a = skew_join(a, set_pairs, ["set_a"])
    return (
        skew_join(expanded_a, b, ["set_b"])
        .filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            first.src_ip.alias("ip_a"),
            second.src_ip.alias("ip_b"),
            first.size.alias("paths_a"),
            second.size.alias("paths_b"),
            overlap,
            (overlap / (first.size + second.size - overlap)).alias("jaccard"),
        )
    )
