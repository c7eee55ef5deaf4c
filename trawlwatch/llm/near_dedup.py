"""Near-deduplication using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Texts with identical shingle sets collapse into one graph node. Nodes that share an LSH bucket are
candidate pairs, and become edges once verified against their full shingle sets. Only the connected
components are needed, so candidates are verified in passes that skip already connected pairs:

1. In a subset of the tables, compare each node with its bucket representatives. This connects most
   of a duplicate cluster of any size with a linear number of comparisons.
2. Across all tables, generate the candidates that still span different components. Verify each
   node's best candidates first and then the rest, so no edge between components is missed.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from trawlwatch.llm.columns import (
    nulls_last,
    deduplicate_by_row_key,
    row_key,
    pack_row_struct,
    sanitize_text,
)
from trawlwatch.llm.minhash import PARITY_WORDS, SimilarityConfig
from trawlwatch.llm.sieve import bloom_prefilter
from trawlwatch.operators.graphs import connected_components
from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.scratch import materialize, materialize_with_count

MAX_FALSE_NEGATIVE_RATE = 1e-4
TILE_NODES = 128
PREFIX_SAMPLE_SIZE = 8
# Use scalar columns because Spark codegen compares them many times faster than array elements.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(PARITY_WORDS)]
_SUMMARY_COLUMNS = ["node", "n_shingles", *_PARITY_COLUMNS]
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "halves": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Matches are transitive, and ``component_id`` is the smallest non-null id in the connected
    component, including the document's own. Null and blank texts match no other document. Duplicate
    rows are preserved and extra columns are ignored. Empty input produces an empty result.
    """
    members_df = _assign_components(documents, config)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members_df, component_ids_df, ["component"]).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns."""
    first_row_key = min_by("row_key", struct(nulls_last(col("doc_id")), "row_key"))
    retained_keys_df = (
        _assign_components(documents, config)
        .groupBy("component")
        .agg(first_row_key.alias("row_key"))
    )
    keyed_df = documents.select(row_key().alias("row_key"), pack_row_struct(documents))
    return (
        deduplicate_by_row_key(keyed_df)
        .join(retained_keys_df, "row_key", "left_semi")
        .select("row.*")
    )


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles`` and a numeric ``component`` per input row."""
    if config.miss_chance() > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"{config} would miss {config.miss_chance():.2g} of close pairs"
        )
    add_library_to_worker_path(documents.sparkSession)
    texts_df = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        sanitize_text().cast("binary").alias("text"),
    )

    @arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def compute_sketches(batch: pa.Array) -> pa.Array:
        return pa.array([config.sketch(text.as_py()) for text in batch], _SKETCH_TYPE)

    sketches_df = materialize(
        texts_df.withColumn("sketch", compute_sketches("text")).select(
            "doc_id", "row_key", "sketch.*", monotonically_increasing_id().alias("node")
        )
    )
    sketches_df = sketches_df.withColumn(
        "set_digest", coalesce("set_digest", "row_key")
    )
    first_node = min_by(
        struct("node", "row_key", "n_shingles", "halves", "parity"), "node"
    )
    nodes_df = materialize(
        sketches_df.groupBy("set_digest").agg(inline(array(first_node)))
    )
    components_df = _find_duplicate_components(
        nodes_df, texts_df.drop("doc_id"), config
    )
    digest_components_df = _with_component(
        nodes_df.select("node", "set_digest"), components_df
    )
    return skew_join(
        sketches_df.drop("node", "halves", "parity"),
        digest_components_df,
        ["set_digest"],
    )


def _find_duplicate_components(
    nodes_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one verified edge."""
    shared_halves_df = _shared_half_keys(nodes_df.withColumn("component", col("node")))
    parity_columns = {name: col("parity")[i] for i, name in enumerate(_PARITY_COLUMNS)}
    nodes_df = materialize(
        nodes_df.withColumns(parity_columns)
        .select("row_key", *_SUMMARY_COLUMNS)
        .join(shared_halves_df, "node")
    )
    keys_df = nodes_df.select("node", "row_key")
    texts_df = deduplicate_by_row_key(
        bloom_prefilter(texts_df, keys_df, "row_key")
    ).join(keys_df, "row_key")
    texts_df = materialize(texts_df.select("node", "text"))

    def merge_components(components_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        edges_df, edge_count = materialize_with_count(
            _verify_pairs(pairs_df, texts_df, config)
        )
        if not edge_count:
            return components_df
        existing_edges_df = components_df.where("node != component")
        return materialize(connected_components(edges_df.union(existing_edges_df)))

    components_df = create_small_dataframe(
        nodes_df.sparkSession, "node long, component long"
    )
    components_df = merge_components(
        components_df,
        _select_best_candidates(_bucket_representative_pairs(nodes_df, config)),
    )
    pairs_df, pair_count = materialize_with_count(
        _remaining_candidate_pairs(nodes_df, components_df, config)
    )
    if pair_count:
        best_pairs_df = materialize(_select_best_candidates(pairs_df))
        components_df = merge_components(components_df, best_pairs_df)
        unverified_df = pairs_df.join(best_pairs_df, ["node", "neighbour"], "left_anti")
        pairs_df, pair_count = materialize_with_count(
            _filter_unconnected_pairs(unverified_df, components_df)
        )
    return merge_components(components_df, pairs_df) if pair_count else components_df


def _with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = nodes_df.join(components_df, "node", "left")
    return labelled_df.withColumn("component", coalesce("component", "node"))


def _filter_unconnected_pairs(
    pairs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    neighbour_components_df = components_df.toDF("neighbour", "other")
    labelled_df = _with_component(pairs_df, components_df).join(
        neighbour_components_df, "neighbour", "left"
    )
    return labelled_df.where(col("component") != coalesce("other", "neighbour"))


def _shared_half_keys(nodes_df: DataFrame) -> DataFrame:
    """Return each node's half keys that also occur in another component, as an index-to-key map.

    Nodes with fewer than two are dropped. A bucket key matches only if both of its halves do, so
    most bucket keys never need to be generated.
    """
    halves_df = nodes_df.select(
        "node", "component", posexplode("halves").alias("number", "key")
    )
    shared_keys_df = (
        halves_df.where("key IS NOT NULL")
        .groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("is_contested"))
        .where("is_contested")
    )
    return (
        skew_join(halves_df, shared_keys_df, ["key"], "left_semi")
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("number", "key"))).alias("halves"))
        .where(size("halves") >= 2)
    )


def _bucket_representative_pairs(
    nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair nodes with a random representative per bucket, using tables with disjoint half keys."""
    halves = col("halves")
    bucket_keys = [
        halves[i].bitwiseXOR(halves[i + 1]) for i in range(0, config.halves, 2)
    ]
    members_df = nodes_df.select(
        explode(array_compact(array(*bucket_keys))).alias("key"), *_SUMMARY_COLUMNS
    )
    representative = min_by(
        struct(_alias_as_other(_SUMMARY_COLUMNS)), xxhash64("key", "node")
    )
    representatives_df = members_df.groupBy("key").agg(inline(array(representative)))
    return _filter_candidate_pairs(
        skew_join(members_df, representatives_df, ["key"]).where("node != other_node"),
        config,
    )


def _remaining_candidate_pairs(
    nodes_df: DataFrame, components_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return all cross-component candidate pairs that pass the size and parity bitmap filters.

    Within a bucket, only nodes outside the largest component probe for matches. They are salted
    into tiles of about ``TILE_NODES`` nodes to spread a skewed bucket across tasks. A similar pair
    collides in many tables but is emitted only from the table of its two smallest shared half keys.
    That check is best-effort, as each node carries only its few smallest half keys (``witnesses``).
    """
    nodes_df = _with_component(nodes_df, components_df)
    shared_halves_df = _shared_half_keys(
        nodes_df.withColumn("halves", map_values("halves"))
    )
    nodes_df = materialize(
        nodes_df.select("component", *_SUMMARY_COLUMNS).join(shared_halves_df, "node")
    )
    first_half = col("first")
    second_half = col("second")
    node_count = col("count")
    bucket_key = first_half.bitwiseXOR(second_half)
    smallest_halves = F.slice("halves", 1, PREFIX_SAMPLE_SIZE)
    earlier_halves = F.filter(
        smallest_halves, lambda half: (half < second_half) & (half != first_half)
    )
    members_df = (
        nodes_df.withColumn("halves", sort_array(map_values("halves")))
        .withColumn("first", explode("halves"))
        .withColumn("second", explode("halves"))
        .where(first_half < second_half)
        .select(
            bucket_key.alias("key"),
            earlier_halves.alias("witnesses"),
            "component",
            *_SUMMARY_COLUMNS,
        )
    )
    buckets_df = (
        members_df.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            max_by("component", struct(node_count, "component")).alias("largest"),
            ceil((F.sum(node_count) - F.max(node_count)) / TILE_NODES).alias("tiles"),
        )
        .where("tiles > 0")
    )
    # Force a sort-merge join: Spark's pre-explode size estimates are hundreds of times too low.
    members_df = materialize(skew_join(members_df, buckets_df.hint("merge"), ["key"]))
    is_probe = col("component") != col("largest")
    probes_df = members_df.where(is_probe).withColumn(
        "tile", pmod(xxhash64("node"), "tiles")
    )
    replicated_df = members_df.select(
        "key",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        # Two probe nodes match in both directions; keep only the probe from the higher component.
        when(is_probe, col("component")).otherwise(-1).alias("lower_component"),
        *_alias_as_other(["witnesses", *_SUMMARY_COLUMNS]),
    )
    pairs_df = probes_df.join(replicated_df, ["key", "tile"]).where(
        "lower_component < component"
    )
    is_first_collision = ~arrays_overlap("witnesses", "other_witnesses")
    return _filter_candidate_pairs(pairs_df, config, is_first_collision).distinct()


def _alias_as_other(column_names: list[str]) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in column_names]


def _filter_candidate_pairs(
    pairs_df: DataFrame, config: SimilarityConfig, extra_condition: Column | bool = True
) -> DataFrame:
    """Keep the pairs that could meet the similarity threshold.

    ``distance`` is a lower bound on the size of the symmetric difference of their shingle sets.
    """
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    distance = greatest(expr(hamming_sql), expr("abs(n_shingles - other_n_shingles)"))
    total_shingles = expr("n_shingles + other_n_shingles")
    min_percent = config.min_percent
    candidates_df = pairs_df.where(
        (distance * (100 + min_percent) <= total_shingles * (100 - min_percent))
        & extra_condition
    )
    return candidates_df.select(
        "node", col("other_node").alias("neighbour"), distance.alias("distance")
    )


def _select_best_candidates(pairs_df: DataFrame) -> DataFrame:
    """Select up to two neighbours per node: the closest and the one with the smallest id.

    The closest is likely to match, while the smallest id tends to be shared by many nodes.
    """
    best_neighbours = array(
        min_by("neighbour", struct("distance", "neighbour")), F.min("neighbour")
    )
    return pairs_df.groupBy("node").agg(
        explode(array_distinct(best_neighbours)).alias("neighbour")
    )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(config.shingles)
        shingle_sets = [
            (get_shingles(text.as_py()) for text in batch)
            for batch in (left_texts, right_texts)
        ]
        return pa.array(map(config.links, *shingle_sets), pa.bool_())

    text_pairs_df = pairs_df.join(texts_df, "node").join(
        texts_df.toDF("neighbour", "other_text"), "neighbour"
    )
    return text_pairs_df.where(is_near_duplicate("text", "other_text")).select(
        "node", "neighbour"
    )
