"""Approximate nearest neighbour search by cosine similarity using LSH forests (Bawa et al., 2005).

Each tree hashes vectors with random hyperplanes and stores the hashes in sorted order, so vectors
that share a prefix form a contiguous array range. A search starts at the longest prefix the query
shares with any vector, then shortens it one bit at a time across all trees to collect more
candidates. It stops once a vector closer than the k-th best would have been found with the target
probability (Aumüller et al., "PUFFINN", 2019), so the recall guarantee is independent of the data.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, so clusters of
similar vectors cannot cause task skew. Queries are sent to every shard in blocks of bounded size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trawlwatch.llm.batches import concatenated_ranges
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.scratch import materialize_with_count

HASH_BITS = 32
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and partitioning settings for LSH forest search.

    Each true neighbour is found with probability at least ``recall``. More trees reach that recall
    with fewer candidates. Each task holds about ``shard_rows`` vectors, with 16 bytes of index per
    vector per tree, and about ``block_queries`` queries.
    """

    trees: int = 128
    recall: float = 0.98
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; extra columns are ignored. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. Candidates are the
    vectors with the same dimension as the query and a different id; if there are at most ``k``, all
    are returned. Rows with a null id are dropped, as are embeddings that are null, all zero, or
    contain null or non-finite values. Rows are deduplicated, and queries with the same id are
    ranked together. Empty input produces an empty result.
    """
    add_library_to_worker_path(vectors_df.sparkSession)
    vectors_df, vector_count = materialize_with_count(_filter_valid_vectors(vectors_df))
    queries_df, query_count = materialize_with_count(_filter_valid_vectors(queries_df))
    num_shards = max(1, math.ceil(vector_count / settings.shard_rows))
    num_blocks = max(1, math.ceil(query_count / settings.block_queries))

    def group_by_tile(df: DataFrame, shard_id: Column, block_id: Column):
        tiled_df = df.select(
            "*", shard_id.alias("shard"), block_id.alias("block")
        ).select(
            "vec_id",
            "embedding",
            size("embedding").alias("dimensions"),
            (col("shard") * num_blocks + col("block")).cast("int").alias("tile"),
        )
        return tiled_df.repartitionById(num_shards * num_blocks, "tile").groupBy(
            "tile", "dimensions"
        )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tile(shard, query_block, k, settings)

    candidates_df = (
        group_by_tile(
            vectors_df,
            _hash_partition_id(num_shards),
            _explode_partition_ids(num_blocks),
        )
        .cogroup(
            group_by_tile(
                queries_df,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class LSHForest:
    """LSH forest index over one shard. Each key is the tree index followed by the hash bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.directions = (vectors / self.norms[:, None]).astype(np.float32)
        shape = (settings.trees, vectors.shape[1], HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(shape)
        keys = self.keys_of(vectors)
        self.rows = np.argsort(keys).ravel()
        self.sorted_keys = np.sort(keys).ravel()

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash keys, with one row per tree and one column per vector."""
        keys = np.empty((len(self.planes), len(vectors)), np.int64)
        for tree_index, planes in enumerate(self.planes):
            keys[tree_index] = np.packbits(vectors @ planes > 0).view(">u4")
            keys[tree_index] += tree_index << HASH_BITS
        return keys

    def search(
        self, query_id: int, query: np.ndarray, keys: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` candidates, best first."""
        norm = math.sqrt(np.einsum("j,j->", query, query))
        unvisited = self.ids != query_id
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0)
        low = high = np.searchsorted(self.sorted_keys, keys)
        for depth in range(self._longest_match(keys, low), -1, -1):
            suffix_bits = HASH_BITS - depth
            prefixes = keys >> suffix_bits
            bounds = np.stack([prefixes, prefixes + 1]) << suffix_bits
            start, end = np.searchsorted(self.sorted_keys, bounds)
            new_positions = concatenated_ranges(
                np.append(start, high), np.append(low, end)
            )
            low, high = start, end
            is_candidate = np.zeros_like(unvisited)
            is_candidate[self.rows[new_positions]] = True
            row_indices = np.flatnonzero(is_candidate & unvisited)
            unvisited[row_indices] = False
            row_indices = self._contenders(row_indices, query / norm, k)
            # Unlike matmul, einsum scores identical vectors identically regardless of row position.
            scores = np.einsum("ij,j->i", self.vectors[row_indices], query) / (
                self.norms[row_indices] * norm
            )
            best_ids, best_scores = _top_k(
                np.append(best_ids, self.ids[row_indices]),
                np.append(best_scores, scores),
                k,
            )
            if len(best_ids) == k and self._surely_met(best_scores[-1], depth):
                break
        return best_ids, best_scores

    def _contenders(
        self, row_indices: np.ndarray, unit_query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune rows that cannot be in the top ``k``, using cheap single-precision scores."""
        if len(row_indices) <= k:
            return row_indices
        approx_scores = self.directions.take(row_indices, axis=0) @ unit_query.astype(
            np.float32
        )
        tolerance = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        return row_indices[
            approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
        ]

    def _longest_match(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the length of the longest prefix match in any tree.

        The longest match is always adjacent to an insertion point in the sorted keys.
        """
        adjacent_keys = self.sorted_keys.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _surely_met(self, cosine: float, depth: int) -> bool:
        """Check whether a ``depth``-bit prefix meets the target recall at similarity ``cosine``."""
        bit_match_prob = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return (
            1 - (1 - bit_match_prob**depth) ** self.settings.trees
            >= self.settings.recall
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_tile(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    results = []
    if shard.num_rows and query_block.num_rows:
        forest = LSHForest(
            shard["vec_id"].to_numpy(), _to_scaled_matrix(shard), settings
        )
        query_ids = query_block["vec_id"].to_pylist()
        queries = _to_scaled_matrix(query_block)
        for query_id, query, keys in zip(query_ids, queries, forest.keys_of(queries).T):
            for vec_id, score in zip(*forest.search(query_id, query, keys, k)):
                results.append({"query_id": query_id, "vec_id": vec_id, "score": score})
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Convert the embeddings to a matrix, scaling each row by a power of two.

    The scaling prevents overflow without changing cosine similarities.
    """
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(table.num_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    embeddings_df = vectors_df.select(col("vec_id").cast("long"), "embedding")
    return embeddings_df.where(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
