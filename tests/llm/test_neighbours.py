import math

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import make_dataframe, read_stored_rows
from trawlwatch.llm import queries
from trawlwatch.llm.neighbours import LSHForest, ForestSettings, nearest_neighbours


def assert_near_brute_force(
    actual: list[tuple], vectors: list[tuple], every: int
) -> None:
    """Assert that scores are exact and sorted, and that recall@5 is at least 90%."""
    matrix = np.array([vector for _, vector in sorted(vectors)])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_pairs = set()
    for query_id in range(0, len(matrix), every):
        similarities = matrix @ matrix[query_id]
        similarities[query_id] = -2
        expected_pairs.update(
            (query_id, neighbour_id) for neighbour_id in np.argsort(-similarities)[:5]
        )
        _, ranks, ids, scores = zip(*(row for row in actual if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and len(set(ids)) == 5
        assert sorted(scores, reverse=True) == pytest.approx(
            similarities[list(ids)], abs=1e-12
        )
    assert len(actual) == len(expected_pairs)
    assert len(expected_pairs & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        expected_pairs
    )


def test_query_meets_recall_target(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    actual = rows(queries.nearest_embeddings(spark, data_dir))
    assert_near_brute_force(actual, read_stored_rows(data_dir, "embeddings"), every=50)


def test_meets_recall_target_across_multiple_shards_and_blocks(spark):
    vectors = list(
        enumerate(np.random.default_rng(1).normal(size=(3_000, 32)).tolist())
    )
    embeddings_df = make_dataframe(spark, vectors, "embeddings")
    settings = ForestSettings(trees=32, shard_rows=700, block_queries=40)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 30 = 0"), 5, settings
    )
    assert_near_brute_force(rows(result_df), vectors, every=30)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, odd_corpus
):
    cos_45_degrees = pytest.approx(math.sqrt(0.5))
    assert rows(queries.nearest_embeddings(spark, odd_corpus)) == [
        (-50, 1, 1, cos_45_degrees),
        (-50, 2, 2, cos_45_degrees),
        (-50, 3, 0, 0.0),
        (-50, 4, 3, 0.0),
        (0, 1, 1, cos_45_degrees),
        (0, 2, 2, cos_45_degrees),
        (0, 3, -50, 0.0),
        (0, 4, 3, -1.0),
    ]


def test_empty_table_returns_no_neighbours(spark, empty_corpus):
    assert rows(queries.nearest_embeddings(spark, empty_corpus)) == []


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    embeddings_df = make_dataframe(
        spark, [(n, [0.3e200, 0.7e200, -0.1e200]) for n in range(500)], "embeddings"
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 1"),
        3,
        ForestSettings(shard_rows=100),
    )
    assert rows(result_df.select("rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]


def test_search_scores_few_candidates_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(2)
    scored_candidates = []
    original_contenders = LSHForest._contenders
    vectors = rng.normal(np.repeat(rng.normal(size=(500, 32)), 10, axis=0), 0.2)

    def record_candidates(forest, candidates, *args):
        scored_candidates.extend(candidates)
        return original_contenders(forest, candidates, *args)

    monkeypatch.setattr(LSHForest, "_contenders", record_candidates)
    forest = LSHForest(np.arange(5_000), vectors, ForestSettings())
    ids, _ = forest.search(0, vectors[0], forest.keys_of(vectors[:1])[:, 0], k=5)
    assert max(ids) < 10 and len(set(scored_candidates)) < 50
