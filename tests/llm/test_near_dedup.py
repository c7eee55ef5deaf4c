from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    mutate_text,
    make_dataframe,
    generate_text,
    run_sql,
)
from trawlwatch.llm import near_dedup, queries
from trawlwatch.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from trawlwatch.llm.minhash import SimilarityConfig
from trawlwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def brute_force_components(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(shingle_size))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def test_query_matches_sql_definition(spark, any_corpus):
    expected = run_sql(any_corpus, NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(queries.near_dedup(spark, any_corpus), expected)


@pytest.mark.parametrize(("width", "changes"), [(2, 6), (5, 2)])
def test_large_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, changes
):
    monkeypatch.setattr(near_dedup, "TILE_NODES", 8)
    cluster = [
        mutate_text(generate_text(1, 110), seed, changes + seed % 3)
        for seed in range(200)
    ]
    chain = [
        " ".join(generate_text(2, 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    shared_prefix = [
        f"{generate_text(3, 70)} {generate_text(100 + n, 5 + n % 20)}"
        for n in range(80)
    ]
    texts = cluster + chain + shared_prefix + [cluster[-1]] * 100
    expected = brute_force_components(texts, width)
    assert 10 < len({label for *_, label in expected}) < 280
    result_df = find_near_duplicates(
        make_dataframe(spark, list(enumerate(texts))),
        SimilarityConfig(shingle_words=width),
    )
    assert rows(result_df) == expected


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f", "A B\nC D E", "u v w x y", "u v w x", "É", "é"]
    result_df = find_near_duplicates(
        make_dataframe(spark, list(enumerate(texts))), SimilarityConfig(shingle_words=2)
    )
    assert rows(result_df) == [
        (0, 5, 0),
        (1, 4, 0),
        (2, 4, 2),
        (3, 3, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    documents_df = make_dataframe(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert [doc_id for doc_id, *_ in rows(deduplicated_df)] == [
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        2**63 - 1,
        None,
    ]
    assert deduplicated_df.columns == documents_df.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(documents_df))


def test_half_band_collision_rate_matches_false_negative_model():
    config = SimilarityConfig(shingle_words=1)
    collision_counts = []
    for pair_id in range(500):
        words = [f"w{pair_id}-{n}".encode() for n in range(100)]
        left, right = (
            config.sketch(b" ".join(subset)) for subset in (words[:90], words[10:])
        )
        collision_counts.append((left["halves"] == right["halves"]).sum())
        assert (
            np.bitwise_count((left["parity"] ^ right["parity"]).view(np.uint64)).sum()
            <= 20
        )
    assert np.mean(collision_counts) == pytest.approx(32 * 0.8**4, rel=0.04)
    assert np.var(collision_counts) == pytest.approx(
        32 * 0.8**4 * (1 - 0.8**4), rel=0.2
    )
    assert config.miss_chance() < 2e-6


def test_rejects_config_with_high_false_negative_rate(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_near_duplicates(
            make_dataframe(spark, []), SimilarityConfig(min_percent=50)
        )
