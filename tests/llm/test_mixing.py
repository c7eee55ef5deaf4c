from collections import Counter
from statistics import mean, pvariance

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import to_records, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    read_stored_rows,
)
from trawlwatch.llm import queries
from trawlwatch.llm.mixing import (
    MixConfig,
    mix_sources,
    permute_index,
    allocate_shard_slots,
)


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(source_sizes: Counter) -> dict:
    """Allocate 150% of the corpus size by weights 3, 1, 2, redistributing excess over 2 epochs."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        tokens_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * tokens_per_weight > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                2 * source_sizes[source], weights.pop(source) * tokens_per_weight
            )
    return targets


def test_query_meets_source_targets_to_nearest_token(spark, any_corpus):
    documents = read_stored_rows(any_corpus)
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in documents:
        source_sizes[source] += count_tokens(text)
    targets = compute_expected_targets(source_sizes)
    usage = rows(queries.source_mix(spark, any_corpus))
    expected_doc_sizes = Counter(
        (doc_id, count_tokens(text)) for doc_id, text, _ in documents
    )
    assert Counter(row[:2] for row in usage) == expected_doc_sizes
    for _, doc_size, source_size, target, sampled_tokens, source in usage:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_tokens <= 2 * doc_size
        sampled_by_source[source] += sampled_tokens
    assert sampled_by_source == pytest.approx(targets, abs=0.5001)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = make_dataframe(
        spark, [(n, generate_text(n, 5 + n % 40), f"s{n % 3}") for n in range(150)]
    )

    def collect_spans(num_partitions: int, seed: int) -> list[tuple]:
        config = MixConfig((3, 1, 2), block_tokens=16, shard_blocks=20, seed=seed)
        return rows(mix_sources(documents.repartition(num_partitions), config).spans)

    assert (
        collect_spans(1, seed=0) == collect_spans(7, seed=0) != collect_spans(7, seed=1)
    )


def test_shard_slots_are_filled_with_complete_blocks(spark):
    documents = make_dataframe(
        spark, [(n, generate_text(n, 30), "ab"[n % 2]) for n in range(80)]
    )
    config = MixConfig({"a": 3, "b": 1}, block_tokens=20, shard_blocks=50)
    filled_positions = Counter()
    token_usage = Counter()
    for span in to_records(mix_sources(documents, config).spans):
        tokens = range(span["token_start"], span["token_end"])
        token_offsets = enumerate(tokens, span["block_offset"])
        filled_positions.update(
            (span["shard"], span["slot"], offset) for offset, _ in token_offsets
        )
        token_usage.update((span["doc_id"], token) for token in tokens)
    assert filled_positions == Counter(
        (*divmod(slot, 50), n) for slot in range(120) for n in range(20)
    )
    usage_histogram = Counter(
        (doc_id % 2, count) for (doc_id, _), count in token_usage.items()
    )
    assert usage_histogram == {(0, 1): 600, (0, 2): 600, (1, 1): 600}


def test_shard_slot_counts_have_multinomial_variance(spark):
    sources = spark.sql(
        "SELECT * FROM VALUES ('a', 9000L, 5000D), ('b', 9000L, 15000D)"
    )
    sources = sources.toDF("source_key", "source_size", "target")
    slot_counts = allocate_shard_slots(
        sources, MixConfig((1,), block_tokens=1, shard_blocks=100)
    )
    source_a_slots = [
        slots
        for (slots,) in rows(slot_counts.filter("source_key = 'a'").select("slots"))
    ]
    assert (len(source_a_slots), mean(source_a_slots)) == (200, 25)
    assert pvariance(source_a_slots) == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    documents = make_dataframe(
        spark, [(1, generate_text(1, 10), None), (2, generate_text(2, 90), "unlisted")]
    )
    usage = mix_sources(documents, MixConfig({None: 1, "absent": 5})).usage()
    assert rows(usage.select("doc_id", "target", "taken")) == [
        (1, 20.0, 20),
        (2, 0.0, 0),
    ]


def test_passages_contain_exactly_the_sampled_tokens(spark):
    documents = make_dataframe(spark, EDGE_CASE_DOCUMENTS)
    mix = mix_sources(documents, MixConfig((3, 1, 2), size_share=1.5, block_tokens=512))
    passages = mix.passages()
    sampled_by_doc = Counter()
    assert passages.columns == documents.columns
    for doc_id, text, source in rows(passages.select("doc_id", "text", "source")):
        assert any(
            row[::2] == (doc_id, source) and text in row[1]
            for row in EDGE_CASE_DOCUMENTS
        )
        sampled_by_doc[doc_id] += count_tokens(text)
    assert sampled_by_doc == Counter(
        dict(rows(mix.usage().groupBy("doc_id").sum("taken")))
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1_024])
def test_permute_index_is_bijective(spark, size):
    index_mapping = spark.range(size).select(
        "id", permute_index(col("id"), lit(size), lit(5))
    )
    permutation = [permuted for _, permuted in rows(index_mapping)]
    assert sorted(permutation) == list(range(size))
    assert sum(index == permuted for index, permuted in enumerate(permutation)) <= 5
