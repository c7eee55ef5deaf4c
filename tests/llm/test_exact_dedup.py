from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, run_sql
from trawlwatch.llm import queries
from trawlwatch.llm.definitions import EXACT_DUPLICATES_SQL
from trawlwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitter_groups,
    misra_gries,
)


def test_query_matches_sql_definition(spark, any_corpus):
    assert_same_rows(
        queries.exact_dedup(spark, any_corpus),
        run_sql(any_corpus, EXACT_DUPLICATES_SQL),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    documents = make_dataframe(
        spark, [(1, "ab"), (3, "a\tb"), (2, "a b"), (4, "AB"), (5, "a\u00a0b")]
    )
    assert rows(find_exact_duplicates(documents).drop("digest")) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_results_are_independent_of_heavy_hitter_selection(spark, counters):
    skewed_rows = [
        (100 + n, "hot" if n % 3 == 0 else f"text {n // 9}") for n in range(300)
    ]
    documents = make_dataframe(
        spark, [*EDGE_CASE_DOCUMENTS, *skewed_rows, skewed_rows[0]]
    )
    duplicates = find_exact_duplicates(documents, counters)
    assert_same_rows(duplicates, find_exact_duplicates(documents))
    deduplicated = drop_exact_duplicates(documents, counters)
    assert rows(deduplicated.select("doc_id")) == rows(
        duplicates.filter("kept").select("doc_id")
    )
    assert (
        deduplicated.columns == documents.columns
        and deduplicated.exceptAll(documents).isEmpty()
    )


def test_heavy_hitter_is_detected_with_exact_count(spark):
    digest = expr("CAST(IF(id % 3 = 1, 'hot', string(id)) AS binary)").alias("digest")
    digests = spark.range(3_000, numPartitions=5).select("id", digest)
    assert rows(find_heavy_hitter_groups(digests, col("id"), counters=6)) == [
        (b"hot", 1_000, 1)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_undercount_is_bounded(batches, counters):
    summary = misra_gries(batches, counters)
    true_counts = Counter(sum(batches, []))
    assert len(summary) <= counters
    assert all(
        0 <= true_counts[item] - summary[item] <= true_counts.total() / (counters + 1)
        for item in true_counts
    )
