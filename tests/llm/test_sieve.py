import pytest

from tests.comparison import rows
from trawlwatch.llm.sieve import bloom_prefilter


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 9_000), (100, 1_000), (2**20, 0)]
)
def test_has_no_false_negatives_and_bounded_false_positives(spark, words, most_others):
    filtered_rows = rows(
        bloom_prefilter(spark.range(10_000), spark.range(1_000), "id", words)
    )
    assert {(key,) for key in range(1_000)} <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= 1_000 + most_others


def test_preserves_row_counts_for_null_and_duplicate_keys(spark):
    input_df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (NULL, 'b'), (2, 'c') AS t(id, sieve_bits)"
    )
    filtered_df = bloom_prefilter(
        input_df, spark.sql("VALUES (1), (1), (NULL) AS t(id)"), "id"
    )
    assert rows(filtered_df.select("sieve_bits")) == [("a",), ("a",), ("b",)]


def test_empty_key_set_returns_no_rows(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0), "id").isEmpty()
