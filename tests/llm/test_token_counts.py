from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, read_stored_rows
from trawlwatch.llm import queries
from trawlwatch.llm.settings import COUNTING_TOKENIZER, tokenizer_path
from trawlwatch.llm.token_counts import TokenizerFile, count_tokens


def get_reference_counts(tokenizer_name: str, documents: list[tuple]) -> list[tuple]:
    texts = [row[1] or "" for row in documents]
    path = tokenizer_path(tokenizer_name)
    if tokenizer_name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    encoded_documents = zip(documents, texts, encodings)
    return [
        (row[0], len(text.encode()), len(token_ids))
        for row, text, token_ids in encoded_documents
    ]


@pytest.fixture
def word_tokenizer() -> TokenizerFile:
    return TokenizerFile.load(tokenizer_path(COUNTING_TOKENIZER), drops_whitespace=True)


def test_query_matches_reference_tokenizer(spark, any_corpus):
    expected = get_reference_counts(COUNTING_TOKENIZER, read_stored_rows(any_corpus))
    actual = rows(queries.token_counts(spark, any_corpus))
    assert Counter(actual) == Counter((*row, row[2] > 2048) for row in expected)


def test_counts_match_reference_for_combining_marks_and_special_tokens(
    spark, tmp_path, word_tokenizer
):
    texts = ["e \u0301e\u0301", "ΟΔΟΣ ΟΔΟΣ.", "a<|endoftext|>b <|endof text|>"]
    texts += ["it 's it's", "İ\tJ\u030c"]
    documents = list(enumerate(texts))
    counts_df = count_tokens(
        make_dataframe(spark, documents), word_tokenizer, str(tmp_path)
    )
    assert rows(counts_df) == get_reference_counts(COUNTING_TOKENIZER, documents)


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        tokenizer = TokenizerFile.load(tokenizer_path(name))
        counts_df = count_tokens(
            make_dataframe(spark, EDGE_CASE_DOCUMENTS), tokenizer, str(tmp_path)
        )
        assert Counter(rows(counts_df)) == Counter(
            get_reference_counts(name, EDGE_CASE_DOCUMENTS)
        )


def test_appends_only_distinct_cache_misses(spark, tmp_path, word_tokenizer):
    def run_and_count_cache_entries(*texts: str) -> int:
        count_tokens(
            make_dataframe(spark, list(enumerate(texts)) * 2),
            word_tokenizer,
            str(tmp_path),
        )
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_count_cache_entries("one two", " one\n two", "three") == 2
    assert run_and_count_cache_entries("three", "one  two") == 2
    assert run_and_count_cache_entries("three", "four", "four") == 3


def test_cache_hit_returns_stored_count(spark, tmp_path, word_tokenizer):
    entry_df = spark.sql(
        "SELECT unhex(sha2('one two', 256)) AS content_digest, 99L AS n_tokens"
    )
    entry_df.union(entry_df).write.parquet(
        f"{tmp_path}/tokenizer_digest={word_tokenizer.version_digest}"
    )
    documents_df = make_dataframe(spark, [(1, "one\ttwo"), (2, "two")])
    counts_df = count_tokens(documents_df, word_tokenizer, str(tmp_path))
    assert rows(counts_df) == [(1, 7, 99), (2, 3, 1)]


def test_rejects_drops_whitespace_for_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="depend on white space"):
        TokenizerFile.load(tokenizer_path("byte_bpe_50k.json"), drops_whitespace=True)


def test_warm_cache_with_few_misses_matches_cold_cache(spark, tmp_path):
    tokenizer = TokenizerFile.load(tokenizer_path("piece_bpe_32k.model"))
    cached_documents = [(n, "word " * n) for n in range(20)]
    extended_df = make_dataframe(
        spark,
        [*cached_documents, (20, "a new text"), (20, "a new text"), (None, "one more")],
    )
    count_tokens(make_dataframe(spark, cached_documents), tokenizer, f"{tmp_path}/warm")
    warm_df, cold_df = (
        count_tokens(extended_df, tokenizer, f"{tmp_path}/{name}")
        for name in ("warm", "cold")
    )
    assert rows(warm_df) == rows(cold_df)
    assert spark.read.parquet(f"{tmp_path}/warm").count() == len(cached_documents) + 2
