"""Queries that run the corpus operators on a directory of Parquet tables with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from trawlwatch.llm.byte_bpe import encode_texts
from trawlwatch.llm.columns import make_struct
from trawlwatch.llm.exact_dedup import find_exact_duplicates
from trawlwatch.llm.licence_scan import scan_licences
from trawlwatch.llm.minhash import SimilarityConfig
from trawlwatch.llm.mixing import mix_sources
from trawlwatch.llm.near_dedup import find_near_duplicates
from trawlwatch.llm.neighbours import nearest_neighbours
from trawlwatch.llm.secret_scan import PATTERN_RULES, scan_secrets
from trawlwatch.llm.settings import (
    CONTEXT_TOKENS,
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    TRAINING_MIX,
    is_held_out,
    tokenizer_path,
)
from trawlwatch.llm.tables import read_corpus_table
from trawlwatch.llm.token_counts import TokenizerFile, count_tokens
from trawlwatch.llm.toxicity import REJECTION_THRESHOLD, score_toxicity, train_toxicity
from trawlwatch.llm.warc import archived_pages, read_archives, write_archives
from trawlwatch.sources.scratch import new_scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication and report the archived pages."""
    archive_dir = f"{new_scratch_path(spark, 'warc')}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return archived_pages(read_archives(spark, archive_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    Starts with an empty cache. Pass a persistent path to ``count_tokens`` to reuse counts across runs.
    """
    tokenizer = TokenizerFile.load(
        tokenizer_path(COUNTING_TOKENIZER), drops_whitespace=True
    )
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer, new_scratch_path(spark, "counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    return mix_sources(_read_documents(spark, data_dir), TRAINING_MIX).usage()


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    ranked_matches = transform(
        "licences", lambda match: make_struct(order=-match.dice, found=match)
    )
    best_match = array_min(ranked_matches)
    names = sort_array(array_distinct(col("licences.licence")))
    return (
        scan_licences(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            best_match["found"].alias("best"),
            array_join(names, ",").alias("licences"),
        )
        .select("doc_id", "best.*", "licences")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ID that is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy among texts that differ only in whitespace."""
    duplicates = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in PATTERN_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    documents = _read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(documents, train_toxicity(documents, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of the token IDs and decoded bytes."""
    ranks_path = tokenizer_path(ENCODING_RANKS)
    return encode_texts(
        _read_documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using two-word shingles and flag the first document in each cluster."""
    clusters = find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
