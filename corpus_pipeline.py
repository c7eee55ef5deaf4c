"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage but the
last preserves the columns of ``docs``. Null text is treated as an empty string, and every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from trawlwatch.llm.byte_bpe import encode_texts
from trawlwatch.llm.exact_dedup import drop_exact_duplicates
from trawlwatch.llm.mixing import mix_sources
from trawlwatch.llm.near_dedup import drop_near_duplicates
from trawlwatch.llm.settings import (
    ENCODING_RANKS,
    TRAINING_MIX,
    is_held_out,
    tokenizer_path,
)
from trawlwatch.llm.tables import read_corpus_table
from trawlwatch.llm.toxicity import drop_toxic, train_toxicity
from trawlwatch.sources.scratch import new_scratch_path, write_and_read_back


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, including duplicate rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% similarity of 5-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, trim or drop documents so that each source meets its target share of words."""
    passages = mix_sources(docs, TRAINING_MIX).passages()
    if "n_chars" not in docs.columns:
        return passages
    return passages.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, with a SHA-256 digest of the decoded text for auditing."""
    return encode_texts(docs, tokenizer_path(ENCODING_RANKS), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read_back(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
