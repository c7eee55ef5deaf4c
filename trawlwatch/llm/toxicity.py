"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from trawlwatch.llm.columns import sanitize_text
from trawlwatch.llm.subword_model import SubwordModel, TrainingConfig, fit_subword_model
from trawlwatch.operators.ordering import rows_through_current
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.scratch import materialize
from trawlwatch.sources.writing import save

ROWS_PER_LABEL = 4_000
SAMPLE_BYTES = 2**26
REJECTION_THRESHOLD = 0.5
_MODEL_SCHEMA = "buckets array<bigint>, vectors array<double>, output array<double>, bias array<double>"


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training runs in a single task on a deterministic sample of untruncated texts, capped at
    ``rows_per_label`` rows per label and ``sample_bytes`` in total. Null labels, conflicting labels
    and labels for unknown documents are ignored. Identical texts are deduplicated. With no labels,
    every text scores as clean.
    """

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        texts = pa.array([row["text"] for row in rows], pa.string())
        targets = np.array([row["toxic"] for row in rows], int)
        yield _serialize_model(fit_subword_model(texts, targets, config))

    add_library_to_worker_path(documents.sparkSession)
    sample = labelled_sample(documents, labels, rows_per_label, sample_bytes)
    # Spark does not start a Python worker for an empty sample, so fall back to the driver.
    model_rows = (
        sample.mapInArrow(fit, _MODEL_SCHEMA).collect() or next(fit([])).to_pylist()
    )
    return _deserialize_model(model_rows[0])


def labelled_sample(
    documents: DataFrame, labels: DataFrame, rows_per_label: int, sample_bytes: int
) -> DataFrame:
    """Sample ``(text, toxic)`` rows within both limits into one deterministically sorted partition.

    IDs are sampled first so that few texts are shuffled. The byte limit is then applied using sizes
    alone, before texts move to a single partition. Texts larger than half that limit are excluded
    because they would dominate the sample.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("highest"))
        .filter("toxic = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    clean_ids, toxic_ids = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = materialize(
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
        .select("text", "toxic")
        .distinct()
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    )
    sort_cols = ["draw", "toxic"]
    sampled_keys = (
        texts.select(*sort_cols, "size")
        .filter(col("size") <= sample_bytes // 2)
        .orderBy(sort_cols)
        .limit(2 * rows_per_label)
        .withColumn(
            "bytes_so_far",
            F.sum("size").over(rows_through_current(Window.orderBy(*sort_cols))),
        )
        .filter(col("bytes_so_far") <= sample_bytes)
    )
    sample = texts.join(broadcast(sampled_keys), sort_cols, "left_semi")
    return sample.repartition(1).sortWithinPartitions(sort_cols).select("text", "toxic")


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score from 0 to 1, without a shuffle.

    The score depends only on the document's full text. Null and empty texts score the same as a
    text with no discriminative words. Duplicate rows are preserved, and empty input produces
    empty output.
    """
    return documents.withColumn("score", _score(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.filter(_score(documents.sparkSession, model) < threshold)


def save_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Save the model as a new single-row Parquet table."""
    save(
        create_small_dataframe(
            spark, _MODEL_SCHEMA, _serialize_model(model).to_pylist()
        ),
        path,
    )


def load_model(spark: SparkSession, path: str) -> SubwordModel:
    return _deserialize_model(spark.read.parquet(path).first())


def _serialize_model(model: SubwordModel) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [values.ravel()] for name, values in asdict(model).items()}
    )


def _deserialize_model(row: Row | dict) -> SubwordModel:
    buckets = np.array(row["buckets"], np.int64)
    output = np.reshape(row["output"], (-1, 2))
    vectors = np.reshape(row["vectors"], (len(buckets), len(output)))
    return SubwordModel(buckets, vectors, output, np.array(row["bias"]))


def _score(spark: SparkSession, model: SubwordModel) -> Column:
    add_library_to_worker_path(spark)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return toxicity(sanitize_text())
