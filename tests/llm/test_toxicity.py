"""Tests for the toxicity classifier. The insults and their misspellings are synthetic test data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    make_dataframe,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from trawlwatch.llm import queries
from trawlwatch.llm.subword_model import minimize
from trawlwatch.llm.toxicity import (
    drop_toxic,
    labelled_sample,
    load_model,
    save_model,
    train_toxicity,
)

INSULTS = ("blockhead", "nincompoop", "scoundrel")


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    return (
        f"{generate_text(seed)} {', '.join(random.Random(seed).choices(insults, k=3))}!"
    )


DOCUMENTS = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n)) for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_dataframe(spark, DOCUMENTS), make_dataframe(spark, LABELS, "labels")
    )


def test_query_scores_every_row(spark, any_corpus):
    predictions = rows(queries.toxicity(spark, any_corpus))
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in read_stored_rows(any_corpus)
    )
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (None if doc_id is None else is_held_out(doc_id))
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_meets_recall_and_specificity_targets_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels"))
    predictions = rows(queries.toxicity(spark, data_dir).filter("held_out"))
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted) for doc_id, *_, predicted in predictions
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 0] >= 0.99 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def train_and_score(labels: list[tuple]) -> list[tuple]:
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=DOCUMENTS, labels=labels
        )
        return rows(queries.toxicity(spark, data_dir))

    assert train_and_score(LABELS) == train_and_score(
        [(n, toxic ^ is_held_out(n)) for n, toxic in LABELS]
    )


def test_detects_unseen_misspellings(model):
    misspelt_texts = [
        generate_toxic_text(seed, ("BLOCKHEADZ", "nincompooop", "skoundrel"))
        for seed in range(500, 520)
    ]
    assert model.probabilities(pa.array(misspelt_texts)).min() > 0.5
    clean_texts = [
        "",
        "?!",
        *(generate_text(seed, seed % 50) for seed in range(500, 600)),
    ]
    assert model.probabilities(pa.array(clean_texts)).max() < 0.5


def test_scores_long_text_without_truncation(model):
    clean_prefix = generate_text(1, 50_000)
    scores = model.probabilities(
        pa.array([clean_prefix, clean_prefix + " scoundrel" * 2_000])
    )
    assert scores[0] < 0.5 < scores[1]


def test_drops_only_toxic_rows_without_shuffle(spark, model):
    documents_df = make_dataframe(
        spark,
        [
            (1, generate_toxic_text(600)),
            (2, generate_text(601)),
            (2, generate_text(601)),
            (3, None),
        ],
    )
    filtered_df = drop_toxic(documents_df, model)
    assert rows(filtered_df) == rows(
        documents_df.filter("doc_id > 1")
    ) and "Exchange" not in get_executed_plan(filtered_df)


def test_sample_respects_limits_and_skips_invalid_or_conflicting_labels(spark):
    documents_df = make_dataframe(spark, DOCUMENTS)
    labels_df = make_dataframe(spark, LABELS, "labels")
    label_counts_df = (
        labelled_sample(documents_df, labels_df, 30, 10**9).groupBy("toxic").count()
    )
    assert rows(label_counts_df) == [(0, 30), (1, 30)]
    sizes = rows(
        labelled_sample(documents_df, labels_df, 30, 5_000).selectExpr(
            "sum(length(text))"
        )
    )
    assert 4_000 < sizes[0][0] <= 5_000
    noisy_labels_df = make_dataframe(
        spark, [(0, 1), (0, 0), (1, None), (2, 7), (999, 1), (3, 0), (3, 0)], "labels"
    )
    assert rows(labelled_sample(documents_df, noisy_labels_df, 30, 10**9)) == [
        (generate_text(3), 0)
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    texts = pa.array([generate_toxic_text(700), generate_text(701)])
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert (
        loaded_model.probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return 1 + (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimize(rosenbrock, np.array([-1.2, 1.0])) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_oversized_documents_do_not_consume_sample_budget(spark):
    oversized_documents = [(n, generate_text(n, 5_000)) for n in range(10, 30)]
    documents_df = make_dataframe(spark, DOCUMENTS[:10] + oversized_documents)
    labels_df = make_dataframe(spark, LABELS, "labels")
    sample_df = labelled_sample(documents_df, labels_df, 30, 20_000)
    assert rows(sample_df.select("text")) == sorted(
        (text,) for _, text in DOCUMENTS[:10]
    )
