"""Tests for the models, with quality evaluated on labels held out from training."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, rows, run_sql
from tests.rows import make_dataframe, request, session, write_tables
from trawlwatch.functions.features import FEATURE_NAMES
from trawlwatch.models import classifiers, training
from trawlwatch.models.inputs import BEHAVIOUR_FEATURES
from trawlwatch.models.templates import learn_path_templates
from trawlwatch.operators.labels import LABELS
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.queries import learning
from trawlwatch.queries.definitions import build_sql_definition


@pytest.fixture(scope="module")
def tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def archive(tables) -> pd.DataFrame:
    """Return deduplicated archived sessions, left-joined to their labels."""
    sessions_pdf = run_sql(
        tables, build_sql_definition("distinct_sessions")
    ).to_pandas()
    labels_pdf = run_sql(tables, build_sql_definition("labelled_sessions")).to_pandas()
    return sessions_pdf.merge(labels_pdf[[*SESSION_KEY, "label"]], how="left")


@pytest.fixture(scope="module")
def automation_scores(spark, tables):
    return learning.automation_classifier(spark, tables)


def filter_latest_week(archive):
    return archive[
        archive.session_date > archive.session_date.max() - pd.Timedelta(days=7)
    ]


def join_with_sessions(result_df, sessions_pdf) -> pd.DataFrame:
    joined_pdf = result_df.toPandas().merge(
        sessions_pdf, on=SESSION_KEY, how="left", validate="one_to_one"
    )
    assert len(joined_pdf) == joined_pdf.request_count.count() == len(sessions_pdf)
    return joined_pdf


def area_under_roc(positives: pd.Series, negatives: pd.Series) -> float:
    return (
        np.sign(np.subtract.outer(positives.values, negatives.values)).mean() + 1
    ) / 2


def test_automation_classifier_roc_auc_on_holdout_week(
    spark, automation_scores, archive
):
    scored_pdf = join_with_sessions(automation_scores, filter_latest_week(archive))
    assert scored_pdf.automated_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="label")
    is_human = labelled_pdf.label == "human"
    scores = labelled_pdf.automated_probability
    roc_auc = area_under_roc(scores[~is_human], scores[is_human])
    assert roc_auc > 0.9
    labels_df = spark.createDataFrame(labelled_pdf[[*SESSION_KEY, "label"]])
    metrics = classifiers.automation_quality(automation_scores, labels_df).first()
    assert metrics.roc_auc == pytest.approx(roc_auc)


def test_holdout_labels_do_not_leak_into_training(
    spark, automation_scores, tables, archive, tmp_path
):
    cutoff_date = filter_latest_week(archive).session_date.min()
    training_reviews = run_sql(
        tables, f"FROM session_reviews WHERE session_date < '{cutoff_date}'"
    )
    pq.write_table(training_reviews, tmp_path / "session_reviews.parquet")
    pq.write_table(
        run_sql(tables, "FROM session_archive"), tmp_path / "session_archive.parquet"
    )
    assert_same_rows(
        learning.automation_classifier(spark, str(tmp_path)), automation_scores
    )


def test_explanations_rank_top_features_by_absolute_contribution(
    spark, automation_scores, tables
):
    explanations_df = learning.explain_model_scores(spark, tables)
    scores_df = explanations_df.where("reason_rank = 1").select(
        automation_scores.columns
    )
    assert_same_rows(scores_df, automation_scores)
    by_rank_pdf = explanations_df.toPandas().pivot(
        index=SESSION_KEY, columns="reason_rank"
    )
    magnitudes = by_rank_pdf.contribution.abs()
    assert list(magnitudes.columns) == [1, 2, 3]
    assert ((magnitudes[1] >= magnitudes[2]) & (magnitudes[2] >= magnitudes[3])).all()


def test_baseline_and_contributions_sum_to_predicted_log_odds(spark, tmp_path):
    sessions = [
        session(f"s{n}", missing_referer_ratio=n / 20, unique_paths=n % 3 or None)
        for n in range(20)
    ]
    labelled_df = make_dataframe(spark, "session_archive", sessions).selectExpr(
        "*", "if(missing_referer_ratio > 0.5, 'scraper', 'human') AS label"
    )
    model_path = str(tmp_path / "model")
    classifiers.train_automation_model(labelled_df, model_path)
    explanations_df = classifiers.explain_automation_scores(
        labelled_df, model_path, labelled_df, top=len(BEHAVIOUR_FEATURES)
    )
    reasons = explanations_df.where("session_id = 's19'").sort("reason_rank").collect()
    log_odds = reasons[0].baseline_log_odds + sum(
        reason.contribution for reason in reasons
    )
    assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(
        reasons[0].automated_probability
    )
    assert reasons[0].feature == "missing_referer_ratio" and reasons[0].contribution > 0


def test_intent_classifier_macro_recall_on_holdout_week(spark, tables, archive):
    predictions_pdf = join_with_sessions(
        learning.intent_classifier(spark, tables), filter_latest_week(archive)
    )
    assert (
        predictions_pdf.predicted_label.isin(LABELS).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    recalls = (
        (predictions_pdf.predicted_label == predictions_pdf.label)
        .groupby(predictions_pdf.label)
        .mean()
    )
    assert len(recalls) == 3 and recalls.mean() > 0.75


def test_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, tables, archive
):
    clustered_pdf = join_with_sessions(
        learning.session_clusters(spark, tables), archive
    )
    log_features = np.log1p(clustered_pdf[FEATURE_NAMES].fillna(0).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clustered_pdf.cluster_id).transform("mean")
    assert set(clustered_pdf.cluster_id) == set(range(8))
    sizes = clustered_pdf.groupby("cluster_id").cluster_id.transform("size")
    assert (clustered_pdf.cluster_size == sizes).all()
    distances = np.linalg.norm(scaled_features - centroids, axis=1)
    assert np.allclose(clustered_pdf.distance, distances, rtol=0, atol=1e-9)
    assert (clustered_pdf.distance**2).sum() < 0.4 * (scaled_features**2).values.sum()


def test_unsupervised_anomaly_scores_rank_scrapers_above_humans(spark, tables, archive):
    scored_pdf = join_with_sessions(learning.session_anomalies(spark, tables), archive)
    scores = scored_pdf.anomaly_score
    assert np.isfinite(scores).all()
    assert (
        area_under_roc(
            scores[scored_pdf.label == "scraper"], scores[scored_pdf.label == "human"]
        )
        > 0.8
    )
    ranked_pdf = scored_pdf.sort_values(
        ["anomaly_score", *SESSION_KEY], ascending=[False, True, True]
    )
    outlier_count = math.ceil(len(ranked_pdf) / 100)
    assert list(ranked_pdf.is_outlier) == [
        rank < outlier_count for rank in range(len(ranked_pdf))
    ]


@pytest.mark.parametrize("size", [0, 3])
@pytest.mark.parametrize(
    "query",
    [
        learning.automation_classifier,
        learning.intent_classifier,
        learning.session_clusters,
        learning.session_anomalies,
    ],
)
def test_models_handle_missing_labels_and_constant_features(
    spark, tmp_path, query, size
):
    edge_case_features = {
        **dict.fromkeys(FEATURE_NAMES),
        "unique_paths": -4,
        "status_4xx_ratio": 1e300,
    }
    write_tables(
        tmp_path,
        session_archive=[session(f"s{n}", **edge_case_features) for n in range(size)]
        * 2,
    )
    result_pdf = query(spark, str(tmp_path)).toPandas()
    assert len(result_pdf) == size and not result_pdf.isna().values.any()
    assert result_pdf.iloc[:, 2].nunique() <= 1


def test_templates_generalize_variable_segments_and_keep_frequent_literals(spark):
    words = [first + second for first in "bcdfg" for second in "aeiou"]
    paths = [f"/blog/{word}" for word in words] + ["/blog/archive"] * 10
    paths += [
        f"/user/{word}x9/{page}" for word in words for page in ("orders", "orders/12")
    ]
    paths += [f"/{word}" for word in words] + [f"/product/1/{word}" for word in words]
    paths += ["/help/a", "/help/b", "/deep" * 500, "", None]
    requests_df = make_dataframe(
        spark, "request_events", [request(0, path=path) for path in paths]
    )
    templates_df = learn_path_templates(requests_df)
    assert rows(templates_df) == [
        ("/blog/{slug}", 25, 25, "/blog/ba"),
        ("/user/{token}/orders", 25, 25, "/user/bax9/orders"),
        ("/user/{token}/orders/{id}", 25, 25, "/user/bax9/orders/{id}"),
    ]


def test_template_job_count_is_bounded_for_paths_branching_at_any_depth(
    spark, job_count
):
    paths = [f"{'/deep' * 500}/leaf{n}" for n in range(20)]
    paths += [f"{'/comb' * depth}/tooth" for depth in range(1, 200)]
    requests_df = make_dataframe(
        spark, "request_events", [request(0, path=path) for path in paths]
    )
    assert rows(learn_path_templates(requests_df)) == [
        ("/deep" * 500 + "/{token}", 20, 20, paths[0])
    ]
    assert job_count() < 36


@pytest.mark.parametrize(
    "options", [{}, {"max_branch_bytes": 0}], ids=["small", "large"]
)
def test_template_job_count_is_bounded_for_paths_varying_at_every_depth(
    spark, job_count, options
):
    paths = ["/trap" + f"/a{n:02}" * 30 for n in range(20)]
    paths += [
        "/trap" + f"/a{depth % 20:02}" * depth + "/index.html" for depth in range(1, 30)
    ]
    requests_df = make_dataframe(
        spark, "request_events", [request(0, path=path) for path in paths]
    )
    templates_df = learn_path_templates(requests_df, **options)
    assert rows(templates_df) == [("/trap" + "/{token}" * 30, 20, 20, paths[0])]
    assert job_count() < 36


def test_templates_are_independent_of_max_branch_bytes(spark):
    rng = random.Random(1)
    segments = ["a", "b", "c", "x1", "y2", "f.js", "7", "", "{slug}", *["top"] * 4]
    paths = [
        "/s/" + "/".join(rng.choices(segments, k=rng.randint(1, 4))) for _ in range(400)
    ]
    requests_df = make_dataframe(
        spark, "request_events", [request(0, path=path) for path in paths]
    )
    distributed, mixed, single_task = (
        rows(learn_path_templates(requests_df, 5, max_branch_bytes=size))
        for size in (0, 500, 10**6)
    )
    assert len(distributed) > 20
    assert distributed == mixed == single_task


@pytest.mark.parametrize(
    "query", [learning.automation_classifier, learning.session_clusters]
)
def test_training_raises_when_iteration_limit_is_reached(
    spark, tables, monkeypatch, query
):
    monkeypatch.setattr(training, "STEP_LIMIT", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, tables)
