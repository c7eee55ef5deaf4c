"""Queries that train a model, save it, and score with the saved model.

Classifiers train on the labelled sessions before the archive's latest week and score that week.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.models import anomalies, classifiers, clusters, moves, templates
from trawlwatch.models.inputs import BEHAVIOUR_FEATURES, CONTEXT_FLAGS
from trawlwatch.operators.copies import deduplicate_sessions
from trawlwatch.operators.labels import is_recent, session_labels
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.queries.shared import (
    read_session_archive,
    enrich_session_archive,
    requests,
    reviews,
)
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    write_and_read_back,
)

log = logging.getLogger(__name__)


def automation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each session in the latest week is automated."""
    output_dir = new_scratch_path(spark, "automation")
    labels = session_labels(reviews(spark, data_dir))
    train_df, test_df = _train_test_split(
        read_session_archive(spark, data_dir), BEHAVIOUR_FEATURES
    )
    classifiers.train_automation_model(
        train_df.join(labels, SESSION_KEY), f"{output_dir}/model"
    )
    scores = classifiers.automation_scores(test_df, f"{output_dir}/model")
    scores = write_and_read_back(scores, f"{output_dir}/scores")
    _save_quality_report(
        classifiers.automation_quality(scores, labels), f"{output_dir}/quality"
    )
    return scores


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each automation score in the latest week."""
    model_path = f"{new_scratch_path(spark, 'automation')}/model"
    labels = session_labels(reviews(spark, data_dir))
    train_df, test_df = _train_test_split(
        read_session_archive(spark, data_dir), BEHAVIOUR_FEATURES
    )
    classifiers.train_automation_model(train_df.join(labels, SESSION_KEY), model_path)
    return classifiers.explain_automation_scores(
        test_df, model_path, background=train_df
    )


def intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session in the latest week as human, crawler or scraper."""
    output_dir = new_scratch_path(spark, "intent")
    labels = session_labels(reviews(spark, data_dir))
    train_df, test_df = _train_test_split(
        enrich_session_archive(spark, data_dir), [*BEHAVIOUR_FEATURES, *CONTEXT_FLAGS]
    )
    classifiers.train_intent_model(
        train_df.join(labels, SESSION_KEY), f"{output_dir}/model"
    )
    predictions = classifiers.intent_predictions(test_df, f"{output_dir}/model")
    predictions = write_and_read_back(predictions, f"{output_dir}/predictions")
    _save_quality_report(
        classifiers.confusion_table(predictions, labels), f"{output_dir}/confusion"
    )
    return predictions


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archived sessions into eight behavioural clusters."""
    sessions, session_count = materialize_with_count(
        deduplicate_sessions(read_session_archive(spark, data_dir), *BEHAVIOUR_FEATURES)
    )
    if not session_count:
        return create_small_dataframe(spark, clusters.ASSIGNMENT_SCHEMA)
    model_path = f"{new_scratch_path(spark, 'clusters')}/model"
    clusters.train_clusters(sessions, model_path)
    return clusters.assign_clusters(sessions, model_path)


def session_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each archived session and flag the top 1%."""
    sessions = materialize(
        deduplicate_sessions(read_session_archive(spark, data_dir), *BEHAVIOUR_FEATURES)
    )
    model_path = f"{new_scratch_path(spark, 'anomalies')}/model"
    anomalies.train_anomaly_model(sessions, model_path)
    return anomalies.anomaly_scores(sessions, model_path)


def navigation_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of transitions between site sections and score each session against it."""
    model_path = f"{new_scratch_path(spark, 'moves')}/move_counts"
    return moves.navigation_surprise(requests(spark, data_dir), model_path)


def learn_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose templates for the variable path segments that the fixed rules miss."""
    return templates.learn_path_templates(requests(spark, data_dir))


def _train_test_split(
    sessions: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    deduplicated = deduplicate_sessions(sessions, *columns)
    in_test_period = is_recent(sessions)
    return deduplicated.filter(~in_test_period), deduplicated.filter(in_test_period)


def _save_quality_report(report: DataFrame, path: str) -> None:
    """Write and log a small evaluation report for the latest week's labelled sessions."""
    log.info(
        "held-out quality, stored at %s: %s",
        path,
        write_and_read_back(report, path).collect(),
    )
