"""Registry of session models. Training saves each model to a folder, and scoring loads it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trawlwatch.models import anomalies, classifiers, clusters


@dataclass(frozen=True)
class Model:
    train: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]
    needs_labels: bool


MODELS = {
    "automation": Model(
        classifiers.train_automation_model, classifiers.automation_scores, True
    ),
    "intent": Model(
        classifiers.train_intent_model, classifiers.intent_predictions, True
    ),
    "clusters": Model(clusters.train_clusters, clusters.assign_clusters, False),
    "anomalies": Model(anomalies.train_anomaly_model, anomalies.anomaly_scores, False),
}
