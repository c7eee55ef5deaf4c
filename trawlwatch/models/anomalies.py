"""Session anomaly detection using Mahalanobis distance from the mean of log-scaled features.

The distance accounts for correlated features, so a long session is normal, while a long session
that loads no assets is anomalous. Training is a single aggregation of means and covariances.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, lit

from trawlwatch.models.inputs import BEHAVIOUR_FEATURES, double_literal, log_scaled
from trawlwatch.operators.ordering import running_totals
from trawlwatch.operators.sessions import SESSION_KEY

_LOG_FEATURE_COLUMNS = [f"{name}_log" for name in BEHAVIOUR_FEATURES]
# Added to every variance to avoid division by zero along zero-variance directions.
_RIDGE = 1e-6


def _with_log_features(sessions: DataFrame) -> DataFrame:
    log_features = {
        column: expr(log_scaled(name))
        for column, name in zip(_LOG_FEATURE_COLUMNS, BEHAVIOUR_FEATURES)
    }
    return sessions.withColumns(log_features)


def train_anomaly_model(sessions: DataFrame, path: str) -> None:
    """Save the means and covariances of the log features to ``path`` as a single-row table."""

    def mean_sql(expression: str) -> str:
        return f"zeroifnull(try_divide(sum({expression}), count(*)))"

    # Plain sums stay within whole-stage codegen; the buffers of 81 covar_pop aggregates do not.
    def covariance(a: str, b: str) -> Column:
        return expr(
            f"{mean_sql(' * '.join(sorted((a, b))))} - {mean_sql(a)} * {mean_sql(b)}"
        )

    means = array(*[expr(mean_sql(column)) for column in _LOG_FEATURE_COLUMNS])
    covariances = array(
        *[
            array(*[covariance(a, b) for b in _LOG_FEATURE_COLUMNS])
            for a in _LOG_FEATURE_COLUMNS
        ]
    )
    model = _with_log_features(sessions).agg(
        means.alias("means"), covariances.alias("covariances")
    )
    model.write.parquet(path)


def anomaly_scores(
    sessions: DataFrame, path: str, outlier_percent: int = 1
) -> DataFrame:
    """Score sessions with the saved model and flag exactly the top ``outlier_percent`` percent."""
    model = sessions.sparkSession.read.parquet(path).first()
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(model.covariances))
    whitening = (eigenvectors / np.sqrt(np.abs(eigenvalues) + _RIDGE)).T
    centred = [
        f"({column} - {double_literal(mean)})"
        for column, mean in zip(_LOG_FEATURE_COLUMNS, model.means)
    ]
    projections = [
        " + ".join(f"{double_literal(w)} * {c}" for w, c in zip(row, centred))
        for row in whitening
    ]
    squared_distance = " + ".join(f"pow({projection}, 2)" for projection in projections)
    scored = _with_log_features(sessions).selectExpr(
        *SESSION_KEY, f"sqrt({squared_distance}) AS anomaly_score"
    )
    ranked = running_totals(
        scored, [], [desc("anomaly_score"), *SESSION_KEY], {"rank": lit(1)}
    )
    is_outlier = (col("rank") - 1) * 100 < col("totals.rank") * outlier_percent
    return ranked.select(*scored.columns, is_outlier.alias("is_outlier"))
