"""Fit models to convergence."""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame

# Spark requires an iteration limit. Fits should converge well before it, so reaching it is an error.
STEP_LIMIT = 10_000


def fit_to_convergence(
    preprocessing_stages: list[Transformer],
    estimator: Estimator,
    training_data: DataFrame,
    path: str,
) -> None:
    """Fit a pipeline of preprocessing stages and an iterative estimator, and save it to ``path``."""
    model = Pipeline(
        stages=[*preprocessing_stages, estimator.setMaxIter(STEP_LIMIT)]
    ).fit(training_data)
    summary = model.stages[-1].summary
    iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if iterations >= STEP_LIMIT:
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {STEP_LIMIT} steps"
        )
    model.save(path)
