"""Cluster sessions by behaviour, using k-means on standardized log features."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count

from trawlwatch.functions.features import FEATURE_NAMES
from trawlwatch.models.inputs import double_literal, log_scaled
from trawlwatch.models.training import fit_to_convergence
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.sources.scratch import materialize

NUM_CLUSTERS = 8
ASSIGNMENT_SCHEMA = "session_date date, session_id string, cluster_id int, cluster_size bigint, distance double"
_SCALED_FEATURE_COLUMNS = [f"{name}_scaled" for name in FEATURE_NAMES]
# A standard deviation this small is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def train_clusters(
    sessions: DataFrame, path: str, clusters: int = NUM_CLUSTERS, seed: int = 0
) -> None:
    """Fit feature scaling and centroids on at least one session, and save both to ``path``."""
    log_exprs = [log_scaled(name) for name in FEATURE_NAMES]
    feature_stats = sessions.selectExpr(
        [f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs]
    ).first()
    scaled_exprs = [
        (
            f"({expr} - {double_literal(mean)}) / {double_literal(stddev)}"
            if stddev > _MIN_SPREAD
            else "0D"
        )
        for expr, (mean, stddev) in zip(log_exprs, feature_stats)
    ]
    select_list = ", ".join(
        f"{expr} AS {column}"
        for expr, column in zip(scaled_exprs, _SCALED_FEATURE_COLUMNS)
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=_SCALED_FEATURE_COLUMNS, outputCol="features"),
    ]
    # The default block solver fails when there are fewer distinct sessions than clusters.
    k_means = KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster_id")
    fit_to_convergence(preprocessing_stages, k_means, sessions, path)


def assign_clusters(sessions: DataFrame, path: str) -> DataFrame:
    """Assign clusters with the saved model, adding cluster size and distance to the cluster mean."""
    assignments = PipelineModel.load(path).transform(sessions)
    assignments = materialize(
        assignments.select(*SESSION_KEY, "cluster_id", *_SCALED_FEATURE_COLUMNS)
    )
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        *[avg(column).alias(f"mean_{column}") for column in _SCALED_FEATURE_COLUMNS],
    )
    squared_distance = " + ".join(
        f"pow({column} - mean_{column}, 2)" for column in _SCALED_FEATURE_COLUMNS
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(cluster_stats), "cluster_id").selectExpr(
        *SESSION_KEY,
        "cluster_id",
        "cluster_size",
        f"sqrt({squared_distance}) AS distance",
    )
