"""Classifiers trained on analyst labels: automation (binary) and intent (human, crawler, scraper).

Both are logistic regressions. Their log-odds are additive over features, so a prediction can be
explained exactly, like a rule-based verdict.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    exp,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trawlwatch.functions.features import FEATURES
from trawlwatch.models.inputs import BEHAVIOUR_FEATURES, CONTEXT_FLAGS, log_scaled
from trawlwatch.models.training import fit_to_convergence
from trawlwatch.operators.labels import LABELS
from trawlwatch.operators.ordering import running_totals
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.sources.scratch import materialize

REGULARIZATION = 0.005
# Each class gets one synthetic row with null features and this weight, so no class is ever empty.
PRIOR_WEIGHT = 1e-3
# Digits beyond this precision depend on floating-point summation order during training.
PROBABILITY_DIGITS = 9


def train_automation_model(labelled: DataFrame, path: str) -> None:
    """Train the automation classifier on behavioural features only and save it to ``path``."""
    target = (col("label") != "human").cast("double")
    _train(
        labelled.select(*BEHAVIOUR_FEATURES, target.alias("target")),
        2,
        path,
        balanced=False,
    )


def train_intent_model(labelled: DataFrame, path: str) -> None:
    """Train the intent classifier on enriched sessions, using balanced class weights."""
    target = (array_position(lit(list(LABELS)), col("label")) - 1).cast("double")
    training_data = labelled.select(
        *BEHAVIOUR_FEATURES, *CONTEXT_FLAGS, target.alias("target")
    )
    _train(training_data, len(LABELS), path, balanced=True)


def automation_scores(sessions: DataFrame, path: str) -> DataFrame:
    """Predict each session's probability of being automated, using the model at ``path``."""
    probability = _probability_of(lit(1)).alias("automated_probability")
    return (
        PipelineModel.load(path).transform(sessions).select(*SESSION_KEY, probability)
    )


def intent_predictions(enriched: DataFrame, path: str) -> DataFrame:
    """Predict each session's most likely label and its probability, using the model at ``path``."""
    predicted_class = col("prediction").cast("int")
    return (
        PipelineModel.load(path)
        .transform(enriched)
        .select(
            *SESSION_KEY,
            get(lit(list(LABELS)), predicted_class).alias("predicted_label"),
            _probability_of(predicted_class).alias("confidence"),
        )
    )


def explain_automation_scores(
    sessions: DataFrame, path: str, background: DataFrame, top: int = 3
) -> DataFrame:
    """Return each session's score with its ``top`` features by absolute contribution.

    The result has one row per session and reported feature. A ``contribution`` is in log-odds
    relative to the ``background`` mean, and positive values indicate automation. The contributions
    of all features plus ``baseline_log_odds`` equal the log-odds of the score exactly.
    """
    preprocessor, assembler, regression = PipelineModel.load(path).stages
    terms = assembler.getInputCols()
    weights = dict(zip(terms, regression.coefficients.toArray().tolist()))
    mean_exprs = [zeroifnull(avg(term)).alias(term) for term in terms]
    means = preprocessor.transform(background).select(mean_exprs).first()
    baseline = regression.intercept + sum(weights[term] * means[term] for term in terms)
    contributions = {
        feature: sum(
            (col(term) - means[term]) * weights[term]
            for term in _feature_expressions([feature])
        )
        for feature in BEHAVIOUR_FEATURES
    }
    reasons = [
        struct(
            (-F.abs(contribution)).alias("order"),
            lit(feature).alias("feature"),
            col(feature).cast("double").alias("feature_value"),
            contribution.alias("contribution"),
        )
        for feature, contribution in contributions.items()
    ]
    probability = 1 / (1 + exp(-sum(contributions.values(), baseline)))
    explanations = preprocessor.transform(sessions).select(
        *SESSION_KEY,
        F.round(probability, PROBABILITY_DIGITS).alias("automated_probability"),
        lit(baseline).alias("baseline_log_odds"),
        posexplode(F.slice(sort_array(array(*reasons)), 1, top)).alias(
            "place", "reason"
        ),
    )
    return explanations.select(
        "*", (col("place") + 1).alias("reason_rank"), "reason.*"
    ).drop("place", "reason", "order")


def automation_quality(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC of the scored, labelled sessions."""
    is_human = col("label") == "human"
    counts_by_score = (
        scores.join(labels, SESSION_KEY)
        .groupBy("automated_probability")
        .agg(count_if(is_human).alias("humans"), count_if(~is_human).alias("automated"))
    )
    cumulative_columns = {"humans_so_far": col("humans")}
    ranked = running_totals(
        counts_by_score, [], ["automated_probability"], cumulative_columns
    )
    concordant_pairs = F.sum(
        col("automated") * (col("humans_so_far") - col("humans") / 2)
    )
    human_count = zeroifnull(F.sum("humans"))
    automated_count = zeroifnull(F.sum("automated"))
    return ranked.agg(
        human_count.alias("human_sessions"),
        automated_count.alias("automated_sessions"),
        try_divide(
            concordant_pairs, human_count.cast("double") * automated_count
        ).alias("roc_auc"),
    )


def confusion_table(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the confusion matrix: labelled session counts by true and predicted label."""
    labelled_predictions = predictions.join(labels, SESSION_KEY)
    return labelled_predictions.groupBy("label", "predicted_label").agg(
        F.count("*").alias("session_count")
    )


def _probability_of(class_index: Column) -> Column:
    return F.round(
        get(vector_to_array(col("probability")), class_index), PROBABILITY_DIGITS
    )


def _feature_expressions(columns: Sequence[str]) -> dict[str, str]:
    """Map model input names to SQL expressions.

    Flags are cast to double. Other features yield a log-scaled value, capped at any configured
    maximum, and a missing-value indicator.
    """
    upper_bounds = {
        feature.name: feature.maximum for feature in FEATURES if feature.maximum
    }
    terms = {}
    for column in columns:
        if column in CONTEXT_FLAGS:
            terms[f"{column}_set"] = f"double({column})"
            continue
        upper_bound = upper_bounds.get(column)
        capped = (
            column
            if upper_bound is None
            else f"if({column} > {upper_bound}, {upper_bound}, {column})"
        )
        terms[f"{column}_level"] = log_scaled(capped)
        terms[f"{column}_missing"] = f"double({column} IS NULL)"
    return terms


def _train(
    training_data: DataFrame, num_classes: int, path: str, balanced: bool
) -> None:
    training_data = materialize(training_data)
    terms = _feature_expressions(training_data.drop("target").columns)
    weight = lit(1.0)
    if balanced:
        class_counts = dict(training_data.groupBy("target").count().collect())
        for target, count in class_counts.items():
            class_weight = sum(class_counts.values()) / (num_classes * count)
            weight = when(col("target") == target, class_weight).otherwise(weight)
    prior_rows = training_data.sparkSession.range(num_classes, numPartitions=1).select(
        col("id").cast("double").alias("target"), lit(PRIOR_WEIGHT).alias("weight")
    )
    weighted = training_data.withColumn("weight", weight).unionByName(
        prior_rows, allowMissingColumns=True
    )
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in terms.items()
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(terms), outputCol="features"),
    ]
    regression = LogisticRegression(
        labelCol="target", weightCol="weight", regParam=REGULARIZATION
    )
    fit_to_convergence(preprocessing_stages, regression, weighted.fillna(False), path)
