"""Metrics for tuning the detection rules: impact, accuracy, overlap and feature drift."""

import json
from dataclasses import fields
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    ln,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from trawlwatch.config import DEFAULTS, Config, RiskBands, Thresholds
from trawlwatch.functions.features import FEATURE_NAMES, feature_rows
from trawlwatch.functions.rules import RULES, risk_band, rule_score
from trawlwatch.operators.copies import deduplicate_sessions
from trawlwatch.operators.labels import is_recent, session_labels
from trawlwatch.operators.ordering import running_totals
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.inputs import collect_setting_rows
from trawlwatch.sources.scratch import materialize_with_count

RULE_FEATURES = [rule.feature for rule in RULES]
DRIFT_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def compare_rule_sets(scored: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count sessions by current and trial risk band for each trial configuration.

    There are few configurations, so they are embedded as one literal and applied in a single pass.
    """
    rule_sets_json = json.dumps(
        [row.asDict() for row in collect_setting_rows(rule_sets)]
    )
    trials = explode(from_json(lit(rule_sets_json), ArrayType(rule_sets.schema)))
    thresholds, bands = (
        config_cls(*[col("trial")[field.name] for field in fields(config_cls)])
        for config_cls in (Thresholds, RiskBands)
    )
    return (
        deduplicate_sessions(
            scored, col("risk_band").alias("default_band"), *RULE_FEATURES
        )
        .withColumn("trial", trials)
        .withColumn("trial_score", rule_score(thresholds))
        .withColumn("trial_band", risk_band(col("trial_score"), bands))
        .groupBy("trial.rule_set", "default_band", "trial_band")
        .agg(count("*").alias("session_count"))
    )


def compute_rule_cooccurrence(
    sessions: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Count how often each pair of rules fires together. A high Jaccard index suggests redundancy.

    Sessions are first aggregated by a bitmask of fired rules, which leaves at most 128 rows.
    """
    bits = [
        rule.fires(thresholds).cast("int") * 2**bit for bit, rule in enumerate(RULES)
    ]
    mask_counts = (
        deduplicate_sessions(sessions, sum(bits).alias("fired"))
        .groupBy("fired")
        .count()
    )
    pairs = [
        struct(
            lit(rule_a.reason).alias("rule_a"),
            lit(rule_b.reason).alias("rule_b"),
            _count_sessions_where(f"fired & {2**a} > 0", "count_a"),
            _count_sessions_where(f"fired & {2**b} > 0", "count_b"),
            _count_sessions_where(
                f"fired & {2**a + 2**b} = {2**a + 2**b}", "count_both"
            ),
            _count_sessions_where(f"fired = {2**a + 2**b}", "count_only_pair"),
        )
        for (a, rule_a), (b, rule_b) in combinations(enumerate(RULES), 2)
    ]
    jaccard = expr("try_divide(count_both, count_a + count_b - count_both)")
    return _aggregate_to_rows(mask_counts, pairs).withColumn("jaccard", jaccard)


def compute_rule_impact(scored: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Count each rule's daily hits and the sessions that would be benign or drop a band without it.

    When too much traffic is flagged, this shows which rule to relax and what that would change.
    """
    score, fired = col("rule_score"), col("fired")
    band_without_rule = risk_band(score - 1, config.risk_bands)
    raises_band = fired & (band_without_rule != col("risk_band"))
    rule_results = [
        struct(
            lit(rule.reason).alias("reason"),
            rule.fires(config.thresholds).alias("fired"),
        )
        for rule in RULES
    ]
    return (
        deduplicate_sessions(scored, "rule_score", "risk_band", *RULE_FEATURES)
        .select("session_date", "rule_score", "risk_band", inline(array(*rule_results)))
        .groupBy("session_date", "reason")
        .agg(
            count_if(fired).alias("fired_sessions"),
            (count_if(fired) / count("*")).alias("fired_share"),
            count_if(raises_band & (band_without_rule == "benign")).alias(
                "otherwise_benign_sessions"
            ),
            count_if(raises_band).alias("lifted_sessions"),
        )
    )


def evaluate_rule_accuracy(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute scraper precision and recall, and flagged counts by label, at each score cutoff."""
    labelled = deduplicate_sessions(scored, "rule_score").join(
        session_labels(reviews), SESSION_KEY
    )
    cutoffs = [
        struct(
            lit(min_score).alias("min_score"),
            *[
                _count_sessions_where(
                    f"rule_score >= {min_score} AND label = '{label}'",
                    f"flagged_{label}s",
                )
                for label in ("scraper", "crawler", "human")
            ],
            _count_sessions_where(
                f"rule_score < {min_score} AND label = 'scraper'", "missed_scrapers"
            ),
        )
        for min_score in range(1, len(RULES) + 1)
    ]
    tp = col("flagged_scrapers")
    total_flagged = tp + col("flagged_crawlers") + col("flagged_humans")
    return _aggregate_to_rows(
        labelled.groupBy("rule_score", "label").count(), cutoffs
    ).withColumns(
        {
            "scraper_precision": try_divide(tp, total_flagged),
            "scraper_recall": try_divide(tp, tp + col("missed_scrapers")),
        }
    )


def fit_rule_thresholds(sessions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find the threshold for each rule that maximizes F1 for detecting labelled scrapers.

    Every observed value is a candidate. Running totals from the strictest threshold to the loosest
    give the true and false positives of each. Ties go to the strictest threshold.
    """
    is_scraper = col("label") == "scraper"
    labelled = deduplicate_sessions(sessions, *RULE_FEATURES).join(
        session_labels(reviews), SESSION_KEY
    )
    labelled, scraper_count = materialize_with_count(
        labelled.drop(*SESSION_KEY), is_scraper
    )
    candidates = (
        labelled.select("label", feature_rows(RULE_FEATURES))
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            count_if(is_scraper).alias("scrapers"),
            count_if(~is_scraper).alias("others"),
        )
    )
    fires_below = col("feature").isin(
        [rule.feature for rule in RULES if rule.fires_below]
    )
    sort_key = when(fires_below, col("value")).otherwise(-col("value"))
    measures = {"true_positives": col("scrapers"), "false_positives": col("others")}
    tp = col("true_positives")
    fp = col("false_positives")
    f1 = 2 * tp / (tp + fp + scraper_count)
    metrics = struct(
        col("value").alias("threshold"),
        tp,
        fp,
        (scraper_count - tp).alias("false_negatives"),
        f1.alias("f1"),
    )
    return (
        running_totals(candidates, ["feature"], [sort_key], measures)
        .groupBy("feature")
        .agg(max_by(metrics, struct(f1, -(tp + fp))).alias("best"))
        .select("feature", "best.*")
    )


def feature_drift(sessions: DataFrame) -> DataFrame:
    """Compute each feature's population stability index: latest week vs. baseline deciles."""
    zero_rows = [
        {"feature": name, "baseline": 0, "recent": 0} for name in FEATURE_NAMES
    ]
    schema = "feature string, baseline bigint, recent bigint"
    empty_bins = create_small_dataframe(sessions.sparkSession, schema, zero_rows)
    bins = _compute_drift_bins(sessions).unionByName(empty_bins)
    periods = ("baseline", "recent")
    feature_window = Window.partitionBy("feature")
    totals = {
        f"{period}_sessions": F.sum(period).over(feature_window) for period in periods
    }
    expected, actual = (
        greatest(try_divide(period, f"{period}_sessions"), lit(MIN_BIN_SHARE))
        for period in periods
    )
    psi = when(least(*totals) > 0, F.sum((actual - expected) * ln(actual / expected)))
    return bins.withColumns(totals).groupBy("feature", *totals).agg(psi.alias("psi"))


def _compute_drift_bins(sessions: DataFrame) -> DataFrame:
    """Count baseline and recent sessions per feature and bin, with a separate bin for nulls.

    The decile edges are never computed. A value's bin follows exactly from the number of baseline
    values below it, which is a running total over the distinct values.
    """
    recent = col("is_recent")
    has_value = col("value").isNotNull()
    value_counts = (
        deduplicate_sessions(sessions, *FEATURE_NAMES)
        .select(is_recent(sessions).alias("is_recent"), feature_rows())
        .groupBy("feature", "value")
        .agg(count_if(~recent).alias("baseline"), count_if(recent).alias("recent"))
    )
    non_null_baseline = when(has_value, col("baseline")).otherwise(0)
    decile = expr(
        f"{DRIFT_BINS} * (reached - baseline) div greatest(totals.reached, 1)"
    )
    return (
        running_totals(
            value_counts, ["feature"], ["value"], {"reached": non_null_baseline}
        )
        .groupBy(
            "feature", when(has_value, least(decile, lit(DRIFT_BINS - 1))).alias("bin")
        )
        .agg(F.sum("baseline").alias("baseline"), F.sum("recent").alias("recent"))
        .drop("bin")
    )


def _count_sessions_where(condition: str, name: str) -> Column:
    return expr(f"zeroifnull(sum(count) FILTER (WHERE {condition})) AS {name}")


def _aggregate_to_rows(counts: DataFrame, row_structs: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even when the input is empty."""
    return counts.agg(array(*row_structs).alias("rows")).select(inline("rows"))
