"""Backtest daily IP blocking policies to measure their effectiveness and false positives."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from trawlwatch.operators.copies import deduplicate_sessions
from trawlwatch.operators.labels import LABELS, session_labels
from trawlwatch.operators.sessions import SESSION_KEY


def backtest_blocking_policies(
    scored_sessions: DataFrame,
    reviews: DataFrame,
    min_scores: Sequence[int] = (1, 2, 4),
    block_durations: Sequence[int] = (1, 7),
) -> DataFrame:
    """Count blocked IPs, stopped sessions by label and missed scrapers per policy and date.

    Under a policy, a session that reaches ``min_score`` blocks its IP for the next
    ``block_days`` days. A stopped session is never scored, so it neither starts nor extends a
    block. Each IP's history is aggregated to one entry per active day before it is replayed,
    regardless of its session count.
    """
    label_counts = [
        count_if(col("label") == label).alias(f"{label}s") for label in LABELS
    ]
    activity = struct(
        unix_date("session_date").alias("day"),
        F.max("rule_score").alias("score"),
        count("*").alias("sessions"),
        F.sum("request_count").alias("requests"),
        *label_counts,
    )
    policies = [
        struct(lit(score).alias("min_score"), lit(duration).alias("block_days"))
        for score, duration in product(min_scores, block_durations)
    ]
    is_blocked = col("is_blocked")
    daily_activity = col("on_day")

    def sum_if(metric: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, daily_activity[metric])))

    metrics = ["sessions", "requests", "scrapers", "crawlers", "humans"]
    return (
        deduplicate_sessions(scored_sessions, "src_ip", "rule_score", "request_count")
        .join(session_labels(reviews), SESSION_KEY, "left")
        .groupBy("src_ip", "session_date")
        .agg(activity.alias("activity"))
        .groupBy("src_ip")
        .agg(sort_array(collect_list("activity")).alias("history"))
        .select("history", inline(array(*policies)))
        .withColumn(
            "blocked",
            aggregate("history", array().cast("array<int>"), _update_blocked_days),
        )
        .withColumn("day", explode(array_union("history.day", "blocked")))
        .withColumn("is_blocked", array_contains("blocked", col("day")))
        .withColumn(
            "on_day", expr("get(history, int(array_position(history.day, day)) - 1)")
        )
        .groupBy(
            "min_score", "block_days", date_from_unix_date("day").alias("session_date")
        )
        .agg(
            count_if(is_blocked).alias("blocked_ips"),
            *[
                sum_if(metric, is_blocked).alias(f"stopped_{metric}")
                for metric in metrics
            ],
            sum_if("scrapers", ~is_blocked).alias("missed_scrapers"),
            count(daily_activity).alias("active_ips"),
        )
        .filter("active_ips > 0")
        .drop("active_ips")
    )


def _update_blocked_days(blocked: Column, activity: Column) -> Column:
    """Append to an IP's blocked days if this day's activity triggers a new block."""
    should_block = (activity.score >= col("min_score")) & ~array_contains(
        blocked, activity.day
    )
    new_blocked_days = sequence(activity.day + 1, activity.day + col("block_days"))
    return when(should_block, concat(blocked, new_blocked_days)).otherwise(blocked)
