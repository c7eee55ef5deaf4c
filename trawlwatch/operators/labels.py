"""Analyst labels for sessions, and a time-based split into history and the most recent week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, max_by, struct

from trawlwatch.operators.sessions import SESSION_KEY

# "crawler" means benign automation. Any verdict not listed here leaves a session unlabelled.
LABELS = ("human", "crawler", "scraper")
RECENT_DAYS = 7


def session_labels(reviews: DataFrame) -> DataFrame:
    """Return each session's latest verdict as ``label``; a later "unsure" removes the label."""
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id")).alias(
        "label"
    )
    return (
        reviews.groupBy(SESSION_KEY)
        .agg(latest_verdict)
        .filter(col("label").isin(*LABELS))
    )


def latest_date(sessions: DataFrame) -> Column:
    """Return the maximum ``session_date`` as a scalar subquery."""
    return sessions.select(F.max("session_date")).scalar()


def is_recent(sessions: DataFrame, days: int = RECENT_DAYS) -> Column:
    """Return whether ``session_date`` is within the last ``days`` calendar days of ``sessions``."""
    return col("session_date") > date_sub(latest_date(sessions), days)
