"""Counting redelivered rows once. Copies collapse within each task, before anything is shuffled."""

from pyspark.sql import Column, DataFrame


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """``event_id`` and the given columns, once per request. Rows with one id are exact copies."""
    return requests.select("event_id", *columns).distinct()


def deduplicate_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """The session key and the given columns, once per session."""
    selected = sessions.select("session_date", "session_id", *columns)
    # Text joins the key, which keeps the aggregate hashed. Numbers stay out of it, so that a later
    # join on the session can reuse the shuffle.
    texts = [name for name, kind in selected.dtypes if kind == "string"]
    return selected.dropDuplicates(["session_date", *texts])
