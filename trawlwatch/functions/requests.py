"""Request-level column expressions shared by aggregation jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    substr,
    substring_index,
    when,
)


def has_ip_and_event_time() -> Column:
    """Check that both ``event_time`` and ``src_ip`` are non-null."""
    return col("event_time").isNotNull() & col("src_ip").isNotNull()


def is_client_error() -> Column:
    return col("status_code").between(400, 499)


def is_server_error() -> Column:
    return col("status_code").between(500, 599)


def lacks_referer() -> Column:
    """Check whether the referer header is missing. An empty header counts as present."""
    return col("referer").isNull()


def served_bytes() -> Column:
    """Return ``bytes_sent``, replacing null and negative values with 0."""
    return greatest("bytes_sent", lit(0))


def server() -> Column:
    """Return the server that logged the request: the first path segment of ``source_file``."""
    return substring_index("source_file", "/", 1)


def agent_key() -> Column:
    """Encode the user agent as a non-null join key that distinguishes null from empty.

    Unlike a null-safe comparison, a plain key lets a join and a window share one shuffle.
    """
    return coalesce(concat(lit("="), col("user_agent")), lit(""))


def decode_agent_key() -> Column:
    """Decode the ``agent_key`` column back to the original user agent."""
    return when(col("agent_key") != "", substr(col("agent_key"), lit(2)))
