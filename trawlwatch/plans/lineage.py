"""Read-only lineage queries that trace raw log lines through the warehouse layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from trawlwatch.dates import DateLike, ProcessDates
from trawlwatch.operators.parse import OTHER_DATE, validate_lines
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources import layers
from trawlwatch.sources.scratch import materialize
from trawlwatch.sources.warehouse import Warehouse

_LINE_COLUMNS = ["line_id", "source_file", "dt"]
_VERDICT_COLUMNS = ["rule_score", "risk_band", "top_reasons"]


def line_lineage(warehouse: Warehouse, dates: ProcessDates = None) -> DataFrame:
    """Return every stored line with its outcome (``fate``) and, if ``scored``, its session verdict.

    The other outcomes are ``undated`` (only when ``dates`` is None), ``failed``, ``other_date``,
    ``past_midnight`` (a request not assigned to a session) and ``not_run`` (not yet processed).
    Duplicate lines in a text file share both an ID and an outcome, so each still yields one row.
    """
    raw = warehouse.read(layers.RAW_LOGS, dates)
    failed = warehouse.read(layers.QUARANTINED_RAW_EVENTS, dates)
    failed = failed.withColumnRenamed("process_date", "dt").select(_LINE_COLUMNS)
    parsed = warehouse.read(layers.NORMALIZED_EVENTS, dates)
    parsed = parsed.withColumnRenamed("event_date", "dt").select(_LINE_COLUMNS)
    sessionized = _sessionized_lines(warehouse, dates)
    verdicts = warehouse.read(layers.SUSPICIOUS_SESSIONS, dates).select(
        *SESSION_KEY, *_VERDICT_COLUMNS
    )
    unprocessed = skew_join(
        raw,
        _exclude_lines(raw.select(_LINE_COLUMNS), parsed.union(failed)),
        _LINE_COLUMNS,
        "left_semi",
    )
    unprocessed_outcome = when(col("outcome") == OTHER_DATE, OTHER_DATE).otherwise(
        "not_run"
    )
    outcome_dfs = [
        skew_join(sessionized, verdicts, SESSION_KEY, "left").withColumn(
            "fate", lit("scored")
        ),
        _exclude_lines(parsed, sessionized).withColumn("fate", lit("past_midnight")),
        failed.withColumn("fate", lit("failed")),
        validate_lines(unprocessed).select(
            *_LINE_COLUMNS, unprocessed_outcome.alias("fate")
        ),
    ]
    if dates is None:
        undated = warehouse.read(layers.QUARANTINED_RAW_LINES)
        outcome_dfs.append(
            undated.selectExpr("line_id", "source_file", "'undated' AS fate")
        )
    lineage = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
    )
    return lineage.select(
        *_LINE_COLUMNS,
        "fate",
        "session_id",
        "event_order_in_session",
        *_VERDICT_COLUMNS
    )


def session_lines(warehouse: Warehouse, day: DateLike, session_id: str) -> DataFrame:
    """Return the original raw log lines that contributed to a session's verdict."""
    session_events = _sessionized_lines(warehouse, day).filter(
        col("session_id") == session_id
    )
    raw = warehouse.read(layers.RAW_LOGS, day)
    return skew_join(
        raw,
        materialize(session_events.select(_LINE_COLUMNS)),
        _LINE_COLUMNS,
        "left_semi",
    )


def untraceable_verdicts(warehouse: Warehouse, dates: ProcessDates = None) -> DataFrame:
    """Return verdicts whose ``request_count`` differs from their number of traceable raw lines."""
    raw_keys = warehouse.read(layers.RAW_LOGS, dates).select(_LINE_COLUMNS).distinct()
    traced_counts = (
        skew_join(
            _sessionized_lines(warehouse, dates), raw_keys, _LINE_COLUMNS, "left_semi"
        )
        .groupBy(SESSION_KEY)
        .agg(count("*").alias("traced_lines"))
    )
    verdicts = warehouse.read(layers.SUSPICIOUS_SESSIONS, dates)
    return (
        verdicts.join(traced_counts, SESSION_KEY, "left")
        .select(
            *SESSION_KEY,
            "request_count",
            zeroifnull("traced_lines").alias("traced_lines")
        )
        .filter("request_count != traced_lines")
    )


def _sessionized_lines(warehouse: Warehouse, dates: ProcessDates) -> DataFrame:
    line_columns = ["event_id AS line_id", "source_file", "session_date AS dt"]
    requests = warehouse.read(layers.SESSIONIZED_EVENTS, dates)
    return requests.selectExpr(*line_columns, *SESSION_KEY, "event_order_in_session")


def _exclude_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``lines`` against ``excluded`` and materialize the result.

    A run drops few lines, so the materialized result can be joined without shuffling the raw text.
    """
    return materialize(
        skew_join(
            lines, excluded.select(_LINE_COLUMNS).distinct(), _LINE_COLUMNS, "left_anti"
        )
    )
