"""Detection pipeline stages. Each reads stored layers and overwrites downstream date partitions.

``dates`` is one process date, several, or ``None`` for all dates. Multiple dates run as one Spark
job and produce the same rows as running them individually. Any stage is safe to rerun at any time.
"""

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.dates import ProcessDates, as_dates, shift_dates
from trawlwatch.functions.clock import DAY, midnight_epoch_second
from trawlwatch.operators import summaries
from trawlwatch.operators.enrich import enrich_sessions
from trawlwatch.operators.features import session_features
from trawlwatch.operators.ingest import dated_lines, undated_lines
from trawlwatch.operators.parse import parse_failures, parsed_events
from trawlwatch.operators.sampling import first_requests_of_day
from trawlwatch.operators.scoring import score_sessions
from trawlwatch.operators.sessions import sessionize_daily
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources import layers
from trawlwatch.sources.scratch import materialize
from trawlwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOOK_BACK_COLUMNS = ["src_ip", "user_agent", "event_time"]


def ingest(warehouse: Warehouse, lines: DataFrame) -> None:
    """Rebuild ``raw_logs`` from all log lines, partitioned by UTC date; quarantine undated lines."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(layers.RAW_LOGS, dated_lines(lines)),
        lambda: warehouse.write(layers.QUARANTINED_RAW_LINES, undated_lines(lines)),
    )


def parse(warehouse: Warehouse, dates: ProcessDates = None) -> None:
    """Parse raw lines into ``normalized_events`` and quarantine parse failures."""
    raw_logs = warehouse.read(layers.RAW_LOGS, dates)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            layers.NORMALIZED_EVENTS, parsed_events(raw_logs), dates
        ),
        lambda: warehouse.write(
            layers.QUARANTINED_RAW_EVENTS, parse_failures(raw_logs), dates
        ),
    )


def summarize_failures(warehouse: Warehouse, dates: ProcessDates = None) -> None:
    """Aggregate quarantined line counts into ``parse_failure_summary``."""
    failures = warehouse.read(layers.QUARANTINED_RAW_EVENTS, dates)
    warehouse.write(
        layers.PARSE_FAILURE_SUMMARY, summaries.parse_failure_summary(failures), dates
    )


def sessionize(
    warehouse: Warehouse, dates: ProcessDates = None, config: Config = DEFAULTS
) -> list[date]:
    """Sessionize requests into ``sessionized_events``, reading only each date and the day before.

    Returns the dates whose look-back data could only be partially read.
    """
    timeout_seconds = config.session_timeout_seconds
    is_sample = config.sampling.enabled
    normalized = warehouse.read(layers.NORMALIZED_EVENTS, dates)
    requests = normalized.withColumnRenamed("line_id", "event_id")
    look_back_dfs, incomplete_dates = _read_look_back_requests(
        warehouse, as_dates(dates or []), timeout_seconds
    )
    if is_sample:
        look_back_dfs.append(normalized.select(_LOOK_BACK_COLUMNS))
        requests = first_requests_of_day(requests, config.sampling.rows_per_day)
    look_back_requests = (
        reduce(DataFrame.union, look_back_dfs) if look_back_dfs else None
    )
    sessionized = sessionize_daily(
        requests, timeout_seconds, look_back_requests, is_sample=is_sample
    )
    warehouse.write(layers.SESSIONIZED_EVENTS, sessionized, dates)
    return incomplete_dates


def _read_look_back_requests(
    warehouse: Warehouse, dates: list[date], timeout_seconds: int
) -> tuple[list[DataFrame], list[date]]:
    """Return look-back requests from outside ``dates``, and the dates with an incomplete look-back.

    An unprocessed day is parsed on the fly, so sessions do not depend on run order. Corrupt files
    fail that day's own run, but not the next day's.
    """
    parsed_dates = warehouse.stored_dates(layers.NORMALIZED_EVENTS)
    unparsed_dates = set(warehouse.stored_dates(layers.RAW_LOGS)).difference(
        parsed_dates
    )

    def read_look_back_window(day: date, skip_damaged: bool) -> DataFrame:
        layer = layers.RAW_LOGS if day in unparsed_dates else layers.NORMALIZED_EVENTS
        df = warehouse.read(layer, day, skip_damaged=skip_damaged)
        requests = parsed_events(df) if day in unparsed_dates else df
        window_start = timestamp_seconds(
            lit(midnight_epoch_second(day) + DAY - timeout_seconds)
        )
        return materialize(
            requests.filter(col("event_time") >= window_start).select(
                _LOOK_BACK_COLUMNS
            )
        )

    look_back_dates = shift_dates(dates, -1).difference(dates)
    if layers.NORMALIZED_EVENTS not in warehouse.external:
        look_back_dates &= unparsed_dates.union(parsed_dates)
    look_back_dfs, incomplete_dates = [], []
    for day in sorted(look_back_dates):
        try:
            look_back_dfs.append(read_look_back_window(day, skip_damaged=False))
        except Exception:
            log.warning(
                "looking back at only the readable files of %s", day, exc_info=True
            )
            look_back_dfs.append(read_look_back_window(day, skip_damaged=True))
            incomplete_dates.append(day + timedelta(days=1))
    return look_back_dfs, incomplete_dates


def compute_features(
    warehouse: Warehouse, dates: ProcessDates = None, config: Config = DEFAULTS
) -> None:
    """Aggregate sessionized requests into ``session_features``."""
    sessionized = warehouse.read(layers.SESSIONIZED_EVENTS, dates)
    features = session_features(sessionized, config.exclude_boundary_gap)
    warehouse.write(layers.SESSION_FEATURES, features, dates)


def enrich(
    warehouse: Warehouse,
    hostname_lookup: DataFrame,
    dates: ProcessDates = None,
    config: Config = DEFAULTS,
) -> None:
    """Add hostnames and crawler signals, check the grain and write ``session_features_enriched``."""
    sessions = warehouse.read(layers.SESSION_FEATURES, dates)
    enriched = enrich_sessions(sessions, hostname_lookup, config.known_bots)
    expected_count, actual_count = run_concurrently(
        warehouse.spark, sessions.count, enriched.count
    )
    if actual_count != expected_count:
        raise RuntimeError(
            f"enrichment would turn {expected_count} sessions into {actual_count} rows"
        )
    warehouse.write(layers.SESSION_FEATURES_ENRICHED, enriched, dates)


def score(
    warehouse: Warehouse, dates: ProcessDates = None, config: Config = DEFAULTS
) -> None:
    """Score every enriched session and write the results to ``suspicious_sessions``."""
    enriched = warehouse.read(layers.SESSION_FEATURES_ENRICHED, dates)
    warehouse.write(layers.SUSPICIOUS_SESSIONS, score_sessions(enriched, config), dates)


def summarize_abuse(warehouse: Warehouse, dates: ProcessDates = None) -> None:
    """Aggregate scored sessions into ``daily_abuse_summary``."""
    scored = warehouse.read(layers.SUSPICIOUS_SESSIONS, dates)
    warehouse.write(
        layers.DAILY_ABUSE_SUMMARY, summaries.daily_abuse_summary(scored), dates
    )
