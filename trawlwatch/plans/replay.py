"""Ingest late-arriving log lines and reprocess the dates they affect."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.dates import shift_dates
from trawlwatch.functions.clock import near_midnight, utc_date
from trawlwatch.functions.log_format import first_bracket_token, parse_log_timestamp
from trawlwatch.operators.ingest import dated_lines, undated_lines, with_line_date
from trawlwatch.operators.parse import PARSED, validate_lines
from trawlwatch.operators.skew import skew_join, explode_range
from trawlwatch.plans.daily_run import run_dates
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources.inputs import text_line_id
from trawlwatch.sources.layers import QUARANTINED_RAW_LINES, RAW_LOGS, Layer
from trawlwatch.sources.scratch import materialize
from trawlwatch.sources.warehouse import Warehouse

_FILE_PAIR_KEY = ["source_file", "stored_file"]


def arrived_late() -> Column:
    """Return whether a line was received after its date ``dt`` ended. False for undated lines."""
    return coalesce(utc_date("received_at") > col("dt"), lit(False))


def replay_lines(
    warehouse: Warehouse, lookup: DataFrame, lines: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Append log lines to the raw layers, reprocess the affected dates and return their manifests.

    A line affects its own date. A request just before midnight also affects the next date through
    its look-back window. Lines are counted by ID and file, and only occurrences beyond the stored
    count are appended. Replaying the same lines therefore appends nothing but still reprocesses
    their dates, which completes an interrupted replay. Text files must be passed in full, and may
    have grown or been renamed since they were ingested.
    """
    lines = materialize(lines)
    if "file_position" in lines.columns:
        lines = _resolve_stored_file_names(warehouse, lines)
    dated = dated_lines(lines)
    in_look_back = (col("outcome") == PARSED) & near_midnight(
        unix_seconds("event_time"), config.session_timeout_seconds
    )
    affects_next_day = dict(
        validate_lines(dated).groupBy("dt").agg(bool_or(in_look_back)).collect()
    )
    run_concurrently(
        warehouse.spark,
        lambda: _append_new(warehouse, RAW_LOGS, dated, list(affects_next_day)),
        lambda: _append_new(
            warehouse, QUARANTINED_RAW_LINES, undated_lines(lines), None
        ),
    )
    next_dates = shift_dates(
        [day for day, affects_next in affects_next_day.items() if affects_next], 1
    )
    affected_dates = next_dates.intersection(warehouse.stored_dates(RAW_LOGS)).union(
        affects_next_day
    )
    return run_dates(warehouse, lookup, affected_dates, config)


def _resolve_stored_file_names(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Map each previously ingested text file to the name it was first stored under.

    Files are matched on their first dated line, which is stable across log rotation and appends.
    A file from another server may start with the same line, so subsequent lines must also match.
    """
    line_order = struct(col("dt").isNull(), "file_position")
    first_lines = materialize(
        with_line_date(lines)
        .groupBy("source_file")
        .agg(min_by(struct("raw_line", "dt"), line_order).alias("opening"))
        .select("source_file", "opening.*")
    )
    dates = [row.dt for row in first_lines.select("dt").dropna().distinct().collect()]
    dated, undated = (
        df.selectExpr("raw_line", "source_file AS stored_file")
        for df in (
            warehouse.read(RAW_LOGS, dates),
            warehouse.read(QUARANTINED_RAW_LINES),
        )
    )
    candidate_pairs = materialize(
        skew_join(dated.union(undated), first_lines, ["raw_line"])
        .select(_FILE_PAIR_KEY)
        .distinct()
    )
    same_name_first = struct(col("stored_file") != col("source_file"), "stored_file")
    name_mapping = materialize(
        candidate_pairs.join(
            _find_mismatched_file_pairs(candidate_pairs, lines, dated),
            _FILE_PAIR_KEY,
            "left_anti",
        )
        .groupBy("source_file")
        .agg(min_by("stored_file", same_name_first).alias("stored_file"))
    )
    return (
        skew_join(lines, name_mapping, ["source_file"], "left")
        .select(coalesce("stored_file", "source_file").alias("source_file"), "raw_line")
        .withColumn("line_id", text_line_id())
    )


def _find_mismatched_file_pairs(
    candidate_pairs: DataFrame, lines: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return pairs whose incoming file lacks at least half the stored lines in its time range.

    Even a true match can lack a few lines: file names are reused after log rotation, and requests
    in flight during rotation are logged out of order.
    """
    event_time = parse_log_timestamp(first_bracket_token(col("raw_line")))
    renamed_pairs = candidate_pairs.filter("source_file != stored_file")
    incoming = skew_join(lines, renamed_pairs, ["source_file"], "left_semi")
    time_ranges = incoming.groupBy("source_file").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    stored_with_ranges = skew_join(
        stored_lines, renamed_pairs.join(time_ranges, "source_file"), ["stored_file"]
    )
    line_key = ["source_file", xxhash64("raw_line").alias("text_hash")]
    incoming_hashes = (
        incoming.select(line_key).distinct().withColumn("is_held", lit(True))
    )
    return (
        stored_with_ranges.filter(event_time.between(col("first"), col("last")))
        .select("stored_file", *line_key)
        .distinct()
        .join(incoming_hashes, ["source_file", "text_hash"], "left")
        .groupBy(_FILE_PAIR_KEY)
        .agg((2 * count("is_held") <= count("*")).alias("differs"))
        .filter("differs")
    )


def _append_new(
    warehouse: Warehouse, layer: Layer, incoming: DataFrame, dates: list[date] | None
) -> None:
    # This join order lets Spark broadcast a small incoming batch and avoid shuffling stored lines.
    join_keys = ["line_id", "source_file"]
    existing = skew_join(
        warehouse.read(layer, dates), incoming.select(join_keys), join_keys, "left_semi"
    )
    line_counts = (
        incoming.groupBy(incoming.columns)
        .agg(count("*").alias("given"))
        .join(
            existing.groupBy(join_keys).agg(count("*").alias("stored")),
            join_keys,
            "left",
        )
    )
    new_count = col("given") - zeroifnull("stored")
    new_lines = explode_range(
        line_counts.filter(new_count > 0), "copy", lit(1), new_count
    )
    warehouse.append(replace(layer, rebalanced=True), new_lines)
