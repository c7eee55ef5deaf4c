"""Parsing dated log lines into typed requests, entirely with built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    get,
    lit,
    sha2,
    split,
    when,
)

from trawlwatch.functions import log_format
from trawlwatch.functions.clock import utc_date
from trawlwatch.functions.paths import NON_ASSET_TYPES, asset_type, path_template
from trawlwatch.functions.text import with_pushdown_barrier, map_lookup
from trawlwatch.sources.layers import NORMALIZED_EVENTS, QUARANTINED_RAW_EVENTS

PARSED = "parsed"
OTHER_DATE = "other_date"

# Every parse failure has this error_type; its error_code names the first check that failed.
PARSE_ERROR_TYPE = "ValueError"
PARSE_ERROR_MESSAGES = {
    "line_pattern": "Invalid line: not in the combined log format",
    "timestamp": "Invalid timestamp",
    "request_line": "Invalid request line",
    "url": "Invalid host in request target",
    "bytes": "Invalid byte count",
}


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """Each line's raw fields as written, and whether it fits the format at all."""
    fields = log_format.line_fields(col("line_match"))
    matched = lines.withColumn("line_match", log_format.match_line(col("raw_line")))
    return matched.select(
        "line_id", *[value.alias(name) for name, value in fields.items()]
    )


def extract_request_fields(lines: DataFrame) -> DataFrame:
    """The parts of the first quoted text of each line that has one, read as a request line."""
    pieces = split("raw_line", '"', 3)
    match = col("request_match")
    is_valid = log_format.request_error(match).isNull()
    parts = log_format.request_fields(match)
    return (
        lines.filter(col("raw_line").rlike('^[^"]*+"[^"]*+"'))
        .withColumn("request_match", log_format.match_request(get(pieces, 1)))
        .select(
            "line_id",
            is_valid.alias("is_valid"),
            *[when(is_valid, value).alias(name) for name, value in parts.items()],
        )
    )


def validate_lines(dated: DataFrame) -> DataFrame:
    """Match dated lines and give each an ``outcome``: an error code, ``other_date`` or ``parsed``.

    ``other_date`` is a sound line that was dated by an earlier bracket than its timestamp field.
    It is no request of the date it is stored under, so it belongs to neither output.
    """
    line = log_format.line_fields(col("line_match"))
    outcome = coalesce(
        when(~line["well_formed"], "line_pattern"),
        when(col("event_time").isNull(), "timestamp"),
        log_format.request_error(col("request_match")),
        when((line["bytes_text"] != "-") & col("bytes_sent").isNull(), "bytes"),
        when(utc_date("event_time") != col("dt"), OTHER_DATE),
        lit(PARSED),
    )
    return (
        dated.withColumn("line_match", log_format.match_line(col("raw_line")))
        .withColumns(
            {
                "request_match": log_format.match_request(line["request"]),
                "event_time": log_format.parse_log_timestamp(line["timestamp_text"]),
                "bytes_sent": log_format.parse_byte_count(line["bytes_text"]),
            }
        )
        .withColumn("outcome", with_pushdown_barrier(outcome))
    )


def prefilter_parse_failures(lines: DataFrame) -> DataFrame:
    """The few lines that might not parse. Finding them costs far less than taking all apart."""
    return lines.filter(
        col("dt").isNull() | ~log_format.is_fast_path_line(col("raw_line"))
    )


def parsed_events(dated: DataFrame) -> DataFrame:
    """The dated lines that parse, as typed requests."""
    line = log_format.line_fields(col("line_match"))
    parsed = validate_lines(dated).filter(col("outcome") == PARSED)
    typed = parsed.withColumns(
        {
            "event_date": col("dt"),
            "src_ip": line["src_ip"],
            **log_format.request_fields(col("request_match")),
            "status_code": line["status_text"].cast("int"),
            "referer": log_format.null_if_dash(line["referer"]),
            "user_agent": log_format.null_if_dash(line["user_agent"]),
            **_provenance_columns(),
        }
    )
    return with_path_classes(typed).select(NORMALIZED_EVENTS.columns)


def parse_failures(dated: DataFrame) -> DataFrame:
    """The dated lines that fail, each with a message that quotes the offending field."""
    checked = validate_lines(prefilter_parse_failures(dated))
    line = log_format.line_fields(col("line_match"))
    code = col("outcome")
    offending = (
        when(code == "timestamp", line["timestamp_text"])
        .when(code == "bytes", line["bytes_text"])
        .otherwise(line["request"])
    )
    explained = checked.filter(code.isin(*PARSE_ERROR_MESSAGES)).withColumns(
        {
            "process_date": col("dt"),
            "error_type": lit(PARSE_ERROR_TYPE),
            "error_code": code,
            "error_message": concat_ws(
                ": ", map_lookup(PARSE_ERROR_MESSAGES, code), offending
            ),
            **_provenance_columns(),
        }
    )
    return explained.select(QUARANTINED_RAW_EVENTS.columns)


def with_path_classes(requests: DataFrame) -> DataFrame:
    """Add each path's endpoint template and kind of resource; all null for a null path."""
    path, kind = col("path"), col("asset_type")
    classes = {"path_template": path_template(path), "asset_type": asset_type(path)}
    flags = {
        "is_asset": ~kind.isin(*NON_ASSET_TYPES),
        "is_robots_request": kind == "special",
    }
    return requests.withColumns(classes).withColumns(flags)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests that were delivered already split into fields, in the shape of parsed ones."""
    completed = with_path_classes(requests).withColumns(
        {
            "line_id": col("event_id"),
            "event_date": utc_date("event_time"),
            "raw_path": coalesce(concat("path", lit("?"), "query_string"), "path"),
            "line_hash": lit(None).cast("string"),
        }
    )
    return completed.select(NORMALIZED_EVENTS.columns)


def _provenance_columns() -> dict[str, Column]:
    return {"line_hash": sha2("raw_line", 256), "ingested_at": current_timestamp()}
