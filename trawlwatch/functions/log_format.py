"""Column expressions for parsing the combined access log format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    try_to_timestamp,
    when,
)

from trawlwatch.functions.text import regex_groups

TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_TIMESTAMP_PATTERN = r"^\d\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
_BRACKETED_PATTERN = r"\[([^\]]+)\]"

# Field names and line regex for the combined log format. The optional last field is captured with
# its opening quote to distinguish an empty value from a missing one.
_FIELDS = (
    "src_ip",
    "ident",
    "auth_user",
    "timestamp_text",
    "request",
    "status_text",
    "bytes_text",
    "referer",
    "user_agent",
)
_LINE_PATTERN = (
    r'^\s*(\S+)\s+(\S+)\s+(\S+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+(\d{3})\s+(\S+)'
    r'\s+"([^"]*)"\s+"([^"]*)"(?:\s+("[^"]*)")?\s*\z'
)
_LINE_GROUPS = len(_FIELDS) + 1

# Generic URI syntax from RFC 3986. Spark's parse_url rejects some targets found in real logs.
_TARGET_PATTERN = (
    r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?"  # scheme
    r"(?://([^/?#\s]*))?"  # host
    r"([^?#\s]*)"  # path
    r"(?:\?([^#\s]*))?"  # query
    r"\S*"  # fragment
)
# Match the target in an atomic group to prevent backtracking on long malformed requests.
_REQUEST_PATTERN = (
    rf"(?s)^\s*([A-Z]+)\s+(?=\S)((?>{_TARGET_PATTERN}))(?:\s+(HTTP/\d.\d))?\s*\z"
)
_REQUEST_GROUPS = 6

# Covers nearly all lines and accepts a strict subset of what the patterns above accept.
_FAST_PATH_LINE_PATTERN = (
    r'^[\w.:]+ - - \[[^\]]+\] "[A-Z]+ /(?!/)[!#-~]* HTTP/\d\.\d" \d{3} (?:\d{1,18}|-)'
    r' "[^"]*" "[^"]*"(?: "[^"]*")?\z'
)


def is_fast_path_line(line: Column) -> Column:
    """Cheaply check that a line will parse, assuming its first bracketed token is a timestamp."""
    return line.rlike(_FAST_PATH_LINE_PATTERN)


def first_bracket_token(line: Column) -> Column:
    """Extract the text in the first pair of square brackets, or ``''`` if there is none."""
    return regexp_extract(line, _BRACKETED_PATTERN, 1)


def parse_log_timestamp(token: Column) -> Column:
    """Parse a timestamp like ``05/Mar/2025:13:44:45 +0330``, returning null if it is invalid."""
    return when(
        token.rlike(_TIMESTAMP_PATTERN), try_to_timestamp(token, lit(TIMESTAMP_FORMAT))
    )


def match_line(line: Column) -> Column:
    """Extract a log line's capture groups. Store them in a column and use ``line_fields``."""
    return regex_groups(line, _LINE_PATTERN, _LINE_GROUPS)


def line_fields(match: Column) -> dict[str, Column]:
    """Return the ``well_formed`` flag and the raw fields, which are null for malformed lines."""
    well_formed = size(match) == _LINE_GROUPS
    fields = {name: when(well_formed, get(match, i)) for i, name in enumerate(_FIELDS)}
    extra = get(match, len(_FIELDS))
    return {
        "well_formed": well_formed,
        **fields,
        "extra": when(extra != "", substr(extra, lit(2))),
    }


def match_request(request: Column) -> Column:
    """Extract a request's capture groups. Store them in a column and use ``request_fields``."""
    return regex_groups(request, _REQUEST_PATTERN, _REQUEST_GROUPS)


def request_error(match: Column) -> Column:
    """Return a request's parse error (``request_line`` or ``url``), or null if it is valid."""
    host = get(match, 2)
    return when(size(match) != _REQUEST_GROUPS, "request_line").when(
        host.contains("[") | host.contains("]"), "url"
    )


def request_fields(match: Column) -> dict[str, Column]:
    """Return the parsed request fields, which are only valid where ``request_error`` is null."""
    method, target, _, path, query, protocol = (
        get(match, i) for i in range(_REQUEST_GROUPS)
    )
    base_path = when(
        path.contains(";"), regexp_replace(path, r";[^/]*+\z", "")
    ).otherwise(path)
    empty = lit("")
    return {
        "method": method,
        "raw_path": target,
        "path": coalesce(nullif(base_path, empty), lit("/")),
        "query_string": nullif(query, empty),
        "protocol": nullif(protocol, empty),
    }


def parse_byte_count(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer, returning null for anything else, including ``-``."""
    return when(text.rlike(r"^[+-]?\d++\z"), text.try_cast("bigint"))


def null_if_dash(text: Column) -> Column:
    """Convert the dash logged for a missing header to null, preserving headers sent empty."""
    return nullif(text, lit("-"))
