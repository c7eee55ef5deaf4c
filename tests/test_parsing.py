"""Tests for parsing raw log lines into typed requests. The malformed lines are synthetic."""

import hashlib
from random import Random
from urllib.parse import urlparse

from pyspark.sql.functions import col

from tests.comparison import to_records, rows
from tests.rows import (
    DAY_1,
    timestamp_at,
    make_dataframe,
    line,
    format_log_line,
    request,
)
from trawlwatch.functions.log_format import is_fast_path_line
from trawlwatch.operators import parse
from trawlwatch.operators.ingest import dated_lines, undated_lines


def make_access_log_df(spark, raw_lines):
    return make_dataframe(
        spark, "access_log", [line(raw_line) for raw_line in raw_lines]
    )


def test_parses_valid_line_into_typed_request(spark):
    raw_line = " " + format_log_line(
        86399, "/image/512/side/90x90?v=2", referer="https://shop.example/m"
    )
    (event,) = to_records(
        parse.parsed_events(dated_lines(make_access_log_df(spark, [raw_line])))
    )
    assert event.pop("ingested_at") is not None
    assert event == {
        "line_id": 1,
        "event_time": timestamp_at(86399),
        "event_date": DAY_1,
        "src_ip": "192.0.2.1",
        "method": "GET",
        "raw_path": "/image/512/side/90x90?v=2",
        "path": "/image/512/side/90x90",
        "path_template": "/image/{id}/side/90x90",
        "query_string": "v=2",
        "protocol": "HTTP/1.1",
        "status_code": 200,
        "bytes_sent": 100,
        "referer": "https://shop.example/m",
        "user_agent": "Browser/1",
        "is_asset": True,
        "asset_type": "image",
        "is_robots_request": False,
        "source_file": "web1/a.log",
        "line_hash": hashlib.sha256(raw_line.encode()).hexdigest(),
    }


def test_parses_dash_as_null_and_preserves_empty_strings(spark):
    raw_lines = [
        format_log_line(size="-", referer="-", agent="-"),
        format_log_line(size="0", referer="", agent=""),
    ]
    events_df = parse.parsed_events(dated_lines(make_access_log_df(spark, raw_lines)))
    assert rows(events_df.select("line_id", "bytes_sent", "referer", "user_agent")) == [
        (1, None, None, None),
        (2, 0, "", ""),
    ]


def test_parse_failure_reports_first_failed_check(spark):
    raw_lines = [
        format_log_line()[:55],
        format_log_line(size="x")
        .replace("- -", "[03/Mar/2025:10:00:00 +0000]")
        .replace("+0330", "soon"),
        format_log_line(request_line="\\x16\\x03", size="x"),
        format_log_line(target="//[::1]/a", size="x"),
        format_log_line(size="x"),
    ]
    failures_df = parse.parse_failures(
        dated_lines(make_access_log_df(spark, raw_lines))
    )
    error_codes = ["line_pattern", "timestamp", "request_line", "url", "bytes"]
    assert rows(failures_df.select("line_id", "error_type", "error_code")) == [
        (line_id, "ValueError", code) for line_id, code in enumerate(error_codes, 1)
    ]
    assert (
        failures_df.filter("line_id = 3").first().error_message
        == "Invalid request line: \\x16\\x03"
    )


def test_fuzzed_lines_are_routed_to_exactly_one_output(spark):
    rng, valid_line = Random(1), format_log_line(target="/a/b;c?d#e")
    raw_lines = []
    for _ in range(3000):
        offset = rng.randrange(len(valid_line))
        inserted = rng.choice([*'"[]/ \t-9aé', ""])
        raw_lines.append(
            valid_line[:offset] + inserted + valid_line[offset + rng.randrange(2) :]
        )
    lines_df = make_access_log_df(spark, raw_lines)
    dated_df = dated_lines(lines_df)
    output_dfs = [
        undated_lines(lines_df),
        parse.parse_failures(dated_df),
        parse.parsed_events(dated_df),
    ]
    ids_per_output = [rows(output_df.select("line_id")) for output_df in output_dfs]
    assert all(len(line_ids) > 300 for line_ids in ids_per_output)
    assert sorted(sum(ids_per_output, [])) == rows(lines_df.select("line_id"))
    fast_path_df = parse.validate_lines(
        dated_df.filter(is_fast_path_line(col("raw_line")))
    )
    assert rows(fast_path_df.select("outcome").distinct()) == [("parsed",)]


def test_parses_long_lines_without_truncation(spark):
    long_text = "x/" * 100_000
    malformed_line = format_log_line(request_line=f"GET /{long_text}?{long_text} a b")
    raw_lines = [
        format_log_line(target=f"/{long_text}z", agent=long_text),
        malformed_line,
    ]
    dated_df = dated_lines(make_access_log_df(spark, raw_lines))
    assert rows(parse.parsed_events(dated_df).select("path", "user_agent")) == [
        (f"/{long_text}z", long_text)
    ]
    assert rows(parse.parse_failures(dated_df).select("error_code")) == [
        ("request_line",)
    ]


def test_request_target_parsing_matches_urlparse(spark):
    rng = Random(2)
    prefixes = ["/", "//", "http://", "https://h", "?", "#", ";"]
    suffixes = ["".join(rng.choices("ab/;?#|%=", k=6)) for _ in range(500)]
    targets = [rng.choice(prefixes) + suffix for suffix in suffixes]
    fields_df = parse.extract_request_fields(
        make_access_log_df(
            spark, [format_log_line(target=target) for target in targets]
        )
    )
    assert rows(fields_df.select("line_id", "path", "query_string")) == [
        (line_id, parts.path or "/", parts.query or None)
        for line_id, parts in enumerate(map(urlparse, targets), 1)
    ]


def test_assigns_path_template_and_asset_type(spark):
    expected = [
        ("", "/", "html", False),
        ("/a//007/DeadBeef/deadbee/", "/a//{id}/{id}/deadbee", "html", False),
        ("/filter/", "/filter", "html", False),
        ("/m/filter/b1,p2", "/m/filter/{filter_expr}", "html", False),
        ("/product/12/photo.PNG", "/product/{product_detail}", "image", True),
        ("/Product/12", "/Product/{id}", "html", False),
        ("/Robots.TXT", "/Robots.TXT", "special", False),
        ("/api/app.js", "/api/app.js", "api", False),
        ("/static/app.js", "/static/app.js", "asset", True),
        ("/app.js", "/app.js", "js", True),
        ("/app.css", "/app.css", "css", True),
        ("/f.woff2", "/f.woff2", "font", True),
        (None, None, None, None),
    ]
    requests_df = make_dataframe(
        spark, "request_events", [request(0, path=row[0]) for row in expected]
    )
    classified_df = parse.with_path_classes(requests_df).sort("event_id")
    actual = classified_df.select(
        "path", "path_template", "asset_type", "is_asset"
    ).collect()
    assert actual == expected
