"""Small synthetic inputs for each query, with hand-calculated expected results."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    timestamp_at,
    line,
    format_log_line,
    request,
    session,
)
from trawlwatch.functions.clock import DAY, HOUR

IP, AGENT = "192.0.2.1", "Browser/1"
DAY_8, DAY_9 = (DAY_1 + timedelta(days=n) for n in (7, 8))
FAILED_LOOKUP = "[Errno 1] Unknown host"
# The threshold at which each rule fires, in rule order.
FEATURES_AT_THRESHOLDS = {
    "requests_per_minute": 30.0,
    "unique_paths": 20,
    "unique_path_templates": 20,
    "missing_referer_ratio": 0.8,
    "html_to_asset_ratio": 3.0,
    "status_4xx_ratio": 0.3,
    "mean_inter_request_gap": 2.0,
}


@dataclass(frozen=True)
class Example:
    """Input tables and expected rows, after filtering by ``where`` and dropping ``ignore``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"
    ignore: tuple[str, ...] = ()


EXAMPLES: dict[str, Example] = {}


def worked(build: Callable[[], Example]) -> None:
    """Register an example under the name of its query."""
    EXAMPLES[build.__name__] = build()


def make_session_with_score(score: int, name: str, day=DAY_1, **overrides) -> dict:
    """Build a session that triggers the first ``score`` rules."""
    return session(
        name, day, **{**dict(list(FEATURES_AT_THRESHOLDS.items())[:score]), **overrides}
    )


def make_lookup_row(
    client: str | None, hostname: str | None, alias_list: str | None = "[]"
) -> dict:
    return {"client": client, "hostname": hostname, "alias_list": alias_list}


def make_review(name: str, verdict: str, day=DAY_1, second: int = 0) -> dict:
    return {
        "session_date": day,
        "session_id": name,
        "verdict": verdict,
        "reviewed_at": timestamp_at(second),
    }


def duplicate_request(row: dict) -> list[dict]:
    """Return the request twice with the same event ID to simulate redelivery."""
    return [{**row, "event_id": 9_999}] * 2


def network(first_ip: int, last_ip: int, asn: int) -> dict:
    attributes = {"network_name": f"net{asn}", "network_kind": "hosting"}
    return {"first_ip": first_ip, "last_ip": last_ip, "asn": asn, **attributes}


SIGNATURES = [
    {"pattern": "KiteBot", "kind": "user_agent", "crawler_name": "kite"},
    {"pattern": "kite.example", "kind": "domain", "crawler_name": "kite"},
    {"pattern": "mothbot", "kind": "user_agent", "crawler_name": "moth"},
]
SESSIONS_IN_CONTEXT = {
    "session_archive": [
        make_session_with_score(4, "by agent", src_ip="a", user_agent="x kitebot"),
        make_session_with_score(0, "by host", src_ip="b"),
        make_session_with_score(0, "look-alike", src_ip="c"),
        make_session_with_score(0, "failed lookup", src_ip="d", user_agent=None),
    ],
    "hostname_lookup": [
        make_lookup_row("b", "x-kite.example"),
        make_lookup_row("c", "notkite.example"),
        make_lookup_row("d", "kite.example", FAILED_LOOKUP),
    ],
    "bot_signatures": SIGNATURES,
}
# All but the first line are intentionally malformed. The last takes its date from a bracketed
# field that precedes its timestamp.
MIXED_LINES = [
    line(format_log_line(5, "/p/12")),
    line(format_log_line(size="many")),
    line(format_log_line(size="many"), source_file="web2/a.log"),
    line(format_log_line(DAY, request_line="-")),
    line(""),
    line("[never]", received=9 * DAY),
    line("no brackets"),
    line(format_log_line().replace("- -", "[04/Mar/2025:10:00:00 +0000]")),
]


@worked
def parse_failure_summary():
    expected = [
        (DAY_1, "ValueError", "bytes", 2),
        (DAY_2, "ValueError", "request_line", 1),
    ]
    return Example({"access_log": MIXED_LINES}, expected)


@worked
def quarantine_stats():
    expected = [
        ("ingest", "timestamp_missing", 2, 1, 2 / 8),
        ("ingest", "timestamp_parse_failed", 1, 1, 1 / 8),
        ("parse", "bytes", 2, 2, 2 / 8),
        ("parse", "request_line", 1, 1, 1 / 8),
    ]
    return Example({"access_log": MIXED_LINES}, expected)


@worked
def stream_log_ingest():
    rejected = [
        (2, "failed", "bytes", DAY_1),
        (3, "failed", "bytes", DAY_1),
        (4, "failed", "request_line", DAY_2),
        (5, "undated", "timestamp_missing", None),
        (6, "undated", "timestamp_parse_failed", None),
        (7, "undated", "timestamp_missing", None),
        (8, "other_date", None, DAY_2),
    ]
    parsed = (1, "parsed", None, DAY_1, timestamp_at(5), IP, "/p/{id}", 200)
    return Example(
        {"access_log": MIXED_LINES},
        [parsed, *[(*row, *[None] * 4) for row in rejected]],
    )


@worked
def line_lineage():
    cross_midnight = [
        line(format_log_line(DAY + second, ip="late")) for second in (-1, -61, 1)
    ]
    unscored = [(2, DAY_1, "failed"), (5, None, "undated"), (8, DAY_2, "other_date")]
    verdict = (1, "low", ["high_missing_referer_ratio"])
    expected = [
        (*row, *[None] * 4) for row in (*unscored, (11, DAY_2, "past_midnight"))
    ]
    expected += [
        (line_id, DAY_1, "scored", pos, *verdict) for line_id, pos in [(9, 2), (10, 1)]
    ]
    tables = {"access_log": MIXED_LINES + cross_midnight}
    return Example(
        tables,
        expected,
        "line_id IN (2, 5) OR line_id > 7",
        ("source_file", "session_id"),
    )


@worked
def log_line_fields():
    raw_lines = [' a b\tc [t] "" 999 x "-" "u" "" ', 'a b c [t] "r" 200 1 "" "u"']
    raw_lines.append('a b c [t] "r" 200 1 "-" "an \\"escaped\\" quote"')
    expected = [
        (1, True, "a", "b", "c", "t", "", "999", "x", "-", "u", ""),
        (2, True, "a", "b", "c", "t", "r", "200", "1", "", "u", None),
        (3, False, *[None] * 10),
    ]
    return Example({"access_log": list(map(line, raw_lines))}, expected)


@worked
def session_input_slices():
    requests = [
        request(DAY - 1801),
        *duplicate_request(request(DAY - 1800, user_agent=None)),
    ]
    expected = [
        (DAY_1, DAY_1, 3, 2, timestamp_at(DAY - 1801), timestamp_at(DAY - 1800)),
        (DAY_2, DAY_1, 2, 1, timestamp_at(DAY - 1800), timestamp_at(DAY - 1800)),
        (DAY_2, DAY_2, 1, 1, timestamp_at(2 * DAY - 1), timestamp_at(2 * DAY - 1)),
    ]
    return Example(
        {"request_events": [*requests, request(2 * DAY - 1), request(None)]}, expected
    )


@worked
def clean_hostname_lookup():
    usable = [
        make_lookup_row("a", " b "),
        make_lookup_row("a", "b"),
        make_lookup_row("a", "C"),
    ]
    unusable = [
        make_lookup_row("a", "A", FAILED_LOOKUP),
        make_lookup_row("a", "A", None),
    ]
    unusable += [make_lookup_row("z", " "), make_lookup_row(None, "x")]
    return Example({"hostname_lookup": usable + unusable}, [("a", "C", 3, 2, 2)])


@worked
def timeout_sensitivity():
    expected = [
        (300, 3, 2, 2, 4 / 3, 100.0),
        (900, 2, 1, 3, 2.0, 300.5),
        (1800, 2, 1, 3, 2.0, 300.5),
        (3600, 1, 0, 4, 4.0, 4201.0),
        (7200, 1, 0, 4, 4.0, 4201.0),
    ]
    return Example(
        {"request_events": [request(DAY - 9 + s) for s in (0, 300, 601, 4201)]},
        expected,
    )


@worked
def midnight_session_loss():
    requests = [request(DAY + second) for second in (-1, 1799, 3599, 5400)]
    return Example(
        {"request_events": requests}, [(DAY_1, 1, 0, 0, 0.0), (DAY_2, 3, 2, 1, 2 / 3)]
    )


@worked
def risk_band_distribution():
    sessions = [
        make_session_with_score(score, f"s{score}")
        for score in (0, 1, 2, 3, 4, 7, 7, 7)
    ]
    bands = [("high", 1, 4, 0.5), ("medium", 2, 2, 0.25), ("low", 3, 1, 0.125)]
    expected = [(DAY_1, *band) for band in (*bands, ("benign", 4, 1, 0.125))]
    return Example({"session_archive": sessions}, expected)


@worked
def context_tag_distribution():
    tags = [
        ("known_bot_candidate", 2),
        ("no_context_signal", 1),
        ("unresolved_host", 1),
    ]
    return Example(SESSIONS_IN_CONTEXT, [(DAY_1, *tag) for tag in tags])


@worked
def context_signals_by_band():
    expected = [
        ("high", 1, 1, 100.0, 0, 0.0, 0, 0.0),
        ("benign", 3, 1, 33.33, 1, 33.33, 1, 33.33),
    ]
    return Example(SESSIONS_IN_CONTEXT, expected)


@worked
def top_suspicious_sessions():
    sessions = [make_session_with_score(1, f"low{n}") for n in range(9)] + [
        make_session_with_score(0, "benign", DAY_2)
    ]
    sessions += [
        make_session_with_score(3, "a", requests_per_minute=None),
        make_session_with_score(2, "b"),
        make_session_with_score(2, "b"),
    ]
    ordered_rows = [("b", 30.0, 2), ("b", 30.0, 2), ("a", None, 2)]
    ordered_rows += [(f"low{n}", 30.0, 1) for n in range(7)]
    expected = [(DAY_1, rank, *row) for rank, row in enumerate(ordered_rows, 1)]
    ignored_cols = (
        "src_ip",
        "user_agent",
        "session_start_ts",
        "request_count",
        "risk_band",
    )
    return Example({"session_archive": sessions}, expected, ignore=ignored_cols)


@worked
def benign_vs_high_risk():
    sessions = [
        make_session_with_score(0, "a", requests_per_minute=0.25, unique_paths=None),
        make_session_with_score(0, "b", missing_referer_ratio=-0.5),
        make_session_with_score(3, "medium"),
        make_session_with_score(4, "high", mean_inter_request_gap=None),
    ]
    expected = [
        ("Requests per minute", 1.13, 30.0),
        ("Inter-request gap (sec)", 30.0, None),
        ("Unique paths", 5.0, 20.0),
        ("Missing referer ratio", -0.2, 0.8),
    ]
    return Example({"session_archive": sessions}, expected)


@worked
def suspicious_ip_distribution():
    sessions = [make_session_with_score(1, "low", src_ip="low")]
    for count in (1, 2, 5, 6, 20, 21):
        sessions += [
            make_session_with_score(2, f"s{count}", src_ip=f"ip{count}")
        ] * count
    buckets = [(name, 1, 16.67) for name in ("1", "6-10", "11-20", "20+")]
    return Example({"session_archive": sessions}, [*buckets, ("2-5", 2, 33.33)])


@worked
def endpoint_exposure():
    suspicious = [request(0, path="/p/1"), request(1, path="/p/2", bytes_sent=-5)]
    suspicious.append(request(2, path=None))
    normal = [
        request(n * 60, path=path, src_ip="b")
        for n, path in enumerate(["/p/3", "/home"])
    ]
    expected = [("/p/{id}", 3, 2, 100, 1, 2 / 3), ("/home", 1, 0, 0, 0, 0.0)]
    return Example({"request_events": suspicious + normal}, expected)


@worked
def session_grain_check():
    sessions = [
        *[session("a")] * 3,
        session("b"),
        session("a", DAY_3),
        session("A", DAY_3),
    ]
    expected = [(DAY_1, 4, 2, 2, False, 1, 0), (DAY_3, 2, 2, 0, True, 0, 1)]
    return Example({"session_archive": sessions}, expected)


@worked
def request_quality_audit():
    requests = [
        request(None, src_ip=None, method=None, path=None, status_code=None),
        request(0, status_code=99, path=""),
        *duplicate_request(
            request(0, lag=DAY, method="get", status_code=599, bytes_sent=-1)
        ),
    ]
    expected = [
        (DAY_1, 2, 0, 1, 1, 1, 1, 0, 1, 0, False),
        (DAY_2, 2, 1, 0, 0, 0, 0, 2, 0, 2, True),
    ]
    return Example({"request_events": requests}, expected)


@worked
def feature_range_audit():
    edge_cases = {
        "unique_paths": None,
        "html_to_asset_ratio": None,
        "status_4xx_ratio": 1.5,
    }
    expected = [
        (DAY_1, "unique_paths", 2, 1, 0, 5.0, 5.0, False),
        (DAY_1, "html_to_asset_ratio", 2, 1, 0, 0.5, 0.5, True),
        (DAY_1, "status_4xx_ratio", 2, 0, 1, 0.0, 1.5, False),
    ]
    sessions = [session("a"), session("b", missing_referer_ratio=1.0, **edge_cases)]
    return Example(
        {"session_archive": sessions}, expected, "null_rows + out_of_range_rows > 0"
    )


@worked
def flagged_ip_concentration():
    sessions = [
        make_session_with_score(2, name, src_ip=name[0])
        for name in ("z1", "z2", "b1", "b1", "a1")
    ]
    expected = [
        ("z", 2, 1, 0.5, 1 / 3),
        ("a", 1, 2, 0.75, 2 / 3),
        ("b", 1, 3, 1.0, 1.0),
    ]
    return Example(
        {"session_archive": [*sessions, make_session_with_score(1, "low")]}, expected
    )


@worked
def ip_history_features():
    sessions = [
        *[make_session_with_score(2, "a")] * 2,
        session("b"),
        session("a", DAY_8),
        make_session_with_score(2, "a", DAY_9),
    ]
    expected = [
        (IP, DAY_1, 2, 1, 0, 0, 0, DAY_1, None),
        (IP, DAY_8, 1, 0, 2, 1, 1, DAY_1, 7),
        (IP, DAY_9, 1, 1, 1, 0, 1, DAY_1, 8),
    ]
    return Example({"session_archive": sessions}, expected)


@worked
def repeat_offender_streaks():
    scores = [
        (2, DAY_1),
        (5, DAY_2),
        (3, DAY_2),
        (1, DAY_3),
        (2, DAY_4),
        (2, DAY_8),
        (2, DAY_9),
    ]
    expected = [(IP, DAY_1, DAY_2, 2, 3, 5, False), (IP, DAY_8, DAY_9, 2, 2, 2, True)]
    return Example(
        {
            "session_archive": [
                make_session_with_score(n, f"s{n}", day) for n, day in scores
            ]
        },
        expected,
    )


@worked
def analyst_case_queue():
    sessions = [
        make_session_with_score(2, "yesterday", src_ip="0.0.0.1"),
        make_session_with_score(2, "a", DAY_2, src_ip="0.0.0.1"),
        *[
            make_session_with_score(
                2,
                "b",
                DAY_2,
                src_ip="0.0.0.1",
                session_start_ts=timestamp_at(DAY + 0.5),
            )
        ]
        * 2,
        make_session_with_score(2, "c", DAY_2, src_ip="0", request_count=19),
        make_session_with_score(1, "low", DAY_2, src_ip="0"),
    ]
    listings = [("x", 0.5, None), ("x", 0, timestamp_at(2 * DAY))]
    listings += [("ended", 0, timestamp_at(DAY + 0.5)), ("next", 1, None)]
    tables = {
        "session_archive": sessions,
        "hostname_lookup": [make_lookup_row("0", "h.example")],
        "network_ranges": [network(0, 9, 7)],
        "ip_reputation": [
            {
                "src_ip": "0.0.0.1",
                "feed": feed,
                "listed_at": timestamp_at(DAY + start),
                "expires_at": end,
            }
            for feed, start, end in listings
        ],
    }
    verdict = (2, ["high_requests_per_minute", "high_unique_paths"])
    expected = [
        (
            DAY_2,
            "0.0.0.1",
            1,
            2,
            20,
            "b",
            *verdict,
            None,
            "unresolved_host",
            7,
            "hosting",
            1,
            1,
        ),
        (
            DAY_2,
            "0",
            2,
            1,
            19,
            "c",
            *verdict,
            "h.example",
            "no_context_signal",
            None,
            None,
            0,
            0,
        ),
    ]
    return Example(tables, expected, f"session_date = '{DAY_2}'")


@worked
def blocking_backtest():
    sessions = [
        make_session_with_score(2, "s", day) for day in (DAY_1, DAY_2, DAY_2, DAY_3)
    ]
    sessions.append(session("bystander", DAY_4, src_ip="other"))
    reviews = [make_review("s", "human", DAY_2), make_review("s", "scraper", DAY_3)]
    expected = [
        (2, 1, DAY_1, 0, 0, 0, 0, 0, 0, 0),
        (2, 1, DAY_2, 1, 1, 10, 0, 0, 1, 0),
        (2, 1, DAY_3, 0, 0, 0, 0, 0, 0, 1),
        (2, 1, DAY_4, 1, 0, 0, 0, 0, 0, 0),
        (2, 7, DAY_1, 0, 0, 0, 0, 0, 0, 0),
        (2, 7, DAY_2, 1, 1, 10, 0, 0, 1, 0),
        (2, 7, DAY_3, 1, 1, 10, 1, 0, 0, 0),
        (2, 7, DAY_4, 1, 0, 0, 0, 0, 0, 0),
    ]
    tables = {"session_archive": sessions, "session_reviews": reviews}
    return Example(tables, expected, "min_score = 2")


@worked
def rule_set_comparison():
    bands = {"high_min_score": 1, "medium_min_score": 9, "low_min_score": 9}
    tables = {
        "session_archive": [
            *[make_session_with_score(2, "a")] * 2,
            make_session_with_score(1, "b"),
            session("c", unique_paths=6),
        ],
        "rule_sets": [{"rule_set": "paths", "unique_paths": 6.0, **bands}],
    }
    transitions = [("medium", "high"), ("low", "benign"), ("benign", "high")]
    return Example(tables, [("paths", *transition, 1) for transition in transitions])


@worked
def rule_cooccurrence():
    sessions = [make_session_with_score(score, f"s{score}") for score in (1, 2, 2, 3)]
    expected = [
        ("high_requests_per_minute", "high_unique_paths", 3, 2, 2, 1, 2 / 3),
        ("high_requests_per_minute", "high_unique_path_templates", 3, 1, 1, 0, 1 / 3),
        ("high_unique_paths", "high_unique_path_templates", 2, 1, 1, 0, 0.5),
        ("high_4xx_ratio", "low_mean_inter_request_gap", 0, 0, 0, 0, None),
    ]
    row_filter = "count_both > 0 OR rule_a = 'high_4xx_ratio'"
    return Example({"session_archive": sessions}, expected, row_filter)


@worked
def rule_impact():
    expected = [
        (DAY_1, "high_requests_per_minute", 4, 0.8, 1, 3),
        (DAY_1, "high_unique_paths", 3, 0.6, 0, 2),
        (DAY_1, "high_unique_path_templates", 2, 0.4, 0, 1),
        (DAY_1, "high_missing_referer_ratio", 1, 0.2, 0, 1),
    ]
    sessions = [make_session_with_score(score, f"s{score}") for score in range(5)]
    return Example({"session_archive": sessions}, expected, "fired_sessions > 0")


@worked
def rule_accuracy():
    reviews = [
        make_review("s0", "scraper"),
        make_review("s1", "human"),
        make_review("s2", "human"),
    ]
    reviews += [
        make_review("s2", "scraper"),
        make_review("s3", "unsure", second=1),
        make_review("s3", "crawler"),
    ]
    expected = [(1, 1, 0, 1, 1, 0.5, 0.5), (2, 1, 0, 0, 1, 1.0, 0.5)]
    expected += [(min_score, 0, 0, 0, 2, None, 0.0) for min_score in range(3, 8)]
    sessions = [make_session_with_score(score, f"s{score}") for score in range(4)]
    return Example({"session_archive": sessions, "session_reviews": reviews}, expected)


@worked
def fit_rule_thresholds():
    labels = {9: "scraper", 8: "human", 7: "crawler", 6: "scraper", 5: "human"}
    tables = {
        "session_archive": [
            session(
                f"s{n}",
                unique_paths=n,
                mean_inter_request_gap=None if n == 9 else float(n),
            )
            for n in labels
        ],
        "session_reviews": [make_review(f"s{n}", label) for n, label in labels.items()],
    }
    # For unique_paths, thresholds 9 and 6 tie at 2/3; 9 wins because it fires on fewer sessions.
    expected = [
        ("unique_paths", 9.0, 1, 0, 1, 2 / 3),
        ("mean_inter_request_gap", 6.0, 1, 1, 1, 0.5),
    ]
    return Example(
        tables, expected, "feature IN ('unique_paths', 'mean_inter_request_gap')"
    )


@worked
def feature_drift():
    baseline = [session(f"s{n}", unique_paths=n) for n in (1, 2)]
    recent = [
        session("a", DAY_2, unique_paths=1),
        session("b", DAY_8, unique_paths=None),
    ]
    # Half of the sessions moved from the upper bin to the null bin.
    drift = ("unique_paths", 2, 2, 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001))
    return Example({"session_archive": baseline + recent}, [drift], "psi != 0")


@worked
def hourly_traffic():
    requests = [
        *duplicate_request(request(HOUR - 1, status_code=404, referer="")),
        request(0, src_ip=None, bytes_sent=-1, status_code=500),
        request(2 * HOUR),
    ]
    expected = [
        (timestamp_at(0), 2, 1, 100, 1, 1, 1),
        (timestamp_at(HOUR), *[0] * 6),
        (timestamp_at(2 * HOUR), 1, 1, 100, 0, 0, 1),
    ]
    return Example({"request_events": requests}, expected)


@worked
def traffic_spikes():
    def make_traffic(section: str, baseline_count: int) -> list[dict]:
        earlier = [request(-1, path=section)] * 9 + [
            request(0, path=section)
        ] * baseline_count
        return earlier + [
            request(HOUR + 299, path=f"{section}/x", src_ip=ip) for ip in "ba" * 10
        ]

    spike = ("/rising", timestamp_at(HOUR), 20, 59, 2, "a", 10)
    tables = {
        "request_events": make_traffic("/rising", 59) + make_traffic("/steady", 60)
    }
    return Example(tables, [spike], "ip_count = 2")


@worked
def ingestion_lag():
    lags = [-0.5, *[1] * 16, 7200, 7200.5, DAY]
    requests = [request(0, lag=lag) for lag in lags]
    return Example(
        {"request_events": requests}, [("edge1", DAY_1, 20, 1, 2, 1, 86400.0, 7200.5)]
    )


@worked
def server_silences():
    log_times = {
        "steady": range(0, 3601, 600),
        "dead": [0, 60],
        "late": [900, 1799, 2701, 3599],
    }
    requests = [
        request(s, source_file=f"{name}/a")
        for name in log_times
        for s in log_times[name]
    ]
    expected = [
        ("dead", timestamp_at(60), None, 3540),
        ("late", None, timestamp_at(900), 900),
        ("late", timestamp_at(1799), timestamp_at(2701), 902),
    ]
    return Example({"request_events": requests}, expected)


@worked
def user_agent_rotation():
    agents = ["a", "a", "A", None, "", "b", "a"]
    requests = [request(0, user_agent=agent) for agent in agents]
    requests += [request(DAY, user_agent=agent) for agent in agents[:5]]
    return Example({"request_events": requests}, [(IP, DAY_1, 7, 5, 5, 5 / 6)])


@worked
def subnet_swarms():
    hosts = ["1", "1", "2", "3", "4", "5", "06"]
    requests = [
        request(0, src_ip=f"10.0.0.{n}", user_agent=None, path=f"/{n}") for n in hosts
    ]
    requests += [
        request(HOUR, src_ip=f"10.0.0.{n}", user_agent=None) for n in hosts[2:]
    ]
    return Example(
        {"request_events": requests},
        [("10.0.0.0/24", None, timestamp_at(0), 5, 6, 5, 2)],
    )


@worked
def lookup_coverage():
    tables = {
        "request_events": [request(0, src_ip=ip) for ip in "aabc"],
        "hostname_lookup": [
            make_lookup_row("a", "h"),
            make_lookup_row("a", None),
            make_lookup_row("b", "b", FAILED_LOOKUP),
        ],
    }
    shares = [("resolved", 1, 2, 0.5), ("unusable", 1, 1, 0.25), ("absent", 1, 1, 0.25)]
    return Example(tables, [(DAY_1, *share) for share in shares])


@worked
def crawler_verification():
    agents = {"a": "kitebot mothbot", "b": "KITEBOT", "c": "kitebot", "d": AGENT}
    tables = {
        "request_events": [
            request(0, src_ip=ip, user_agent=name) for ip, name in agents.items()
        ],
        "hostname_lookup": [
            make_lookup_row("a", "c.KITE.example."),
            make_lookup_row("b", "x-kite.example"),
        ],
        "bot_signatures": SIGNATURES,
    }
    expected = [
        ("a", "kite", 1, "c.KITE.example.", "verified"),
        ("a", "moth", 1, "c.KITE.example.", "unverifiable"),
        ("b", "kite", 1, "x-kite.example", "spoofed"),
        ("c", "kite", 1, None, "unresolved"),
    ]
    return Example(tables, expected)


@worked
def network_enrichment():
    addresses = ["0.0.1.0", "0.0.1.0", "0.0.9.0", "::1"]
    tables = {
        "request_events": [request(0, src_ip=ip) for ip in addresses],
        "network_ranges": [
            network(0, 999, 1),
            network(250, 256, 2),
            network(256, 262, 3),
        ],
    }
    unmatched = [("0.0.9.0", 1, 2304, *[None] * 4), ("::1", 1, *[None] * 5)]
    return Example(tables, [("0.0.1.0", 2, 256, 2, 2, "net2", "hosting"), *unmatched])


@worked
def network_risk():
    ip_scores = [("0.0.0.1", 2), ("0.0.0.1", 4), ("0.0.0.2", 1), ("::1", 3)]
    tables = {
        "session_archive": [
            make_session_with_score(score, f"s{score}", src_ip=ip)
            for ip, score in ip_scores
        ]
        * 2,
        "network_ranges": [network(0, 9, 7)],
    }
    expected = [
        (7, "net7", "hosting", 2, 1, 3, 2, 2 / 3),
        (None, None, None, 1, 1, 1, 1, 1.0),
    ]
    return Example(tables, expected)


@worked
def hostname_as_of():
    def make_update(second: float, action: str, hostname: str) -> dict:
        return {
            "resolved_at": timestamp_at(second),
            "action": action,
            **make_lookup_row(IP, hostname),
        }

    tables = {
        "request_events": [request(second) for second in range(4)],
        "hostname_lookup": [make_lookup_row(IP, "first")],
        "hostname_updates": [
            make_update(2.5, "delete", "gone"),
            make_update(1, "upsert", "tied"),
            make_update(1, "upsert", " Second "),
        ],
    }
    states = [(None, "first"), (3, "Second"), (3, "Second"), (1, None)]
    return Example(
        tables, [(n + 1, IP, timestamp_at(n), *state) for n, state in enumerate(states)]
    )


@worked
def reputation_spread():
    tokens = {
        "listed": "sid=t",
        "partner": "a=1&sid=t&sid=u",
        "alone": "sid=u",
        "none": "xsid=t",
    }
    tables = {
        "request_events": [
            request(0, src_ip=ip, query_string=text) for ip, text in tokens.items()
        ],
        "ip_reputation": [
            {"src_ip": "listed", "confidence": value} for value in (80, 10, None)
        ],
    }
    # The shared token's mean score is 0.4 after every iteration.
    expected = [
        ("listed", 1, 0.8, 0.6),
        ("partner", 1, 0.0, 0.2),
        ("alone", 1, 0.0, 0.0),
    ]
    return Example(tables, expected)


@worked
def navigation_surprise():
    visits = [
        (0, "/a/1"),
        (1, "/a/2"),
        (2, "/b"),
        (1803, "/b"),
        (1804, "/a"),
        (9000, "/c"),
    ]
    # With Laplace smoothing over three sections, the transition probabilities are
    # (1 + 1) / (2 + 3) from /a and (1 + 1) / (1 + 3) from /b.
    expected = [
        (IP, AGENT, timestamp_at(0), 2, -math.log(0.4)),
        (IP, AGENT, timestamp_at(1803), 1, -math.log(0.5)),
    ]
    return Example(
        {"request_events": [request(s, path=path) for s, path in visits]}, expected
    )


@worked
def stream_rate_alerts():
    requests = [request(30, status_code=404)] * 27 + duplicate_request(
        request(89, referer="")
    )
    requests += [request(60, lag=7200), request(60, lag=7201), request(90)]
    return Example(
        {"request_events": requests},
        [(IP, timestamp_at(30), timestamp_at(90), 30, 27, 28)],
    )


@worked
def stream_session_verdicts():
    cross_midnight = [request(DAY - 1, status_code=404), request(DAY + 1, path="/b")]
    later_requests = [request(DAY + 1802, referer="x"), request(DAY + 900, lag=7201)]
    expected = [
        (IP, AGENT, timestamp_at(DAY - 1), 2, 60.0, 2, 4, "high"),
        (IP, AGENT, timestamp_at(DAY + 1802), 1, 1.0, 1, 0, "benign"),
    ]
    return Example({"request_events": cross_midnight + later_requests}, expected)


@worked
def settle_stream_verdicts():
    requests = [
        request(9, src_ip=ip, user_agent=None) for ip in ("same", "up", "down", "moved")
    ]
    late_requests = {
        "up": request(10),
        "down": request(99, referer="x"),
        "moved": request(0),
    }
    for ip, row in late_requests.items():
        requests.append(
            {**row, "src_ip": ip, "user_agent": None, "ingested_at": timestamp_at(DAY)}
        )
    expected = [
        ("same", None, timestamp_at(9), DAY_1, 1, "low", 1, "low", "confirmed"),
        ("up", None, timestamp_at(9), DAY_1, 1, "low", 2, "medium", "raised"),
        ("down", None, timestamp_at(9), DAY_1, 1, "low", 2, "benign", "lowered"),
        ("moved", None, timestamp_at(9), DAY_1, 1, "low", None, None, "withdrawn"),
        ("moved", None, timestamp_at(0), DAY_1, None, None, 2, "low", "added"),
    ]
    return Example({"request_events": requests}, expected)
