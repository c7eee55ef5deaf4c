"""Boundary tests for the investigation analytics, with hand-computed expected results."""

from tests.comparison import rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    ORIGIN,
    timestamp_at,
    make_dataframe,
    request,
    session,
)
from trawlwatch import KnownBots
from trawlwatch.analytics import context, evasion, offenders, traffic
from trawlwatch.analytics.navigation import build_navigation_chains
from trawlwatch.analytics.robots import find_robots_violations
from trawlwatch.analytics.session_studies import compute_session_timing_regularity
from trawlwatch.analytics.walks import detect_sequential_id_walks
from trawlwatch.functions.clock import DAY, HOUR
from trawlwatch.operators.scoring import with_risk

IP = "192.0.2.1"


def make_requests_df(spark, requests):
    return make_dataframe(spark, "request_events", list(requests))


def collect_id_walks(spark, steps, **options):
    requests_df = make_requests_df(
        spark, (request(second, path=f"/product/{n}") for second, n in steps)
    )
    walks_df = detect_sequential_id_walks(requests_df, min_length=3, **options)
    return rows(walks_df.select("first_product", "last_product"))


def test_out_of_sequence_product_splits_id_walk_at_any_position(spark):
    product_ids = [90, 1, 2, 3, 70, 4, 5, 6, 80]
    for interval in (1, 100, 300):
        assert collect_id_walks(
            spark, ((n * interval, p) for n, p in enumerate(product_ids))
        ) == [(1, 3), (4, 6)]


def test_id_walks_are_merged_across_slices_of_skewed_key(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    product_ids = [*range(1, 60), 70, 71, *range(80, 83), 90, *range(100, 130)]
    for steps in (
        [(0, product_id) for product_id in product_ids],
        enumerate(product_ids),
    ):
        assert collect_id_walks(spark, steps, max_key_rows=1) == [
            (1, 59),
            (80, 82),
            (100, 129),
        ]
    interrupted_steps = enumerate([90, 1, 2, 3, 70, 4, 5, 6, 80])
    assert collect_id_walks(spark, interrupted_steps, max_key_rows=1) == [
        (1, 3),
        (4, 6),
    ]


def test_id_walk_splits_only_when_gap_exceeds_timeout(spark):
    seconds = [0, 1800, 1801, 3602, 3602, 3603]
    assert collect_id_walks(spark, zip(seconds, range(1, 7))) == [(1, 3), (4, 6)]


def test_peak_request_rate_window_spans_midnight(spark):
    requests_df = make_requests_df(
        spark, map(request, [DAY - 60, DAY - 59, DAY, DAY, DAY + HOUR])
    )
    assert rows(traffic.compute_peak_request_rates(requests_df)) == [
        (IP, DAY_1, 2, 2, timestamp_at(DAY - 59)),
        (IP, DAY_2, 3, 3, timestamp_at(DAY)),
    ]


def test_request_cannot_validate_its_own_referer(spark):
    def make_referred_request(ip, second, path="/b"):
        return request(second, src_ip=ip, path=path, referer=f"{ORIGIN}/a?x")

    requests = [
        make_referred_request("itself", 0, "/a"),
        make_referred_request("each other", 0, "/a"),
        make_referred_request("each other", 0, "/a"),
        request(DAY - 1, src_ip="aging"),
        make_referred_request("aging", DAY + 1799),
        make_referred_request("aging", DAY + 1800),
    ]
    result_df = evasion.detect_forged_referers(
        make_requests_df(spark, requests), ORIGIN
    )
    assert rows(
        result_df.select("src_ip", "internal_referers", "unbacked_referers")
    ) == [
        ("aging", 2, 1),
        ("each other", 2, 0),
        ("itself", 1, 1),
    ]


def test_navigation_chain_links_to_latest_view_of_referer_page(spark):
    def make_click(second, referer_path, path):
        return request(second, path=path, referer=f"{ORIGIN}{referer_path}")

    views = [
        request(0),
        make_click(1, "/a", "/a"),
        make_click(1, "/a", "/b"),
        make_click(1802, "/b", "/c"),
    ]
    assert rows(build_navigation_chains(make_requests_df(spark, views), ORIGIN)) == [
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 2, 1, 2),
        (4, None, 4, 0),
    ]


def test_fixed_interval_requests_have_zero_gap_variation(spark):
    timing_df = compute_session_timing_regularity(
        make_requests_df(spark, map(request, range(0, 7 * 500, 7)))
    )
    assert rows(timing_df) == [
        (IP, "Browser/1", timestamp_at(0), 500, 7.0, 0.0, 7.0, 0.0)
    ]


def test_agent_specific_robots_rules_override_wildcard_rules(spark):
    rules = [
        ("*", "disallow", "/a"),
        ("KITE", "disallow", "/"),
        ("kite", "allow", "/a"),
    ]
    records = [dict(zip(("agent", "directive", "path_prefix"), rule)) for rule in rules]
    requests = [
        request(second, path=path, user_agent=agent)
        for agent in (None, "Kitebot")
        for second, path in enumerate(["/b", "/Robots.txt", "/robots.TXT", "/a", "/b"])
    ]
    result_df = find_robots_violations(
        make_requests_df(spark, requests),
        make_dataframe(spark, "robots_rules", records),
    )
    assert rows(result_df) == [
        (IP, "Kitebot", timestamp_at(1), 2, 1, timestamp_at(4)),
        (IP, None, timestamp_at(1), 2, 1, timestamp_at(3)),
    ]


def test_reputation_listing_interval_includes_start_and_excludes_end(spark):
    listings = [
        {
            "src_ip": IP,
            "feed": "a",
            "confidence": 90,
            "listed_at": timestamp_at(1),
            "expires_at": timestamp_at(3),
        },
        {
            "src_ip": IP,
            "feed": "a",
            "listed_at": timestamp_at(1.5),
            "expires_at": timestamp_at(3.5),
        },
    ]
    requests_df = make_requests_df(spark, map(request, range(5)))
    matches_df = context.find_reputation_matches(
        requests_df, make_dataframe(spark, "ip_reputation", listings)
    )
    assert rows(
        matches_df.select(
            "event_time", "active_reports", "active_feeds", "top_report_id"
        )
    ) == [
        (timestamp_at(1), 1, 1, 1),
        (timestamp_at(2), 2, 1, 1),
        (timestamp_at(3), 1, 1, 2),
    ]


def test_blocklist_candidates_exclude_gateways_and_verified_crawlers(spark):
    high_risk_features = {
        "requests_per_minute": 99.0,
        "unique_paths": 99,
        "missing_referer_ratio": 1.0,
        "status_4xx_ratio": 1.0,
    }
    agents = {
        "crawler": "KiteBot",
        "impostor": "KiteBot",
        "tenant": "mothbot",
        "gateway": None,
    }
    sessions = [
        session(ip, day, src_ip=ip, user_agent=agent, **high_risk_features)
        for ip, agent in agents.items()
        for day in (DAY_1, DAY_2, DAY_3)
    ]
    sessions += [
        session("shopper", src_ip="gateway"),
        session("once", src_ip="once", **high_risk_features),
    ]
    hostnames = {
        "crawler": "a.kite.example",
        "impostor": "a-kite.example",
        "tenant": "vm.kite.example",
    }
    lookup = [
        {"client": ip, "hostname": name, "alias_list": "[]"}
        for ip, name in hostnames.items()
    ]
    candidates_df = offenders.find_blocklist_candidates(
        with_risk(make_dataframe(spark, "session_archive", sessions)),
        make_dataframe(spark, "hostname_lookup", lookup),
        {
            "kite": KnownBots(("kite.example",), ("kitebot",)),
            "moth": KnownBots((), ("mothbot",)),
        },
    )
    assert rows(candidates_df) == [
        (ip, 3, 1.0, 3, 30, DAY_3, hostnames[ip]) for ip in ("impostor", "tenant")
    ]
