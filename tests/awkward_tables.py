"""Small input tables that cover the edge cases of every rule.

All data is synthetic, including the deliberately corrupted log lines.
"""

from datetime import timedelta
from random import Random

from tests.rows import (
    DAY_1,
    ORIGIN,
    timestamp_at,
    line,
    format_log_line,
    request,
    session,
)
from trawlwatch.functions.clock import DAY, HOUR

ADDRESSES = [
    *[f"192.0.2.{n}" for n in range(1, 9)],
    *["0.0.0.0", "255.255.255.255", "192.0.2.01", "192.0.2.256", " 192.0.2.1"],
    *["2001:db8::1", "", "é"],
]
AGENTS = [
    None,
    "",
    "=",
    "Browser/1",
    "browser/1",
    "x KITEBOT/2",
    "\u212aitebot",
    "a.b+bot kitebot",
]
PATHS = [
    *[None, "", "/", "//", "/a", "/a/", "/b", "/c", "a/b"],
    *["/a//7/", "/٣", "/7\u2028", "/x/DEADBEEF/1234567a"],
    *["/filter", "/filter/", "/filter/x", "/m/filter/x/y"],
    *["//product/5", "/product/007/x", "/product/1a"],
    *["/robots.txt", "/ROBOTS.txt", "/sitemap.xml"],
    *["/api/x.js", "/API/", "/İmg/x", "/img/x", "/fonts/x"],
    *["/x.JPEG", "/x.js ", "/x.css", "/x.woff2", ".js"],
    *["/private/x", "/private/open/x", "/tie"],
]
REFERERS = [
    *[None, None, "", ORIGIN, f"{ORIGIN}.test/a", "https://shopxexample/a"],
    *[
        f"{ORIGIN}{page}"
        for page in ("/", "/", "/a", "/a?x#y", "/b#?", "/c", "/img/x", "/never")
    ],
]
QUERIES = [None, None, None, "", "sid=", "sid=&sid=t1", "xsid=t1", "SID=t1", "q=sid=t2"]
GAPS = [0, 0, 0, 1, 1, 2, 29, 59, 60, 299, 300, 301, 900, 1799, 1800, 1801, 3600, 7201]
LAGS = [0, 1, 1, 2.5, 30, 3000, 7200, 7200.000001, -0.000001, DAY]
TARGETS = [
    *["/a;p?x", "/a;p/b;q;r#f?g", "?a=1", "/a?", "#", "*"],
    *["//host/p", "//host", "//[::1]/p", "/x|y"],
    *[
        "http://h/p?q",
        "http://h]/p",
        "foo:80/x",
        "1a:b",
        "ssh://h/p;q",
        "/é",
        "/image/12/200x200",
    ],
]
REQUEST_LINES = [
    "",
    "-",
    "get /",
    " GET  /a ",
    "GET /a b",
    "GET / HTTP/1 1",
    "\\x15\\x03",
]
TIMESTAMPS = [
    *[
        "03/mAR/2025:10:00:00 -1800",
        "03/Mar/2025:10:00:00 +1801",
        "03/Mar/2025:10:00:00 +0060",
    ],
    *[
        "29/Feb/2025:10:00:00 +0000",
        "3/Mar/2025:10:00:00 +0000",
        "03/Mar/2025:24:00:00 +0000",
    ],
    *[
        "03/Mar/2025:10:00:60 +0000",
        "03/Mar/2025:10:00:00 +03:30",
        "03/Mar/0000:10:00:00 +0000",
    ],
    *["03/March/2025:10:00:00 +0000", "03/Mar/2025:10:00:00 +0000 "],
    *["٠٣/Mar/2025:10:00:00 +0000", ""],
]
HOSTNAMES = [
    *[
        None,
        "",
        " ",
        "kite.example",
        " Crawl.KITE.example ",
        "x-kite.example",
        "notkite.example",
    ],
    *["a_kite.example", "a.kite.example.", "a.kite.example.."],
    *["a.\N{KELVIN SIGN}ite.example", "ékite.example"],
]
ALIASES = ["[]", "[]", "[]", None, "[Errno 1] Unknown host"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    sessions = _generate_sessions(rng)
    return {
        "access_log": _generate_log_lines(rng),
        "request_events": _generate_requests(rng),
        "session_archive": sessions + rng.sample(sessions, 20),
        "session_reviews": _generate_reviews(rng, sessions),
        **_generate_address_tables(rng),
        **_build_config_tables(),
    }


def _generate_requests(rng: Random) -> list[dict]:
    def make_random_request(second, **overrides):
        fields = {
            "path": rng.choice(PATHS + ["/", "/a", "/b", "/c"] * 6),
            "referer": rng.choice(REFERERS),
            "query_string": rng.choice(QUERIES),
            "method": rng.choice(["GET", "GET", "get", "", None]),
            "status_code": rng.choice([200, 200, 399, 400, 499, 500, 99, 600, None]),
            "bytes_sent": rng.choice([0, 5, -5, 2**40, None]),
            "source_file": rng.choice(["edge1/a/b", "edge1/c", "edge2", "/x"]),
            "lag": rng.choice(LAGS),
        }
        return request(second, **{**fields, **overrides})

    rows = [
        make_random_request(None),
        make_random_request(None, src_ip=None),
        make_random_request(5, src_ip=None),
    ]
    for _ in range(50):
        address = rng.choice(ADDRESSES[:2] * 6 + ADDRESSES)
        visitor = {"src_ip": address, "user_agent": rng.choice(AGENTS)}
        second = rng.choice([1, 2, 4]) * DAY - rng.choice(
            [0, 1, 30, 1800, 1801, 5000, 40000]
        )
        for _ in range(rng.choice([1, 2, 12, 25])):
            rows.append(make_random_request(second, **visitor))
            second += rng.choice(GAPS)
    for minute in (0, 1, 14, 15, 16, 29, 31, 200):
        burst_size = rng.choice([29, 30, 30, 31])
        burst_seconds = [
            DAY - 600 + minute * 60 + rng.choice([0, 29, 30, 59])
            for _ in range(burst_size)
        ]
        for second in burst_seconds:
            rows.append(
                make_random_request(
                    second, src_ip="192.0.2.3", lag=rng.choice([0, 7200])
                )
            )
    second, product_id = DAY - 4000, 1
    for _ in range(250):
        rows.append(
            make_random_request(
                second, src_ip="192.0.2.4", path=f"/m/product/0{product_id}"
            )
        )
        second += rng.choice([0, 0, 1, 2, 5, 10] * 8 + [300, 1800, 1801])
        product_id += rng.choice([1] * 25 + [0, 2, -30])
    for second, ip in enumerate(ADDRESSES * 2, HOUR):
        rows.append(make_random_request(second, src_ip=ip, user_agent=None))
    rows += [
        make_random_request(n * 20, user_agent=rng.choice(AGENTS))
        for n in (*range(30), 3, 3)
    ]
    chained_ips = rng.sample([*ADDRESSES, *[f"198.51.100.{n}" for n in range(20)]], 30)
    for index, ip in enumerate(chained_ips):
        tokens = [f"t{index}", f"t{index + 1}" if index % 13 else f"own{index}"]
        for token in tokens:
            rows.append(
                make_random_request(
                    index, src_ip=ip, query_string=f"a=1&sid={token}&sid=x"
                )
            )
    rng.shuffle(rows)
    rows = [{"event_id": index - 3, **row} for index, row in enumerate(rows)]
    return rows + rng.choices(rows[:60], k=80)


def _generate_log_lines(rng: Random) -> list[dict]:
    valid_line = format_log_line(HOUR)
    valid_ts = valid_line[valid_line.index("[") + 1 : valid_line.index("]")]
    texts = [
        *["", " ", "no clock here", "[] [x"],
        *[f"[warn] {valid_line}", f" \t{valid_line}\x0b ", f"{valid_line} "],
        *[
            valid_line,
            valid_line,
            valid_line + valid_line,
            valid_line[:-4],
            valid_line[:-2] + '"',
            valid_line[:60],
            f"{valid_line} 0.5",
        ],
        *[
            valid_line.replace(old, new, 3)
            for old, new in [(" ", "  "), (" 200", " 20"), ("- ", 'a" ')]
        ],
        *[valid_line.replace(valid_ts, ts) for ts in TIMESTAMPS],
        *[
            valid_line.replace(valid_ts, ts).replace("- -", f"[{valid_ts}]")
            for ts in TIMESTAMPS
        ],
        *[
            format_log_line(size=str(size))
            for size in ("-", "+5", -5, 1.0, "1_0", "x", 2**63 - 1, 2**63)
        ],
        *[format_log_line(target=target) for target in TARGETS],
        *[format_log_line(request_line=text) for text in REQUEST_LINES],
        *[format_log_line(referer="", agent=""), format_log_line(agent='a \\"b\\"')],
    ]
    rows = [line(text) for text in texts]
    for _ in range(40):
        visitor = {
            "ip": rng.choice(ADDRESSES[:8]),
            "agent": rng.choice(["-", "", "KiteBot"]),
        }
        second = rng.choice([1, 2]) * DAY - rng.choice([1, 1800, 1801, 5000, 40000])
        for _ in range(rng.choice([1, 3, 10])):
            target, referer = f"/p{rng.randrange(30)}", rng.choice("-x")
            text = format_log_line(second, target, referer=referer, **visitor)
            is_late = second < DAY and rng.random() < 0.2
            rows.append(
                line(text, second + DAY * is_late, source_file=rng.choice("ab"))
            )
            second += rng.choice(GAPS)
    return [*rows, line(format_log_line(5 * DAY - 60), received=6 * DAY)]


def _generate_sessions(rng: Random) -> list[dict]:
    feature_values = {
        "requests_per_minute": [0.5, 29.99, 30.0, 30.0, 500.0, -1.0],
        "session_duration_sec": [0, 1, 60, 90000, -5],
        "unique_paths": [1, 19, 20, 4000],
        "unique_path_templates": [7],
        "missing_referer_ratio": [0.0, 0.79, 0.8, 1.0, 1.5],
        "html_to_asset_ratio": [0.0, 2.9, 3.0, -2.0, None],
        "status_4xx_ratio": [0.0, 0.0, 0.3, -0.1, 7.0],
        "mean_inter_request_gap": [0.0, 2.0, *[rng.uniform(2, 900) for _ in range(30)]],
    }
    return [
        session(
            f"s{session_number}",
            DAY_1 - timedelta(days=age_days),
            src_ip=rng.choice(ADDRESSES[:1] * 5 + ADDRESSES[:10]),
            user_agent=rng.choice(AGENTS),
            **{
                name: rng.choice([*choices * 4, None])
                for name, choices in feature_values.items()
            },
        )
        for age_days in (1, 2, 3, 5, 7, 8, 9, 10, 17, 30)
        for session_number in rng.sample(range(60), 25)
    ]


def _generate_reviews(rng: Random, sessions: list[dict]) -> list[dict]:
    verdicts = [
        "human",
        "human",
        "crawler",
        "scraper",
        "scraper",
        "unsure",
        "Human",
        None,
    ]
    return [
        {
            "session_date": reviewed_session["session_date"],
            "session_id": reviewed_session["session_id"],
            "reviewed_at": timestamp_at(rng.randrange(3)),
            "verdict": rng.choice(verdicts),
        }
        for reviewed_session in rng.choices([*sessions, session("unknown")], k=300)
    ]


def _generate_address_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_ip():
        return rng.choice([None, *ADDRESSES[:1] * 8, *ADDRESSES[:7], ""])

    def sample_timestamp():
        offset = rng.choice([0, 1, 30, 1800, 1801, 3600, 5000, DAY])
        offset += rng.choice([0, 0, 0.5, -0.5])
        return timestamp_at(rng.choice([1, 2, 4]) * DAY - offset)

    def make_lookup_row():
        return {
            "client": sample_ip(),
            "hostname": rng.choice(HOSTNAMES),
            "alias_list": rng.choice(ALIASES),
        }

    updates = [
        {
            "update_id": update_id,
            "resolved_at": sample_timestamp(),
            "action": rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT"]),
            **make_lookup_row(),
        }
        for update_id in range(50)
    ]
    reputation_rows = [
        {
            "src_ip": sample_ip(),
            "feed": rng.choice("abcA"),
            "category": rng.choice(["scan", "spam", None]),
            "confidence": rng.choice([1, 50, 50, 100, None]),
            "listed_at": sample_timestamp(),
            "expires_at": rng.choice(
                [sample_timestamp(), sample_timestamp(), sample_timestamp(), None]
            ),
        }
        for _ in range(90)
    ]
    base_ip = int.from_bytes(bytes([192, 0, 2, 0]))
    range_offsets = [(0, 255), (2, 3), (3, 4), (6, 5), (7, 7), (7, 7), (-99, 1)]
    ip_ranges = [
        (-5, 0),
        (1, 2**33),
        *[(base_ip + first, base_ip + last) for first, last in range_offsets],
    ]
    return {
        "hostname_lookup": [make_lookup_row() for _ in range(25)],
        "hostname_updates": updates + updates[:5],
        "ip_reputation": reputation_rows,
        "network_ranges": [
            {
                "first_ip": first,
                "last_ip": last,
                "asn": asn,
                "network_name": f"net{asn}",
            }
            for asn, (first, last) in enumerate(ip_ranges)
        ],
    }


def _build_config_tables() -> dict[str, list[dict]]:
    signatures = [
        ("KiteBot", "user_agent", "kite"),
        ("kitebot/2", "user_agent", "kite"),
        ("kitebot/2", "user_agent", "kite"),
        ("Kite.example", "domain", "kite"),
        ("a.b+bot", "user_agent", "no'domain"),
        ("other.example", "domain", "no agent"),
    ]
    rules = [
        ("*", "disallow", "/private"),
        ("*", "allow", "/private/open"),
        ("*", "disallow", "/tie"),
        ("*", "allow", "/tie"),
        ("*", "disallow", "/a"),
        ("KiteBot", "disallow", "/"),
        ("A.B+", "allow", "/b"),
        ("browser", "disallow", ""),
    ]
    thresholds = {"high_min_score": 4, "medium_min_score": 2, "low_min_score": 1}
    return {
        "bot_signatures": [
            dict(zip(("pattern", "kind", "crawler_name"), row)) for row in signatures
        ],
        "robots_rules": [
            dict(zip(("agent", "directive", "path_prefix"), row)) for row in rules
        ],
        "rule_sets": [
            {"rule_set": "all off", **thresholds},
            {
                "rule_set": 'odd "bands"',
                **thresholds,
                "high_min_score": 1,
                "unique_paths": 19.5,
            },
            {
                "rule_set": "gaps",
                **thresholds,
                "low_min_score": 0,
                "mean_inter_request_gap": 100.0,
            },
        ],
    }
