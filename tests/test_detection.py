"""Tests for session enrichment, risk scoring and the daily abuse summary."""

import pytest

from tests.comparison import to_records, rows
from tests.rows import DAY_1, DAY_2, make_dataframe, session
from trawlwatch import Config, KnownBots, RiskBands, Thresholds
from trawlwatch.operators.enrich import enrich_sessions
from trawlwatch.operators.scoring import score_sessions, with_risk
from trawlwatch.operators.summaries import daily_abuse_summary
from trawlwatch.sources import inputs

FEATURES_AT_THRESHOLDS = {
    "requests_per_minute": 30.0,
    "unique_paths": 20,
    "unique_path_templates": 20,
    "missing_referer_ratio": 0.8,
    "html_to_asset_ratio": 3.0,
    "status_4xx_ratio": 0.3,
    "mean_inter_request_gap": 2.0,
}
VERDICT_COLUMNS = [
    "session_id",
    "rule_score",
    "risk_band",
    "top_reasons",
    "context_tag",
]


def make_lookup_df(spark, hostnames):
    records = [
        {"client": ip, "hostname": name, "alias_list": "[]"} for ip, name in hostnames
    ]
    return make_dataframe(spark, "hostname_lookup", records)


def test_verdicts_include_reasons_and_context_tag(spark):
    sessions = [
        session(
            "bot",
            user_agent="Mozilla/5.0 (compatible; Googlebot/2.1)",
            **FEATURES_AT_THRESHOLDS,
        ),
        session("mild"),
        session(
            "unmeasured", src_ip="192.0.2.2", **dict.fromkeys(FEATURES_AT_THRESHOLDS)
        ),
    ]
    lookup_df = make_lookup_df(spark, [("192.0.2.2", "host.example")])
    scored_df = score_sessions(
        enrich_sessions(make_dataframe(spark, "session_archive", sessions), lookup_df)
    )
    all_reasons = [
        "high_requests_per_minute",
        "high_unique_paths",
        "high_unique_path_templates",
        "high_missing_referer_ratio",
        "high_html_to_asset_ratio",
        "high_4xx_ratio",
        "low_mean_inter_request_gap",
    ]
    assert rows(scored_df.select(VERDICT_COLUMNS)) == [
        ("bot", 7, "high", all_reasons, "known_bot_candidate"),
        ("mild", 0, "benign", [], "unresolved_host"),
        ("unmeasured", 0, "benign", [], "no_context_signal"),
    ]


def test_thresholds_and_risk_bands_are_configurable(spark):
    config = Config(
        thresholds=Thresholds(requests_per_minute=31, unique_paths=None),
        risk_bands=RiskBands(high_min_score=6),
    )
    scored_df = with_risk(
        make_dataframe(spark, "session_archive", [session(**FEATURES_AT_THRESHOLDS)]),
        config,
    )
    assert rows(scored_df.select("rule_score", "risk_band")) == [(5, "medium")]


def test_bot_domain_matches_hostname_suffix_at_word_boundary(spark):
    expected = {
        "kite.example": True,
        "crawl.KITE.example": True,
        "x-kite.example": True,
        "notkite.example": False,
        "kite.example.": False,
        "kitexexample": False,
        "\N{KELVIN SIGN}ite.example": False,
    }
    sessions_df = make_dataframe(
        spark, "session_archive", [session(src_ip=name) for name in expected]
    )
    lookup_df = make_lookup_df(spark, [(name, f" {name} ") for name in expected] * 2)
    enriched_df = enrich_sessions(
        sessions_df, lookup_df, KnownBots(("kite.example",), ())
    )
    assert rows(enriched_df.select("hostname", "is_known_bot_domain")) == sorted(
        expected.items()
    )
    assert enriched_df.filter("is_known_bot_ua").isEmpty()


def test_daily_summary_ranks_ips_and_skips_benign_days(spark):
    sessions = [session(src_ip=ip, unique_paths=20) for ip in "gfedcbbf"]
    sessions += [
        session(src_ip="f", **FEATURES_AT_THRESHOLDS),
        session(src_ip="a"),
        session(day=DAY_2),
    ]
    (summary,) = to_records(
        daily_abuse_summary(
            with_risk(make_dataframe(spark, "session_archive", sessions))
        )
    )
    assert list(summary.values())[:5] == [DAY_1, 9, 1, 0, 8]
    top_ips = [tuple(entry.values()) for entry in summary["top_flagged_ips"]]
    assert top_ips == [("f", 3), ("b", 2), ("c", 1), ("d", 1), ("e", 1)]
    assert [entry["risk_band"] for entry in summary["risk_band_distribution"]] == [
        "high",
        "low",
    ]


def test_hostname_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        'hostname,other,client,alias_list\n007,x,192.0.2.1,"[""a"", ""b""]"\n'
    )
    assert rows(inputs.read_hostname_csv(spark, str(path))) == [
        ("192.0.2.1", "007", '["a", "b"]')
    ]


def test_rejects_settings_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        inputs.collect_setting_rows(spark.range(inputs.MAX_SETTING_ROWS + 1))
