"""Tests for sessionization, session features and daily sampling."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from tests.comparison import assert_same_rows, to_records, rows
from tests.rows import DAY_1, DAY_2, timestamp_at, make_dataframe, request
from trawlwatch.functions.clock import DAY, HOUR
from trawlwatch.operators.features import session_features
from trawlwatch.operators.parse import with_path_classes
from trawlwatch.operators.sampling import first_requests_of_day
from trawlwatch.operators.sessions import sessionize_continuous, sessionize_daily
from trawlwatch.sources.inputs import read_table

SESSION_POSITION_COLUMNS = [
    "event_id",
    "session_sequence",
    "event_order_in_session",
    "gap_from_prev_request_sec",
]


def make_requests_at(spark, *seconds):
    return make_dataframe(
        spark, "request_events", [request(second) for second in seconds]
    )


def collect_session_features(spark, *requests):
    classified = with_path_classes(
        make_dataframe(spark, "request_events", list(requests))
    )
    return to_records(
        session_features(sessionize_daily(classified)).sort("session_start_ts")
    )


def test_new_session_starts_only_when_gap_exceeds_timeout(spark):
    sessionized = sessionize_daily(
        make_requests_at(spark, HOUR, HOUR + 1800, HOUR + 3601)
    )
    assert rows(sessionized.select(*SESSION_POSITION_COLUMNS, "is_new_session")) == [
        (1, 1, 1, None, 1),
        (2, 1, 2, 1800, 0),
        (3, 2, 1, 1801, 1),
    ]


def test_session_id_distinguishes_null_from_empty_user_agent(spark):
    requests = make_dataframe(
        spark,
        "request_events",
        [request(0, user_agent=agent) for agent in (None, "", "x")],
    )
    assert rows(sessionize_daily(requests).select("event_id", "session_id")) == [
        (event_id, hashlib.sha256(hash_input).hexdigest())
        for event_id, hash_input in enumerate(
            [b"192.0.2.1||1", b"192.0.2.1||||1", b"192.0.2.1||x||1"], 1
        )
    ]


def test_cross_midnight_events_are_dropped_by_daily_and_kept_by_continuous_sessionization(
    spark,
):
    requests = make_requests_at(spark, DAY - 1800, DAY, DAY + 5000)
    assert rows(
        sessionize_daily(requests).select(*SESSION_POSITION_COLUMNS, "session_date")
    ) == [
        (1, 1, 1, None, DAY_1),
        (3, 2, 1, 5000, DAY_2),
    ]
    assert rows(sessionize_continuous(requests).select("event_id", "session_date")) == [
        (1, DAY_1),
        (2, DAY_1),
        (3, DAY_2),
    ]


@pytest.mark.parametrize("timeout", [1, 7, 301, 5000])
def test_sessionize_daily_matches_reference_implementation(spark, timeout):
    rng = Random(timeout)
    offsets = [rng.randint(-9 * timeout, 9 * timeout) for _ in range(150)]
    events = [
        (rng.choice("abc"), rng.choice([1, 2]) * DAY + offset) for offset in offsets
    ]
    expected = []
    for day_start in (0, DAY, 2 * DAY):
        sessions_by_ip = defaultdict(list)
        for second, event_id, ip in sorted(
            (s, n, ip) for n, (ip, s) in enumerate(events, 1)
        ):
            if not day_start - timeout <= second < day_start + DAY:
                continue
            sessions = sessions_by_ip[ip]
            gap = second - sessions[-1][-1] if sessions else None
            if gap is None or gap > timeout:
                sessions.append([])
            sessions[-1].append(second)
            if sessions[-1][0] >= day_start:
                expected.append((event_id, len(sessions), len(sessions[-1]), gap))
    requests = make_dataframe(
        spark, "request_events", [request(second, src_ip=ip) for ip, second in events]
    )
    assert rows(
        sessionize_daily(requests, timeout).select(SESSION_POSITION_COLUMNS)
    ) == sorted(expected)


def test_range_partitioning_skewed_slices_preserves_results(spark, awkward_data):
    requests = read_table(spark, str(awkward_data), "request_events")
    skewed = requests.unionByName(
        make_dataframe(spark, "request_events", [request(30, event_id=-9)] * 600)
    )
    assert_same_rows(
        sessionize_daily(skewed, max_slice_rows=3), sessionize_daily(skewed)
    )


def test_features_for_multi_request_session(spark):
    (features,) = collect_session_features(
        spark,
        request(HOUR, path="/a"),
        request(
            HOUR + 300, path="/b", status_code=404, referer="https://shop.example/a"
        ),
        request(HOUR + 600, path="/img/7"),
    )
    assert list(features.items())[4:] == [
        ("session_start_ts", timestamp_at(HOUR)),
        ("request_count", 3),
        ("requests_per_minute", 0.3),
        ("session_duration_sec", 600),
        ("unique_paths", 3),
        ("unique_path_templates", 3),
        ("missing_referer_ratio", 2 / 3),
        ("html_to_asset_ratio", 2.0),
        ("status_4xx_ratio", 1 / 3),
        ("mean_inter_request_gap", 300.0),
    ]


def test_features_for_single_request_sessions(spark):
    request_with_nulls = request(0, path=None, status_code=None)
    later_request = request(5000, referer="")
    first, second = collect_session_features(spark, request_with_nulls, later_request)
    assert first["requests_per_minute"] == 1
    assert first["unique_paths"] == first["status_4xx_ratio"] == 0
    assert (first["html_to_asset_ratio"], first["mean_inter_request_gap"]) == (
        None,
        None,
    )
    assert (second["missing_referer_ratio"], second["mean_inter_request_gap"]) == (
        0,
        5000,
    )


def test_boundary_gap_can_be_excluded_from_mean_gap(spark):
    sessionized = sessionize_daily(
        with_path_classes(make_requests_at(spark, 0, 5000, 5002))
    )
    for exclude, mean_gap in ((False, 2501), (True, 2)):
        features = session_features(sessionized, exclude_boundary_gap=exclude)
        assert rows(features.select("mean_inter_request_gap")) == [(mean_gap,), (None,)]


def test_large_session_features_match_without_collecting_paths(spark, awkward_data):
    requests = read_table(spark, str(awkward_data), "request_events")
    sessionized = sessionize_daily(with_path_classes(requests))
    assert_same_rows(
        session_features(sessionized, max_gathered=3), session_features(sessionized)
    )


def test_daily_sample_takes_earliest_requests_and_breaks_ties_by_event_id(spark):
    requests = make_requests_at(spark, 900, 50, 50, 3, 50, None, DAY + 1)
    sample = first_requests_of_day(requests, rows_per_day=3)
    assert rows(sample.select("event_date", "sample_rank", "event_id")) == [
        (DAY_1, 1, 4),
        (DAY_1, 2, 2),
        (DAY_1, 3, 3),
        (DAY_2, 1, 7),
    ]
