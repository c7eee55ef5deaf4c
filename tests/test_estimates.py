"""Tests that sketch estimates match exact results within their error bounds."""

from collections import defaultdict
from pathlib import Path

import pytest

from tests.comparison import rows, run_sql
from tests.rows import DAY_1, DAY_2, make_dataframe, session
from trawlwatch.analytics import newcomers, sketches
from trawlwatch.operators.scoring import with_risk
from trawlwatch.queries import estimates
from trawlwatch.queries.definitions import build_sql_definition


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, sample_data, awkward_data, empty_data) -> str:
    data_dirs = {
        "sample": sample_data / "sf0.1",
        "awkward": awkward_data,
        "empty": empty_data,
    }
    return str(data_dirs[request.param])


def query_exact_results(tables, definition_name, statement):
    return rows(
        run_sql(tables, f"FROM ({build_sql_definition(definition_name)}) {statement}")
    )


def is_close(approx_counts, exact_counts) -> bool:
    pairs = zip(approx_counts, exact_counts, strict=True)
    return all(
        abs(estimate - count) <= max(2, 0.05 * count) for estimate, count in pairs
    )


def test_daily_uniques(spark, tables):
    expected = query_exact_results(
        tables,
        "attributable_requests",
        """SELECT coalesce(event_date::TEXT, 'all'), count(*), count(DISTINCT src_ip),
        count(DISTINCT (src_ip, user_agent)), count(DISTINCT path)
        GROUP BY ROLLUP (event_date) HAVING count(*) > 0""",
    )
    actual = rows(estimates.approx_daily_uniques(spark, tables))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_close(row[2:], expected_row[2:])
        for row, expected_row in zip(actual, expected)
    )


def test_estimated_uniques_ignore_duplicates_and_row_order(spark):
    requests_df = spark.range(60_000, numPartitions=1).selectExpr(
        "timestamp_seconds(0) AS event_time",
        "string(id % 9000) AS src_ip",
        "'' AS user_agent",
        "string(id) AS path",
    )
    baseline, with_duplicates = (
        rows(sketches.estimate_daily_uniques(input_df).drop("request_count"))
        for input_df in (requests_df, requests_df.union(requests_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_rolling_flagged_ips(spark, tables):
    sessions = query_exact_results(
        tables, "rated_sessions", "SELECT session_date, src_ip, rule_score >= 2"
    )
    actual = rows(estimates.approx_rolling_flagged_ips(spark, tables))
    assert [row[0] for row in actual] == sorted({day for day, _, _ in sessions})
    for window_end, *approx_counts in actual:
        ip_ages = [
            ((window_end - day).days, ip)
            for day, ip, is_flagged in sessions
            if is_flagged
        ]
        exact_counts = [
            len({ip for age, ip in ip_ages if 0 <= age < window_days})
            for window_days in (1, 7, 9999)
        ]
        assert is_close(approx_counts, exact_counts)


def test_overwriting_sketch_partition_preserves_other_dates(spark, warehouse):
    def store_sketches(sessions, dates):
        scored_df = with_risk(make_dataframe(spark, "session_archive", sessions))
        sketches.store_flagged_ip_sketches(warehouse, scored_df, dates)

    flagged_features = {"unique_paths": 20, "unique_path_templates": 20}
    store_sketches(
        [
            session(day=DAY_1, src_ip="", **flagged_features),
            session(day=DAY_2, **flagged_features),
        ],
        None,
    )
    store_sketches([session(day=DAY_2)], DAY_2)
    assert rows(sketches.estimate_rolling_flagged_ips(warehouse)) == [
        (DAY_1, 1, 1, 1),
        (DAY_2, 0, 1, 1),
    ]


def test_feature_quantiles(spark, tables):
    groups = defaultdict(list)
    feature_rows = query_exact_results(
        tables, "feature_values", "SELECT session_date, feature, value"
    )
    for day, feature, value in feature_rows:
        groups[day, feature] += [] if value is None else [value]
    actual = rows(estimates.approx_feature_quantiles(spark, tables))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for day, feature, count, *quantiles in actual:
        values = groups[day, feature]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in (values or [None])
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count - 1
            )


def test_heavy_hitters(spark, tables):
    exact_counts = query_exact_results(
        tables,
        "utc_requests",
        """UNPIVOT (value FOR dimension IN (src_ip, user_agent, path))
        SELECT dimension, value, count(*), (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT
        GROUP BY dimension, value""",
    )
    actual = {
        row[:2]: row[2:] for row in rows(estimates.approx_heavy_hitters(spark, tables))
    }
    for dimension, value, count, total in exact_counts:
        if reported := actual.pop((dimension, value), None):
            assert count >= 0.004 * total
            assert abs(reported[0] - count) <= 0.001 * total and reported[1] == total
        else:
            assert count < 0.005 * total
    assert not actual


def test_new_ips(spark, tables):
    expected = query_exact_results(
        tables,
        "distinct_requests",
        """ANTI JOIN session_archive USING (src_ip)
        SELECT src_ip, min(event_time), count(*) GROUP BY ALL""",
    )
    actual = rows(estimates.approx_new_ips(spark, tables))
    assert set(actual) <= set(expected)
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)


def test_bloom_filter_is_smaller_than_ip_list(spark, tmp_path):
    octets = ", ".join(f"string(pmod(hash(id, {n}), 256))" for n in range(4))
    history_df = spark.range(100_000).selectExpr(f"concat_ws('.', {octets}) AS src_ip")
    history_df.write.parquet(str(tmp_path / "list"))
    newcomers.write_address_bloom_filter(history_df, str(tmp_path / "filter"))

    def get_size_bytes(dir_name):
        return sum(
            file.stat().st_size for file in Path(tmp_path, dir_name).glob("*.parquet")
        )

    assert get_size_bytes("filter") < get_size_bytes("list") / 2
