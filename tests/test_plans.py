"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from tests.rows import make_dataframe, request
from trawlwatch.functions.clock import DAY
from trawlwatch.operators.features import session_features
from trawlwatch.operators.ingest import dated_lines, undated_lines, with_line_date
from trawlwatch.operators.parse import normalize_requests, parsed_events
from trawlwatch.operators.sessions import sessionize_daily
from trawlwatch.operators.summaries import daily_abuse_summary
from trawlwatch.plans import stages
from trawlwatch.plans.compaction import COMPACTED_LAYERS
from trawlwatch.queries import estimates, reports, shared, traffic
from trawlwatch.sources import layers


@pytest.fixture
def tables(awkward_data, set_conf) -> str:
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return str(awkward_data)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_parsing_matches_regex_once_without_python_udfs_or_shuffle(
    spark, tables, plan_of
):
    plan = plan_of(parsed_events(dated_lines(shared.read_access_log(spark, tables))))
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }
    assert plan.count("regexp_replace(raw_line") == 1


def test_sessionization_shuffles_requests_once_for_join_and_ordering(
    spark, tables, plan_of
):
    operators = extract_operators(
        plan_of(sessionize_daily(shared.requests(spark, tables)))
    )
    assert operators.count("Exchange") == operators.count("Scan") == 2
    assert operators.count("Window") == 1


def test_sessionization_sorts_requests_and_slices_once_each(spark, tables, plan_of):
    operators = extract_operators(
        plan_of(sessionize_daily(shared.requests(spark, tables)))
    )
    assert operators.count("Sort") == 2


@pytest.mark.parametrize("split", [dated_lines, undated_lines])
def test_line_date_is_extracted_once(spark, tables, plan_of, split):
    plan = plan_of(split(with_line_date(shared.read_access_log(spark, tables))))
    assert extract_operators(plan).count("Generate") == 1


def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, tables, plan_of
):
    summary_df = daily_abuse_summary(shared.score_session_archive(spark, tables))
    for ranked_df in (summary_df, reports.top_suspicious_sessions(spark, tables)):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(ranked_df))


def test_query_uses_column_pruning_and_predicate_pushdown(spark, tables, plan_of):
    plan = plan_of(traffic.peak_request_rates(spark, tables))
    assert (
        "ReadSchema: struct<event_id:bigint,event_time:timestamp,src_ip:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(src_ip)]" in plan


def test_features_scan_once_unless_a_session_is_large(finished_run, plan_of):
    sessionized_df = finished_run.read(layers.SESSIONIZED_EVENTS)
    operators = extract_operators(plan_of(session_features(sessionized_df)))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert (
        extract_operators(
            plan_of(session_features(sessionized_df, max_gathered=0))
        ).count("Scan")
        == 2
    )


def test_file_count_depends_on_date_partition_size_not_task_count(
    spark, warehouse, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows_per_day = [1_600, 100, 100]
    requests = [
        request(day * DAY, src_ip=str(n))
        for day in range(3)
        for n in range(rows_per_day[day])
    ]
    normalized_df = normalize_requests(
        make_dataframe(spark, "request_events", requests)
    )
    warehouse = warehouse.with_external(layers.NORMALIZED_EVENTS, normalized_df)

    def count_files_per_date(layer) -> list[int]:
        days = warehouse.stored_dates(layer)
        return [len(warehouse.read(layer, day).inputFiles()) for day in days]

    stages.sessionize(warehouse)
    stages.compute_features(warehouse)
    stages.enrich(warehouse, make_dataframe(spark, "hostname_lookup", []))
    stages.score(warehouse)
    assert [count_files_per_date(layer) for layer in COMPACTED_LAYERS] == [
        [1, 1, 1]
    ] * 4
    set_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "80k"})
    stages.sessionize(warehouse)
    assert count_files_per_date(layers.SESSIONIZED_EVENTS) == [4, 1, 1]


def test_new_ips_query_does_not_join_requests_to_bloom_filter(spark, tables, plan_of):
    plan = plan_of(estimates.approx_new_ips(spark, tables))
    assert "LeftSemi" in plan and "word_0" not in plan
