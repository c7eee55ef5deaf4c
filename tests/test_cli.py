"""Tests for CLI commands that operate on a completed pipeline run."""

import shlex
import shutil

import pytest

from tests.comparison import rows
from tests.rows import DAY_1, DAY_2, DAY_3, timestamp_at, write_tables
from trawlwatch import cli
from trawlwatch.cli.commands import REPORTS, STAGES
from trawlwatch.functions.clock import DAY, HOUR
from trawlwatch.models.catalogue import MODELS
from trawlwatch.sources.layers import (
    DAILY_ABUSE_SUMMARY,
    PARSE_FAILURE_SUMMARY,
    SUSPICIOUS_SESSIONS,
)


def command(warehouse, command_line: str) -> int:
    return cli.main(
        [*shlex.split(command_line), "--warehouse", warehouse.root], warehouse.spark
    )


def test_inspect_shows_only_requested_date(finished_run, capsys):
    assert command(finished_run, f"inspect --process-date {DAY_2}") == 0
    report = capsys.readouterr().out
    assert (
        "192.0.2.2" in report
        and "timestamp_missing" in report
        and str(DAY_3) not in report
    )


def test_layers_are_queryable_with_sql(finished_run, capsys):
    command(
        finished_run, """sql "SELECT 'days=' || count(*) FROM daily_abuse_summary" """
    )
    assert "days=2" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_session_scores(finished_run, capsys, name):
    assert command(finished_run, f"report {name}") == 0
    assert "|" in capsys.readouterr().out


def test_trace_writes_session_requests_for_process_date(spark, finished_run, tmp_path):
    session_id = finished_run.read(SUSPICIOUS_SESSIONS, DAY_3).first().session_id
    options = f"--process-date {DAY_3} --session-id {session_id}"
    command(finished_run, f"trace {options} --output {tmp_path}/trace")
    trace_df = spark.read.parquet(f"{tmp_path}/trace")
    assert rows(trace_df.select("event_time", "path_template")) == [
        (timestamp_at(2 * DAY + HOUR), "/a")
    ]


def test_running_stages_individually_matches_full_run(
    finished_run, warehouse, empty_data
):
    shutil.copytree(f"{finished_run.root}/raw_logs", f"{warehouse.root}/raw_logs")
    options = f"--process-date {DAY_1} --hostnames {empty_data}/hostname_lookup.parquet"
    for stage in STAGES:
        assert command(warehouse, f"stage {stage} {options}") == 0
    for layer in (PARSE_FAILURE_SUMMARY, SUSPICIOUS_SESSIONS, DAILY_ABUSE_SUMMARY):
        assert (
            rows(warehouse.read(layer)) == rows(finished_run.read(layer, DAY_1)) != []
        )


def test_single_stage_applies_config_override(copied_run, tmp_path):
    config_path = tmp_path / "lenient.toml"
    config_path.write_text('[thresholds]\nmissing_referer_ratio = "off"')
    assert (
        command(
            copied_run, f"stage score --config {config_path} --process-date {DAY_1}"
        )
        == 0
    )
    flagged_df = copied_run.read(SUSPICIOUS_SESSIONS).filter("risk_band != 'benign'")
    assert rows(flagged_df.select("session_date").distinct()) == [(DAY_2,)]


def test_failed_date_returns_nonzero_exit_code(warehouse, empty_data, caplog):
    lookup_path = empty_data / "hostname_lookup.parquet"
    assert (
        command(warehouse, f"run --hostnames {lookup_path} --process-date {DAY_1}") == 1
    )
    assert f"{DAY_1}: no raw log lines" in caplog.text


@pytest.mark.parametrize("name", MODELS)
def test_model_trained_on_earlier_dates_scores_later_date(
    spark, finished_run, tmp_path, name
):
    reviewed_session = finished_run.read(SUSPICIOUS_SESSIONS, DAY_1).first().asDict()
    write_tables(tmp_path, session_reviews=[{**reviewed_session, "verdict": "scraper"}])
    model_option = f"--model {tmp_path}/model"
    reviews_option = f"--reviews {tmp_path}/session_reviews.parquet"
    command(
        finished_run,
        f"train {name} {model_option} {reviews_option} --start-date {DAY_1} --end-date {DAY_2}",
    )
    command(
        finished_run,
        f"predict {name} {model_option} --process-date {DAY_3} --output {tmp_path}/out",
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out").dropna().select("session_date")
    ) == [(DAY_3,)]


@pytest.mark.parametrize(
    "arguments",
    [
        "run --warehouse w --hostnames h",
        "run --warehouse w --hostnames h --process-date 2025-03-03 --end-date 2025-03-04",
        "stage enrich --warehouse w --process-date 2025-03-03",
        "train intent --warehouse w --model m",
    ],
)
def test_rejects_missing_or_conflicting_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.parse_arguments(arguments.split())
