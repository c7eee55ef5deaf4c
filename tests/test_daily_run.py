"""End-to-end pipeline tests covering reruns, backfills, failures, replays and run manifests."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, to_records, rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    THREE_DAY_LOG_LINES,
    make_dataframe,
    line,
    format_log_line,
    write_tables,
)
from trawlwatch import Config
from trawlwatch.config import Sampling
from trawlwatch.functions.clock import DAY
from trawlwatch.operators.enrich import enrich_sessions
from trawlwatch.operators.validation import with_validation
from trawlwatch.plans import monitoring, replay, stages
from trawlwatch.plans.daily_run import RunFailed, backfill, run_dates, run_day
from trawlwatch.plans.manifests import INCOMPLETE_LOOK_BACK
from trawlwatch.plans.replay import replay_lines
from trawlwatch.queries.runs import run_manifests
from trawlwatch.queries.shared import run_pipeline_in_new_warehouse, read_access_log
from trawlwatch.sources import layers
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.inputs import read_log_files


@pytest.fixture
def lookup(spark):
    return make_dataframe(spark, "hostname_lookup", [])


def list_partition_files(warehouse, partition_date):
    return set(Path(warehouse.root).glob(f"*/*={partition_date}/part-*"))


def count_scored_sessions_by_date(warehouse):
    return dict(
        rows(warehouse.read(layers.SUSPICIOUS_SESSIONS).groupBy("session_date").count())
    )


def test_writes_one_json_manifest_per_date_with_all_metrics(finished_run):
    (path,) = Path(finished_run.root).glob(f"manifests/process_date={DAY_1}/*.json")
    manifest = json.loads(path.read_text())
    assert manifest.keys() >= set(layers.RUN_METRICS)
    assert (manifest["status"], manifest["error_message"]) == ("success", "")
    assert manifest["dq_passed"]
    assert (manifest["raw_partition_rows"], manifest["normalized_rows"]) == (3, 2)
    assert manifest["validation_warnings"] == (
        "quarantined_raw_lines > 0,parse_error_rows > 0,flagged_ratio > 0.9,benign_rows == 0"
    )


def test_raw_logs_record_source_file(finished_run):
    ((source_file,),) = rows(
        finished_run.read(layers.RAW_LOGS).select("source_file").distinct()
    )
    assert source_file.endswith("access.log.gz")


def test_single_date_run_in_new_warehouse_matches_date_range_run(
    finished_run, warehouse, lookup
):
    stages.ingest(
        warehouse,
        make_dataframe(
            warehouse.spark, "access_log", list(map(line, THREE_DAY_LOG_LINES))
        ),
    )
    scored_df = run_day(warehouse, lookup, DAY_2)
    assert_same_rows(scored_df, finished_run.read(layers.SUSPICIOUS_SESSIONS, DAY_2))
    assert warehouse.stored_dates(layers.NORMALIZED_EVENTS) == [DAY_2]


def test_rerun_with_only_parse_failures_clears_stale_output(copied_run, lookup):
    quarantined_df = copied_run.read(layers.QUARANTINED_RAW_EVENTS)
    copied_run.write(
        layers.RAW_LOGS, quarantined_df.withColumnRenamed("process_date", "dt"), DAY_1
    )
    day_2_files = list_partition_files(copied_run, DAY_2)
    assert run_day(copied_run, lookup, DAY_1).isEmpty()
    nonempty_layers_df = monitoring.inspect_layers(copied_run, DAY_1).filter(
        "row_count > 0"
    )
    assert rows(nonempty_layers_df.select("layer")) == [("quarantined_raw_events",)]
    assert list_partition_files(copied_run, DAY_2) == day_2_files


def test_backfill_continues_after_failures_and_reports_all_failed_dates(
    copied_run, lookup
):
    Path(copied_run.root, f"raw_logs/dt={DAY_2}/damaged.parquet").write_text(
        "not a Parquet file"
    )
    files_before = list_partition_files(copied_run, DAY_1), list_partition_files(
        copied_run, DAY_3
    )
    with pytest.raises(RunFailed) as exc_info:
        backfill(copied_run, lookup, start_date=DAY_2, end_date=DAY_4)
    assert exc_info.value.errors.keys() == {DAY_2, DAY_4}
    assert "damaged.parquet" in exc_info.value.errors[DAY_2]
    assert rows(
        copied_run.read(layers.MANIFESTS).select("process_date", "status", "failure")
    ) == [
        (DAY_1, "success", None),
        (DAY_2, "failed", "stage"),
        (DAY_3, "success", None),
        (DAY_4, "failed", "missing_input"),
    ]
    assert (
        list_partition_files(copied_run, DAY_1) == files_before[0]
        and list_partition_files(copied_run, DAY_3) != files_before[1]
    )


def test_corrupt_partition_in_new_warehouse_does_not_fail_other_dates(
    warehouse, lookup
):
    stages.ingest(
        warehouse,
        make_dataframe(
            warehouse.spark, "access_log", list(map(line, THREE_DAY_LOG_LINES))
        ),
    )
    Path(warehouse.root, f"raw_logs/dt={DAY_1}/damaged.parquet").write_text(
        "not a Parquet file"
    )
    manifests_df = run_dates(warehouse, lookup, [DAY_1, DAY_2, DAY_3])
    assert rows(
        manifests_df.select("process_date", "failure", "run_warnings", "dates_in_batch")
    ) == [
        (DAY_1, "stage", "", 3),
        (DAY_2, None, INCOMPLETE_LOOK_BACK, 3),
        (DAY_3, None, "", 3),
    ]
    assert count_scored_sessions_by_date(warehouse) == {DAY_2: 2, DAY_3: 1}


def test_batch_resumes_from_failed_stage_and_grain_violation_preserves_partition(
    copied_run, lookup, monkeypatch
):
    def enrich_with_duplicates(sessions_df, *args):
        duplicates_df = sessions_df.filter(f"session_date = '{DAY_3}'")
        return enrich_sessions(sessions_df.union(duplicates_df), *args)

    parse_calls = []
    enriched_layer = layers.SESSION_FEATURES_ENRICHED
    files_before = copied_run.read(enriched_layer, DAY_3).inputFiles()
    monkeypatch.setattr(stages, "parse", lambda _, days: parse_calls.append(days))
    monkeypatch.setattr(stages, "enrich_sessions", enrich_with_duplicates)
    manifests_df = run_dates(copied_run, lookup, [DAY_2, DAY_3])
    assert rows(manifests_df.select("process_date", "failure")) == [
        (DAY_2, None),
        (DAY_3, "stage"),
    ]
    assert (
        len(parse_calls) == 1
        and copied_run.read(enriched_layer, DAY_3).inputFiles() == files_before
    )


def test_writes_only_manifest_for_dates_with_expired_logs(copied_run, lookup):
    def list_derived_files(partition_date):
        return {
            file
            for file in list_partition_files(copied_run, partition_date)
            if "manifests" not in file.parts
        }

    shutil.rmtree(Path(copied_run.root, f"raw_logs/dt={DAY_1}"))
    copied_run.write(
        layers.RAW_LOGS,
        create_small_dataframe(copied_run.spark, layers.RAW_LOGS.schema),
        DAY_3,
    )
    files_before = list_derived_files(DAY_1), list_derived_files(DAY_3)
    manifests_df = run_dates(copied_run, lookup, [DAY_1, DAY_2, DAY_3])
    assert rows(
        manifests_df.select("process_date", "failure", "suspicious_session_rows")
    ) == [
        (DAY_1, "missing_input", 2),
        (DAY_2, None, 2),
        (DAY_3, "missing_input", 1),
    ]
    assert (list_derived_files(DAY_1), list_derived_files(DAY_3)) == files_before


def test_replay_of_appended_rotated_and_redelivered_files_matches_fresh_ingest(
    spark, warehouse, lookup, tmp_path, monkeypatch
):
    def replay_and_read_lines(filename: str, *log_lines: str) -> list[str]:
        (tmp_path / filename).write_text("\n".join(log_lines))
        replay_lines(warehouse, lookup, read_log_files(spark, str(tmp_path / filename)))
        layer_dfs = (
            warehouse.read(layer)
            for layer in (layers.RAW_LOGS, layers.QUARANTINED_RAW_LINES)
        )
        return sorted(
            text for df in layer_dfs for (text,) in rows(df.select("raw_line"))
        )

    monkeypatch.setattr(replay, "run_dates", lambda *_: None)
    first_line = format_log_line(1)
    repeated_line = format_log_line(2)
    other_line = format_log_line(3)
    (tmp_path / "access.log").write_text(f"header\n{first_line}\n{repeated_line}")
    stages.ingest(warehouse, read_log_files(spark, str(tmp_path / "access.log")))
    extended_lines = [
        "header",
        first_line,
        repeated_line,
        repeated_line,
        repeated_line,
        "header",
    ]
    assert replay_and_read_lines("access.log", *extended_lines) == sorted(
        extended_lines
    )
    for _ in range(2):
        assert replay_and_read_lines(
            "access.log.1", *extended_lines, first_line
        ) == sorted([*extended_lines, first_line])
    assert replay_and_read_lines("other.log", other_line, repeated_line) == sorted(
        [*extended_lines, first_line, other_line, repeated_line]
    )


def test_file_from_another_server_with_same_first_line_is_not_treated_as_rotated(
    spark, warehouse, lookup, tmp_path, monkeypatch
):
    def replay_file(filename: str, log_lines: list[str]) -> None:
        (tmp_path / filename).write_text("\n".join(log_lines))
        replay_lines(warehouse, lookup, read_log_files(spark, str(tmp_path / filename)))

    monkeypatch.setattr(replay, "run_dates", lambda *_: None)
    web1_lines, web2_lines = (
        [
            format_log_line(0, "/health"),
            *(format_log_line(second, path) for second in (1, 2, 3)),
        ]
        for path in ("/one", "/other")
    )
    post_rotation_lines = [format_log_line(second, "/later") for second in range(3, 12)]
    (tmp_path / "web1.log").write_text("\n".join(web1_lines + post_rotation_lines))
    stages.ingest(warehouse, read_log_files(spark, str(tmp_path / "web1.log")))
    for filename, log_lines in [
        ("web2.log", web2_lines),
        ("web2.log.1", web2_lines),
        ("web1.log.1", web1_lines),
    ]:
        replay_file(filename, log_lines)
        stored_rows = rows(warehouse.read(layers.RAW_LOGS).select("raw_line"))
        assert sorted(text for (text,) in stored_rows) == sorted(
            web1_lines + post_rotation_lines + web2_lines
        )


def test_interrupted_run_recovers_on_rerun(
    finished_run, warehouse, lookup, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run_backfill():
        two_batch_config = Config(dates_per_batch=2)
        return backfill(
            warehouse, lookup, start_date=DAY_1, end_date=DAY_3, config=two_batch_config
        )

    stages.ingest(
        warehouse,
        make_dataframe(
            warehouse.spark, "access_log", list(map(line, THREE_DAY_LOG_LINES))
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "enrich", raise_interrupt)
        run_backfill()
    assert warehouse.read(layers.MANIFESTS).isEmpty()
    metric_columns = ["process_date", *layers.RUN_METRICS]
    assert_same_rows(
        run_backfill().select(metric_columns),
        finished_run.read(layers.MANIFESTS).select(metric_columns),
    )
    scored_layer = layers.SUSPICIOUS_SESSIONS
    assert_same_rows(warehouse.read(scored_layer), finished_run.read(scored_layer))


def test_late_line_before_midnight_reprocesses_both_dates_idempotently(
    copied_run, lookup
):
    late_df = make_dataframe(
        copied_run.spark,
        "access_log",
        [line(format_log_line(DAY - 300, ip="192.0.2.2"))],
    )
    day_3_files = list_partition_files(copied_run, DAY_3)
    assert count_scored_sessions_by_date(copied_run) == {DAY_1: 2, DAY_2: 2, DAY_3: 1}
    for _ in range(2):
        manifests_df = replay_lines(copied_run, lookup, late_df)
        line_counts = rows(manifests_df.select("process_date", "raw_partition_rows"))
        assert line_counts == [(DAY_1, 4), (DAY_2, 3)]
        assert count_scored_sessions_by_date(copied_run) == {
            DAY_1: 3,
            DAY_2: 1,
            DAY_3: 1,
        }
    assert list_partition_files(copied_run, DAY_3) == day_3_files


def test_sampled_run_uses_full_previous_day_for_lookback(copied_run):
    stages.sessionize(
        copied_run, [DAY_1, DAY_2], Config(sampling=Sampling(True, rows_per_day=1))
    )
    sessionized_df = copied_run.read(layers.SESSIONIZED_EVENTS, [DAY_1, DAY_2])
    assert rows(sessionized_df.select("session_date")) == [(DAY_1,)]


def test_validation_detects_duplicate_and_invalid_rows_in_stored_layers(
    finished_run, copied_run
):
    scored_df = finished_run.read(layers.SUSPICIOUS_SESSIONS, DAY_3)
    copied_run.append(
        layers.SUSPICIOUS_SESSIONS, scored_df.withColumn("risk_band", lit("dire"))
    )
    out_of_range_df = scored_df.withColumn("status_4xx_ratio", lit(2.0))
    copied_run.write(layers.SESSION_FEATURES, out_of_range_df, DAY_3)
    (validation_result,) = to_records(
        with_validation(monitoring.run_metrics(copied_run, DAY_3))
    )
    assert not validation_result["dq_passed"]
    assert validation_result["errors"] == [
        "suspicious_session_rows > session_feature_rows",
        "suspicious_session_rows > session_feature_enriched_rows",
        "suspicious_duplicate_rows > 0",
        "invalid_status_4xx_ratio_rows > 0",
        "invalid_risk_band_rows > 0",
    ]


def test_missing_metrics_default_to_zero(spark):
    metrics_df = create_small_dataframe(
        spark, "summary_rows int, normalized_rows int", [{}, {"summary_rows": 2}]
    )
    assert rows(
        with_validation(metrics_df).select("dq_passed", "errors", "warnings")
    ) == [
        (False, ["summary_rows must be 0 or 1"], []),
        (True, [], []),
    ]


def test_inspection_reports_missing_layers(warehouse):
    layer_stats_df = monitoring.inspect_layers(warehouse, DAY_1)
    assert rows(layer_stats_df.select("is_stored", "row_count")) == [(False, 0)] * 7


def test_scores_min_and_max_dates_and_reports_out_of_range_timestamps(spark, tmp_path):
    timestamps = ["01/Jan/0001:00:00:00 +0000", "01/Jan/0001:00:00:00 +0100"]
    timestamps += ["31/Dec/9999:23:59:59 +0000", "31/Dec/9999:23:59:59 -0100"]
    log_lines = [
        f'192.0.2.1 - - [{timestamp}] "GET /" 200 1 "-" "-"' for timestamp in timestamps
    ]
    write_tables(
        tmp_path, access_log=[line(text) for text in (*log_lines, format_log_line())]
    )
    warehouse = run_pipeline_in_new_warehouse(
        spark, str(tmp_path), read_access_log(spark, str(tmp_path))
    )
    assert count_scored_sessions_by_date(warehouse) == {
        date.min: 1,
        DAY_1: 1,
        date.max: 1,
    }
    assert (
        rows(warehouse.read(layers.MANIFESTS).select("beyond_calendar_lines"))
        == [(2,)] * 3
    )


def test_manifest_records_timing_and_validation_failure(spark, tmp_path):
    write_tables(tmp_path, access_log=[line(format_log_line()), line(""), line("")])
    (manifest,) = to_records(run_manifests(spark, str(tmp_path)))
    started_at = datetime.fromisoformat(manifest["started_at"])
    completed_at = datetime.fromisoformat(manifest["completed_at"])
    assert manifest["run_id"] == f"{DAY_1}__{manifest['started_at']}"
    assert manifest["duration_sec"] == (completed_at - started_at).seconds
    assert manifest["status"] == "failed"
    assert manifest["error_message"] == "run-level validation failed"
    assert manifest["validation_errors"] == "quarantined_raw_lines > raw_partition_rows"
