"""Tests for jobs that run on stored layers: compaction, settlement, analyst cases and lineage."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    THREE_DAY_LOG_LINES,
    timestamp_at,
    make_dataframe,
    session,
)
from tests.test_cli import command
from tests.test_daily_run import list_partition_files
from trawlwatch.config import CompactionLimits
from trawlwatch.plans.cases import ANALYST_CASES
from trawlwatch.plans.compaction import compact_session_layers
from trawlwatch.plans.lineage import line_lineage, untraceable_verdicts
from trawlwatch.plans.settlement import VERDICT_CORRECTIONS
from trawlwatch.sources.layers import RAW_LOGS, SESSION_FEATURES, SUSPICIOUS_SESSIONS
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.sessions import SESSION_VERDICTS


@pytest.fixture
def fragments(spark, warehouse):
    """Write sessions to two date partitions of twelve files each and return the DataFrame."""
    days = (DAY_1, DAY_2)
    sessions = [
        session(f"s{n}", day, user_agent=None) for day in days for n in range(200)
    ]
    sessions_df = make_dataframe(spark, "session_archive", sessions)
    warehouse.write(
        SESSION_FEATURES, sessions_df.repartition(12, "session_id"), keep_tasks=True
    )
    return sessions_df


def test_compaction_rewrites_target_partition_once_and_preserves_rows(
    warehouse, fragments
):
    day_2_files = list_partition_files(warehouse, DAY_2)
    report_df = compact_session_layers(warehouse, DAY_1)
    (file,) = list_partition_files(warehouse, DAY_1)
    assert rows(report_df) == [
        ("session_features", DAY_1, 200, 200, 12, 1, file.stat().st_size)
    ]
    assert command(warehouse, f"compact --process-date {DAY_1}") == 0
    assert (
        list_partition_files(warehouse, DAY_1),
        list_partition_files(warehouse, DAY_2),
    ) == ({file}, day_2_files)
    assert_same_rows(warehouse.read(SESSION_FEATURES), fragments)
    assert not list(Path(warehouse.root, "_compaction").rglob("*.parquet"))


def test_compaction_writes_multiple_files_for_large_partition(warehouse, fragments):
    compact_session_layers(warehouse, DAY_1, CompactionLimits(target_bytes=15_000))
    assert 1 < len(list_partition_files(warehouse, DAY_1)) < 6


def test_compaction_uses_one_task_per_date_without_shuffle(
    warehouse, fragments, monkeypatch, capsys
):
    original_write = Warehouse.write

    def explain_and_write(target, layer, df, *args, **kwargs):
        df.explain()
        return original_write(target, layer, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", explain_and_write)
    compact_session_layers(warehouse)
    plans = capsys.readouterr().out
    assert "Scan" in plans and "Exchange" not in plans
    (day_1_file,), (day_2_file,) = list_partition_files(
        warehouse, DAY_1
    ), list_partition_files(warehouse, DAY_2)
    assert {day_1_file.name[:10], day_2_file.name[:10]} == {"part-00000", "part-00001"}
    assert pq.read_metadata(day_1_file).row_group(0).column(0).compression == "ZSTD"


def test_compaction_splits_oversized_file(warehouse, fragments):
    warehouse.write(SESSION_FEATURES, fragments)
    (file,) = list_partition_files(warehouse, DAY_1)
    size = file.stat().st_size
    compact_session_layers(
        warehouse, DAY_1, CompactionLimits(target_bytes=size // 3, max_bytes=size - 1)
    )
    compacted_sizes = [
        file.stat().st_size for file in list_partition_files(warehouse, DAY_1)
    ]
    assert len(compacted_sizes) > 1 and max(compacted_sizes) < size
    assert_same_rows(warehouse.read(SESSION_FEATURES), fragments)


def test_compaction_restores_partition_lost_in_interrupted_run(
    warehouse, fragments, monkeypatch
):
    original_write = Warehouse.write

    def fail_between_drop_and_rename(target, *args, **kwargs):
        if target.root != warehouse.root:
            return original_write(target, *args, **kwargs)
        shutil.rmtree(Path(warehouse.root, f"session_features/session_date={DAY_1}"))
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(Warehouse, "write", fail_between_drop_and_rename)
        compact_session_layers(warehouse)
    assert rows(compact_session_layers(warehouse).select("files_after")) == [(1,), (1,)]
    assert_same_rows(warehouse.read(SESSION_FEATURES), fragments)


def test_settlement_corrections_are_idempotent(finished_run, warehouse):
    daily_df = finished_run.read(SUSPICIOUS_SESSIONS).drop("risk_band")
    provisional_df = daily_df.selectExpr(
        "*", "'high' AS risk_band", "false AS is_settled"
    )
    warehouse.append_batch(SESSION_VERDICTS, provisional_df, batch_id=0)
    settle_command = f"settle --folder {warehouse.root}"
    for _ in range(2):
        assert command(finished_run, f"{settle_command} --process-date {DAY_3}") == 0
        corrections_df = warehouse.read(VERDICT_CORRECTIONS).drop(
            "src_ip", "user_agent"
        )
        assert rows(corrections_df) == [
            (timestamp_at(176_400), DAY_3, 1, "high", 1, "benign", "lowered")
        ]
    bands_df = (
        warehouse.read(SESSION_VERDICTS).select("session_date", "risk_band").distinct()
    )
    assert rows(bands_df) == [(DAY_1, "high"), (DAY_2, "high"), (DAY_3, "benign")]
    assert command(finished_run, f"{settle_command} --process-date {DAY_4}") == 1


def test_removes_stale_cases_for_date_without_flagged_sessions(
    finished_run, warehouse, empty_data
):
    verdicts_df = finished_run.read(SUSPICIOUS_SESSIONS)
    warehouse.write(
        SUSPICIOUS_SESSIONS, verdicts_df.replace("low", "medium", "risk_band")
    )
    command(
        warehouse, f"cases --data {empty_data} --start-date {DAY_1} --end-date {DAY_2}"
    )
    warehouse.write(SUSPICIOUS_SESSIONS, verdicts_df)
    command(warehouse, f"cases --data {empty_data} --process-date {DAY_1}")
    cases_df = warehouse.read(ANALYST_CASES).select(
        "session_date", "src_ip", "prior_flagged"
    )
    assert rows(cases_df) == [(DAY_2, "192.0.2.1", 2), (DAY_2, "192.0.2.2", 0)]


def test_lineage_traces_session_to_raw_lines(spark, finished_run, tmp_path):
    session_id = finished_run.read(SUSPICIOUS_SESSIONS, DAY_3).first().session_id
    filter_args = f"--process-date {DAY_3} --session-id {session_id}"
    command(finished_run, f"lineage {filter_args} --output {tmp_path}/lines")
    assert rows(spark.read.parquet(f"{tmp_path}/lines").select("raw_line")) == [
        (THREE_DAY_LOG_LINES[5],)
    ]


def test_lineage_reports_lines_modified_after_run(finished_run, copied_run):
    renumbered_df = (
        finished_run.read(RAW_LOGS).drop("line_id").selectExpr("*", "7L AS line_id")
    )
    copied_run.write(RAW_LOGS, renumbered_df, DAY_3)
    assert rows(untraceable_verdicts(copied_run).drop("session_id")) == [(DAY_3, 1, 0)]
    modified_df = line_lineage(copied_run, DAY_3).filter("line_id = 7")
    assert rows(modified_df.select("fate")) == [("not_run",)]
