"""Tests for the warehouse, merged tables and scratch storage."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.comparison import rows
from tests.rows import DAY_1, DAY_2, DAY_3, timestamp_at, make_dataframe, line, session
from trawlwatch.operators.ingest import undated_lines
from trawlwatch.plans.hostnames import HostnameTable
from trawlwatch.runtime import session_defaults
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.layers import QUARANTINED_RAW_LINES, SESSION_FEATURES
from trawlwatch.sources.merged_table import MergedTable
from trawlwatch.sources.scratch import get_checkpoint_root, materialize, release
from trawlwatch.sources.writing import SUCCESS_MARKER_KEY, TIMESTAMP_MICROS_CONF


def write_sessions(warehouse, sessions, dates):
    features = make_dataframe(warehouse.spark, "session_archive", sessions)
    return warehouse.write(SESSION_FEATURES, features, dates)


def read_session_keys(warehouse, dates=None):
    return rows(
        warehouse.read(SESSION_FEATURES, dates).select("session_date", "session_id")
    )


def test_missing_layer_or_partition_reads_as_empty(warehouse):
    assert read_session_keys(warehouse) == read_session_keys(warehouse, DAY_1) == []
    assert warehouse.read(SESSION_FEATURES).columns == SESSION_FEATURES.columns


def test_write_overwrites_only_target_partitions_even_with_empty_input(warehouse):
    assert (
        write_sessions(
            warehouse, [session("old", day) for day in (DAY_1, DAY_2, DAY_3)], None
        )
        == 3
    )
    assert (
        write_sessions(
            warehouse, [session("new", DAY_1), session("new", DAY_3)], [DAY_1, DAY_2]
        )
        == 1
    )
    assert read_session_keys(warehouse) == [(DAY_1, "new"), (DAY_3, "old")]
    assert write_sessions(warehouse, [], DAY_3) == 0
    assert read_session_keys(warehouse) == [(DAY_1, "new")]


def test_read_by_date_prunes_other_partitions(warehouse):
    write_sessions(warehouse, [session(day=day) for day in (DAY_1, DAY_2)], None)
    files = warehouse.read(SESSION_FEATURES, str(DAY_2)).inputFiles()
    assert files and all(f"session_date={DAY_2}" in path for path in files)


def test_write_stores_timestamp_statistics_and_preserves_spark_conf(spark, warehouse):
    original_conf = spark.conf.getAll
    write_sessions(warehouse, [session()], None)
    (file,) = Path(warehouse.root).rglob("*.parquet")
    metadata = pq.read_metadata(file)
    column = metadata.row_group(0).column(
        metadata.schema.names.index("session_start_ts")
    )
    assert column.physical_type == "INT64" and column.statistics.has_min_max
    assert spark.conf.getAll == original_conf


def test_session_defaults_persist_until_last_context_exits(spark):
    (key,) = TIMESTAMP_MICROS_CONF
    with ExitStack() as first_context:
        first_context.enter_context(session_defaults(spark, TIMESTAMP_MICROS_CONF))
        with session_defaults(spark, TIMESTAMP_MICROS_CONF):
            first_context.close()
            assert spark.conf.get(key) == TIMESTAMP_MICROS_CONF[key]
    assert spark.conf.get(key, None) is None


def test_retry_completes_partially_appended_batch(spark, warehouse, monkeypatch):
    batch = make_dataframe(
        spark, "session_archive", [session(day=day) for day in (DAY_1, DAY_2)]
    )
    original_move = Folder.move_to

    def move_then_fail(source, target):
        original_move(source, target)
        raise OSError("lost the machine")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "move_to", move_then_fail)
        warehouse.append_batch(SESSION_FEATURES, batch, 0)
    warehouse.append_batch(SESSION_FEATURES, batch, 0)
    assert read_session_keys(warehouse) == [(DAY_1, "s1"), (DAY_2, "s1")]


def test_quarantine_writes_single_file_from_multiple_partitions(spark, warehouse):
    blank_lines = make_dataframe(spark, "access_log", [line("")] * 40).repartition(8)
    assert warehouse.write(QUARANTINED_RAW_LINES, undated_lines(blank_lines)) == 40
    assert len(warehouse.read(QUARANTINED_RAW_LINES).inputFiles()) == 1


def make_counter_table(spark, folder, **options):
    def sum_by_key(counts):
        return counts.groupBy("key").sum("n").toDF("key", "n")

    table = MergedTable(
        Folder(spark, str(folder)), "key string, n bigint", sum_by_key, **options
    )
    return table, create_small_dataframe(spark, table.schema, [{"key": "a", "n": 1}])


def test_merged_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    table, increment = make_counter_table(spark, tmp_path, batches_per_snapshot=2)
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 4):
        table.upsert(increment, batch_id)
    assert rows(table.read()) == [("a", 5)]
    assert all("snapshot=4" in path for path in table.read().inputFiles())
    retained_dirs = sorted(entry.name.partition("-")[0] for entry in tmp_path.iterdir())
    assert retained_dirs == ["changes=3", "snapshot=2", "snapshot=4"]


def test_merged_table_retains_files_from_previous_jobs(spark, tmp_path):
    for _ in range(4):
        table, increment = make_counter_table(spark, tmp_path, batches_per_snapshot=1)
        table.upsert(increment)
    assert len(list(tmp_path.iterdir())) == 4


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table, increment = make_counter_table(spark, tmp_path)
    table.upsert(increment, 0)
    writer_without_marker = increment.write.option(SUCCESS_MARKER_KEY, False)
    writer_without_marker.parquet(str(tmp_path / "changes=1-stopped"))
    assert rows(table.read()) == [("a", 1)]
    table.upsert(increment, 1)
    assert rows(table.read()) == [("a", 2)]


def test_stale_hostname_update_does_not_override_newer_upsert_or_delete(
    spark, tmp_path
):
    def make_update(client, second, action="upsert"):
        lookup_record = {
            "client": client,
            "hostname": f"at-{second}",
            "alias_list": "[]",
        }
        return {
            "update_id": second,
            "resolved_at": timestamp_at(second),
            "action": action,
            **lookup_record,
        }

    table = HostnameTable(spark, str(tmp_path))
    table.load(
        make_dataframe(
            spark, "hostname_lookup", [make_update(client, 0) for client in "abc"]
        )
    )
    newer = [make_update("a", 8), make_update("b", 9, "delete")]
    older = [make_update("a", 1), make_update("b", 2)]
    for batch in (newer, older, older):
        table.apply(make_dataframe(spark, "hostname_updates", batch))
    assert rows(table.read()) == [
        ("a", "at-8", 8, timestamp_at(8)),
        ("c", "at-0", None, None),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_release_accepts_only_materialized_dataframes(spark):
    materialized = materialize(spark.range(3))
    file = Path(materialized.inputFiles()[0].removeprefix("file:"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file.parent)))
    assert file.exists()
    release(materialized)
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
