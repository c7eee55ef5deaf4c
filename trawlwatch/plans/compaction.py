"""Compact fragmented date partitions of the session layers so file counts scale with data size."""

import math
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, isnull, unix_date, xxhash64

from trawlwatch.config import DEFAULTS, CompactionLimits
from trawlwatch.dates import ProcessDates, as_dates
from trawlwatch.operators.skew import repartition_by_group
from trawlwatch.plans.monitoring import SESSION_LAYERS
from trawlwatch.runtime import run_concurrently, session_defaults
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.layers import SESSIONIZED_EVENTS, Layer
from trawlwatch.sources.warehouse import Warehouse

COMPACTED_LAYERS = (SESSIONIZED_EVENTS, *SESSION_LAYERS)
# Colocating a session's requests improves compression. The cap stops one session filling a file.
MAX_COLOCATED_REQUESTS = 10_000
# Without this, a union of single-partition DataFrames (one per date) would run as a single task.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}
_REPORT_SCHEMA = """
    layer string, session_date date, row_count bigint, distinct_sessions bigint,
    files_before bigint, files_after bigint, bytes_after bigint"""


def compact_session_layers(
    warehouse: Warehouse,
    dates: ProcessDates = None,
    limits: CompactionLimits = DEFAULTS.file_limits,
) -> DataFrame:
    """Compact date partitions that exceed the file limits and report on all non-empty partitions.

    Each partition is backed up, and the backup verified, before it is overwritten. If a run is
    interrupted mid-overwrite, the next run restores the partition from the backup. Files are
    coalesced without a shuffle; only dates that still exceed the limits are then repartitioned.
    """
    jobs = [
        partial(_compact, warehouse, layer, dates, limits) for layer in COMPACTED_LAYERS
    ]
    return create_small_dataframe(
        warehouse.spark,
        _REPORT_SCHEMA,
        sum(run_concurrently(warehouse.spark, *jobs), []),
    )


def _compact(
    warehouse: Warehouse, layer: Layer, dates: ProcessDates, limits: CompactionLimits
) -> list[dict]:
    backup_root = Folder(warehouse.spark, warehouse.root) / f"_compaction/{layer.name}"
    _restore_missing_partitions(warehouse, layer, backup_root)
    days = set(warehouse.stored_dates(layer))
    days = sorted(days if dates is None else days.intersection(as_dates(dates)))
    sizes_before = sizes_after = _collect_file_sizes(warehouse, layer, days)
    days_to_compact = [
        day for day in sizes_before if not _is_within_limits(limits, sizes_before[day])
    ]
    if content_stats := _collect_content_stats(warehouse, layer, days_to_compact):
        sizes_after = sizes_before | _rewrite_partitions(
            warehouse, layer, content_stats, backup_root, limits
        )
    count_exprs = F.count("*").alias("rows"), count_distinct("session_id").alias(
        "sessions"
    )
    daily_counts = warehouse.read(layer, days).groupBy("session_date").agg(*count_exprs)
    return [
        {
            "layer": layer.name,
            "session_date": day,
            "row_count": row_count,
            "distinct_sessions": session_count,
            "files_before": sizes_before[day].files,
            "files_after": sizes_after[day].files,
            "bytes_after": sizes_after[day].bytes,
        }
        for day, row_count, session_count in daily_counts.collect()
    ]


def _is_within_limits(limits: CompactionLimits, file_stats: Row) -> bool:
    max_files = max(
        limits.few_files, math.ceil(file_stats.bytes / limits.min_mean_bytes)
    )
    return file_stats.files <= max_files and file_stats.largest <= limits.max_bytes


def _rewrite_partitions(
    warehouse: Warehouse,
    layer: Layer,
    content_stats: dict[date, Row],
    backup_root: Folder,
    limits: CompactionLimits,
) -> dict[date, Row]:
    """Rewrite the date partitions in ``content_stats`` and return their new file sizes."""

    def verify_unchanged(target: Warehouse) -> None:
        if _collect_content_stats(target, layer, days) != content_stats:
            raise RuntimeError(
                f"the rows of {target.folder(layer).path} changed during compaction"
            )

    days = list(content_stats)
    backup_folder = backup_root.new_folder("copy=")
    backup = Warehouse(warehouse.spark, backup_folder.path)
    backup.write(layer, warehouse.read(layer, days), days, keep_tasks=True)
    verify_unchanged(backup)
    (backup_folder / "_checked").create()

    backup_df = backup.read(layer, days)
    file_counts = {
        day: math.ceil(file_stats.bytes / limits.target_bytes)
        for day, file_stats in _collect_file_sizes(backup, layer, days).items()
    }
    with session_defaults(warehouse.spark, _DISABLE_UNION_PARTITIONING):
        warehouse.write(
            layer, _coalesce_by_date(backup_df, file_counts), days, keep_tasks=True
        )
    sizes = _collect_file_sizes(warehouse, layer, days)
    if skewed := {
        day: file_counts[day]
        for day in days
        if not _is_within_limits(limits, sizes[day])
    }:
        repartitioned = _repartition_by_date(
            layer, backup.read(layer, list(skewed)), skewed
        )
        warehouse.write(layer, repartitioned, list(skewed), keep_tasks=True)
        sizes |= _collect_file_sizes(warehouse, layer, list(skewed))
    verify_unchanged(warehouse)
    backup_folder.remove()
    return sizes


def _coalesce_by_date(df: DataFrame, file_counts: dict[date, int]) -> DataFrame:
    """Coalesce each date's rows into at most one partition per target file."""
    daily_dfs = [
        df.filter(f"session_date = DATE '{day}'").coalesce(file_counts[day])
        for day in file_counts
    ]
    return reduce(DataFrame.union, daily_dfs)


def _repartition_by_date(
    layer: Layer, df: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Shuffle each date's rows evenly into one partition per target file."""
    partition_counts = {
        (day - date(1970, 1, 1)).days: count for day, count in file_counts.items()
    }
    colocation_keys = ["session_id"]
    sort_keys = ["session_date", "session_start_ts", "session_id"]
    if layer == SESSIONIZED_EVENTS:
        colocation_keys.append(
            expr(f"event_order_in_session div {MAX_COLOCATED_REQUESTS}")
        )
        sort_keys.append("event_order_in_session")
    return repartition_by_group(
        df, unix_date("session_date"), partition_counts, colocation_keys
    ).sortWithinPartitions(sort_keys)


def _restore_missing_partitions(
    warehouse: Warehouse, layer: Layer, backup_root: Folder
) -> None:
    """Restore missing date partitions from verified backups.

    Spark deletes the old partition directory before renaming the new one into place, so an
    interrupted overwrite can lose the partition.
    """
    for name in backup_root.names():
        backup_folder = backup_root / name
        if (backup_folder / "_checked").exists() and not (
            backup_folder / "_restored"
        ).exists():
            backup = Warehouse(warehouse.spark, backup_folder.path)
            if missing_days := set(backup.stored_dates(layer)).difference(
                warehouse.stored_dates(layer)
            ):
                warehouse.write(layer, backup.read(layer, missing_days), missing_days)
            (backup_folder / "_restored").create()


def _collect_content_stats(
    warehouse: Warehouse, layer: Layer, days: list[date]
) -> dict[date, Row]:
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*layer.columns, *[isnull(name) for name in layer.columns])
    stats = (
        warehouse.read(layer, days)
        .groupBy("session_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(row_hash.cast("decimal(28, 0)")).alias("checksum"),
        )
    )
    return {row.session_date: row for row in stats.collect()}


def _collect_file_sizes(
    warehouse: Warehouse, layer: Layer, days: list[date]
) -> dict[date, Row]:
    sizes = (
        warehouse.files(layer, days)
        .groupBy("session_date")
        .agg(F.count("*"), F.sum("length"), F.max("length"))
        .toDF("session_date", "files", "bytes", "largest")
    )
    return {row.session_date: row for row in sizes.collect()}
