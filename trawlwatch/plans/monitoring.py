"""Read-only run metrics and inspection queries over the warehouse layers."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    unhex,
    unix_date,
    when,
)

from trawlwatch.dates import ProcessDates, as_dates, date_ranges
from trawlwatch.functions.features import FEATURES
from trawlwatch.functions.rules import CONTEXT_TAGS, RISK_BANDS
from trawlwatch.operators.skew import explode_range
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources import layers
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.layers import METRICS_SCHEMA, RUN_METRICS, Layer
from trawlwatch.sources.warehouse import Warehouse

SESSION_LAYERS = (
    layers.SESSION_FEATURES,
    layers.SESSION_FEATURES_ENRICHED,
    layers.SUSPICIOUS_SESSIONS,
)
INSPECTED_LAYERS = (
    layers.NORMALIZED_EVENTS,
    layers.QUARANTINED_RAW_EVENTS,
    layers.SESSIONIZED_EVENTS,
    *SESSION_LAYERS,
    layers.DAILY_ABUSE_SUMMARY,
)
_INSPECTION_SCHEMA = "process_date date, layer string, is_stored boolean, row_count bigint, distinct_sessions bigint"


def _aggregations_by_layer() -> dict[Layer, dict[str, Column]]:
    row_count, band = count("*"), col("risk_band")
    duplicate_lines = count("line_hash") - count_distinct(unhex("line_hash"))
    duplicate_sessions = row_count - count_distinct("session_id")

    def count_nulls(column: str) -> Column:
        return row_count - count(column)

    return {
        layers.RAW_LOGS: {"raw_partition_rows": row_count},
        layers.NORMALIZED_EVENTS: {
            "normalized_rows": row_count,
            "normalized_duplicate_rows": duplicate_lines,
            **{
                f"normalized_null_{column}_rows": count_nulls(column)
                for column in ("event_time", "src_ip", "method", "path")
            },
        },
        layers.QUARANTINED_RAW_EVENTS: {
            "parse_error_raw_events": row_count,
            "parse_error_type_count": count_distinct("error_type"),
        },
        layers.SESSIONIZED_EVENTS: {
            "sessionized_rows": row_count,
            "sessionized_null_session_id_rows": count_nulls("session_id"),
        },
        layers.SESSION_FEATURES: {
            "session_feature_rows": row_count,
            "session_feature_duplicate_rows": duplicate_sessions,
            **{
                name: count_if(feature.out_of_range())
                for feature in FEATURES
                if (name := f"invalid_{feature.name}_rows") in RUN_METRICS
            },
        },
        layers.SESSION_FEATURES_ENRICHED: {
            "session_feature_enriched_rows": row_count,
            "session_feature_enriched_duplicate_rows": duplicate_sessions,
        },
        layers.SUSPICIOUS_SESSIONS: {
            "suspicious_session_rows": row_count,
            "suspicious_duplicate_rows": duplicate_sessions,
            "flagged_session_rows": count_if(band != "benign"),
            "high_risk_rows": count_if(band == "high"),
            "medium_risk_rows": count_if(band == "medium"),
            "low_risk_rows": count_if(band == "low"),
            "benign_rows": count_if(band == "benign"),
            "invalid_risk_band_rows": count_if(~band.isin(*RISK_BANDS)),
            "invalid_context_tag_rows": count_if(
                ~col("context_tag").isin(*CONTEXT_TAGS)
            ),
        },
        layers.DAILY_ABUSE_SUMMARY: {"summary_rows": row_count},
    }


def run_metrics(warehouse: Warehouse, dates: ProcessDates = None) -> DataFrame:
    """Return one row of ``RUN_METRICS`` per date, defaulting to all dates with raw lines.

    Each layer is scanned once for all its metrics and dates. A missing layer or date is treated as
    empty. Lines with a missing or out-of-range date belong to no run, so their total counts are
    reported on every date.
    """
    days = _process_dates(warehouse, dates)
    undated_count, out_of_range_count, layer_metrics = run_concurrently(
        warehouse.spark,
        warehouse.read(layers.QUARANTINED_RAW_LINES).count,
        warehouse.beyond_calendar(layers.RAW_LOGS).count,
        lambda: _aggregate_layers(warehouse, days, _aggregations_by_layer()),
    )
    metrics = {}
    for (_, day), values in layer_metrics.items():
        metrics.setdefault(day, {}).update(values)
    derived_metrics = {
        "other_date_rows": F.expr(
            "raw_partition_rows - normalized_rows - parse_error_raw_events"
        ),
        "non_benign_ratio_pct": F.expr(
            "bround(100 * flagged_session_rows / greatest(suspicious_session_rows, 1), 2)"
        ),
    }
    schema = f"process_date date, {METRICS_SCHEMA}"
    metrics_df = create_small_dataframe(warehouse.spark, schema, metrics.values())
    if empty_days := [day for day in days if day not in metrics]:
        metrics_df = metrics_df.unionByName(
            _build_date_spine(warehouse.spark, empty_days), allowMissingColumns=True
        )
    global_counts = {
        "quarantined_raw_lines": undated_count,
        "beyond_calendar_lines": out_of_range_count,
    }
    return metrics_df.fillna(global_counts).fillna(0).withColumns(derived_metrics)


def inspect_layers(warehouse: Warehouse, dates: ProcessDates = None) -> DataFrame:
    """Count rows per date and layer, and check that the session layers have one row per session.

    A layer that was never written has ``is_stored`` set to false and is treated as empty.
    """
    days = _process_dates(warehouse, dates)
    aggregations = {layer: {"row_count": count("*")} for layer in INSPECTED_LAYERS}
    for layer in (layers.SESSIONIZED_EVENTS, *SESSION_LAYERS):
        aggregations[layer]["distinct_sessions"] = count_distinct("session_id")
    layer_metrics = _aggregate_layers(warehouse, days, aggregations)
    existing_layers = {
        layer for layer in INSPECTED_LAYERS if warehouse.folder(layer).exists()
    }
    records = [
        {
            "process_date": day,
            "layer": layer.name,
            "is_stored": layer in existing_layers,
            **layer_metrics.get((layer, day), dict.fromkeys(aggregations[layer], 0)),
        }
        for day in days
        for layer in INSPECTED_LAYERS
    ]
    is_session_layer = col("layer").isin([layer.name for layer in SESSION_LAYERS])
    grain_ok = when(is_session_layer, col("row_count") == col("distinct_sessions"))
    inspection = create_small_dataframe(warehouse.spark, _INSPECTION_SCHEMA, records)
    return inspection.withColumn("grain_ok", grain_ok)


def _process_dates(warehouse: Warehouse, dates: ProcessDates) -> list[date]:
    return warehouse.stored_dates(layers.RAW_LOGS) if dates is None else as_dates(dates)


def _build_date_spine(spark: SparkSession, days: list[date]) -> DataFrame:
    ranges = ({"first": first, "last": last} for first, last in date_ranges(days))
    ranges_df = create_small_dataframe(spark, "first date, last date", ranges)
    epoch_days = explode_range(ranges_df, "day", unix_date("first"), unix_date("last"))
    return epoch_days.select(date_from_unix_date("day").alias("process_date"))


def _aggregate_layers(
    warehouse: Warehouse, days: list[date], aggregations: dict[Layer, dict[str, Column]]
) -> dict[tuple[Layer, date], dict]:
    """Aggregate the layers concurrently, collecting one row per layer and non-empty date."""

    def aggregate_layer(layer: Layer) -> list[Row]:
        day = col(layer.date_column).alias("process_date")
        agg_exprs = [expr.alias(name) for name, expr in aggregations[layer].items()]
        return warehouse.read(layer, days).groupBy(day).agg(*agg_exprs).collect()

    results = run_concurrently(
        warehouse.spark, *[partial(aggregate_layer, layer) for layer in aggregations]
    )
    return {
        (layer, row.process_date): row.asDict()
        for layer, rows in zip(aggregations, results)
        for row in rows
    }
