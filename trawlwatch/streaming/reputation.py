"""Join the request and report streams to summarize an IP's activity around its blocklisting.

The join is incremental: each batch joins its new reports with all requests so far, and its new
requests with all earlier reports. Both streams are stored in date-partitioned tables rather than
in join state, so either can run arbitrarily far ahead of the other. A listing is reported
immediately and then updated as later requests arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from trawlwatch.dates import shift_dates
from trawlwatch.functions.clock import DAY, HOUR, ceil_epoch_second, utc_date
from trawlwatch.operators.intervals import (
    BLOCK_KEY,
    with_enclosing_blocks,
    with_covering_blocks,
)
from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.merged_table import MergedTable
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.feed import is_on_time
from trawlwatch.streaming.job import StreamJob, batch_writer, rejected_requests_writer

_REQUEST_COUNTS = Layer(
    "request_counts",
    "day date, batch_id bigint, src_ip string, at timestamp, count bigint",
    "day",
)
_REPORTS = Layer(
    "reports",
    "day date, batch_id bigint, src_ip string, at timestamp, report_id bigint",
    "day",
)
_FINDINGS_SCHEMA = """
    report_id bigint, src_ip string, listed_at timestamp, requests_before bigint,
    requests_after bigint, first_request_time timestamp, last_request_time timestamp"""


def reputation_alerts_job(
    requests: DataFrame, reports: DataFrame, folder: str
) -> StreamJob:
    """Maintain ``findings``: per report, its IP's requests from a day before to an hour after."""
    spark = requests.sparkSession
    warehouse = Warehouse(spark, folder)
    findings = MergedTable(
        Folder(spark, folder) / "findings", _FINDINGS_SCHEMA, _merge_findings
    )

    def upsert_findings(batch_df: DataFrame, batch_id: int) -> None:
        is_report = col("report_id").isNotNull()
        is_new = col("batch_id") == batch_id
        counts = batch_df.filter(~is_report).groupBy("day", "src_ip", "at").count()
        day_aggs = [
            collect_set(when(condition, col("day")))
            for condition in (is_report, ~is_report)
        ]
        (report_days, request_days), *_ = run_concurrently(
            batch_df.sparkSession,
            batch_df.select(day_aggs).first,
            lambda: warehouse.append_batch(
                _REPORTS, batch_df.filter(is_report), batch_id
            ),
            lambda: warehouse.append_batch(_REQUEST_COUNTS, counts, batch_id),
        )
        new_report_findings = _compute_partial_findings(
            warehouse.read(_REPORTS, report_days).filter(is_new),
            warehouse.read(_REQUEST_COUNTS, shift_dates(report_days, -1, 0, 1)),
        )
        new_request_findings = _compute_partial_findings(
            warehouse.read(_REPORTS, shift_dates(request_days, -1, 0, 1)).filter(
                ~is_new
            ),
            warehouse.read(_REQUEST_COUNTS, request_days).filter(is_new),
        )
        findings.upsert(new_report_findings.union(new_request_findings), batch_id)

    report_events = reports.dropna(subset="src_ip").selectExpr(
        "src_ip", "listed_at AS at", "report_id"
    )
    request_events = requests.filter(is_on_time()).selectExpr(
        "src_ip", "event_time AS at"
    )
    events = report_events.unionByName(
        request_events, allowMissingColumns=True
    ).withColumn("day", utc_date("at"))
    writers = [
        batch_writer(events, folder, "findings", upsert_findings),
        rejected_requests_writer(requests, folder),
    ]
    return StreamJob(spark, [writers], findings.read)


def _compute_partial_findings(
    reports: DataFrame, request_counts: DataFrame
) -> DataFrame:
    """Compute partial findings by joining reports to request counts pre-aggregated by time block.

    All joins are hinted as sort-merge. Spark estimates a table's size from its files, ignoring any
    explode, and would otherwise broadcast the dozens of covering blocks that each report has.
    """
    second = col("second")
    counts_with_second = request_counts.withColumn("second", unix_seconds("at"))
    reported_ips = reports.select("src_ip").distinct()
    reported_ip_counts = skew_join(
        counts_with_second, reported_ips.hint("merge"), ["src_ip"], "left_semi"
    )
    counts_with_blocks = with_enclosing_blocks(reported_ip_counts, "second", lit(DAY))
    block_totals = counts_with_blocks.groupBy("src_ip", *BLOCK_KEY).agg(
        F.sum("count").alias("count"),
        F.min(second).alias("first"),
        F.max(second).alias("last"),
    )
    is_before = col("is_before")
    report_blocks = with_covering_blocks(
        _get_active_periods(reports, counts_with_second), "period_start", "period_end"
    )
    return skew_join(
        report_blocks, block_totals.hint("merge"), ["src_ip", *BLOCK_KEY]
    ).select(
        "report_id",
        "src_ip",
        col("at").alias("listed_at"),
        when(is_before, col("count")).otherwise(0).alias("requests_before"),
        when(~is_before, col("count")).otherwise(0).alias("requests_after"),
        timestamp_seconds("first").alias("first_request_time"),
        timestamp_seconds("last").alias("last_request_time"),
    )


def _get_active_periods(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the periods before and after each report, clipped to its IP's request time range."""
    periods = reports.withColumn("listing", ceil_epoch_second("at")).selectExpr(
        "*",
        f"""stack(2, true, listing - {DAY}, listing, false, listing, unix_seconds(at) + {HOUR} + 1)
            AS (is_before, period_start, period_end)""",
    )
    active_ranges = requests.groupBy("src_ip").agg(
        F.min("second").alias("active_start"), (F.max("second") + 1).alias("active_end")
    )
    return skew_join(periods, active_ranges.hint("merge"), ["src_ip"]).withColumns(
        {
            "period_start": greatest("period_start", "active_start"),
            "period_end": least("period_end", "active_end"),
        }
    )


def _merge_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy("report_id", "src_ip", "listed_at").agg(
        F.sum("requests_before").alias("requests_before"),
        F.sum("requests_after").alias("requests_after"),
        F.min("first_request_time").alias("first_request_time"),
        F.max("last_request_time").alias("last_request_time"),
    )
