"""Exactly-once ingestion of streaming log lines and requests into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_micros

from trawlwatch.functions.clock import instant_literal, utc_date
from trawlwatch.operators.ingest import undated_lines, with_line_date
from trawlwatch.operators.parse import (
    OTHER_DATE,
    PARSED,
    validate_lines,
    parse_failures,
    parsed_events,
    prefilter_parse_failures,
)
from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources import layers
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.feed import is_heartbeat
from trawlwatch.streaming.job import StreamJob, batch_writer

# Valid lines where the date in the first bracket differs from the date in the timestamp field.
OTHER_DATE_LINES = Layer("other_date_lines", layers.RAW_LOGS.schema, "dt")
LANDED_REQUESTS = Layer(
    "requests",
    """event_id bigint, event_date date, event_time timestamp, src_ip string, method string,
    path string, query_string string, protocol string, status_code int, bytes_sent bigint,
    referer string, user_agent string, ingested_at timestamp, source_file string,
    batch_id bigint""",
    "event_date",
)


def log_ingest_job(lines: DataFrame, folder: str) -> StreamJob:
    """Parse each incoming line and route it to the event table or a quarantine table.

    ``folder`` becomes a warehouse in which any date can be processed once its lines have arrived.
    The job's result reports the outcome of every line.
    """
    warehouse = Warehouse(lines.sparkSession, folder)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_date = col("dt").isNotNull()
        suspect_df = prefilter_parse_failures(batch_df).persist()
        routes = {
            layers.RAW_LOGS: batch_df.filter(has_date),
            layers.NORMALIZED_EVENTS: parsed_events(batch_df.filter(has_date)),
            layers.QUARANTINED_RAW_EVENTS: parse_failures(suspect_df.filter(has_date)),
            layers.QUARANTINED_RAW_LINES: undated_lines(suspect_df),
            OTHER_DATE_LINES: validate_lines(suspect_df).filter(
                col("outcome") == OTHER_DATE
            ),
        }
        writes = [
            partial(warehouse.append_batch, *route, batch_id)
            for route in routes.items()
        ]
        try:
            run_concurrently(batch_df.sparkSession, *writes)
        finally:
            suspect_df.unpersist()

    writer = batch_writer(with_line_date(lines), folder, "lines", route_batch)
    return StreamJob(
        warehouse.spark, [[writer]], lambda: _read_line_outcomes(warehouse)
    )


def _read_line_outcomes(warehouse: Warehouse) -> DataFrame:
    request_fields = ["event_time", "src_ip", "path_template", "status_code"]
    sources = {
        PARSED: (layers.NORMALIZED_EVENTS, ["event_date AS dt", *request_fields]),
        "failed": (
            layers.QUARANTINED_RAW_EVENTS,
            ["process_date AS dt", "error_code AS reason"],
        ),
        "undated": (layers.QUARANTINED_RAW_LINES, ["error_type AS reason"]),
        OTHER_DATE: (OTHER_DATE_LINES, ["dt"]),
    }
    source_dfs = [
        warehouse.read(layer).selectExpr("line_id", f"'{outcome}' AS outcome", *columns)
        for outcome, (layer, columns) in sources.items()
    ]
    outcomes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    return outcomes.select("line_id", "outcome", "reason", "dt", *request_fields)


def request_dedup_job(requests: DataFrame, folder: str) -> StreamJob:
    """Deduplicate requests into the table ``requests``, including late and incomplete ones.

    Deduplication state would either grow without bound or, with a watermark, drop late requests,
    so each batch is anti-joined against the target table instead. A duplicate has the same date
    and ``ingested_at`` as its original, so only the IDs within the batch's dates and ingestion
    time range are checked.
    """
    warehouse = Warehouse(requests.sparkSession, folder)

    def append_new_requests(batch_df: DataFrame, batch_id: int) -> None:
        ingested_micros = unix_micros("ingested_at")
        dates, start, end = batch_df.select(
            collect_set("event_date"), F.min(ingested_micros), F.max(ingested_micros)
        ).first()
        time_range = instant_literal(start), instant_literal(end)
        existing_df = warehouse.read(LANDED_REQUESTS, dates, with_undated=True).filter(
            col("ingested_at").between(*time_range) & (col("batch_id") < batch_id)
        )
        new_df = skew_join(
            batch_df, existing_df.select("event_id"), ["event_id"], "left_anti"
        )
        warehouse.append_batch(LANDED_REQUESTS, new_df.distinct(), batch_id)

    dated_df = requests.filter(~is_heartbeat()).withColumn(
        "event_date", utc_date("event_time")
    )
    writer = batch_writer(dated_df, folder, "requests", append_new_requests)
    return StreamJob(
        warehouse.spark,
        [[writer]],
        lambda: warehouse.read(LANDED_REQUESTS).drop("batch_id"),
    )
