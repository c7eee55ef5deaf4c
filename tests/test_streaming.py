"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, rows, run_sql
from tests.rows import (
    DAY_2,
    THREE_DAY_LOG_LINES,
    timestamp_at,
    make_dataframe,
    line,
    request,
)
from trawlwatch import cli
from trawlwatch.functions.clock import DAY, HOUR, MINUTE
from trawlwatch.plans.daily_run import run_day
from trawlwatch.queries.definitions import build_sql_definition
from trawlwatch.sources.inputs import SCHEMAS, read_table
from trawlwatch.sources.layers import NORMALIZED_EVENTS, SUSPICIOUS_SESSIONS
from trawlwatch.sources.merged_table import MergedTable
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.catalogue import ARRIVAL_COLUMNS, STREAM_JOBS
from trawlwatch.streaming.feed import Feed
from trawlwatch.streaming.playback import split_into_deliveries


class StreamingJobHarness:
    """Manage a streaming job's directories, rebuilding the job on each run to simulate a restart."""

    def __init__(self, spark, folder, name, **feed_options):
        self.spark = spark
        self.folder = folder
        self.feed_options = feed_options
        self.define_job, self.tables = STREAM_JOBS[name]

    def deliver(self, batch, table="request_events"):
        batch = (
            make_dataframe(self.spark, table, batch)
            if isinstance(batch, list)
            else batch
        )
        batch.coalesce(1).write.mode("append").parquet(str(self.folder / table))

    def job(self):
        feeds = [
            Feed(
                self.spark, str(self.folder / name), SCHEMAS[name], **self.feed_options
            )
            for name in self.tables
        ]
        return self.define_job(
            *[feed.stream() for feed in feeds], str(self.folder / "job")
        )

    def run(self):
        job = self.job()
        job.catch_up()
        return job.result()


def make_heartbeat(second):
    return {
        "event_id": None,
        "event_time": timestamp_at(second),
        "ingested_at": timestamp_at(second),
    }


def make_request_burst(minute):
    return [request(minute * MINUTE)] * 30


def test_delayed_request_merges_open_sessions_and_invalid_requests_are_rejected(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "sessions")
    harness.deliver([request(0), request(3600), request(9000, lag=0, src_ip="other")])
    assert rows(harness.run()) == []
    invalid_requests = [
        request(1, lag=9500),
        request(9900, lag=-1),
        request(9900, src_ip=None),
    ]
    harness.deliver(
        [request(1800, lag=7200), *invalid_requests, make_heartbeat(4 * HOUR)]
    )
    assert rows(harness.run()) == [
        ("192.0.2.1", "Browser/1", timestamp_at(0), timestamp_at(3600), 3, 300)
    ]
    rejected = spark.read.parquet(str(tmp_path / "job" / "left_out"))
    assert rows(rejected.select("reason")) == [
        ("ahead_of_arrival",),
        ("incomplete",),
        ("late",),
    ]


@pytest.mark.parametrize(
    "name", ["sessions", "session_verdicts", "rate_alerts", "alert_cooldown"]
)
def test_every_request_is_processed_or_rejected_regardless_of_file_arrival_time(
    spark, tmp_path, name
):
    harness = StreamingJobHarness(spark, tmp_path, name, max_batch_bytes=1)
    pre_epoch = make_request_burst(-(10**8))
    late = make_request_burst(0) + make_request_burst(5 * 60)
    live = make_request_burst(7 * 60)
    end_of_backfill = [make_heartbeat(DAY), make_heartbeat(2 * DAY)]
    for batch in (pre_epoch + make_request_burst(6 * 60), late, end_of_backfill, live):
        harness.deliver(batch)
    windows_per_request = 2 if name == "rate_alerts" else 1
    assert (
        rows(harness.run().select("request_count")) == [(30,)] * 2 * windows_per_request
    )
    rejected = spark.read.parquet(str(tmp_path / "job" / "left_out"))
    assert rows(rejected.groupBy("reason").count()) == [("behind_watermark", 90)]
    assert len(list((tmp_path / "job" / "admitted").iterdir())) == 4


def test_daily_run_on_streaming_output_matches_batch_run(spark, tmp_path, finished_run):
    harness = StreamingJobHarness(spark, tmp_path, "log_ingest")
    harness.deliver(list(map(line, THREE_DAY_LOG_LINES)), "access_log")
    outcomes = rows(harness.run())
    streaming_warehouse = Warehouse(spark, str(tmp_path / "job"))
    verdicts = run_day(
        streaming_warehouse, make_dataframe(spark, "hostname_lookup", []), DAY_2
    )
    assert_same_rows(verdicts, finished_run.read(SUSPICIOUS_SESSIONS, DAY_2))
    assert (
        streaming_warehouse.read(NORMALIZED_EVENTS).count() == 6
        and rows(harness.run()) == outcomes
    )


def test_alert_stays_open_across_restarts_and_closes_on_low_traffic(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "alert_cooldown")
    harness.deliver(
        [
            *make_request_burst(0),
            *make_request_burst(14),
            *make_request_burst(15),
            request(2 * HOUR + 5 * MINUTE),
        ]
    )
    assert rows(harness.run()) == []
    harness.deliver([request(5 * HOUR)])
    assert rows(harness.run()) == [
        ("192.0.2.1", timestamp_at(0), 30, 1),
        ("192.0.2.1", timestamp_at(900), 30, 0),
    ]


def test_deduplicates_requests_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "request_dedup")
    first_batch = [
        request(0, event_id=1),
        request(None, event_id=2),
        request(90 * DAY, event_id=3),
    ]
    for batch in (first_batch, [*first_batch, request(0, event_id=4)]):
        harness.deliver(batch * 2)
        deduplicated = harness.run()
    assert rows(deduplicated.select("event_id")) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("step", [1, -1])
def test_reputation_join_tolerates_lag_in_either_stream(spark, tmp_path, step):
    harness = StreamingJobHarness(spark, tmp_path, "reputation_alerts")
    offsets = (-DAY - 1, -DAY, -1, 0, HOUR, HOUR + 1, 9 * DAY)
    requests = [request(DAY + offset) for offset in offsets]
    listings = [
        {"src_ip": "192.0.2.1", "listed_at": timestamp_at(day * DAY)} for day in (1, 20)
    ]
    for batch, table in [(requests, "request_events"), (listings, "ip_reputation")][
        ::step
    ]:
        harness.deliver(batch, table)
        alerts = harness.run()
    assert rows(alerts) == [
        (
            1,
            "192.0.2.1",
            timestamp_at(DAY),
            2,
            2,
            timestamp_at(0),
            timestamp_at(DAY + HOUR),
        )
    ]


@pytest.mark.parametrize(
    ("name", "owner", "write"),
    [
        ("log_ingest", Warehouse, "append_batch"),
        ("request_dedup", Warehouse, "append_batch"),
        ("session_verdicts", Warehouse, "append_batch"),
        ("ip_profiles", MergedTable, "upsert"),
        ("reputation_alerts", MergedTable, "upsert"),
    ],
)
def test_crash_between_batch_write_and_commit_does_not_double_count(
    spark, tmp_path, awkward_data, monkeypatch, name, owner, write
):
    harness = StreamingJobHarness(spark, tmp_path, name)
    original_write = getattr(owner, write)
    call_counter = count()

    def write_then_crash_once(*args):
        original_write(*args)
        if next(call_counter) == 0:
            raise OSError("lost the machine")

    batches_by_table = {
        table: split_into_deliveries(
            read_table(spark, str(awkward_data), table),
            ARRIVAL_COLUMNS[table],
            deliveries=2,
            run_out_clock=table == "request_events",
        )
        for table in harness.tables
    }
    monkeypatch.setattr(owner, write, write_then_crash_once)
    for table, (first_batch, _) in batches_by_table.items():
        harness.deliver(first_batch, table)
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        harness.run()
    for table, (_, second_batch) in batches_by_table.items():
        harness.deliver(second_batch, table)
    assert_same_rows(
        harness.run(), run_sql(awkward_data, build_sql_definition(f"stream_{name}"))
    )


def test_job_runs_continuously_and_resumes_from_cli(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "ip_profiles")
    (query,) = harness.job().start(every="1 second")
    try:
        harness.deliver([request(50, path="/newest")])
        query.processAllAvailable()
    finally:
        query.stop()
    harness.deliver([request(7, lag=9 * DAY, path="/older")])
    path_args = ["--feeds", str(tmp_path), "--folder", str(tmp_path / "job")]
    assert cli.main(["stream", "ip_profiles", *path_args], spark) == 0
    assert rows(harness.job().result()) == [
        (
            "192.0.2.1",
            timestamp_at(7),
            timestamp_at(50),
            2,
            0,
            200,
            "Browser/1",
            "/newest",
        )
    ]


def test_joins_listings_to_requests_without_broadcast(
    spark, tmp_path, monkeypatch, capsys
):
    original_upsert = MergedTable.upsert

    def explain_and_upsert(table, matches, batch_id):
        matches.explain()
        original_upsert(table, matches, batch_id)

    monkeypatch.setattr(MergedTable, "upsert", explain_and_upsert)
    harness = StreamingJobHarness(spark, tmp_path, "reputation_alerts")
    boundary_seconds = [-1, 0, DAY - 1, DAY, DAY + HOUR, DAY + HOUR + 1]
    seconds_by_ip = {
        "busy": boundary_seconds,
        "once": [DAY],
        "early": [-1],
        "silent": [],
    }
    harness.deliver(
        [
            request(second, src_ip=ip)
            for ip in seconds_by_ip
            for second in seconds_by_ip[ip]
        ]
    )
    harness.deliver(
        [{"src_ip": ip, "listed_at": timestamp_at(DAY)} for ip in seconds_by_ip],
        "ip_reputation",
    )
    assert rows(harness.run()) == [
        (1, "busy", timestamp_at(DAY), 2, 2, timestamp_at(0), timestamp_at(DAY + HOUR)),
        (2, "once", timestamp_at(DAY), 0, 1, timestamp_at(DAY), timestamp_at(DAY)),
    ]
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
