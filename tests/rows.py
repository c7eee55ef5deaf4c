"""Builders for input rows. All IP addresses, user agents and log lines in these tests are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlwatch.functions.clock import DAY, HOUR
from trawlwatch.sources.inputs import SCHEMAS

START = datetime(2025, 3, 3)
DAY_1, DAY_2, DAY_3, DAY_4 = (START.date() + timedelta(days=n) for n in range(4))
ORIGIN = "https://shop.example"


def timestamp_at(seconds: float) -> datetime:
    """Return a naive UTC timestamp the given number of seconds after the start of DAY_1."""
    return START + timedelta(seconds=seconds)


def request(second: int | None, lag: float = 1, **changes) -> dict:
    return {
        "event_time": None if second is None else timestamp_at(second),
        "src_ip": "192.0.2.1",
        "method": "GET",
        "path": "/a",
        "protocol": "HTTP/1.1",
        "status_code": 200,
        "bytes_sent": 100,
        "user_agent": "Browser/1",
        "ingested_at": timestamp_at((second or 0) + lag),
        "source_file": "edge1/access.json",
        **changes,
    }


def format_log_line(
    second: int = 0,
    target: str = "/a",
    ip: str = "192.0.2.1",
    request_line: str | None = None,
    size: str = "100",
    referer: str = "-",
    agent: str = "Browser/1",
) -> str:
    """Format an access log line with its timestamp in UTC+03:30."""
    request_line = f"GET {target} HTTP/1.1" if request_line is None else request_line
    timestamp = timestamp_at(second + 12600).strftime("%d/%b/%Y:%H:%M:%S +0330")
    return (
        f'{ip} - - [{timestamp}] "{request_line}" 200 {size} "{referer}" "{agent}" "-"'
    )


# The second and third lines form a session spanning midnight; the last two are deliberately malformed.
THREE_DAY_LOG_LINES = [
    format_log_line(HOUR),
    format_log_line(DAY - 60),
    format_log_line(DAY + 60),
    format_log_line(DAY + 300, ip="192.0.2.2"),
    format_log_line(DAY + 9 * HOUR),
    format_log_line(2 * DAY + HOUR, referer="https://shop.example/"),
    format_log_line(2 * HOUR, size="many"),
    "no timestamp",
]


def line(text: str, received: float = 0, **changes) -> dict:
    return {
        "raw_line": text,
        "received_at": timestamp_at(received),
        "source_file": "web1/a.log",
        **changes,
    }


def session(session_id: str = "s1", day: date = DAY_1, **changes) -> dict:
    """Build a session row whose default values trigger no scoring rules."""
    return {
        "session_id": session_id,
        "session_date": day,
        "src_ip": "192.0.2.1",
        "user_agent": "Browser/1",
        "session_start_ts": datetime(day.year, day.month, day.day, 10),
        "request_count": 10,
        "requests_per_minute": 2.0,
        "session_duration_sec": 300,
        "unique_paths": 5,
        "unique_path_templates": 4,
        "missing_referer_ratio": 0.1,
        "html_to_asset_ratio": 0.5,
        "status_4xx_ratio": 0.0,
        "mean_inter_request_gap": 30.0,
        **changes,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table. A missing numeric ID defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    if pa.types.is_integer(schema[0].type):
        rows = [
            {schema[0].name: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ]
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables to the folder as Parquet. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return folder
