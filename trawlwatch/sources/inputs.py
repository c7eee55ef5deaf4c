"""Schemas and readers for the input tables, including plain-text and CSV sources."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

from trawlwatch.config import KnownBots
from trawlwatch.sources.layers import SESSION_FEATURES

MAX_SETTING_ROWS = 10_000

SCHEMAS = {
    "access_log": "line_id bigint, source_file string, received_at timestamp, raw_line string",
    "request_events": """
        event_id bigint, event_time timestamp, src_ip string, method string, path string,
        query_string string, protocol string, status_code int, bytes_sent bigint, referer string,
        user_agent string, ingested_at timestamp, source_file string""",
    "session_archive": SESSION_FEATURES.schema,
    "session_reviews": """
        review_id bigint, session_date date, session_id string, reviewed_at timestamp,
        verdict string""",
    "hostname_lookup": "client string, hostname string, alias_list string",
    "hostname_updates": """
        update_id bigint, client string, resolved_at timestamp, action string, hostname string,
        alias_list string""",
    "ip_reputation": """
        report_id bigint, src_ip string, feed string, category string, confidence int,
        listed_at timestamp, expires_at timestamp""",
    "bot_signatures": "pattern string, kind string, crawler_name string",
    "robots_rules": "agent string, directive string, path_prefix string",
    "rule_sets": """
        rule_set string, requests_per_minute double, unique_paths double,
        unique_path_templates double, missing_referer_ratio double, html_to_asset_ratio double,
        status_4xx_ratio double, mean_inter_request_gap double, high_min_score int,
        medium_min_score int, low_min_score int""",
    "network_ranges": """
        range_id bigint, first_ip bigint, last_ip bigint, asn bigint, network_name string,
        network_kind string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text logs, optionally compressed, as one row per line with its source file.

    Line numbers are unavailable when text is read in splits, so ``line_id`` is a hash of the file
    path and line text. It is stable across reads, and identical lines in a file share the same ID.
    ``file_position`` increases monotonically within a file.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS source_file",
        "value AS raw_line",
        "array(_metadata.file_block_start, monotonically_increasing_id()) AS file_position",
    )
    return lines_df.select(text_line_id().alias("line_id"), "*")


def text_line_id() -> Column:
    return xxhash64("source_file", "raw_line")


def read_hostname_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a reverse DNS lookup CSV with a header. Columns are strings and may be in any order."""
    return spark.read.csv(path, header=True, escape='"').select(
        "client", "hostname", "alias_list"
    )


def collect_setting_rows(settings_df: DataFrame) -> list[Row]:
    """Collect distinct rows of a manually maintained settings table to compile into expressions."""
    rows = settings_df.distinct().take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"a settings table may hold at most {MAX_SETTING_ROWS} distinct rows"
        )
    return rows


def group_crawlers_by_name(signatures: list[Row]) -> dict[str, KnownBots]:
    """Group signature patterns by crawler name."""
    return {
        name: known_bots([row for row in signatures if row.crawler_name == name])
        for name in sorted({row.crawler_name for row in signatures})
    }


def known_bots(signatures: list[Row]) -> KnownBots:
    """Build the crawler domain and user agent patterns from ``bot_signatures`` rows."""

    def get_patterns(kind: str) -> tuple[str, ...]:
        return tuple(sorted({row.pattern for row in signatures if row.kind == kind}))

    return KnownBots(
        domains=get_patterns("domain"), user_agents=get_patterns("user_agent")
    )
