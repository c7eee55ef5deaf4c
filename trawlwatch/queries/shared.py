"""Input readers and pipeline helpers shared by the queries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.operators.enrich import enrich_sessions
from trawlwatch.operators.scoring import with_risk
from trawlwatch.plans import stages
from trawlwatch.plans.daily_run import raise_failures, run_dates
from trawlwatch.plans.manifests import STAGE_FAILURE
from trawlwatch.sources.inputs import known_bots, read_table, collect_setting_rows
from trawlwatch.sources.layers import RAW_LOGS
from trawlwatch.sources.scratch import new_scratch_path
from trawlwatch.sources.warehouse import Warehouse

# Origin of the site whose traffic is recorded in the request_events table.
SHOP_ORIGIN = "https://shop.example"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_events")


def read_session_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_archive")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_reviews")


def read_hostname_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hostname_lookup")


def load_site_config(spark: SparkSession, data_dir: str) -> Config:
    """Return the default config with known crawlers loaded from the ``bot_signatures`` table."""
    signatures = collect_setting_rows(read_table(spark, data_dir, "bot_signatures"))
    return replace(DEFAULTS, known_bots=known_bots(signatures))


def score_session_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_risk(read_session_archive(spark, data_dir))


def enrich_session_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    bots = load_site_config(spark, data_dir).known_bots
    return enrich_sessions(
        read_session_archive(spark, data_dir),
        read_hostname_lookup(spark, data_dir),
        bots,
    )


def run_pipeline_in_new_warehouse(
    spark: SparkSession, data_dir: str, log_lines: DataFrame
) -> Warehouse:
    """Run the pipeline for every date in ``log_lines`` and return the new warehouse."""
    warehouse = create_scratch_warehouse(spark)
    stages.ingest(warehouse, log_lines)
    run_dates_and_get_manifests(warehouse, data_dir, warehouse.stored_dates(RAW_LOGS))
    return warehouse


def run_dates_and_get_manifests(
    warehouse: Warehouse, data_dir: str, dates: list[date]
) -> DataFrame:
    """Run the pipeline for the given dates and return their manifests."""
    spark = warehouse.spark
    manifests = run_dates(
        warehouse,
        read_hostname_lookup(spark, data_dir),
        dates,
        load_site_config(spark, data_dir),
    )
    raise_on_stage_failure(manifests)
    return manifests


def raise_on_stage_failure(manifests: DataFrame) -> None:
    """Raise on stage failures, which leave partial output; validation failures are only reported."""
    raise_failures(manifests.filter(col("failure") == STAGE_FAILURE))
