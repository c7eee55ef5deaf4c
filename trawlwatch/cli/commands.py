"""CLI subcommand handlers."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from trawlwatch.analytics import audits, offenders, reports, rule_tuning
from trawlwatch.models.catalogue import MODELS
from trawlwatch.operators.labels import session_labels
from trawlwatch.operators.sessions import SESSION_KEY
from trawlwatch.plans import (
    compaction,
    daily_run,
    monitoring,
    replay,
    settlement,
    stages,
)
from trawlwatch.plans.cases import ANALYST_CASES, queue_cases
from trawlwatch.plans.lineage import line_lineage, session_lines, untraceable_verdicts
from trawlwatch.queries.catalogue import QUERIES
from trawlwatch.sources import layers
from trawlwatch.sources.inputs import (
    SCHEMAS,
    read_hostname_csv,
    read_log_files,
    read_table,
)
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.catalogue import STREAM_JOBS
from trawlwatch.streaming.feed import Feed

MAX_DISPLAY_ROWS = 100
STAGES = ("parse", "failures", "sessions", "features", "enrich", "score", "summary")
REPORTS = {
    report_fn.__name__: report_fn
    for report_fn in (
        reports.benign_vs_high_risk,
        reports.context_signals_by_band,
        reports.suspicious_ip_distribution,
        offenders.flagged_ip_concentration,
        offenders.ip_history_features,
        offenders.repeat_offender_streaks,
        audits.feature_range_audit,
        rule_tuning.feature_drift,
    )
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw layers from log files, partitioned by UTC date."""
    stages.ingest(Warehouse(spark, args.warehouse), _load_log_lines(spark, args.logs))


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline for a date or range, from raw lines to verdicts, checks and manifests."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup = _load_hostname_lookup(spark, args.hostnames)
    daily_run.raise_failures(
        daily_run.run_dates(warehouse, lookup, args.dates, args.settings)
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Rerun a single stage for a date or range."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = args.dates
    config = args.settings
    match args.name:
        case "parse":
            stages.parse(warehouse, dates)
        case "failures":
            stages.summarize_failures(warehouse, dates)
        case "sessions":
            stages.sessionize(warehouse, dates, config)
        case "features":
            stages.compute_features(warehouse, dates, config)
        case "enrich":
            stages.enrich(
                warehouse, _load_hostname_lookup(spark, args.hostnames), dates, config
            )
        case "score":
            stages.score(warehouse, dates, config)
        case "summary":
            stages.summarize_abuse(warehouse, dates)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Ingest new or late-arriving log lines and reprocess only the affected dates."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup = _load_hostname_lookup(spark, args.hostnames)
    lines = _load_log_lines(spark, args.logs)
    daily_run.raise_failures(
        replay.replay_lines(warehouse, lookup, lines, args.settings)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact session-layer date partitions that have too many files or oversized files."""
    warehouse = Warehouse(spark, args.warehouse)
    limits = args.settings.file_limits
    _show_or_write(
        compaction.compact_session_layers(warehouse, args.dates, limits), args.output
    )


def settle(spark: SparkSession, args: Namespace) -> None:
    """Replace provisional streaming verdicts with those from successful daily runs."""
    warehouse = Warehouse(spark, args.warehouse)
    successful_runs = warehouse.read(layers.MANIFESTS, args.dates).filter(
        "status = 'success'"
    )
    if missing_dates := set(args.dates).difference(
        row.process_date for row in successful_runs.collect()
    ):
        raise daily_run.RunFailed(
            dict.fromkeys(missing_dates, "no successful run to settle by")
        )
    batch_verdicts = warehouse.read(layers.SUSPICIOUS_SESSIONS, args.dates)
    outcomes = settlement.reconcile_verdicts(
        Warehouse(spark, args.folder), batch_verdicts, args.dates
    )
    _show_or_write(
        outcomes.groupBy("session_date", "outcome").count().sort("session_date"), None
    )


def cases(spark: SparkSession, args: Namespace) -> None:
    """Store and show the ranked queue of flagged IPs for analyst review."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_tables = [
        read_table(spark, args.data, name)
        for name in ("network_ranges", "ip_reputation")
    ]
    queue_cases(warehouse, *lookup_tables, args.dates)
    _show_or_write(
        warehouse.read(ANALYST_CASES, args.dates).sort("queue_rank", "session_date"),
        None,
    )


def lineage(spark: SparkSession, args: Namespace) -> None:
    """Show the raw lines of one session, or the lineage of every line."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.session_id:
        _show_or_write(
            session_lines(warehouse, args.process_date, args.session_id), args.output
        )
        return
    _show_or_write(line_lineage(warehouse, args.dates), args.output)
    print("Verdicts that their lines do not account for")
    _show_or_write(untraceable_verdicts(warehouse, args.dates), None)


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Print an overview of the warehouse for the given dates, or for all dates."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = args.dates
    scored_sessions = warehouse.read(layers.SUSPICIOUS_SESSIONS, dates)
    quarantine_counts = (
        warehouse.read(layers.QUARANTINED_RAW_LINES).groupBy("error_type").count()
    )
    top_sessions = reports.top_suspicious_sessions(
        scored_sessions, include_benign=args.include_benign
    )
    sections = {
        "Layers": monitoring.inspect_layers(warehouse, dates).sort(
            "process_date", "layer"
        ),
        "Undated lines": quarantine_counts.sort(desc("count")),
        "Parse failures": warehouse.read(layers.PARSE_FAILURE_SUMMARY, dates).sort(
            "process_date"
        ),
        "Risk bands": reports.risk_band_distribution(scored_sessions).sort(
            "session_date", "severity_rank"
        ),
        "Context": reports.context_tag_distribution(scored_sessions).sort(
            "session_date", "context_tag"
        ),
        "Most suspicious sessions": top_sessions.sort("session_date", "session_rank"),
        "Daily summary": warehouse.read(layers.DAILY_ABUSE_SUMMARY, dates).sort(
            "event_date"
        ),
    }
    for title, df in sections.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run an analyst's report on the stored verdicts."""
    scored_sessions = Warehouse(spark, args.warehouse).read(
        layers.SUSPICIOUS_SESSIONS, args.dates
    )
    _show_or_write(REPORTS[args.name](scored_sessions), args.output)


def trace(spark: SparkSession, args: Namespace) -> None:
    """Show the first requests of one session, or of every high-risk session."""
    warehouse = Warehouse(spark, args.warehouse)
    column, value = (
        ("session_id", args.session_id) if args.session_id else ("risk_band", "high")
    )
    sessions = warehouse.read(layers.SUSPICIOUS_SESSIONS, args.dates).filter(
        col(column) == value
    )
    requests = reports.trace_sessions(
        warehouse.read(layers.SESSIONIZED_EVENTS, args.dates), sessions
    )
    _show_or_write(requests.sort(*SESSION_KEY, "event_order_in_session"), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement with the warehouse layers registered as views."""
    Warehouse(spark, args.warehouse).register_views()
    _show_or_write(spark.sql(args.statement), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on stored sessions and save it in a new folder."""
    model = MODELS[args.name]
    sessions = Warehouse(spark, args.warehouse).read(
        layers.SESSION_FEATURES_ENRICHED, args.dates
    )
    if model.needs_labels:
        reviews = spark.read.schema(SCHEMAS["session_reviews"]).parquet(args.reviews)
        sessions = sessions.join(session_labels(reviews), SESSION_KEY)
    model.train(sessions, args.model)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score stored sessions with a saved model."""
    sessions = Warehouse(spark, args.warehouse).read(
        layers.SESSION_FEATURES_ENRICHED, args.dates
    )
    _show_or_write(MODELS[args.name].predict(sessions, args.model), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _show_or_write(QUERIES[args.name](spark, args.data), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over folders of incoming Parquet files."""
    job_factory, tables = STREAM_JOBS[args.name]
    feeds = [Feed(spark, f"{args.feeds}/{table}", SCHEMAS[table]) for table in tables]
    job = job_factory(*[feed.stream() for feed in feeds], args.folder)
    if args.every is None:
        job.catch_up()
    else:
        job.start(args.every)
        spark.streams.awaitAnyTermination()


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_log_lines(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(SCHEMAS["access_log"]).parquet(path)
    return read_log_files(spark, path)


def _load_hostname_lookup(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(SCHEMAS["hostname_lookup"]).parquet(path)
    return read_hostname_csv(spark, path)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        df.write.parquet(output_path)
