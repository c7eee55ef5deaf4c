"""Daily pipeline: run all stages from raw lines to verdicts, then validate and write a manifest."""

import logging
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trawlwatch.config import DEFAULTS, Config
from trawlwatch.dates import DateLike, as_dates, requested_dates
from trawlwatch.plans import stages
from trawlwatch.plans.manifests import BatchTiming, build_manifests
from trawlwatch.plans.monitoring import run_metrics
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.layers import MANIFESTS, RAW_LOGS, SUSPICIOUS_SESSIONS
from trawlwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """One or more dates failed. Their manifests were written and all other dates completed."""

    def __init__(self, errors: dict[date, str]) -> None:
        self.errors = errors
        details = "".join(
            f"\n  {day}: {error}" for day, error in sorted(errors.items())
        )
        super().__init__(f"failed process dates:{details}")


def run_day(
    warehouse: Warehouse,
    lookup: DataFrame,
    process_date: DateLike,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Process one date and return its verdicts.

    On failure, raises ``RunFailed`` after recording the error in the manifest.
    """
    backfill(warehouse, lookup, process_date=process_date, config=config)
    return warehouse.read(SUSPICIOUS_SESSIONS, process_date)


def backfill(
    warehouse: Warehouse,
    lookup: DataFrame,
    *,
    process_date: DateLike | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Process one date or an inclusive range, then raise a single ``RunFailed`` if any failed."""
    dates = requested_dates(process_date, start_date, end_date)
    manifests = run_dates(warehouse, lookup, dates, config)
    raise_failures(manifests)
    return manifests


def run_dates(
    warehouse: Warehouse,
    lookup: DataFrame,
    dates: Iterable[DateLike],
    config: Config = DEFAULTS,
) -> DataFrame:
    """Process the given dates, continuing on failure, and return their manifests.

    Dates run in batches, with one Spark job per stage and batch. Every write overwrites whole date
    partitions, so an interrupted run is recovered by rerunning it. For a date with no raw lines,
    only the manifest is written, which preserves data derived from logs that have since expired.
    """
    days = as_dates(dates)
    for batch in _batch_dates(
        days, set(warehouse.stored_dates(RAW_LOGS)), config.dates_per_batch
    ):
        _Batch(warehouse, lookup, config, len(batch)).run(batch)
    return warehouse.read(MANIFESTS, days)


def raise_failures(manifests: DataFrame) -> None:
    """Raise ``RunFailed`` if any of the manifests records a failure."""
    failed = manifests.filter(col("status") == "failed").select(
        "process_date", "error_message"
    )
    if errors := dict(failed.collect()):
        raise RunFailed(errors)


def _batch_dates(
    days: list[date], days_with_logs: set[date], size: int
) -> Iterator[list[date]]:
    """Yield batches of dates. Dates without logs are cheap and do not count towards ``size``."""
    batch, nonempty_count = [], 0
    for day in days:
        if day in days_with_logs and nonempty_count == size:
            yield batch
            batch, nonempty_count = [], 0
        batch.append(day)
        nonempty_count += day in days_with_logs
    if batch:
        yield batch


class _Batch:
    """A group of dates that share a start time and run in the same Spark jobs until one fails."""

    def __init__(
        self, warehouse: Warehouse, lookup: DataFrame, config: Config, size: int
    ) -> None:
        self.warehouse = warehouse
        self.config = config
        self.size = size
        self.started = datetime.now(UTC)
        self.incomplete_look_backs: set[date] = set()
        self.stages: list[Callable[[list[date]], None]] = [
            lambda days: stages.parse(warehouse, days),
            self._sessionize,
            lambda days: stages.compute_features(warehouse, days, config),
            lambda days: stages.enrich(warehouse, lookup, days, config),
            lambda days: stages.score(warehouse, days, config),
            lambda days: stages.summarize_abuse(warehouse, days),
        ]

    def run(self, days: list[date], completed_stages: int = 0) -> None:
        log.info("running %d date(s) from %s to %s", len(days), days[0], days[-1])
        try:
            input_dates = (
                self.warehouse.read(RAW_LOGS, days).select("dt").distinct().collect()
            )
            while input_dates and completed_stages < len(self.stages):
                self.stages[completed_stages]([row.dt for row in input_dates])
                completed_stages += 1
            self._record(run_metrics(self.warehouse, days), days)
        except Exception as error:
            log.warning("the run of %s to %s failed", days[0], days[-1], exc_info=True)
            if len(days) == 1:
                self._record_failure(days[0], error)
                return
            # The error does not identify the failing date, so bisect the batch and retry each half.
            midpoint = len(days) // 2
            self.run(days[:midpoint], completed_stages)
            self.run(days[midpoint:], completed_stages)

    def _sessionize(self, days: list[date]) -> None:
        incomplete_days, _ = run_concurrently(
            self.warehouse.spark,
            lambda: stages.sessionize(self.warehouse, days, self.config),
            lambda: stages.summarize_failures(self.warehouse, days),
        )
        self.incomplete_look_backs.update(incomplete_days)

    def _record(
        self, metrics: DataFrame, days: list[date], stage_error: str | None = None
    ) -> None:
        timing = BatchTiming(self.started, datetime.now(UTC), self.size)
        manifests = build_manifests(
            metrics, timing, stage_error, self.incomplete_look_backs
        )
        self.warehouse.write(MANIFESTS, manifests, days)

    def _record_failure(self, day: date, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
        try:
            self._record(run_metrics(self.warehouse, day), [day], message)
        except Exception:
            log.warning("the layers of %s cannot be measured", day, exc_info=True)
            fallback_metrics = create_small_dataframe(
                self.warehouse.spark, "process_date date", [{"process_date": day}]
            )
            self._record(fallback_metrics, [day], f"{message} (layers not measured)")
