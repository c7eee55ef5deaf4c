"""Late-data filtering: the first stage of every windowed job, accounting for every input request.

Spark silently drops rows older than the watermark. This filter tracks the same watermark itself,
one stage upstream of the window aggregations. It forwards only the requests that they are
guaranteed to accept, and writes all others to the side table ``left_out``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from trawlwatch.functions.clock import MICROS_PER_SECOND, instant_literal
from trawlwatch.runtime import run_concurrently
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.sources.writing import save
from trawlwatch.streaming.feed import (
    ALLOWED_LATENESS_SECONDS,
    Feed,
    is_heartbeat,
    is_on_time,
    left_out,
)
from trawlwatch.streaming.job import await_downstream_queries, batch_writer

# On-time requests processed in arrival order never lag by this much.
WATERMARK_DELAY_SECONDS = ALLOWED_LATENESS_SECONDS + 1


class _AdmittedBatch(NamedTuple):
    """An admitted batch's ID, its minimum event time, and the maximum across all batches so far."""

    batch_id: int
    earliest: int
    clock: int

    @property
    def folder_name(self) -> str:
        return f"batch={'_'.join(map(str, self))}"


@dataclass(frozen=True)
class LateDataFilter:
    """Filters ``requests`` for the job in ``folder``. ``shape`` projects the columns it needs."""

    requests: DataFrame
    folder: str
    shape: Callable[[DataFrame], DataFrame]

    def writer(self) -> DataStreamWriter:
        return batch_writer(self.requests, self.folder, "gate", self._admit)

    def stream(self) -> DataFrame:
        """Stream the admitted requests and heartbeats, with a watermark that drops none of them."""
        spark = self.requests.sparkSession
        schema = self.shape(self.requests).schema.toDDL()
        admitted_df = Feed(
            spark, self._admitted.path, schema, max_batch_bytes=None
        ).stream()
        return admitted_df.withWatermark(
            "event_time", f"{WATERMARK_DELAY_SECONDS} seconds"
        )

    def read(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read the admitted rows in a time range, scanning only the batches that overlap it.

        The range must contain at least one request.
        """
        paths = [
            (self._admitted / batch.folder_name).path
            for batch in self._admissions()
            if batch.earliest <= end_micros and start_micros <= batch.clock
        ]
        reader = self.requests.sparkSession.read.schema(
            self.shape(self.requests).schema
        )
        time_range = instant_literal(start_micros), instant_literal(end_micros)
        return reader.parquet(*paths).filter(col("event_time").between(*time_range))

    @property
    def _admitted(self) -> Folder:
        return Folder(self.requests.sparkSession, self.folder) / "admitted"

    def _admissions(self) -> list[_AdmittedBatch]:
        names = self._admitted.partition_values("batch")
        return sorted(_AdmittedBatch(*map(int, name.split("_"))) for name in names)

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark's watermark starts at the epoch, so nothing from before 1970 can be admitted.
        previous = max(self._admissions(), default=_AdmittedBatch(-1, 0, 0))
        if batch_id <= previous.batch_id:
            return
        watermark = max(0, previous.clock - WATERMARK_DELAY_SECONDS * MICROS_PER_SECOND)
        is_after_watermark = col("event_time") > instant_literal(watermark)
        event_micros = unix_micros("event_time")
        bounds = Observation()
        admitted_df = self.shape(
            batch_df.filter((is_on_time() | is_heartbeat()) & is_after_watermark)
        )
        admitted_df = admitted_df.observe(
            bounds,
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
        )
        rejected_df = left_out(batch_df, is_after_watermark)
        side_table = Layer(
            "left_out", rejected_df.schema.toDDL(), None, rebalanced=True
        )
        spark = batch_df.sparkSession
        staging_dir = Folder(spark, self.folder).new_folder("_admitting-")
        run_concurrently(
            spark,
            lambda: save(admitted_df, staging_dir.path, mode="append"),
            lambda: Warehouse(spark, self.folder).append_batch(
                side_table, rejected_df, batch_id
            ),
        )
        # A single move commits the whole batch together with the updated maximum event time.
        max_event_micros = max(previous.clock, bounds.get["last"] or 0)
        current = _AdmittedBatch(
            batch_id, bounds.get["first"] or max_event_micros, max_event_micros
        )
        staging_dir.move_to(self._admitted / current.folder_name)
        await_downstream_queries(self.requests.sparkSession, self.folder, "gate")
