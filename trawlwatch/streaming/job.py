"""Run a job's streaming queries, either continuously or until they have caught up."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trawlwatch.runtime import is_local, session_defaults
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.writing import TIMESTAMP_MICROS_CONF
from trawlwatch.streaming.feed import left_out

# Applied unless the Spark session overrides them. State is stored off-heap, and a high-volume
# visitor's requests are merged into sessions within each task before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A pipeline of streaming queries and its result. Each step reads the output of earlier steps.

    A job's tables and checkpoints share one folder. Recreating the job on that folder resumes it
    without data loss or duplicates.
    """

    spark: SparkSession
    steps: Sequence[Sequence[DataStreamWriter]]
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Run until the returned queries are stopped."""
        return self._started({"processingTime": every}, look_every="2s")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self._started({"availableNow": True}, look_every="50ms")
        try:
            for query in queries[: len(self.steps[0])]:
                query.awaitTermination()
            for query in queries[len(self.steps[0]) :]:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    def _started(self, trigger: dict, look_every: str) -> list[StreamingQuery]:
        """Start all queries. The first step uses ``trigger``; later steps run as input arrives."""
        first_step, *later_steps = self.steps
        writers = [
            *(writer.trigger(**trigger) for writer in first_step),
            *chain(*later_steps),
        ]
        queries = []
        with _stream_defaults(self.spark, look_every), ExitStack() as on_failure:
            for writer in reversed(writers):
                queries.insert(0, writer.start())
                on_failure.callback(queries[0].stop)
            on_failure.pop_all()
        return queries


@dataclass(frozen=True)
class Sink:
    """A stream appended exactly once to the Parquet table ``<folder>/<name>``."""

    rows: DataFrame
    folder: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def writer(self) -> DataStreamWriter:
        writer = _checkpointed_writer(self.rows, self.folder, self.name)
        return writer.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)
        return df.select(self.rows.columns)

    def stream(self) -> DataFrame:
        spark = self.rows.sparkSession
        Folder(spark, self.path).create()
        return spark.readStream.schema(self.rows.schema.toDDL()).parquet(self.path)


def rejected_requests_writer(requests: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that appends a job's rejected requests to its side table ``left_out``."""
    return Sink(left_out(requests), folder, "left_out").writer()


def batch_writer(
    df: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``process_batch`` with each batch and its ID.

    The callback must be idempotent, because the last batch may be replayed.
    """
    return _checkpointed_writer(df, folder, name).foreachBatch(process_batch)


def await_downstream_queries(
    spark: SparkSession, folder: str, caller_name: str
) -> None:
    """Wait for a job's other queries, so that their batches never grow beyond the caller's."""
    for query in spark.streams.active:
        job_folder, _, name = (query.name or "").rpartition("/")
        if job_folder == folder and name != caller_name:
            query.processAllAvailable()


def _checkpointed_writer(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    writer = df.writeStream.queryName(f"{folder}/{name}")
    return writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")


def _stream_defaults(spark: SparkSession, look_every: str) -> AbstractContextManager:
    """Temporarily apply the streaming defaults to the Spark session.

    A query copies the session config at startup, so it is safe to restore the config afterwards.
    """
    settings = {"spark.sql.streaming.pollingDelay": look_every}
    # State partitions are fixed at the first start and never coalesced. Local mode needs one per
    # core. A cluster may start small and scale out, so it keeps the session's own setting.
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return session_defaults(
        spark, {**STREAM_DEFAULTS, **TIMESTAMP_MICROS_CONF, **settings}
    )
