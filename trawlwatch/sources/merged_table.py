"""Upserts on plain Parquet for tables whose rows are merged by aggregation."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trawlwatch.sources.folders import Folder, OwnFolder
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.writing import SUCCESS_MARKER_KEY, save


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table, stored as its latest snapshot plus subsequent change batches.

    ``merge`` reduces rows of the schema to one per key and must be associative and commutative.
    An upsert's cost depends only on its batch size, and every few batches the changes are compacted
    into a new snapshot. Each write goes to a new versioned folder and is committed by Spark's
    ``_SUCCESS`` marker, so the table stays readable if the job is interrupted at any point.

    Versions replaced by the latest snapshot are retained because a reader may still be using them.
    Older versions are never read again, and a running job deletes the ones it wrote itself.
    """

    folder: Folder
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    batches_per_snapshot: int = 8
    _written: dict[int, OwnFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self) -> DataFrame:
        return self.merge(self._rows(self._current_parts()))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows. Given increasing batch IDs, already committed batches are skipped."""
        version_paths = self._current_parts()
        latest_version = max(version_paths, default=-1)
        version = latest_version + 1 if batch_id is None else batch_id
        if version <= latest_version:
            return
        kind = "changes"
        if len(version_paths) >= self.batches_per_snapshot:
            kind = "snapshot"
            df = df.unionByName(self._rows(version_paths))
        attempt_folder = self._written[version] = self.folder.new_folder(
            f"{kind}={version}-"
        )
        save(
            self.merge(df),
            attempt_folder.path,
            mode="append",
            **{SUCCESS_MARKER_KEY: True},
        )
        if kind == "snapshot":
            for expired_version in [v for v in self._written if v < min(version_paths)]:
                self._written.pop(expired_version).remove()

    def _current_parts(self) -> dict[int, str]:
        attempts = [
            (int(attempt_id.partition("-")[0]), kind, attempt_id)
            for kind in ("changes", "snapshot")
            for attempt_id in self.folder.partition_values(kind)
        ]
        version_paths = {}
        for version, kind, attempt_id in sorted(attempts, reverse=True):
            attempt_folder = self.folder / f"{kind}={attempt_id}"
            if (attempt_folder / "_SUCCESS").exists():
                version_paths[version] = attempt_folder.path
                if kind == "snapshot":
                    break
        return version_paths

    def _rows(self, version_paths: dict[int, str]) -> DataFrame:
        spark = self.folder.spark
        if not version_paths:
            return create_small_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*version_paths.values())
