"""Storage for all layers, read and overwritten by date partition."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from trawlwatch.dates import DateLike, ProcessDates, as_dates, date_ranges
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.layers import LAYERS, Layer
from trawlwatch.sources.writing import SUCCESS_MARKER_KEY, save

# The folder name that Spark gives a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Used unless the session sets a codec. Snappy cannot compress the layers' hexadecimal hashes.
_CODEC = "zstd"


@dataclass(frozen=True)
class Warehouse:
    """Layers stored under ``root``, one folder each, partitioned by date."""

    spark: SparkSession
    root: str
    external: Mapping[Layer, DataFrame] = field(default_factory=dict)

    def with_external(self, layer: Layer, df: DataFrame) -> "Warehouse":
        """Return a copy that reads ``layer`` from an external source, such as a session archive."""
        return replace(self, external={**self.external, layer: df})

    def folder(self, layer: Layer) -> Folder:
        return Folder(self.spark, self.root) / layer.name

    def stored_dates(self, layer: Layer) -> list[date]:
        """List the partition dates in years 1 to 9999. ``beyond_calendar`` reads the other dates."""
        return as_dates(
            filter(_is_date, self.folder(layer).partition_values(layer.date_column))
        )

    def read(
        self,
        layer: Layer,
        dates: ProcessDates = None,
        with_undated: bool = False,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the given dates of a layer without listing or opening files in other partitions.

        A missing layer or partition reads as empty. ``with_undated`` includes rows with a null date.
        Corrupt files raise an error unless ``skip_damaged`` is set.
        """
        if layer in self.external:
            return _filter_by_dates(self.external[layer], layer, dates)
        folder = self.folder(layer)
        if dates is None:
            return self._load(
                layer, [folder.path] if folder.exists() else [], skip_damaged
            )
        partition_values = {
            *map(str, as_dates(dates)),
            *([_NULL_DATE_PARTITION] if with_undated else []),
        }
        return self._load(
            layer, self._partitions(layer, partition_values.__contains__), skip_damaged
        )

    def beyond_calendar(self, layer: Layer) -> DataFrame:
        """Read rows that a time zone offset shifted to before year 1 or after year 9999."""
        paths = self._partitions(
            layer, lambda value: value != _NULL_DATE_PARTITION and not _is_date(value)
        )
        return self._load(layer, paths)

    def files(self, layer: Layer, dates: Collection[date]) -> DataFrame:
        """Return the partition date and ``length`` in bytes of each data file for the given dates."""
        paths = self._partitions(layer, {*map(str, dates)}.__contains__)
        if not paths:
            return create_small_dataframe(
                self.spark, f"{layer.date_column} date, length bigint"
            )
        files_df = self.spark.read.load(
            paths, "binaryFile", basePath=self.folder(layer).path
        )
        return files_df.select(col(layer.date_column).cast("date"), "length")

    def write(
        self,
        layer: Layer,
        df: DataFrame,
        dates: ProcessDates = None,
        keep_tasks: bool = False,
    ) -> int:
        """Overwrite the given date partitions, or the whole layer, and return the written row count.

        Dynamic partition overwrite skips partitions that receive no rows, which would leave stale
        results, so those are overwritten with an empty file. ``keep_tasks`` disables the layer's
        rebalancing for data that the caller has already partitioned.
        """
        dates = None if dates is None else as_dates(dates)
        stale_dates = (
            set(dates).intersection(self.stored_dates(layer)) if dates else set()
        )
        metrics = [count("*").alias("rows")]
        if stale_dates:
            metrics.append(
                collect_set(col(layer.date_column).cast("string")).alias("dates")
            )
        observation = Observation()
        target_layer = replace(layer, rebalanced=False) if keep_tasks else layer
        observed_df = _apply_layer_layout(
            _filter_by_dates(df, layer, dates), target_layer
        ).observe(observation, *metrics)
        overwrite_mode = "static" if dates is None else "dynamic"
        _save(
            layer,
            observed_df,
            self.folder(layer),
            mode="overwrite",
            partitionOverwriteMode=overwrite_mode,
        )
        for partition_date in stale_dates:
            if partition_date.isoformat() not in observation.get["dates"]:
                self._empty_partition(layer, partition_date)
        return observation.get["rows"]

    def append(self, layer: Layer, df: DataFrame) -> None:
        _save(layer, _apply_layer_layout(df, layer), self.folder(layer), mode="append")

    def append_batch(self, layer: Layer, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once to the same partitions that a daily run writes.

        The batch is written to a staging folder, then its files are moved into the layer. Retrying
        a fully staged batch only moves the remaining files. The ``batch_id`` column is populated
        if the layer has one.
        """
        staging_root = (
            Folder(self.spark, self.root) / f"_batches/{layer.name}/{batch_id}"
        )
        completed_attempts = [
            name
            for name in staging_root.names()
            if (staging_root / name / "_SUCCESS").exists()
        ]
        staging_folder = (
            staging_root / completed_attempts[0]
            if completed_attempts
            else staging_root.new_folder("attempt-")
        )
        if not completed_attempts:
            batch_df = _apply_layer_layout(
                df.withColumn("batch_id", lit(batch_id).cast("bigint")), layer
            )
            _save(
                layer,
                batch_df,
                staging_folder,
                mode="append",
                **{SUCCESS_MARKER_KEY: True},
            )
        _move_files(staging_folder, self.folder(layer))

    def register_views(self) -> None:
        """Register each layer's current contents as a temporary view named after the layer."""
        for layer in LAYERS:
            self.read(layer).createOrReplaceTempView(layer.name)

    def _load(
        self, layer: Layer, paths: list[str], skip_damaged: bool = False
    ) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, layer.schema)
        options = {
            "basePath": self.folder(layer).path,
            "ignoreCorruptFiles": skip_damaged,
        }
        df = self.spark.read.load(paths, layer.file_format, layer.schema, **options)
        return df.select(layer.columns)

    def _partitions(self, layer: Layer, predicate: Callable[[str], bool]) -> list[str]:
        partition_values = self.folder(layer).partition_values(layer.date_column)
        return [
            self._partition(layer, value)
            for value in partition_values
            if predicate(value)
        ]

    def _partition(self, layer: Layer, partition_date: DateLike) -> str:
        return (self.folder(layer) / f"{layer.date_column}={partition_date}").path

    def _empty_partition(self, layer: Layer, partition_date: date) -> None:
        empty_df = create_small_dataframe(self.spark, layer.schema).drop(
            layer.date_column
        )
        save(
            empty_df,
            self._partition(layer, partition_date),
            layer.file_format,
            mode="overwrite",
        )


def _is_date(folder_value: str) -> bool:
    return str(date.min) <= folder_value <= str(date.max)


def _filter_by_dates(df: DataFrame, layer: Layer, dates: ProcessDates) -> DataFrame:
    if dates is None:
        return df
    predicates = [
        f"{layer.date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        for start_date, end_date in date_ranges(dates)
    ]
    return df.filter(" OR ".join(predicates) or "false")


def _apply_layer_layout(df: DataFrame, layer: Layer) -> DataFrame:
    selected_df = df.select(layer.columns)
    # Rebalancing both coalesces small partitions and splits large ones.
    return (
        selected_df.hint("rebalance", *_partition_columns(layer))
        if layer.rebalanced
        else selected_df
    )


def _save(layer: Layer, df: DataFrame, folder: Folder, **options) -> None:
    if layer.file_format == "parquet":
        conf = df.sparkSession.conf
        options["compression"] = conf.get("spark.sql.parquet.compression.codec", _CODEC)
    save(
        df,
        folder.path,
        layer.file_format,
        partitionBy=_partition_columns(layer),
        **options,
    )


def _partition_columns(layer: Layer) -> list[str]:
    return [layer.date_column] if layer.date_column else []


def _move_files(source: Folder, target: Folder) -> None:
    """Move data files from one table into another, preserving any partition folders."""
    target.create()
    for name in source.names():
        if "=" in name:
            _move_files(source / name, target / name)
        elif not name.startswith(("_", ".")):
            (source / name).move_to(target / name)
