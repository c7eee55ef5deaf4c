"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as tables so they survive executor loss.
"""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from trawlwatch.runtime import is_local
from trawlwatch.sources.folders import Folder, OwnFolder
from trawlwatch.sources.writing import save

_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trawlwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted on application exit and return its path."""
    return _new_temp_folder(spark, label).path


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table at ``path`` and read it back."""
    save(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, so join planning uses its actual size."""
    folder = _new_temp_folder(df.sparkSession, "step")
    materialized_df = write_and_read_back(df, (folder / "rows").path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df``, counting all rows (or those matching ``condition``) during the write."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def _new_temp_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = Folder(spark, get_checkpoint_root(spark)).new_folder(
        f"trawlwatch-{label}-"
    )
    folder.remove_at_exit()
    return folder
