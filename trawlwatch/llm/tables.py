"""Input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Each table is expected to have at least these columns:

    - ``documents``: ``doc_id``, ``text`` and, for mixing, ``source``
    - ``labels``: ``doc_id``, ``toxic`` (0, 1 or null)
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``embeddings``: ``vec_id``, ``embedding`` (a numeric array)
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
