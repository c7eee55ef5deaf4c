"""The shared file writer and its default settings."""

from pyspark.sql import DataFrame

from trawlwatch.runtime import session_defaults

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# With a single writer, each task would first sort its rows by partition column and spill to disk.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Lines from other dates' logs leave many tiny files next to a partition's few large ones. At the
# default 4 MB open cost, tiny files would occupy most tasks, leaving few for the large files.
FILE_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "256k"}
# A row group cannot be split across tasks. Logs compress so well that a default-sized row group
# would hold millions of lines.
ROW_GROUP_ROWS = 125_000
# Write option that creates a _SUCCESS marker when the write completes.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def save(df: DataFrame, path: str, file_format: str = "parquet", **options) -> None:
    """Write ``df`` with the library defaults. Fails if ``path`` exists, unless a mode is given."""
    writer = df.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    with session_defaults(
        df.sparkSession,
        {**TIMESTAMP_MICROS_CONF, **CONCURRENT_WRITERS_CONF, **FILE_OPEN_COST_CONF},
    ):
        writer.save(path, file_format, **options)
