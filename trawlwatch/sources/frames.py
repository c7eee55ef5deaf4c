"""Small DataFrames built from driver-side data, such as a list of dates."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from a DDL schema and optional rows. Columns missing from a row are null.

    Converting through Arrow embeds the rows in the query plan, so no Python worker is needed.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
