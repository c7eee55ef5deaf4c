"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a 16-byte hash key from a document's id, text and ``extra_columns``.

    Operators compute results on narrow rows and join them back to the texts on this key. It is
    never null, and it avoids skew even when many documents share a text or an id.
    """
    key_fields = struct(
        "doc_id", xxhash64(sanitize_text()).alias("text_hash"), *extra_columns
    )
    return unhex(substring(sha2(to_json(key_fields), 256), 1, 32))


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``row_key``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def pack_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def nulls_last(value: Column) -> Column:
    """Build a sort key for ``min`` and ``min_by`` that orders nulls last."""
    return make_struct(absent=value.isNull(), value=value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]
