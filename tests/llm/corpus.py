"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    row row_key digest rank winner place copy serial size node component sketch score ids toxic
    secrets licences payload sha1 content n_tokens source_key taken shard block tile kept
""".split()
SYLLABLES = "ba co di fu ga he ji ko lu me na po qui ra se ti vo wa xe zu".split()


def generate_text(seed: int, num_words: int = 100) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, "Word", "Web"),
    (5, "word", ""),
    (6, "no\u00a0break\u2003here \x1c\x85 é😀\x00 <|endoftext|> <|ENDOFTEXT|>", "é"),
    (7, generate_text(7), "web"),
    (7, generate_text(7), "web"),
    (8, generate_text(8), None),
    (8, generate_text(80), "null"),
    (None, generate_text(7), "books"),
    (None, generate_text(9), "books"),
    (-9, mutate_text(generate_text(8), 1, 1), "books"),
    (10, generate_text(10, 40_000), "web"),
    (2**63 - 1, "ab" * 20_000, "books"),
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build a corpus table with ``CLASHING_COLUMNS`` appended. Fields a row omits are null."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CLASHING_COLUMNS:
        if column not in schema.names:
            table = table.append_column(column, pa.repeat(f"own {column}", len(rows)))
    return table


def make_dataframe(
    spark, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir, table_name: str = "documents") -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
