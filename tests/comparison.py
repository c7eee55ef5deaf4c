"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trawlwatch.queries.catalogue import QUERIES
from trawlwatch.queries.definitions import build_sql_definition
from trawlwatch.sources.inputs import SCHEMAS

Rows = DataFrame | pa.Table | list[tuple]


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if not isinstance(result, list):
        result = [tuple(row.values()) for row in to_records(result)]
    return sorted(result, key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    actual_count = len(actual_rows)
    expected_count = len(expected_rows)
    assert (
        actual_count == expected_count
    ), f"{actual_count} rows instead of {expected_count}"


def assert_matches_definition(spark, query_name: str, data_dir) -> pa.Table:
    """Run a query, check it against its SQL definition and return its rows."""
    actual = QUERIES[query_name](spark, str(data_dir)).toArrow()
    expected = run_sql(data_dir, build_sql_definition(query_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (1, 0) if v is None else (0, repr(v) if isinstance(v, list) else v) for v in row
    ]
    return [
        (0, 0) if isinstance(value, float) else key
        for value, key in zip(row, exact_keys)
    ], exact_keys


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
