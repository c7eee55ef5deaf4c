"""Check that every query with an exact result matches its reference SQL definition."""

import os

import pytest

from tests.comparison import assert_matches_definition
from trawlwatch.queries.catalogue import QUERIES
from trawlwatch.queries.definitions import has_definition

CASES = [
    (tables, name)
    for name in QUERIES
    if has_definition(name)
    for tables in ("awkward", "sample", "empty")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, start_ahead, awkward_data, empty_data):
    data_dirs = {"awkward": awkward_data, "empty": empty_data}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample_data") / "sf0.001"

    def compare(tables: str, name: str):
        return assert_matches_definition(spark, name, data_dirs[tables])

    return start_ahead(compare, "tables", "name")


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql_definition(request, comparisons, tables, name):
    request.getfixturevalue(f"{tables}_data")
    result = comparisons[tables, name].result()
    assert (
        result.num_rows or tables != "awkward"
    ), "the awkward tables should exercise every query"
