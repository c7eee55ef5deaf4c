"""Tests that queries match hand-computed results for small inputs."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.rows import write_tables
from tests.worked_examples import EXAMPLES
from trawlwatch.queries.catalogue import QUERIES


@pytest.fixture(scope="module")
def results(spark, start_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> pa.Table:
        example, input_dir = EXAMPLES[name], root / name
        input_dir.mkdir()
        result = QUERIES[name](spark, str(write_tables(input_dir, **example.tables)))
        return result.filter(example.where).drop(*example.ignore).toArrow()

    return start_ahead(run_example, "name")


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name,].result(), EXAMPLES[name].expected)
