"""Tests that task retries, such as after executor loss, do not change results."""

from pyspark import TaskContext

from tests.comparison import assert_same_rows
from trawlwatch.operators.enrich import enrich_sessions
from trawlwatch.operators.sessions import sessionize_daily
from trawlwatch.plans import stages
from trawlwatch.sources.inputs import read_table
from trawlwatch.sources.layers import SESSION_FEATURES, SESSION_FEATURES_ENRICHED


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retried_write_stores_and_counts_each_row_once(spark, warehouse, awkward_data):
    sessions = read_table(spark, str(awkward_data), "session_archive")
    lookup = read_table(spark, str(awkward_data), "hostname_lookup")
    stages.enrich(
        warehouse.with_external(
            SESSION_FEATURES, inject_first_attempt_failure(sessions)
        ),
        lookup,
    )
    assert_same_rows(
        warehouse.read(SESSION_FEATURES_ENRICHED), enrich_sessions(sessions, lookup)
    )


def test_retried_sessionization_numbers_each_duplicate_once(spark, awkward_data):
    requests = read_table(spark, str(awkward_data), "request_events")
    retried = sessionize_daily(inject_first_attempt_failure(requests), max_slice_rows=2)
    assert_same_rows(retried, sessionize_daily(requests))
