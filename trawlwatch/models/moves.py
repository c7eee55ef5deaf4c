"""A Markov model of transitions between site sections, used to score sessions by surprisal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    ln,
    struct,
    timestamp_seconds,
    when,
)

from trawlwatch.functions.paths import site_section
from trawlwatch.functions.requests import decode_agent_key
from trawlwatch.operators.ordering import RANGE_PARTITION_KEY, with_previous_value
from trawlwatch.operators.sessions import (
    TIMEOUT,
    VISITOR_KEY,
    VISITOR_SLICE_KEY,
    assign_time_slices,
    link_slices,
)
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize, write_and_read_back

TRANSITION_KEY = ["from_section", "to_section"]


def navigation_surprise(
    requests: DataFrame, model_path: str, timeout: int = TIMEOUT
) -> DataFrame:
    """Write transition counts to ``model_path`` and score every session that has a transition.

    ``surprise`` is the mean negative log probability of a session's transitions, with add-one
    smoothing.
    """
    slice_transitions = materialize(_count_transitions_per_slice(requests, timeout))
    is_transition = col("from_section").isNotNull()
    transition_counts = (
        slice_transitions.filter(is_transition)
        .groupBy(TRANSITION_KEY)
        .agg(F.sum("times").alias("move_count"))
    )
    transition_counts = write_and_read_back(transition_counts, model_path)

    num_sections = slice_transitions.select(count_distinct("to_section")).scalar()
    outgoing_counts = transition_counts.groupBy("from_section").agg(
        F.sum("move_count").alias("departures")
    )
    neg_log_prob = ln((col("departures") + num_sections) / (col("move_count") + 1))
    transition_costs = skew_join(
        transition_counts, outgoing_counts, ["from_section"]
    ).select(*TRANSITION_KEY, neg_log_prob.alias("cost"))
    slices = (
        skew_join(slice_transitions, transition_costs, TRANSITION_KEY, "left")
        .groupBy(VISITOR_SLICE_KEY)
        .agg(
            F.sum("times").alias("slice_rows"),
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum(when(is_transition, col("times"))).alias("moves"),
            F.sum(col("times") * col("cost")).alias("cost"),
        )
    )
    return (
        link_slices(slices, timeout)
        .groupBy(*VISITOR_KEY, "session_sequence")
        .agg(
            decode_agent_key().alias("user_agent"),
            timestamp_seconds(F.min("first_second")).alias("session_start_ts"),
            F.sum("moves").alias("move_count"),
            (F.sum("cost") / F.sum("moves")).alias("surprise"),
        )
        .filter(col("move_count") > 0)
        .drop("agent_key", "session_sequence")
    )


def _count_transitions_per_slice(requests: DataFrame, timeout: int) -> DataFrame:
    """Count requests by slice and transition. A session's first has a null ``from_section``."""
    events = assign_time_slices(
        requests.filter(col("path").isNotNull()), timeout
    ).select(
        *VISITOR_SLICE_KEY,
        "second",
        "event_id",
        struct("second", site_section(col("path")).alias("section")).alias("step"),
    )
    previous = col("previous")
    from_section = when(col("second") - previous.second <= timeout, previous.section)
    return (
        with_previous_value(events, VISITOR_KEY, ["event_id"], "step")
        .withColumns({"from_section": from_section, "to_section": col("step.section")})
        .groupBy(*RANGE_PARTITION_KEY, *VISITOR_SLICE_KEY, *TRANSITION_KEY)
        .agg(
            count("*").alias("times"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
        .drop(*RANGE_PARTITION_KEY)
    )
