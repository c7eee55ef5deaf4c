"""Check crawler compliance with the site's robots.txt rules."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from trawlwatch.functions.requests import (
    agent_key,
    decode_agent_key,
    has_ip_and_event_time,
)
from trawlwatch.functions.text import contains_any, equals_any
from trawlwatch.operators.copies import deduplicate_requests
from trawlwatch.operators.sessions import VISITOR_KEY
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.inputs import collect_setting_rows
from trawlwatch.sources.scratch import materialize


def find_robots_violations(requests: DataFrame, robots_rules: DataFrame) -> DataFrame:
    """Count the disallowed requests each visitor made after first fetching robots.txt."""
    rules = collect_setting_rows(robots_rules)
    agents = sorted({rule.agent for rule in rules})
    valid_requests = requests.filter(has_ip_and_event_time() & col("path").isNotNull())
    keyed_requests = valid_requests.withColumn("agent_key", agent_key())
    is_robots_file = equals_any(col("path"), ["/robots.txt"])
    first_reads = materialize(
        keyed_requests.filter(is_robots_file)
        .groupBy(VISITOR_KEY)
        .agg(F.min("event_time").alias("first_read_time"))
        .withColumn("addressed", _match_rule_agents(agents, decode_agent_key()))
    )
    is_later = (col("event_time") > col("first_read_time")) & ~is_robots_file
    checked = deduplicate_requests(
        skew_join(keyed_requests, first_reads, VISITOR_KEY),
        *VISITOR_KEY,
        "first_read_time",
        is_later.alias("is_later"),
        when(is_later & _is_disallowed(rules, agents), col("event_time")).alias(
            "violation"
        ),
    )
    return checked.groupBy(
        "src_ip", decode_agent_key().alias("user_agent"), "first_read_time"
    ).agg(
        count_if("is_later").alias("later_requests"),
        count("violation").alias("forbidden_requests"),
        F.min("violation").alias("first_violation_time"),
    )


def _match_rule_agents(agents: list[str], user_agent: Column) -> Column:
    """Return an array of match flags, one per agent. ``*`` matches only if no named agent does."""
    false_lit = lit(False)
    names = [agent for agent in agents if agent != "*"]
    matches = {
        name: coalesce(contains_any(user_agent, [name]), false_lit) for name in names
    }
    wildcard_applies = ~reduce(or_, matches.values(), false_lit)
    return array(*[matches.get(name, wildcard_applies) for name in agents])


def _is_disallowed(rules: list[Row], agents: list[str]) -> Column:
    """Check if the path is disallowed. The longest matching prefix applies; allow wins ties."""

    def matches_rule(rule: Row) -> Column:
        agent_matches = col("addressed")[agents.index(rule.agent)]
        return agent_matches & col("path").startswith(rule.path_prefix)

    def longest_match_length(disallow: bool) -> Column:
        lengths = [
            when(matches_rule(rule), len(rule.path_prefix))
            for rule in rules
            if (rule.directive == "disallow") == disallow
        ]
        return array_max(array(lit(0), *lengths))

    return longest_match_length(disallow=True) > longest_match_length(disallow=False)
