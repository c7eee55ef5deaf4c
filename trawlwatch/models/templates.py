"""Learn which path segments are variable, beyond the ids already masked by the fixed rules."""

from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    least,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from trawlwatch.functions.paths import path_template
from trawlwatch.operators.skew import skew_join
from trawlwatch.sources.scratch import materialize, materialize_with_count, release

MAX_BRANCH_BYTES = 4 * 2**20


def learn_path_templates(
    requests: DataFrame,
    min_values: int = 20,
    literal_share: float = 0.2,
    max_branch_bytes: int = MAX_BRANCH_BYTES,
) -> DataFrame:
    """Propose path templates, with counts of the existing templates and requests each would merge.

    The path tree is traversed top-down, all branches in parallel. A position is variable if it has
    at least ``min_values`` distinct values under its parent. A value with at least
    ``literal_share`` of the parent's requests, like ``/account/login``, stays literal, as does the
    first segment. Masking merges branches, so the positions below them are classified together.

    Each iteration skips to a branch's next potentially variable position and then to its next fork,
    so depth alone adds no iterations. Once a branch's distinct paths fit in ``max_branch_bytes``, a
    single task finishes traversing it. The result does not depend on this threshold.
    """
    segments = split("fixed_template", "/", 3)
    branches = (
        requests.where(col("path").isNotNull())
        .withColumn("fixed_template", path_template(col("path")))
        .groupBy("fixed_template")
        .agg(
            count("*").alias("requests"),
            substring_index("fixed_template", "/", 2).alias("template"),
            get(segments, 2).alias("rest"),
        )
    )
    has_suffix = col("rest").isNotNull()
    deferred_branches = []
    remaining = True
    is_large = has_suffix & (col("branch_bytes") > max_branch_bytes)
    while remaining:
        materialized = materialize(branches)
        branches, remaining = materialize_with_count(
            _skip_literal_segments(materialized, min_values), is_large
        )
        release(materialized)
        deferred_branches.append(branches.where(~is_large))
        branches = _advance_to_next_fork(
            branches.where(is_large), min_values, literal_share
        )
    paths = reduce(DataFrame.union, deferred_branches)
    templated_paths = _template_small_branches(
        paths.where(has_suffix), min_values, literal_share
    )
    return (
        templated_paths.union(paths.where(~has_suffix).select(templated_paths.columns))
        .groupBy(col("template").alias("learned_template"))
        .agg(
            count("*").alias("merged_templates"),
            F.sum("requests").alias("request_count"),
            F.min("fixed_template").alias("example"),
        )
        .where(col("merged_templates") > 1)
    )


def _skip_literal_segments(branches: DataFrame, min_values: int) -> DataFrame:
    """Move segments from ``rest`` to ``template`` while their branch-wide cardinality is too low.

    Paths with remaining segments also get ``branch_bytes``, the total size of their branch's paths.
    """
    segments, pos = split("rest", "/"), col("pos")
    variable_branches = (
        branches.withColumn("bytes", octet_length("fixed_template"))
        .select("template", "bytes", posexplode(segments))
        .groupBy("template", "pos")
        .agg(count_distinct("col").alias("values"), F.sum("bytes").alias("bytes"))
        .groupBy("template")
        .agg(
            F.min(when(col("values") >= min_values, pos)).alias("fixed"),
            F.max("bytes").alias("branch_bytes"),
        )
        .dropna(subset="fixed")
    )
    prefix_length = col("fixed")
    size = F.size(segments)
    literal_prefix = F.slice(segments, 1, coalesce(prefix_length, size))
    suffix = when(
        prefix_length < size,
        array_join(F.slice(segments, prefix_length + 1, size), "/"),
    )
    return skew_join(branches, variable_branches, ["template"], "left").select(
        "fixed_template",
        "requests",
        concat_ws("/", "template", literal_prefix).alias("template"),
        suffix.alias("rest"),
        "branch_bytes",
    )


def _advance_to_next_fork(
    branches: DataFrame, min_values: int, literal_share: float
) -> DataFrame:
    """Move segments from ``rest`` to ``template``, up to and including the branch's next fork.

    Before the fork, all paths that continue share a common prefix after masking (``trunk``).
    """
    classified_segments = _classify_positions(branches, min_values, literal_share)
    non_leaf_segment = when(col("goes_deeper"), col("shown"))
    common_prefixes = (
        classified_segments.groupBy("template", "pos")
        .agg(
            when(
                F.min(non_leaf_segment) == F.max(non_leaf_segment),
                F.min(non_leaf_segment),
            ).alias("shared")
        )
        .groupBy("template")
        .agg(
            F.min(when(col("shared").isNull(), col("pos"))).alias("fork"),
            sort_array(collect_list(struct("pos", "shared")))["shared"].alias("trunk"),
        )
    )
    segments = col("segments")
    size = F.size("segments")
    pos = least("fork", size - 1)
    paths = skew_join(branches, common_prefixes, ["template"]).withColumn(
        "segments", split("rest", "/")
    )
    split_paths = paths.select(
        "fixed_template",
        "requests",
        "template",
        F.slice("trunk", 1, pos).alias("passed"),
        pos.alias("pos"),
        get(segments, pos).alias("segment"),
        when(pos + 1 < size, array_join(F.slice(segments, pos + 2, size), "/")).alias(
            "rest"
        ),
    )
    # Hint a sort-merge join: Spark would estimate the exploded segments at the size of the stored
    # paths and broadcast them.
    return skew_join(
        split_paths, classified_segments.hint("merge"), ["template", "pos", "segment"]
    ).select(
        "fixed_template",
        "requests",
        concat_ws("/", "template", "passed", "shown").alias("template"),
        "rest",
    )


def _classify_positions(
    branches: DataFrame, min_values: int, literal_share: float
) -> DataFrame:
    """Set ``shown`` to each segment's literal value or placeholder, assuming no earlier fork."""
    segments = split("rest", "/")
    segment_stats = (
        branches.withColumn("size", F.size(segments))
        .select(
            "template", "requests", "size", posexplode(segments).alias("pos", "segment")
        )
        .groupBy("template", "pos", "segment")
        .agg(
            F.sum("requests").alias("value_requests"),
            bool_or(col("pos") + 1 < col("size")).alias("goes_deeper"),
        )
    )
    position_stats = segment_stats.groupBy("template", "pos").agg(
        (count("*") >= min_values).alias("varies"),
        (F.sum("value_requests") * literal_share).alias("literal_from"),
    )
    is_masked = col("varies") & (col("value_requests") < col("literal_from"))
    template_segment = when(is_masked, _placeholder(col("segment"))).otherwise(
        col("segment")
    )
    return skew_join(segment_stats, position_stats, ["template", "pos"]).withColumn(
        "shown", template_segment
    )


def _template_small_branches(
    branches: DataFrame, min_values: int, literal_share: float
) -> DataFrame:
    """Compute the final ``template`` for every path in the small branches."""

    def traverse_branch(branch: pd.DataFrame) -> pd.DataFrame:
        request_counts = branch["requests"].tolist()
        masks = branch["masks"].tolist()
        segments = [suffix.split("/") for suffix in branch["rest"]]
        stack = [(0, range(len(branch)))]
        while stack:
            pos, path_indices = stack.pop()
            segment_counts, children = Counter(), defaultdict(list)
            for i in path_indices:
                segment_counts[segments[i][pos]] += request_counts[i]
            literal_threshold = (
                segment_counts.total() * literal_share
                if len(segment_counts) >= min_values
                else 0
            )
            for i in path_indices:
                if segment_counts[segments[i][pos]] < literal_threshold:
                    segments[i][pos] = masks[i][pos]
                if pos + 1 < len(segments[i]):
                    children[segments[i][pos]].append(i)
            stack += [
                (pos + 1, child)
                for child in children.values()
                if len(child) >= min_values
            ]
        templates = [
            "/".join([prefix, *suffix])
            for prefix, suffix in zip(branch["template"], segments)
        ]
        return branch[["fixed_template", "requests"]].assign(template=templates)

    placeholders = transform(split("rest", "/"), _placeholder)
    return (
        branches.select("fixed_template", "requests", "template", "rest")
        .withColumn("masks", placeholders)
        .groupBy("template")
        .applyInPandas(
            traverse_branch, "fixed_template string, requests bigint, template string"
        )
    )


def _placeholder(segment: Column) -> Column:
    return (
        when(segment.isin("", "{id}"), segment)
        .when(segment.rlike(r"\.[A-Za-z0-9]{1,5}\z"), "{file}")
        .when(segment.rlike(r"^(?=.*[0-9])[A-Za-z0-9_=]+\z"), "{token}")
        .otherwise("{slug}")
    )
