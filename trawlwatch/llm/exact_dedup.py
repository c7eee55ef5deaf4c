"""Skew-aware exact deduplication that avoids shuffling large duplicate groups.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and their
canonical rows are broadcast, so their duplicates are resolved map-side. Every other group holds at
most ``2 / counters`` of the rows and goes through a regular shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The row with the longest original text is kept, with ties broken by the smallest ``doc_id``
(nulls last). If rows tie on both, exactly one of them is kept.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from trawlwatch.llm.columns import (
    WHITESPACE_PATTERN,
    nulls_last,
    pack_row_struct,
    sanitize_text,
)
from trawlwatch.operators.ordering import unbounded_frame
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.scratch import materialize

MAX_COUNTERS = 10_000


def find_exact_duplicates(
    documents: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` per row.

    Text is never shuffled. At most ``counters`` digests are held per task or broadcast. Other
    columns are ignored, and empty input returns an empty result.
    """
    row_id = monotonically_increasing_id().alias("serial")
    hashed_df = materialize(documents.select("doc_id", *_digest_and_rank(), row_id))
    sort_key = struct("rank", "serial", "doc_id")
    joined_df = hashed_df.join(
        broadcast(find_heavy_hitter_groups(hashed_df, sort_key, counters)),
        "digest",
        "left",
    )
    window = unbounded_frame(Window.partitionBy("digest"))
    small_groups_df = joined_df.filter(col("winner").isNull()).withColumns(
        {
            "winner": F.min(sort_key).over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return (
        joined_df.filter(col("winner").isNotNull())
        .unionByName(small_groups_df)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("serial") == col("winner.serial")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return the canonical row of each duplicate group, with all columns unchanged."""
    hashed_df = documents.select(pack_row_struct(documents), *_digest_and_rank())
    heavy_hitters_df = find_heavy_hitter_groups(
        materialize(hashed_df.drop("row")), col("rank"), counters
    )
    is_outranked = (col("document.digest") == col("heavy.digest")) & (
        col("rank") > col("winner")
    )
    joined_df = hashed_df.alias("document").join(
        broadcast(heavy_hitters_df.alias("heavy")), is_outranked, "left"
    )
    row_number = F.row_number().over(
        Window.partitionBy("document.digest").orderBy("rank")
    )
    ranked_df = joined_df.filter("winner IS NULL").withColumn("place", row_number)
    return ranked_df.filter("place = 1").select("row.*")


def find_heavy_hitter_groups(
    df: DataFrame, sort_key: Column, counters: int
) -> DataFrame:
    """Return ``digest``, exact ``group_size`` and minimum sort key (``winner``) per heavy hitter.

    Each candidate covers more than ``1 / counters`` of the rows, so there are fewer than
    ``counters`` candidates. The summaries undercount a digest by less than ``1 / counters`` of the
    rows, so every digest with at least twice that share is included.
    """
    add_library_to_worker_path(df.sparkSession)
    summarize = partial(_summarize_partition, counters=counters)
    candidates_df = (
        df.select("digest")
        .mapInArrow(summarize, "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(col("at_least") > max(1, df.count() / counters))
    )
    return materialize(
        df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(sort_key).alias("winner"))
    )


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` items, undercounting by at most n / (counters + 1)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            cutoff = nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - cutoff
                    for item, count in summary.items()
                    if count > cutoff
                }
            )
    return summary


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    summary = misra_gries((batch["digest"].to_pylist() for batch in batches), counters)
    if summary:
        yield pa.record_batch(
            {"digest": list(summary), "at_least": list(summary.values())}
        )


def _digest_and_rank() -> tuple[Column, Column]:
    digest = unhex(sha2(regexp_replace(sanitize_text(), WHITESPACE_PATTERN, ""), 256))
    negated_length = -length(sanitize_text())
    rank = struct(
        negated_length.alias("shortness"), nulls_last(col("doc_id")).alias("id")
    )
    return digest.alias("digest"), rank.alias("rank")
