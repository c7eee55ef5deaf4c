"""Mix data sources to target weights using only built-in DataFrame functions.

1. Each source's documents are randomly ordered, concatenated and split into fixed-size blocks.
2. Each output shard samples its slot count per source from a multinomial conditioned on the source
   totals, so individual shards vary while the overall mix meets its targets.
3. A pseudorandom permutation maps a source's n-th slot to a block. Each pass over a source uses its
   own permutation and samples blocks without replacement.
4. Slots are joined to blocks by index.

Tokens are delimited by ASCII whitespace. Only counts and offsets are shuffled, and no step collects
a whole source, or the list of sources, into one task. The output is deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sign,
    substr,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trawlwatch.llm.columns import (
    WORD_PATTERN,
    let,
    deduplicate_by_row_key,
    row_key,
    pack_row_struct,
    sanitize_text,
)
from trawlwatch.operators.ordering import (
    rows_before_current,
    running_totals,
    unbounded_frame,
)
from trawlwatch.operators.skew import skew_join, explode_range
from trawlwatch.runtime import get_shuffle_partitions
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.scratch import materialize

SHUFFLE_ROUNDS = 32
_DOCUMENT_KEY_COLUMNS = ["source_key", "place"]
_WORD_WITH_WHITESPACE_PATTERN = rf"[\x20\x09-\x0D]*{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get zero, or
    a sequence cycled over the sources in code-point order, nulls last. The token budget is
    ``size_share`` times the corpus size and is split by weight. Each source is capped at
    ``max_passes`` times its size, and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    size_share: float = 1.0
    max_passes: int = 2
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document token spans to output shards and slots.

    ``packed`` has one row per document. ``spans`` lists the contents of each ``(shard, slot)``:
    tokens ``[token_start, token_end)`` of ``doc_id``, placed at ``block_offset`` in the block. A
    source's last block may be partial, and its last slot is truncated to meet the exact target.
    """

    documents: DataFrame
    sources: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and sampled tokens (``taken``)."""
        token_count = F.sum(col("token_end") - col("token_start"))
        sampled_df = self.spans.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            token_count.alias("taken")
        )
        joined_df = skew_join(
            self.packed.join(sampled_df, _DOCUMENT_KEY_COLUMNS, "left"),
            self.sources,
            ["source_key"],
        )
        usage_df = joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )
        return usage_df.fillna({"taken": 0})

    def passages(self) -> DataFrame:
        """Return the mix in the input schema, with one row per pass and contiguous token range.

        Fully sampled documents keep their original text. Other rows hold only the sampled range.
        """
        pass_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "pass").orderBy(
            "block"
        )
        start = F.min("token_start")
        end = F.max("token_end")
        ranges_df = (
            self.spans.withColumn("run", col("block") - row_number().over(pass_window))
            .groupBy(*_DOCUMENT_KEY_COLUMNS, "pass", "run", "row_key", "size")
            .agg(
                start.cast("int").alias("skipped"),
                (end - start).cast("int").alias("taken"),
            )
        )
        # Duplicate rows share a key but have their own ranges, so the join needs only one copy.
        texts_df = self.documents.select(
            row_key("source").alias("row_key"), pack_row_struct(self.documents)
        )
        words = regexp_extract_all("row.text", lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
        excerpt = array_join(F.slice(words, col("skipped") + 1, col("taken")), "")
        text = when(col("taken") == col("size"), col("row.text")).otherwise(excerpt)
        joined_df = deduplicate_by_row_key(texts_df).join(ranges_df, "row_key")
        return joined_df.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a mix plan from ``(doc_id, text, source)`` rows.

    Null is treated as a separate source. Null and empty texts have no tokens and are never sampled.
    Duplicate rows are counted separately. Extra columns are only passed through to
    ``MixPlan.passages``. Empty input produces an empty mix.
    """
    sizes_df = materialize(
        documents.select(
            "doc_id",
            row_key("source").alias("row_key"),
            # Non-null key that preserves the source sort order, with nulls last.
            coalesce(concat(lit("+"), "source"), lit("null")).alias("source_key"),
            regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources_df = materialize(
        _compute_token_targets(_assign_source_weights(sizes_df, config.weights), config)
    )
    packed_df = materialize(_pack_documents(sizes_df, config.seed))
    slots_df = _assign_slots(
        materialize(allocate_shard_slots(sources_df, config)), config
    )
    return MixPlan(
        documents,
        sources_df,
        packed_df,
        _build_spans(packed_df, slots_df, config.block_tokens),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size and
    needs no lookup table. Each round pairs up the indexes, and one hash bit per pair decides
    whether they swap.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner_expr = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return let(
            partner_expr,
            lambda partner: when(
                xxhash64(key, round_number, greatest(position, partner)) < 0, partner
            ).otherwise(position),
        )

    return aggregate(lit(list(range(SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not)


def allocate_shard_slots(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of ``slots`` allocated to each source in each shard.

    Samples without replacement by generating one row per block of each source's quota, randomly
    permuting the rows and splitting them into shards.
    """
    block_size = config.block_tokens
    block_count_sql = f"""(quota div source_size) * ((source_size + {block_size - 1}) div {block_size})
        + (quota % source_size + {block_size - 1}) div {block_size}"""
    quotas_df = sources_df.selectExpr(
        "source_key", "source_size", "CAST(round(target) AS long) AS quota"
    )
    block_ranges_df = running_totals(
        quotas_df.filter("quota > 0").withColumn("tickets", expr(block_count_sql)),
        [],
        ["source_key"],
        {"tickets_end": col("tickets")},
    )
    first_index = expr("tickets_end - tickets")
    last_index = expr("tickets_end - 1")
    permuted_index = permute_index(
        col("ticket"), col("totals.tickets_end"), lit(config.seed)
    )
    return (
        explode_range(block_ranges_df, "ticket", first_index, last_index)
        .withColumn("turn", permuted_index)
        .withColumn("shard", expr(f"turn div {config.shard_blocks}"))
        .groupBy("shard", *quotas_df.columns)
        .agg(count("*").alias("slots"))
    )


def _assign_source_weights(
    sizes_df: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    source_name = when(col("source_key") != "null", substr("source_key", lit(2)))
    sources_df = sizes_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(sources_df.withColumn("source", source_name))
    if isinstance(weights, Mapping):
        weight_rows = (
            {"name": source, "weight": weight} for source, weight in weights.items()
        )
        weights_df = create_small_dataframe(
            sizes_df.sparkSession, "name string, weight double", weight_rows
        )
        joined_df = sources_df.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
        return joined_df.select(
            *sources_df.columns, zeroifnull("weight").alias("weight")
        )
    ranked_df = running_totals(sources_df, [], ["source_key"], {"rank": lit(1)})
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return materialize(ranked_df.select(*sources_df.columns, weight.alias("weight")))


def _compute_token_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the token budget by weight (water-filling) without iterating over capped sources.

    Sources reach their cap in order of size-to-weight ratio. Capping the first k sources leaves a
    number of tokens per unit weight for the rest, and the correct k is the one that maximises it.
    """
    size = col("source_size")
    weight = col("weight")
    cumulative_df = running_totals(
        sources_df,
        [],
        [try_divide(size, weight), "source_key"],
        {
            "sizes": size,
            "limits": sign(weight) * size * config.max_passes,
            "weights": weight,
        },
    )
    allocated_tokens = col("limits") - size * config.max_passes
    remaining_tokens = col("totals.sizes") * config.size_share - allocated_tokens
    remaining_weight = col("totals.weights") - col("weights") + weight
    tokens_per_weight = (
        cumulative_df.filter(weight > 0)
        .agg(F.max(remaining_tokens / remaining_weight))
        .first()[0]
    )
    target = least(size * config.max_passes, weight * (tokens_per_weight or 0))
    return sources_df.withColumn("target", target)


def _pack_documents(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's random rank (``place``) and ``first_token`` offset within its source."""
    random_order = [xxhash64(lit(seed), "row_key"), "row_key"]
    increments = {"place": lit(1), "tokens_end": col("size")}
    cumulative_df = running_totals(sizes_df, ["source_key"], random_order, increments)
    return cumulative_df.selectExpr(
        *sizes_df.columns, "place", "tokens_end - size AS first_token"
    )


def _assign_slots(slot_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a source, pass, block and token count (``wanted``) to each ``(shard, slot)``."""
    block_size = config.block_tokens
    seed = lit(config.seed)
    cumulative_df = running_totals(
        slot_counts_df, ["source_key"], ["shard"], {"drawn": col("slots")}
    )
    shard_window = Window.partitionBy("shard").orderBy("source_key")
    # Repartition before the explode, or Spark would put this small input in a single task.
    slots_df = (
        cumulative_df.repartition(
            get_shuffle_partitions(slot_counts_df.sparkSession), "shard"
        )
        .withColumns(
            {
                "earlier_slots": zeroifnull(
                    F.sum("slots").over(rows_before_current(shard_window))
                ),
                "shard_slots": F.sum("slots").over(unbounded_frame(shard_window)),
                "blocks": expr(f"(source_size + {block_size - 1}) div {block_size}"),
                "full_blocks": expr(f"source_size div {block_size}"),
            }
        )
        .withColumn("nth", expr("explode(sequence(0, slots - 1))"))
        .withColumn("pass", expr("(drawn - slots + nth) div blocks"))
        .withColumn("index", expr("(drawn - slots + nth) % blocks"))
    )
    index = col("index")
    full_blocks = col("full_blocks")
    slot = permute_index(
        expr("earlier_slots + nth"), col("shard_slots"), xxhash64(seed, "shard")
    )
    block = permute_index(index, full_blocks, xxhash64(seed, "source_key", "pass"))
    return slots_df.select(
        "shard",
        slot.alias("slot"),
        "source_key",
        "pass",
        # Keep the partial block last in each pass so a slot's index determines its token offset.
        when(index < full_blocks, block).otherwise(index).alias("block"),
        expr(
            f"least({block_size}, quota - pass * source_size - index * {block_size})"
        ).alias("wanted"),
    )


def _build_spans(
    packed_df: DataFrame, slots_df: DataFrame, block_size: int
) -> DataFrame:
    blocks_sql = f"explode(sequence(first_token div {block_size}, (first_token + size - 1) div {block_size}))"
    doc_blocks_df = packed_df.filter("size > 0").withColumn("block", expr(blocks_sql))
    block_start = col("block") * block_size - col("first_token")
    # Force a sort-merge join: Spark would broadcast the slots based on their pre-explode size.
    return (
        doc_blocks_df.join(slots_df.hint("merge"), ["source_key", "block"])
        .withColumns(
            {
                "block_offset": greatest(-block_start, lit(0)),
                "token_start": greatest(block_start, lit(0)),
                "token_end": least(block_start + col("wanted"), "size"),
            }
        )
        .filter("token_start < token_end")
        .drop("first_token", "wanted")
    )
