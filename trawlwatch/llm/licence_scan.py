"""Detect licence texts and notices using only built-in DataFrame functions, without a shuffle.

Texts and templates are normalized to lowercase words and compared by the Dice coefficient of their
word bigram sets, ``2 * shared / (size + template size)``. A licence is usually a small part of a
document, so each template is compared with passages of its own length, regardless of line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    array_sort,
    ceil,
    col,
    concat,
    exists,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from trawlwatch.llm.columns import let, make_struct, sanitize_text
from trawlwatch.llm.licence_templates import TEMPLATES
from trawlwatch.sources.frames import create_small_dataframe

MIN_DICE = 0.8
_PASSAGES_SCHEMA = """array<struct<
    weakness int, licence string, first_word int, end_word int, dice double, template int, nth int
>>"""


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a ``licences`` column of detected licences, replacing any existing column of that name.

    The column is an array of ``(licence, dice, first_word, end_word)`` in text order, with
    zero-based word positions and an exclusive end. ``templates`` are ``(licence, wording)`` pairs.

    A candidate passage starts at any bigram of the template and ends at the last one within the
    template's length. Among overlapping passages, the one with the highest count of shared minus
    mismatched bigrams is selected. Ties are broken by licence name, then by earliest position. The
    search repeats on the remaining words until nothing matches, so a template can match any number
    of times.

    Null and empty texts have no licences, duplicate rows are preserved, and empty input returns an
    empty result.
    """
    compiled = _compile_templates(documents.sparkSession, templates)
    vocabulary = sorted({bigram for _, bigrams in compiled for bigram in bigrams})
    template_array = array(
        *(
            make_struct(
                licence=lit(licence),
                length=lit(len(bigrams)),
                bigrams=_long_array_literal(set(bigrams)),
            )
            for licence, bigrams in compiled
        )
    )

    def find_matches(bigrams: Column) -> Column:
        positions = transform(
            bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)
        )
        return let(
            array_compact(positions), lambda hits: find_matches_at(bigrams, hits)
        )

    def find_matches_at(bigrams: Column, positions: Column) -> Column:
        def with_hits(template: Column) -> Column:
            hits = F.filter(
                positions, lambda pos: array_contains(template.bigrams, bigrams[pos])
            )
            return template.withField("hits", hits)

        known_bigrams = array_distinct(transform(positions, lambda pos: bigrams[pos]))
        candidates = let(
            known_bigrams,
            lambda shared: _filter_candidate_templates(
                template_array, shared, min_dice
            ),
        )
        candidates_with_hits = transform(candidates, with_hits)
        return _sort_by_position(
            let(
                candidates_with_hits,
                lambda x: _resolve_overlapping_passages(bigrams, x, min_dice),
            )
        )

    return documents.withColumn(
        "licences", let(word_bigrams(sanitize_text()), find_matches)
    )


def word_bigrams(text: Column) -> Column:
    """Return a 64-bit hash of each word bigram, ignoring case, whitespace and punctuation."""
    normalized_text = replace(lower(text), lit("licenc"), lit("licens"))

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, pos: xxhash64(words[pos], word))

    return let(
        array_remove(split(normalized_text, r"[^\p{L}\p{N}]+"), ""), hash_bigrams
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list:
    rows = ({"licence": licence, "wording": wording} for licence, wording in templates)
    templates_df = create_small_dataframe(spark, "licence string, wording string", rows)
    compiled = templates_df.select("licence", word_bigrams(col("wording"))).collect()
    if not compiled or not all(bigrams for _, bigrams in compiled):
        raise ValueError("there must be templates, each of at least two words")
    return compiled


def _long_array_literal(values: set[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in sorted(values))})")


def _min_shared_bigrams(template: Column, min_dice: float) -> Column:
    """Return the minimum number of shared bigrams required to reach ``min_dice``.

    A passage sharing n bigrams scores at most ``2n / (n + template size)``.
    """
    return ceil(size(template.bigrams) * min_dice / (2 - min_dice) - 1e-9).cast("int")


def _filter_candidate_templates(
    templates: Column, bigrams: Column, min_dice: float
) -> Column:
    """Keep the templates that could match a passage of a text containing ``bigrams``.

    For most texts, a size check prunes the large templates before any set intersection.
    """

    def could_match(template: Column, shared_count: Column) -> Column:
        return shared_count >= _min_shared_bigrams(template, min_dice)

    size_filtered = F.filter(
        templates, lambda template: could_match(template, size(bigrams))
    )
    return F.filter(
        size_filtered,
        lambda template: could_match(
            template, size(array_intersect(template.bigrams, bigrams))
        ),
    )


def _resolve_overlapping_passages(
    bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Select non-overlapping matches, given templates with their bigram positions in ``hits``.

    Each iteration accepts the passages that no overlapping match outranks and truncates the rest to
    the unmatched words. A passage is therefore only ever displaced by an accepted one.
    """

    def build_candidates(template: Column, template_idx: Column) -> Column:
        return transform(
            template.hits,
            lambda _, hit_idx: _build_passage(
                bigrams, templates, template_idx, hit_idx, size(bigrams) + 1, min_dice
            ),
        )

    def get_gap_candidates(
        passages: Column, prev_idx: Column, next_idx: Column
    ) -> Column:
        gap_start = zeroifnull(get(passages, prev_idx).end_word)
        gap_end = get(passages, next_idx).first_word

        def truncate_to_gap(passage: Column) -> Column:
            truncated = _build_passage(
                bigrams, templates, passage.template, passage.nth, gap_end, min_dice
            )
            return when(passage.end_word > gap_end, truncated).otherwise(passage)

        gap_passages = F.filter(
            _slice_array(passages, prev_idx + 1, next_idx),
            lambda p: p.first_word >= gap_start,
        )
        return array_compact(transform(gap_passages, truncate_to_gap))

    def run_iteration(state: Column, _: Column) -> Column:
        def accept_matches(indexes: Column) -> Column:
            remaining = zip_with(
                concat(array(lit(-1)), indexes),
                concat(indexes, array(size(state.open))),
                lambda prev_idx, next_idx: get_gap_candidates(
                    state.open, prev_idx, next_idx
                ),
            )
            return make_struct(
                standing=concat(
                    state.standing, transform(indexes, lambda i: state.open[i])
                ),
                open=when(size(indexes) > 0, flatten(remaining)).otherwise(array()),
            )

        best_indexes = _locally_best_match_indexes(state.open, templates, min_dice)
        next_state = let(
            let(best_indexes, lambda best: _drop_overlapping_indexes(state.open, best)),
            accept_matches,
        )
        return when(size(state.open) > 0, next_state).otherwise(state)

    def select_matches(passages: Column) -> Column:
        initial_state = make_struct(
            standing=array().cast(_PASSAGES_SCHEMA), open=passages
        )
        return aggregate(passages, initial_state, run_iteration).standing

    candidates = array_compact(flatten(transform(templates, build_candidates)))
    return let(
        array_sort(candidates, lambda a, b: a.first_word - b.first_word), select_matches
    )


def _build_passage(
    bigrams: Column,
    templates: Column,
    template_idx: Column,
    hit_idx: Column,
    max_end: Column,
    min_dice: float,
) -> Column:
    """Build and score the passage that starts at hit ``hit_idx`` and ends before word ``max_end``.

    Return null if the hits are too sparse for a match, which is checked before comparing any sets.
    """
    template = templates[template_idx]
    hits = template.hits
    start = template.hits[hit_idx]

    def score_passage(passage: Column) -> Column:
        counts = make_struct(
            shared=size(array_intersect(passage, template.bigrams)),
            sizes=size(array_distinct(passage)) + size(template.bigrams),
        )
        return let(
            counts,
            lambda count: make_struct(
                weakness=count.sizes - 3 * count.shared,
                licence=template.licence,
                first_word=start,
                end_word=start + size(passage) + 1,
                dice=2 * count.shared / count.sizes,
                template=template_idx,
                nth=hit_idx,
            ),
        )

    limit = least(start + template.length, max_end - 1)
    min_hits = greatest(_min_shared_bigrams(template, min_dice), lit(1))
    end_candidates = _slice_array(
        hits, hit_idx + min_hits - 1, hit_idx + template.length
    )
    last_hit = array_max(F.filter(end_candidates, lambda hit: hit < limit))
    could_match = get(hits, hit_idx + min_hits - 1) < limit
    return when(
        could_match, let(_slice_array(bigrams, start, last_hit + 1), score_passage)
    )


def _locally_best_match_indexes(
    passages: Column, templates: Column, min_dice: float
) -> Column:
    """Return the indexes of the matches that no overlapping match outranks.

    ``passages`` must be in text order. At most one passage per template starts at each word, which
    bounds the search radius. Most passages are outranked by one starting a word away, so those are
    checked first. Equally scored passages of the same licence that start at different words do not
    outrank each other.
    """

    def is_local_best(passage: Column, i: Column) -> Column:
        def is_outranked_by(other: Column) -> Column:
            overlaps = (other.first_word < passage.end_word) & (
                passage.first_word < other.end_word
            )
            is_tie = (other.weakness == passage.weakness) & (
                other.licence == passage.licence
            )
            is_earlier_tie = is_tie & (other.first_word < passage.first_word)
            return (
                overlaps
                & (other.dice >= min_dice)
                & (other < passage)
                & ~is_earlier_tie
            )

        def is_outranked_within(word_distance: Column) -> Column:
            radius = (word_distance + 1) * size(templates)
            return exists(
                _slice_array(passages, i - radius, i + radius), is_outranked_by
            )

        max_len = array_max(templates.length)
        return (
            (passage.dice >= min_dice)
            & ~is_outranked_within(lit(1))
            & ~is_outranked_within(max_len)
        )

    return array_compact(transform(passages, lambda p, i: when(is_local_best(p, i), i)))


def _drop_overlapping_indexes(passages: Column, indexes: Column) -> Column:
    """Drop the indexes whose passage overlaps an earlier retained passage.

    Repeated copies of a text form a chain of ties. A single greedy pass resolves the chain, which
    avoids one iteration per copy.
    """

    def overlaps(prev_idx: Column, next_idx: Column) -> Column:
        return get(passages, prev_idx).end_word > passages[next_idx].first_word

    def append_if_disjoint(acc: Column, idx: Column) -> Column:
        last_idx = get(acc, size(acc) - 1)
        return when(overlaps(last_idx, idx), acc).otherwise(concat(acc, array(idx)))

    overlapping_indexes = F.filter(
        indexes, lambda idx, pos: overlaps(get(indexes, pos - 1), idx)
    )
    disjoint_indexes = aggregate(
        indexes, array().cast("array<int>"), append_if_disjoint
    )
    return when(size(overlapping_indexes) > 0, disjoint_indexes).otherwise(indexes)


def _slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``. In a lambda, ``slice`` copies the whole array."""

    def get_elements(span: Column) -> Column:
        elements = transform(sequence(span.first, span.last), lambda i: values[i])
        return when(span.first <= span.last, elements).otherwise(array())

    span = make_struct(first=greatest(start, lit(0)), last=least(end, size(values)) - 1)
    return let(span, get_elements)


def _sort_by_position(passages: Column) -> Column:
    return transform(
        array_sort(passages, lambda a, b: a.first_word - b.first_word),
        lambda passage: make_struct(
            licence=passage.licence,
            dice=passage.dice,
            first_word=passage.first_word,
            end_word=passage.end_word,
        ),
    )
