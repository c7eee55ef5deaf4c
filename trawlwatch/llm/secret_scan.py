"""Detect credentials in text using only built-in DataFrame functions, without a shuffle.

Regex rules detect secrets with known formats. Other random-looking strings are detected by the
Shannon entropy of a sliding window over each run of a character class, so a key is still found
when it is embedded in a long, low-entropy string.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    flatten,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from trawlwatch.llm.columns import let, make_struct, sanitize_text


@dataclass(frozen=True)
class PatternRule:
    """Flags matches whose capture ``group`` reaches ``min_length``. Shorter ones match but are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of ``alphabet`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        characters = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"(?<![{characters}])[{characters}]{{{self.window},}}"


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", "[0-9a-f]{24,}"),
)

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Each threshold is about two standard deviations below the entropy of a random window. Base64 uses
# three, because a 24-character run at 4 bits each may have no 20-character window much above 3.6.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", _DIGITS + "ABCDEFabcdef", window=20, min_bits=3.0),
    EntropyRule("entropy_base32", _DIGITS + _UPPER, window=20, min_bits=3.5),
    EntropyRule("entropy_base36", _DIGITS + _LOWER, window=20, min_bits=3.5),
    EntropyRule(
        "entropy_base64", _DIGITS + _UPPER + _LOWER + "+/_-", window=20, min_bits=3.6
    ),
)

# Known high-entropy false positives. Each pattern is searched for in the whole run.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^[A-Z+/_-]+$",  # constants
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-][a-z]?[0-9]*+(?![A-Za-z])|[+/_-])++[0-9]*$",  # words, names, paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|0123456789|1234567890|abcdefghij",
)


def scan_secrets(
    documents: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of ``(kind, start, end)`` spans.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then by rule. Spans of the same kind never overlap, but spans of different kinds may.
    The allow list applies only to entropy rules. Null and empty texts have no spans, duplicate
    rows are preserved, and empty input produces empty output.
    """

    def find_all_spans(text: Column) -> Column:
        spans_by_rule = [_pattern_spans(text, rule) for rule in pattern_rules]
        spans_by_rule += [
            _entropy_spans(text, rule, allow_list) for rule in entropy_rules
        ]
        indexed_spans = transform(
            array(*spans_by_rule),
            lambda spans, rule_index: transform(
                spans,
                lambda span: make_struct(
                    start=span.start, rule=rule_index, end=span.end
                ),
            ),
        )
        kinds = lit([rule.kind for rule in (*pattern_rules, *entropy_rules)])
        return transform(
            sort_array(flatten(indexed_spans)),
            lambda span: make_struct(
                kind=kinds[span.rule], start=span.start, end=span.end
            ),
        )

    return documents.withColumn("secrets", let(sanitize_text(), find_all_spans))


def peak_entropy(
    run: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return a run's maximum entropy, in bits per character, over sliding windows of size ``window``.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the symbol counts c. Each step
    changes two counts, so the sum is updated incrementally with two table lookups. The run must be
    at least as long as the window. For callers that only need a threshold check, evaluation
    short-circuits at the first window that reaches ``enough`` bits.
    """
    sum_threshold = (math.log2(window) - enough) * window
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            leaving = coalesce(get(symbols, index - window), lit(-1))
            step_expr = make_struct(entering=symbols[index], leaving=leaving)
            next_state = let(step_expr, lambda step: update_state(state, step, index))
            return when(
                (index >= window) & (state.least <= sum_threshold), state
            ).otherwise(next_state)

        def update_state(state: Column, step: Column, index: Column) -> Column:
            entering, leaving = step.entering, step.leaving
            decrement = when(
                leaving >= 0, term_deltas[state.counts[leaving] - 1]
            ).otherwise(0.0)
            delta = when(
                entering != leaving, term_deltas[state.counts[entering]] - decrement
            )
            total = state.total + zeroifnull(delta)
            counts = transform(
                state.counts,
                lambda count, symbol: (
                    count
                    + (symbol == entering).cast("int")
                    - (symbol == leaving).cast("int")
                ),
            )
            min_total = when(index >= window, least(state.least, total)).otherwise(
                total
            )
            return make_struct(counts=counts, total=total, least=min_total)

        initial_state = make_struct(
            counts=lit([0] * len(alphabet)), total=lit(0.0), least=lit(0.0)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        ).least

    symbols = transform(
        split(run, ""), lambda symbol: position(symbol, lit(alphabet)) - 1
    )
    return math.log2(window) - let(symbols, compute_min_sum) / window


def _pattern_spans(text: Column, rule: PatternRule) -> Column:
    def is_secret(match: Column) -> Column:
        return (
            length(regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length
        )

    return _find_secret_spans(text, rule.pattern, is_secret)


def _entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{entry})" for entry in allow_list)

    def is_secret(run: Column) -> Column:
        entropy = peak_entropy(run, rule.alphabet, rule.window, enough=rule.min_bits)
        is_high_entropy = F.round(entropy, 6) >= rule.min_bits
        return (
            ~run.rlike(allow_pattern) & is_high_entropy
            if allow_pattern
            else is_high_entropy
        )

    return _find_secret_spans(text, rule.pattern, is_secret)


def _find_secret_spans(
    text: Column, pattern: str, is_secret: Callable[[Column], Column]
) -> Column:
    """Return the ``(start, end)`` spans of pattern matches that satisfy ``is_secret``.

    Spark does not expose match offsets, so end offsets are computed as prefix sums of the match and
    gap lengths. This second pass is skipped for texts with no secrets.
    """

    def build_spans(matches: Column, secret_flags: Column) -> Column:
        def make_span(end: Column, index: Column) -> Column:
            return when(
                secret_flags[index],
                make_struct(start=end - length(matches[index]), end=end),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        secrets = array_compact(transform(let(lengths, _prefix_sums), make_span))
        return when(array_contains(secret_flags, True), secrets).otherwise(array())

    def evaluate_matches(matches: Column) -> Column:
        return let(
            transform(matches, is_secret), lambda flags: build_spans(matches, flags)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), evaluate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since repeatedly appending to an array is quadratic."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda x, index: x + zeroifnull(get(sums, index - stride))
        )

    return aggregate(sequence(lit(0), ceil(log2(size(values)))), values, add_stride)
