"""Helpers for ASCII case-insensitive literal matching and multi-group regex extraction.

``lower`` also folds Unicode case, which would let homoglyphs match a known name. Java's ``(?i)``
folds ASCII only, and ``\\z`` matches only at the end of input, even with a trailing line separator.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_replace,
    split,
    substring,
    when,
)


def build_alternation_regex(literals: Collection[str]) -> str:
    """Build a regex that matches any of the literals, or never matches if there are none."""
    escaped = [re.escape(literal) for literal in literals]
    return f"(?:{'|'.join(escaped)})" if escaped else "(?!)"


def equals_any(text: Column, literals: Collection[str]) -> Column:
    return text.rlike(rf"(?i)^{build_alternation_regex(literals)}\z")


def starts_with_any(text: Column, literals: Collection[str]) -> Column:
    return text.rlike(f"(?i)^{build_alternation_regex(literals)}")


def ends_with_any(text: Column, literals: Collection[str]) -> Column:
    max_len = max(map(len, literals), default=0)
    return substring(text, -max_len, max_len).rlike(
        rf"(?i){build_alternation_regex(literals)}\z"
    )


def contains_any(text: Column, literals: Collection[str]) -> Column:
    # A lookahead on the first character avoids trying every literal at every position.
    first_chars = "".join(sorted({re.escape(literal[:1]) for literal in literals}))
    lookahead = f"(?=[{first_chars}])" if literals and all(literals) else ""
    return text.rlike(f"(?i){lookahead}{build_alternation_regex(literals)}")


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up a key in a small static mapping, returning null for unknown keys."""
    cases = [when(key == map_key, value) for map_key, value in mapping.items()]
    return coalesce(*cases, lit(None).cast("string"))


def regex_groups(line: Column, pattern: str, group_count: int) -> Column:
    """Extract all capture groups of a whole-line pattern as an array, using a single match.

    The groups are joined with a newline, which cannot occur within a line, and then split. A
    non-matching line yields a single-element array, and an unmatched optional group yields ``''``.
    """
    replacement = "\n".join(f"${group}" for group in range(1, group_count + 1))
    return split(regexp_replace(line, pattern, replacement), "\n")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines projected expressions into the filter, so filtering on a parsed
    field would otherwise evaluate its regexes several times per row.
    """
    return explode(array(value))
