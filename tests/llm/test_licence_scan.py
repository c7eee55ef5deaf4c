import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    mutate_text,
    make_dataframe,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)
from trawlwatch.llm import queries
from trawlwatch.llm.licence_scan import scan_licences
from trawlwatch.llm.licence_templates import TEMPLATES

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def collect_licence_matches(
    spark, texts: list[str], **scan_options
) -> list[list[tuple]]:
    scanned = scan_licences(
        make_dataframe(spark, list(enumerate(texts))), **scan_options
    )
    return [
        list(map(tuple, row.licences)) for row in scanned.orderBy("doc_id").collect()
    ]


def brute_force_matches(
    text: str, templates: list[tuple[str, str]], min_dice: float
) -> list[tuple]:
    bigrams = list(pairwise(text.split()))
    matched_positions = set()
    matches = []

    def iter_candidates():
        for licence, template_text in templates:
            template_bigrams = list(pairwise(template_text.split()))
            hits = [
                pos for pos, bigram in enumerate(bigrams) if bigram in template_bigrams
            ]
            for start in hits:
                ends = [
                    pos + 2
                    for pos in hits
                    if start <= pos < start + len(template_bigrams)
                ]
                end = max(
                    (
                        end
                        for end in ends
                        if matched_positions.isdisjoint(range(start, end))
                    ),
                    default=1,
                )
                passage_bigrams = set(bigrams[start : end - 1])
                num_shared = len(passage_bigrams & set(template_bigrams))
                dice = 2 * num_shared / (len(passage_bigrams) + len(template_bigrams))
                if dice >= min_dice:
                    yield len(
                        passage_bigrams ^ set(template_bigrams)
                    ) - num_shared, licence, start, end, dice

    while candidates := sorted(iter_candidates()):
        for cost, licence, start, end, dice in candidates:
            best = min(
                other for other in candidates if other[2] < end and start < other[3]
            )
            if best[:2] == (cost, licence) and matched_positions.isdisjoint(
                range(start, end)
            ):
                matches.append((licence, dice, start, end))
                matched_positions.update(range(start, end))
    return sorted(matches, key=lambda match: match[2])


def test_query_detects_all_notices_without_false_positives(spark, any_corpus):
    documents = read_stored_rows(any_corpus)
    result = queries.licence_scan(spark, any_corpus)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    actual_rows = rows(result.select("doc_id", "licence", "licences"))
    assert Counter(row[0] for row in actual_rows) == Counter(
        row[0] for row in documents
    )
    texts = {doc_id: text or "" for doc_id, text, _ in documents}
    for doc_id, best_licence, licences in actual_rows:
        expected = {
            licence for notice, licence in NOTICES.items() if notice in texts[doc_id]
        }
        if expected or not re.search("(?i)licens|rights", texts[doc_id]):
            assert licences == ",".join(sorted(expected)) and best_licence in (
                expected or {None}
            )


def test_each_embedded_template_outranks_similar_templates(spark):
    texts = [
        f"{generate_text(1, 30)} {template_text.upper()}\n{generate_text(2, 30)}"
        for _, template_text in TEMPLATES
    ]
    actual = [
        [match[:3] for match in matches]
        for matches in collect_licence_matches(spark, texts)
    ]
    assert actual == [[(licence, 1.0, 30)] for licence, _ in TEMPLATES]


def test_detects_multiple_licences_despite_comment_markers_and_small_edits(spark):
    mutated_text = mutate_text(TEMPLATES[0][1], seed=1, changes=5).replace(
        ", ", ",\n * "
    )
    text = f"All rights reserved. /* {mutated_text} */ Licenced under CC BY 4.0"
    (matches,) = collect_licence_matches(spark, [text])
    assert [match[0] for match in matches] == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
        "CC-BY-4.0",
    ]
    assert 0.9 < matches[1][1] < 1


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, min_dice):
    template_text = "a b c d e f g a c"
    rng = random.Random(3)
    parts = ["a b c d", "c d e f g", "g a c", "e f", "x", "b"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(300)]
    expected = [
        brute_force_matches(text, [("T", template_text)], min_dice) for text in texts
    ]
    assert 10 < sum(map(bool, expected)) < 290
    assert (
        collect_licence_matches(
            spark, texts, templates=[("T", template_text)], min_dice=min_dice
        )
        == expected
    )


def test_finds_exact_match_among_a_thousand_mutated_copies(spark):
    template_text = TEMPLATES[0][1]
    mutated_copies = " ".join(
        mutate_text(template_text, seed, changes=5) for seed in range(500)
    )
    (matches,) = collect_licence_matches(
        spark, [f"{mutated_copies} {template_text} {mutated_copies}"]
    )
    expected_start = len(re.findall(r"[^\W_]+", mutated_copies))
    assert [match[:3] for match in matches if match[1] == 1] == [
        ("MIT", 1.0, expected_start)
    ]
    assert {match[0] for match in matches} == {"MIT"}
    gaps = [current[2] - previous[3] for previous, current in pairwise(matches)]
    assert 0 <= min(gaps) and max(gaps) < len(template_text.split())


def test_detects_reworded_notice_next_to_exact_notice_of_similar_licence(spark):
    # These notices are synthetic test data.
    exact = "Licensed under the GNU General Public License, version 3."
    reworded = "Released under the GNU General Public License, version 2."
    shortened = "See the GNU General Public License, version 2."
    assert collect_licence_matches(
        spark, [f"{exact} Other part. {reworded}", f"{shortened} {exact}"]
    ) == [
        [("GPL-3.0", 1.0, 0, 9), ("GPL-2.0", 14 / 15, 12, 20)],
        [("GPL-2.0", 12 / 14, 1, 8), ("GPL-3.0", 1.0, 8, 17)],
    ]


def test_finds_all_identically_mutated_copies(spark):
    (matches,) = collect_licence_matches(
        spark, [f"{mutate_text(TEMPLATES[0][1], seed=1, changes=5)} " * 125]
    )
    assert [match[0] for match in matches] == ["MIT"] * 125


def test_finds_every_occurrence_of_repeated_notice(spark):
    (matches,) = collect_licence_matches(spark, ["All rights reserved. " * 5_000])
    assert [match[2] for match in matches] == list(range(0, 15_000, 3))


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_overlap_resolution_for_similar_templates_matches_brute_force(spark, min_dice):
    templates = [
        ("T", "a b c d e f"),
        ("T", "x b c d e f"),
        ("U", "a b c d e g"),
        ("V", "f a b"),
    ]
    rng = random.Random(4)
    parts = ["a b c d e", "b c d e", "c d e f", "a b", "f", "g", "x"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    expected = [brute_force_matches(text, templates, min_dice) for text in texts]
    assert (
        collect_licence_matches(spark, texts, templates=templates, min_dice=min_dice)
        == expected
    )
