"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
import pytest

from fairway.llm.spelling import (
    SHORT_WORD_LENGTH,
    group_spellings,
    extract_words,
    find_one_edit_pairs,
)
from tests.llm.conftest import with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def runs_of(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def compute_reference_groups(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    # Index by prefix and suffix, since a single edit cannot change both.
    by_affix = defaultdict(set)
    for word in counts:
        by_affix[word[:2], ""].add(word)
        by_affix["", word[-2:]].add(word)
    neighbors = {
        a: [
            b
            for b in by_affix[a[:2], ""] | by_affix["", a[-2:]]
            if is_one_edit_apart(a, b)
        ]
        for a in counts
    }
    best_matches = {
        word: min(matches, key=lambda other: (-counts[other], other))
        for word, matches in neighbors.items()
        if matches
    }
    forms = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    entries = ((word, forms.get(word), n) for word, n in counts.items())
    return [
        (word, form, find_root(word), n, len(neighbors[word]), counts.get(form))
        for word, form, n in entries
    ]


@pytest.mark.parametrize(
    ("n_groups", "n_parts", "block_size"),
    [(1, 7, 2_000), (1, 3, 40), (2, 4, 100), (3, 1, 2_000)],
)
def test_one_edit_pairs_match_brute_force(spark, chance, n_groups, n_parts, block_size):
    words = sorted(
        {
            "".join(chance.choices("aabcéÿ🚢", k=chance.randrange(8)))
            for _ in range(1_200)
        }
    )

    pairs = find_one_edit_pairs(
        spark.createDataFrame(pa.table({"word": words})), n_groups, n_parts, block_size
    )

    expected = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    assert sorted((a.word, b.word) for a, b in pairs.collect()) == expected
    assert not re.search("Cartesian|NestedLoop|Python", get_executed_plan(pairs))


def test_one_edit_pairs_match_brute_force_for_long_words(spark, chance):
    affixes = {
        "".join(chance.choices("ab🚢", k=chance.randrange(5))) for _ in range(200)
    }
    stem = "ab" * (SHORT_WORD_LENGTH // 2 - 1)
    long_word = "".join(chance.choices("acgt", k=150_000))
    words = {
        word
        for affix in affixes
        for word in (stem + affix, affix + stem, stem + affix + stem)
    }
    words = sorted(
        words
        | {
            long_word,
            long_word[:9] + "é" + long_word[9:],
            long_word[:-1] + "é",
            long_word[1:-1],
        }
    )

    pairs = find_one_edit_pairs(spark.createDataFrame(pa.table({"word": words})))

    assert sorted((a.word, b.word) for a, b in pairs.collect()) == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_selects_forms_by_frequency_and_resolves_roots_transitively(spark):
    chain_counts = {"x" * (5 + step): 3 * 2**step for step in range(11)}
    tied_counts = {"house": 3, "mouse": 6, "louse": 6}
    other_counts = {
        "plane": 3,
        "plant": 5,
        "panel": 50,
        "plan": 90,
        "planet": 2,
        "y" * 3_000: 6,
        "y" * 3_000 + "z": 3,
    }
    occurrences = list(Counter(chain_counts | tied_counts | other_counts).elements())
    df = with_clashing_columns(
        spark.createDataFrame(pa.table({"word": [*occurrences, None, None, None]}))
    )

    rows = {row.word: row for row in group_spellings(df).collect()}

    assert_same_rows(rows.values(), compute_reference_groups(occurrences))
    assert rows["xxxxx"][1:] == ("x" * 6, "x" * 15, 3, 1, 6)
    assert rows["house"][1:] == ("louse", "louse", 3, 2, 6)
    assert rows["plane"][1:] == (None, "plane", 3, 1, None)


def test_edge_case_words_and_groups_match_reference(odd_documents, odd_rows):
    expected = compute_reference_groups(
        [word for row in odd_rows for word in runs_of(row.text)]
    )

    assert_same_rows(
        extract_words(odd_documents),
        ((row.doc_id, word) for row in odd_rows for word in runs_of(row.text)),
    )
    assert_same_rows(group_spellings(extract_words(odd_documents)), expected)


def test_rejects_min_ratio_that_allows_cycles(odd_documents):
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(extract_words(odd_documents), min_ratio=1)
