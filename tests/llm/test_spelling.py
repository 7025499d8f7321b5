"""Tests for grouping spelling variants. All misspellings are synthetic."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm.arrays import changes
from quadrille.llm.edit_scan import SortedWords
from quadrille.llm.spelling import count_words, group_spellings, word_occurrences
from quadrille.llm.texts import Texts
from quadrille.plans.stages import local_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.results import assert_same_rows


def are_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def reference_groups(counts, min_ratio=5):
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    corrections = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= min_ratio * counts[word]
    }
    for word, n in counts.items():
        root, form = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, form, root, n, len(neighbours[word]), counts.get(form)


def random_words(rng, count, alphabet="abé\uffff\U0001f600", longest=6):
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, longest)))
            for _ in range(count)
        }
    )


def vocabulary(spark, rows):
    return local_table(spark, rows, "word string, n long")


@pytest.mark.parametrize("letters", ["a", "ab", "abé\uffff\U0001f600"])
def test_near_pairs_match_brute_force_within_each_group(letters):
    rng = random.Random(letters)
    grouped_words = [
        (size, word)
        for size in (400, 1, 60)
        for word in random_words(rng, size, letters)
    ]
    groups, words = zip(*grouped_words)
    actual = SortedWords(
        Texts.of(pa.array(words)), changes(np.array(groups))
    ).near_pairs()
    pairs = combinations(range(len(words)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if groups[i] == groups[j] and are_one_edit_apart(words[i], words[j])
    ]
    assert sorted(zip(*actual)) == expected


def test_near_pairs_prunes_most_comparisons_in_large_vocabulary(monkeypatch):
    def next_row_spy(
        words, rows, positions, letter, original_next_row=SortedWords._next_row
    ):
        row_counts.append(len(positions))
        return original_next_row(words, rows, positions, letter)

    words = random_words(random.Random(1), 30_000, "abcdefgh", 12)
    row_counts = []
    monkeypatch.setattr(SortedWords, "_next_row", next_row_spy)
    SortedWords(Texts.of(pa.array(words)), np.arange(len(words)) == 0).near_pairs()
    # Without pruning, every pair would need at least one row of the edit-distance matrix.
    assert sum(row_counts) < math.comb(len(words), 2) / 20


@pytest.mark.parametrize(
    "block_bytes", [8 << 20, 12_000], ids=["whole lists", "halved lists"]
)
def test_groups_match_brute_force_with_skewed_prefixes(spark, set_limits, block_bytes):
    set_limits(block_bytes=block_bytes)
    rng = random.Random(31)
    words = random_words(rng, 700) + [
        f"understa{suffix}" for suffix in random_words(rng, 500, longest=4)
    ]
    counts = {word: rng.choice([1, 1, 4, 5, 25, 125, 625]) for word in words}
    counts |= {"z" * (20 + k): 5**k for k in range(7)}
    assert_same_rows(
        group_spellings(vocabulary(spark, counts.items())), reference_groups(counts)
    )


def test_counts_words_in_edge_case_documents_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS * 5,
        "x" * 69_999,
        "Éclair×s éCLAIR×S9short",
        "ÉCLAIR×S_Ωlonger",
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    counts_df = count_words(
        word_occurrences(docs_df.selectExpr("*", "0 word", "0 n")), min_count=1
    )
    expected_counts = {
        "x" * 70_000: 5,
        "x" * 69_999: 1,
        "Éclair×s": 2,
        "éclair×s": 1,
        "longer": 1,
    }
    assert_same_rows(group_spellings(counts_df), reference_groups(expected_counts))


def test_handles_duplicates_nulls_empty_input_and_invalid_min_ratio(spark):
    rows = [("cat", 3), ("cat", 3), ("cot", 3), ("cut", None), ("cit", 0), (None, 9)]
    words_df = with_clashing_columns(vocabulary(spark, rows)).selectExpr(
        "*", "0 form", "0 AS list"
    )
    assert_same_rows(
        group_spellings(words_df, min_ratio=2),
        reference_groups({"cat": 6, "cot": 3}, 2),
    )
    assert group_spellings(
        count_words(word_occurrences(documents(spark, [])))
    ).isEmpty()
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(words_df, min_ratio=1)
