import math
import random
from collections import Counter, defaultdict

import pytest

from quadrille.llm.suffix_tree_model import fit_suffix_tree
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    with_clashing_columns,
)


class ReferenceSuffixTree:
    """Dictionary-based reference model. Context tokens are ordered most recent first."""

    def __init__(self, texts, max_depth):
        self.max_depth = max_depth
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for depth in range(len(history) + 1):
                self.after[history[:depth]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        candidates = (
            context for context, total in self.totals.items() if context and total >= 5
        )
        selected = [
            context for context in candidates if self.divergence(context) >= 0.02
        ]
        self.kept = {
            (),
            *(context[: n + 1] for context in selected for n in range(len(context))),
        }

    def steps(self, text):
        tokens = [None, *brute_force.tokens_of(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.max_depth, 0) : i][::-1]), tokens[i]

    def chance(self, context, token, held_out=0):
        counts = self.after[context]
        total = self.totals[context] - held_out
        count = counts[token] - held_out
        if not context:
            return (count + 0.1) / (self.totals[()] + 0.1 * (len(counts) + 1))
        backoff_mass = 0.8 * (len(counts) - (held_out and not count))
        return (
            max(count - 0.8, 0)
            + backoff_mass * self.chance(context[:-1], token, held_out)
        ) / total

    def divergence(self, context):
        weighted_log_ratios = (
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[:-1], token, 1)
            )
            for token, count in self.after[context].items()
        )
        return sum(weighted_log_ratios) / self.totals[context]

    def score(self, text):
        def find_longest_context(history):
            return (
                history if history in self.kept else find_longest_context(history[:-1])
            )

        return sum(
            math.log10(self.chance(find_longest_context(history), token))
            for history, token in self.steps(text)
        )


def random_sentences(rng, count):
    phrases = ["the cat sat on the mat", "a dog sat on the log", "The end"]
    for _ in range(count):
        yield " ".join(
            rng.choice([*phrases, random_text(rng, 4), random_text(rng, 4)])
            for _ in range(8)
        )


@pytest.mark.parametrize(
    "block_bytes", [8 << 20, 12_000], ids=["few ranges", "many ranges"]
)
def test_scores_match_reference_tree(spark, set_limits, block_bytes):
    set_limits(block_bytes=block_bytes, broadcast_bytes=block_bytes // 100)
    rng = random.Random(7)
    train_texts = [*random_sentences(rng, 200), None, "", "ab " * 2000]
    texts = [*random_sentences(rng, 30), *train_texts[:5], *EDGE_CASE_TEXTS]
    reference = ReferenceSuffixTree(train_texts, max_depth=4)
    model = fit_suffix_tree(documents(spark, train_texts))
    level_sizes = [1, *(level.kept for level in model.levels)]
    assert Counter(dict(enumerate(level_sizes))) == Counter(map(len, reference.kept))
    num_frequent = sum(
        total >= 5 for context, total in reference.totals.items() if context
    )
    assert sum(level.tested for level in model.levels) == num_frequent
    assert ("the", "on", "sat", "cat") in reference.kept and (
        "cat",
        "the",
    ) not in reference.kept

    actual = records(model.score(documents(spark, texts)))
    expected = brute_force.unigram_scores(train_texts, texts)
    for row, text, baseline in zip(actual, texts, expected, strict=True):
        assert list(row.values())[1:5] == pytest.approx(baseline, rel=1e-10)
        assert row["score"] == pytest.approx(reference.score(text), rel=1e-6)
    assert all(row["score"] > row["base_score"] for row in actual[:30])


def test_rare_context_is_not_pruned_in_large_corpus(spark):
    rare_texts = ["red one two three apple", "blue one two three plum"]
    train_texts = [
        *["ab cd " * 500] * 100,
        *rare_texts * 5,
        *["green one two three pear"] * 4,
    ]
    reference = ReferenceSuffixTree(train_texts, max_depth=4)
    assert ("three", "two", "one", "red") in reference.kept
    assert ("three", "two", "one", "green") not in reference.kept
    texts = [*rare_texts, train_texts[-1], "red one two three plum"]
    actual = records(
        fit_suffix_tree(documents(spark, train_texts)).score(documents(spark, texts))
    )
    assert [row["score"] for row in actual] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-6
    )


def test_duplicate_rows_are_each_counted_and_scored(spark):
    texts = list(random_sentences(random.Random(20), 100))
    rows = [(0, texts[0])] * 50 + list(enumerate(texts))
    docs_df = documents(spark, rows)
    texts = [text for _, text in rows]
    reference = ReferenceSuffixTree(texts, max_depth=4)
    actual = records(fit_suffix_tree(docs_df).score(docs_df))
    for row, text, baseline in zip(
        actual, texts, brute_force.unigram_scores(texts, texts), strict=True
    ):
        assert list(row.values())[1:] == pytest.approx(
            [*baseline, reference.score(text)], rel=1e-6
        )


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceSuffixTree(
        list(random_sentences(random.Random(8), 50)), max_depth=3
    )
    for context in reference.kept:
        probabilities = (
            reference.chance(context, token)
            for token in [*reference.after[()], "unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    )
    model = fit_suffix_tree(docs_df)
    first, second, third = records(model.score(docs_df))
    assert first == second and (third["n_known"], third["train_tokens"]) == (2, 8)
    assert model.score(docs_df.limit(0)).isEmpty()
    untrained_results = records(fit_suffix_tree(docs_df.limit(0)).score(docs_df))
    assert [(row["n_known"], row["score"]) for row in untrained_results] == [(0, 0)] * 3
