"""Tests for the toxicity classifier. All insults and other sentences are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm import toxicity
from quadrille.llm.texts import Texts
from quadrille.llm.toxicity import fit_toxicity
from quadrille.plans.stages import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    with_clashing_columns,
)


def make_labelled_data(spark, examples):
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    docs_df = documents(spark, [text for text, _ in examples])
    return docs_df, local_table(spark, labels, "doc_id long, toxic int")


def scores(model, spark, texts):
    return [row["score"] for row in records(model.score(documents(spark, texts)))]


def biased_examples():
    """Yield examples where one identity term appears in every toxic text and in no others."""
    rng = random.Random(5)
    for _ in range(100):
        insult = rng.choice(["idiots", "morons", "scum", "losers"])
        yield f"{random_text(rng, 3)} gay people are {insult}.", 1
        yield f"{random_text(rng, 4)} people are {random_text(rng, 1)}.", 0


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(spark):
    train_data = make_labelled_data(spark, list(biased_examples()))
    texts = [
        "My neighbour is gay",
        "My neighbour is deaf",
        "Deaf people are scum",
        "gay morons",
    ]
    baseline_scores = scores(fit_toxicity(*train_data, pairing_weight=0), spark, texts)
    paired_scores = scores(fit_toxicity(*train_data), spark, texts)
    assert baseline_scores[0] > 0.9 and baseline_scores[0] - baseline_scores[1] > 0.5
    assert abs(paired_scores[0] - paired_scores[1]) < 0.05 and paired_scores[0] < 0.5
    assert min(paired_scores[2:]) > 0.9


def test_detects_unseen_forms_of_toxic_stem_in_short_and_long_texts(spark):
    rng = random.Random(6)

    def make_text(num_insults, num_words=100):
        return " ".join(
            [
                random_text(rng, num_words),
                *(f"grumb{random_text(rng, 1)}" for _ in range(num_insults)),
            ]
        )

    model = fit_toxicity(
        *make_labelled_data(
            spark, [(make_text(3 * toxic), toxic) for toxic in [0, 0, 0, 1] * 60]
        )
    )
    assert (
        min(
            scores(
                model,
                spark,
                [make_text(3) for _ in range(20)] + [make_text(300, 20_000)],
            )
        )
        > 0.5
    )
    assert (
        max(
            scores(
                model, spark, [make_text(0) for _ in range(20)] + [make_text(0, 20_000)]
            )
        )
        < 0.5
    )


def test_sample_respects_size_limits_and_balances_classes(spark):
    docs_df, labels_df = make_labelled_data(
        spark, [("x" * 99, int(n % 10 == 0)) for n in range(200)]
    )
    for max_rows, max_bytes, expected in [(7, 10_000, 7), (50, 500, 5)]:
        sample = toxicity._sample_labelled_docs(docs_df, labels_df, max_rows, max_bytes)
        assert (
            sorted(sample["toxic"].to_pylist())
            == [False] * expected + [True] * expected
        )


def test_handles_edge_case_rows_and_missing_labels(spark):
    examples = [
        *biased_examples(),
        *((text, 1) for text in EDGE_CASE_TEXTS),
        ("unlabelled", None),
    ]
    docs_df, labels_df = make_labelled_data(spark, examples)
    docs_df = with_clashing_columns(
        docs_df.union(docs_df).union(documents(spark, [(None, "scum")]))
    )
    actual = records(fit_toxicity(docs_df, labels_df.union(labels_df)).score(docs_df))
    assert len(actual) == 2 * len(examples) + 1 and actual[:-1:2] == actual[1::2]
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in actual
    )
    assert {row["score"] for row in actual if not row["text"]} == {0}
    untrained_model = fit_toxicity(docs_df, labels_df.limit(0))
    assert scores(untrained_model, spark, ["scum", None]) == [0, 0]
    assert fit_toxicity(docs_df.limit(0), labels_df).score(docs_df.limit(0)).isEmpty()


def test_features_match_reference_word_and_prefix_counts():
    def build_reference_vector(text):
        word_counts = Counter(re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()))
        vector = Counter()
        for word, count in word_counts.items():
            prefixes = (
                word[:n] + b"-" for n in (3, 4, 5, 6, 7, 8, 10, 12) if n <= len(word)
            )
            for feature in (word, *prefixes):
                vector[feature] += (1 + math.log(count)) / math.sqrt(
                    len(word_counts) + 10
                )
        return vector

    rng = random.Random(41)
    texts = [f"{random_text(rng, 12)}, Ka ka" for _ in range(10)]
    bags = toxicity._build_word_bags(Texts.of(pa.array(texts)))
    features = np.setdiff1d(bags[0].features, [0])
    matrix = toxicity._Matrix.of(bags, features, np.ones(len(features)))
    # Compare pairwise dot products, which do not depend on how the features are indexed.
    gram_matrix = [
        matrix.times(matrix.transposed_times(row)) for row in np.eye(len(texts))
    ]
    vectors = list(map(build_reference_vector, texts))
    assert np.allclose(
        gram_matrix, [[sum(a[f] * b[f] for f in a) for b in vectors] for a in vectors]
    )


def test_gradient_matches_finite_differences_and_optimizer_converges(
    spark, monkeypatch
):
    def minimize_with_checks(objective, initial, original_minimize=toxicity._minimize):
        point, step = np.random.default_rng(0).normal(size=(2, len(initial))) * [
            [0.1],
            [1e-6],
        ]
        central_diff = (objective(point + step)[0] - objective(point - step)[0]) / 2
        assert central_diff == pytest.approx(objective(point)[1] @ step, rel=1e-5)
        solution = original_minimize(objective, initial)
        assert np.linalg.norm(objective(solution)[1]) < 0.01 * np.linalg.norm(
            objective(initial)[1]
        )
        return solution

    monkeypatch.setattr(toxicity, "_minimize", minimize_with_checks)
    assert (
        len(fit_toxicity(*make_labelled_data(spark, list(biased_examples()))).weights)
        > 0
    )
