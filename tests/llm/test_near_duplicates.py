import random

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm.minhash import (
    Bitmaps,
    ShingleSets,
    SimilarityConfig,
    bitmap_word_count,
)
from quadrille.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quadrille.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    records,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, texts, width):
    actual = records(
        group_near_duplicates(documents(spark, texts), SimilarityConfig(width))
    )
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), width)
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == list(
        expected.values()
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)
    return sum(row["kept"] for row in actual)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}-{i}" for i in range(start, end))


@pytest.mark.parametrize("width", [2, 5])
def test_connected_components_match_brute_force(spark, width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one",
        "one two",
        "ONE\ntwo",
        "É",
        random_text(rng, 20_000),
    ]
    texts.append(apply_random_edits(rng, texts[-1], 200))
    for _ in range(25):
        texts.append(random_text(rng, 120))
        for _ in range(rng.randint(0, 6)):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(0, 18 // width))
            )
    # Add pairs at and just below the Jaccard threshold, sharing 80 and 79 of 100 shingles.
    for pair_id, num_shared in enumerate([80, 79] * 10):
        texts += [
            numbered_words(pair_id, 0, size + width - 1) for size in (100, num_shared)
        ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, width)


def test_splitting_large_near_duplicate_cluster_preserves_components(spark, set_limits):
    set_limits(block_bytes=200_000)
    rng = random.Random(3)
    page = random_text(rng, 100)
    borderline_texts = [
        apply_random_edits(rng, page, rng.randint(4, 9)) for _ in range(70)
    ]
    texts = (
        [apply_random_edits(rng, page, 1) for _ in range(150)]
        + borderline_texts
        + [random_text(rng, 30)] * 100
    )
    texts += [apply_random_edits(rng, text, 2) for text in borderline_texts[:30]]
    rng.shuffle(texts)
    assert assert_matches_brute_force(spark, texts, 2) > 20


def test_duplicate_rows_are_compared_once(spark):
    class SizeCheckingConfig(SimilarityConfig):
        def links(self, texts, groups):
            if len(texts) > 2:
                raise ValueError("a tile was given the repeats of a row")
            return SimilarityConfig.links(self, texts, groups)

    rng = random.Random(21)
    page = random_text(rng, 200)
    docs = documents(spark, [(1, apply_random_edits(rng, page, 1))] + [(2, page)] * 500)
    actual = records(group_near_duplicates(docs, SizeCheckingConfig()))
    assert [row["component_id"] for row in actual] == [1] * 501


def test_minhash_collision_rate_matches_independent_permutations():
    texts = [
        numbered_words(pair_id, 0, size) for pair_id in range(3000) for size in (20, 16)
    ]
    signatures = ShingleSets.of(Texts.of(pa.array(texts)), 1).signatures(128)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert matches.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert matches.min() >= SimilarityConfig().min_matches


def test_bitmap_filter_prunes_templated_pages_but_keeps_pairs_at_threshold():
    rng = random.Random(22)
    template = random_text(rng, 200)
    pages = [apply_random_edits(rng, template, 10) for _ in range(500)]
    # These pairs have a Jaccard similarity of exactly 0.8, and some differ in bitmap width.
    pairs = [
        numbered_words(k, 0, multiplier * k + 1)
        for k in range(1, 80)
        for multiplier in (4, 5)
    ]
    shingle_sets = ShingleSets.of(Texts.of(pa.array(pages + pairs)), 2)
    bitmaps = Bitmaps(
        shingle_sets.sizes,
        np.arange(len(shingle_sets.sizes)),
        shingle_sets.bitmaps(bitmap_word_count(shingle_sets.sizes)),
    )
    for candidate_mask in SimilarityConfig(2).with_prospects(bitmaps, bitmaps):
        assert (
            candidate_mask[len(pages) :].all()
            and candidate_mask[: len(pages)].mean() < 0.2
        )


def test_emits_one_edge_per_near_duplicate():
    rng = random.Random(4)
    page = random_text(rng, 200)
    texts = Texts.of(pa.array([apply_random_edits(rng, page, 1) for _ in range(300)]))
    assert len(SimilarityConfig().links(texts, np.arange(300))) == 299


def test_keeps_one_row_per_group_with_edge_case_ids_and_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A b  c"),
        (7, "d"),
        (8, "D"),
        (9, None),
        (10, None),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (None, "a b c")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in records(deduplicated_df)]
    assert actual == [(5, "a b c"), (9, None), (10, None), (None, "a b c")]


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
