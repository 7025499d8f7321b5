import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadrille.llm.impact_lists import ImpactLists, SparseTable
from quadrille.llm.search import Bm25, rank_documents
from quadrille.plans.stages import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    random_text,
    with_clashing_columns,
)
from tests.support.results import assert_same_rows


def count_terms(text):
    return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered(text)))


def reference_bm25_ranking(docs, query_rows, top_k=20, k1=12, b=25):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    num_docs = len(docs)
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    query_terms = defaultdict(Counter)
    for item_id, text in set(query_rows):
        query_terms[item_id] += count_terms(text)

    def term_score(term, terms):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * terms.total() * num_docs // total_terms
        return idf * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))

    def score(query, terms):
        return sum(
            freq * term_score(term, terms)
            for term, freq in query.items()
            if term in terms
        )

    for item_id, query in query_terms.items():
        scored = sorted(
            (-score(query, terms), doc_id is None, doc_id or 0)
            for doc_id, terms in docs
        )
        for rank, (neg_score, is_null, doc_id) in enumerate(scored[:top_k], 1):
            if neg_score:
                yield item_id, rank, None if is_null else doc_id, -neg_score


def queries(spark, rows):
    return local_table(spark, rows, "item_id string, text string")


def test_sparse_table_returns_maximum_of_every_range():
    values = np.random.default_rng(0).integers(0, 50, 70)
    starts, ends = np.triu_indices(len(values) + 1, 1)
    expected = [values[start:end].max() for start, end in zip(starts, ends)]
    assert SparseTable(values, len(values)).maximum(starts, ends).tolist() == expected


@pytest.mark.parametrize("largest_impact", [1, 3, 10**6])
def test_best_first_search_is_exact_and_prunes_most_documents(
    largest_impact, monkeypatch
):
    def split_spy(impact_lists, intervals, original_split=ImpactLists._split):
        scored_counts.append(len(intervals.pivots))
        return original_split(impact_lists, intervals)

    rng = np.random.default_rng(largest_impact)
    num_docs = 5000
    scored_counts = []
    has_term = rng.random((30, num_docs)) < 0.9 / np.arange(1, 31)[:, None] ** 1.5
    impacts = has_term * rng.integers(1, largest_impact + 1, has_term.shape)
    weights = (rng.random((40, 30)) < 0.15) * np.arange(1, 31)
    monkeypatch.setattr(ImpactLists, "_split", split_spy)
    impact_lists = ImpactLists(*np.nonzero(has_term), impacts[has_term], num_docs)
    actual = impact_lists.top(
        *np.nonzero(weights), weights[weights > 0], np.ones((40, 5), np.int64)
    )
    for exact_scores, scores, doc_indices in zip(weights @ impacts, *actual):
        expected_indices = [
            k for k in np.argsort(-exact_scores, kind="stable")[:5] if exact_scores[k]
        ]
        assert doc_indices[doc_indices < num_docs].tolist() == expected_indices
        assert (
            scores[: len(expected_indices)].tolist()
            == exact_scores[expected_indices].tolist()
        )
    assert sum(scored_counts) < 0.2 * np.count_nonzero(weights @ impacts)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1, "block_terms": 60}], ids=["one", "many"]
)
def test_ranking_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(30)
    texts = [random_text(rng, rng.choice([3, 30, 200])).title() for _ in range(150)]
    doc_rows = list(
        enumerate(
            [*texts, *[texts[0]] * 70, *EDGE_CASE_TEXTS, random_text(rng, 30_000)], -5
        )
    )
    doc_rows += [doc_rows[7], doc_rows[7], (None, texts[0]), (None, "only-here 42")]
    rng.shuffle(doc_rows)
    query_rows = [
        (f"q{n}", random_text(rng, rng.choice([1, 5, 40]))) for n in range(12)
    ]
    query_rows += [
        ("copies", texts[0]),
        ("twice", "ka KA"),
        ("twice", "ka KA"),
        ("twice", "lo"),
    ]
    query_rows += [
        (None, "HERE, 42!"),
        ("unknown", "zzz"),
        *zip("abcdefg", EDGE_CASE_TEXTS),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        ranked_df = rank_documents(
            documents(spark, doc_rows), queries(spark, query_rows), **sizes
        )
        assert_same_rows(ranked_df, reference_bm25_ranking(doc_rows, query_rows))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_custom_bm25_params_clashing_columns_and_empty_inputs(spark):
    doc_rows = list(enumerate(["a b b", "b", "c c c c a"]))
    query_rows = [("q", "a b")]
    docs_df = with_clashing_columns(documents(spark, doc_rows)).selectExpr(
        "*", "0 item_id", "0 AS rank"
    )
    queries_df = with_clashing_columns(queries(spark, query_rows)).selectExpr(
        "*", "0 doc_id", "0 AS term"
    )
    assert_same_rows(
        rank_documents(docs_df, queries_df, 2, Bm25(20, 75)),
        reference_bm25_ranking(doc_rows, query_rows, 2, 20, 75),
    )
    assert rank_documents(docs_df.limit(0), queries_df).isEmpty()
    assert rank_documents(documents(spark, [None]), queries_df.limit(0)).isEmpty()
