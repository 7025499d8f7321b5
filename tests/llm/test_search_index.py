"""Test that a persisted index matches brute-force ranking over all documents added to it."""

import random

import pytest
from pyspark.sql import functions as F

from quadrille.llm.search import Bm25
from quadrille.llm.search_index import SearchIndex
from quadrille.sources.tables import replace_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_search import reference_bm25_ranking, queries
from tests.support.results import assert_same_rows


def shard_mtimes(index_dir):
    return {path: path.stat().st_mtime_ns for path in index_dir.rglob("*.arrow")}


def test_add_updates_term_weights_without_rewriting_existing_shards(spark, tmp_path):
    rng = random.Random(31)
    texts = [random_text(rng, rng.choice([3, 30, 200])).title() for _ in range(120)]
    initial_rows = list(
        enumerate([*texts[:60], *EDGE_CASE_TEXTS, *[texts[0]] * 30], 100)
    )
    added_rows = [
        *enumerate([*texts[60:], texts[0]]),
        initial_rows[3],
        (None, texts[0]),
    ]
    query_rows = [
        *((f"q{n}", random_text(rng, 5)) for n in range(8)),
        ("copies", texts[0]),
        (None, "AB é"),
    ]
    index = SearchIndex.build(
        with_clashing_columns(documents(spark, initial_rows)), str(tmp_path)
    )
    assert_same_rows(
        index.rank(queries(spark, query_rows)),
        reference_bm25_ranking(initial_rows, query_rows),
    )

    initial_mtimes = shard_mtimes(tmp_path)
    index.add(documents(spark, added_rows))
    assert (
        len(initial_mtimes) > 1
        and initial_mtimes.items() < shard_mtimes(tmp_path).items()
    )
    ranked_df = SearchIndex.open(spark, str(tmp_path)).rank(
        queries(spark, query_rows), 7, Bm25(20, 75)
    )
    assert_same_rows(
        ranked_df,
        reference_bm25_ranking(initial_rows + added_rows, query_rows, 7, 20, 75),
    )


def test_duplicate_shards_count_twice_and_failed_add_is_not_committed(spark, tmp_path):
    doc_rows = list(enumerate(["a b b", "b", "c c c c a"]))
    query_rows = [("q", "a b")]
    index = SearchIndex.build(documents(spark, doc_rows), str(tmp_path)).add(
        documents(spark, doc_rows)
    )
    failing_col = F.when(F.col("id") < 3, "a a").otherwise(F.raise_error("unreadable"))
    with pytest.raises(Exception, match="unreadable"):
        index.add(
            spark.range(0, 4, 1, 4).select(
                F.col("id").alias("doc_id"), failing_col.alias("text")
            )
        )
    ranked_df = SearchIndex.open(spark, str(tmp_path)).rank(queries(spark, query_rows))
    assert_same_rows(ranked_df, reference_bm25_ranking(doc_rows * 2, query_rows))


def test_empty_build_overwrites_index_and_open_rejects_non_index_tables(
    spark, tmp_path
):
    docs_df = documents(spark, ["a", None, "b"])
    queries_df = queries(spark, [("q", "a")])
    SearchIndex.build(docs_df, f"{tmp_path}/index")
    assert (
        SearchIndex.build(docs_df.limit(0), f"{tmp_path}/index")
        .rank(queries_df)
        .isEmpty()
    )
    replace_table(docs_df, f"{tmp_path}/other")
    with pytest.raises(ValueError, match="no search index"):
        SearchIndex.open(spark, f"{tmp_path}/other")
