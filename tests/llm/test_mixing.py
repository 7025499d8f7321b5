import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.llm import mixing
from quadrille.llm.mixing import mix_sources
from quadrille.plans.stages import local_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    records,
    with_clashing_columns,
    split_words,
)
from tests.support.results import assert_same_rows, get_executed_plan

COLUMNS = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus skewed toward one source. Each word encodes its document ID and position."""
    rng = random.Random(14)
    sources = ["big"] * 60 + ["Z", "a", "a", "\uff5e", "\U0001f600", None] * 8
    sizes = [rng.randint(0, 150) for _ in sources]
    texts = (
        " ".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    )
    return [(doc_id, *row) for doc_id, row in enumerate(zip(sources, texts))]


def plan_mix(docs, **options):
    return mix_sources(
        docs, (3, 1, 2), 1.5, 2, block_words=16, shard_blocks=50, **options
    )


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return plan_mix(local_table(spark, corpus, COLUMNS))


def test_samples_target_word_count_from_each_source(mix, corpus):
    source_sizes = Counter()
    sampled_sizes = Counter()
    actual = records(mix.taken())
    for (_, source, text), row in zip(corpus, actual, strict=True):
        assert (
            row["size"] == len(split_words(text))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        source_sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    weights = dict(zip(["Z", "a", "big", "\uff5e", "\U0001f600", None], [3, 1, 2] * 2))
    targets = brute_force.mix_targets(source_sizes, weights)
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in actual} == source_sizes
    assert (
        sampled_sizes == pytest.approx(targets, abs=0.5)
        and targets["big"] < 2 * source_sizes["big"]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(mix.taken())
    )


def test_blocks_documents_and_word_counts_are_consistent(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row["doc_id"]: row["taken"] for row in records(mix.taken())}
    )
    assert set(word_counts.values()) == {1, 2} and len(
        {block[:2] for block in blocks}
    ) == len(blocks)
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.words) != 16
    )
    assert max(partial_block_counts.values()) == 1
    shards_by_epoch = [
        [b.shard for b in blocks if (b.source, b.epoch) == ("big", epoch)]
        for epoch in (0, 1)
    ]
    assert max(shards_by_epoch[0]) <= min(shards_by_epoch[1])


def test_mix_varies_only_with_seed(spark, mix, corpus, set_limits):
    docs = local_table(spark, corpus[::-1], COLUMNS).repartition(5)
    assert records(plan_mix(docs, seed=1).taken()) != records(mix.taken())
    set_limits(broadcast_bytes=0, task_rows=3)
    assert_same_rows(plan_mix(docs).taken(), mix.taken())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_splits_large_duplicate_groups_without_changing_mix(
    spark, corpus, set_limits, broadcast_bytes
):
    duplicate_rows = [(None, "big", "the same five words again")] * 60 + [
        (-1, None, None)
    ] * 60
    docs = local_table(spark, corpus + duplicate_rows, COLUMNS)
    unsplit_mix = plan_mix(docs)
    set_limits(task_rows=40, broadcast_bytes=broadcast_bytes)
    split_mix = plan_mix(docs)
    assert unsplit_mix.piles.isEmpty() and {
        group.last_run for group in split_mix.piles.collect()
    } == {1, 7}
    assert max(Counter(split_mix.layout.select("row", "run").collect()).values()) == 40
    assert split_mix.taken().count() == len(corpus + duplicate_rows)
    assert_same_rows(split_mix.taken(), unsplit_mix.taken())
    assert_same_rows(split_mix.documents(), unsplit_mix.documents())
    word_counts = Counter(
        word for block in split_mix.blocks().collect() for word in block.words
    )
    assert word_counts == Counter(
        w for row in unsplit_mix.documents().collect() for w in row.text.split()
    )


def test_handles_more_sources_than_task_row_limit(spark, set_limits):
    set_limits(task_rows=400, broadcast_bytes=0)
    rng = random.Random(22)
    source_sizes = {f"site-{i}": rng.randint(0, 60) for i in range(1000)}
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    mix = plan_mix(local_table(spark, rows, COLUMNS))
    targets = brute_force.mix_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    )
    actual = records(mix.taken())
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert all(abs(row["taken"] - row["target"]) <= 0.5 for row in actual)
    shard_slots = mix.slots.select("shard", "slot").collect()
    assert (
        len(set(shard_slots)) == len(shard_slots)
        and max(slot for _, slot in shard_slots) == 49
    )


def test_low_weight_source_fills_remaining_budget(spark):
    docs = local_table(
        spark, [(i, source, "w " * 100) for i, source in enumerate("abcd")], COLUMNS
    )
    mix = mix_sources(docs, {"a": 0.1, "b": 0.7, "c": 1e-20}, budget=0.6)
    assert [row["taken"] for row in records(mix.taken())] == [100, 100, 40, 0]


def test_source_counts_per_shard_are_multinomial(spark):
    docs = local_table(
        spark, [(i, source, "w " * 20_000) for i, source in enumerate("abc")], COLUMNS
    )
    mix = mix_sources(
        docs, {"a": 3, "b": 1}, budget=1 / 3, block_words=1, shard_blocks=100
    )
    leading_shards = mix.slots.where("shard < 180").groupBy("shard")
    counts = np.array(
        leading_shards.agg(
            F.count("*"), F.expr("count_if(origin.source = 'a')")
        ).collect()
    )
    assert set(counts[:, 1]) == {100} and counts[:, 2].mean() == pytest.approx(
        75, abs=1
    )
    assert counts[:, 2].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.3)
    assert [row["taken"] for row in records(mix.taken())] == [15_000, 5000, 0]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_indexes_are_permuted(spark, size):
    permuted = mixing._permute_index(F.col("id"), F.lit(size), F.lit(5))
    order = spark.range(size).select(permuted).toArrow()[0]
    assert sorted(order.to_pylist()) == list(range(size))
    assert size < 100 or abs(np.corrcoef(order, range(size))[0, 1]) < 0.1


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(i, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "a  b\n")
    ] * 2
    docs = with_clashing_columns(
        local_table(spark, [*rows, (9, "wordless", None)], COLUMNS)
    )
    two_epoch_mix = mix_sources(docs, [1], budget=5, max_epochs=2)
    actual = records(two_epoch_mix.taken())
    assert len(actual) == len(rows) + 1 and all(
        row["taken"] == 2 * row["size"] for row in actual
    )
    non_blank_docs = docs.where(F.col("text").rlike(r"\S"))
    assert_same_rows(two_epoch_mix.documents(), non_blank_docs.union(non_blank_docs))
    empty_mix = plan_mix(docs.limit(0))
    assert (
        empty_mix.taken().isEmpty()
        and empty_mix.blocks().isEmpty()
        and empty_mix.documents().isEmpty()
    )
