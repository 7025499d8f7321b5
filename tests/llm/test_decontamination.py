import random
import uuid
from pathlib import Path

from quadrille.llm import decontamination
from quadrille.llm.decontamination import find_contamination
from quadrille.plans.stages import local_table, get_shared_folder
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    with_clashing_columns,
)
from tests.support.results import get_executed_plan


def benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, any_limits
):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.choice([2, 12, 13, 14, 60])))
        for item_id in range(40)
    ]
    items += [
        (40, items[3][1]),
        (3, "Ka"),
        (None, random_text(rng, 20)),
        (41, None),
        (42, " ?! "),
    ]
    texts = [*EDGE_CASE_TEXTS, items[5][1], items[5][1]]
    for _, item_text in items[:-2] * 2:
        excerpt = item_text.split()[rng.randint(0, 1) : rng.randint(12, 40)]
        texts.append(
            f"{random_text(rng, rng.choice([0, 30, 400]))} {', '.join(excerpt).title()}"
        )
    docs = documents(spark, texts)
    actual = records(
        find_contamination(docs, benchmark(spark, items), shard_bytes=9000)
    )
    expected = list(brute_force.contamination(texts, items))
    assert (
        len(actual) == len(texts)
        and 10 < sum(row["contaminated"] for row in actual) < 80
    )
    for row, (n_words, hit_positions, item_ids) in zip(actual, expected):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            pos for span in row["word_spans"] for pos in range(*span.values())
        } == hit_positions
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_merges_and_removes_spans_within_document_boundaries(spark):
    benchmark_df = benchmark(spark, [(10, "red fox"), (9, "fox den")])
    docs = documents(
        spark, ["Éa: Red fox-den, é red fox", "so red", "fox", None], partitions=1
    )
    result_df = find_contamination(docs, benchmark_df)
    first, *others = records(result_df)
    assert first["spans"] == [{"start": 4, "end": 15}, {"start": 19, "end": 26}]
    assert (first["clean_text"], first["item_ids"]) == ("Éa: , é ", ["10", "9"])
    assert [row["clean_text"] for row in others] == ["so red", "fox", None]
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_empty_tables_null_ids_and_column_name_collisions(spark):
    benchmark_df = benchmark(spark, [(1, "one two")])
    docs = with_clashing_columns(
        documents(spark, [(None, "one two"), (None, "one two")])
    )
    actual = records(find_contamination(docs, benchmark_df))
    assert [(row["n_hit"], len(row["spans"]), row["a.b"]) for row in actual] == [
        (2, 1, "other")
    ] * 2
    assert [
        row["n_hit"] for row in records(find_contamination(docs, benchmark_df.limit(0)))
    ] == [0, 0]
    assert (
        records(find_contamination(documents(spark, [None]), benchmark_df))[0][
            "n_words"
        ]
        == 0
    )
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_indexes_each_shard_once_for_multi_block_benchmark(
    spark, set_limits, tmp_path, monkeypatch
):
    class CountingFMIndex(decontamination.FMIndex):
        def __init__(self, sequence):
            (tmp_path / uuid.uuid4().hex).touch()
            super().__init__(sequence)

    def list_checkpoints():
        return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("rdd-*"))

    set_limits(broadcast_bytes=0)
    monkeypatch.setattr(decontamination, "FMIndex", CountingFMIndex)
    rng = random.Random(2)
    initial_checkpoints = list_checkpoints()
    items = [(item_id, random_text(rng, 20 + item_id % 9)) for item_id in range(200)]
    texts = [
        " ".join(item_text.split()[item_id % 8 :][: 12 + item_id % 3])
        for item_id, item_text in items[::3]
    ]
    actual = records(
        find_contamination(documents(spark, texts, 2), benchmark(spark, items))
    )
    expected = [
        (len(hit_positions), ids)
        for _, hit_positions, ids in brute_force.contamination(texts, items)
    ]
    assert [(row["n_hit"], row["item_ids"]) for row in actual] == expected
    assert (
        len(list(tmp_path.iterdir())) == 2 and list_checkpoints() <= initial_checkpoints
    )
