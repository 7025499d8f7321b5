import random

import pytest

from quadrille.llm import repeats
from quadrille.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    records,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, texts, min_bytes=50):
    actual = records(remove_repeats(documents(spark, texts), min_bytes))
    expected = brute_force.without_repeats(dict(enumerate(texts)), min_bytes)
    assert len(actual) == len(texts)
    for row, text in zip(actual, texts):
        removed_spans, kept_bytes = expected[row["doc_id"]]
        assert [tuple(span.values()) for span in row["removed_spans"]] == removed_spans
        assert row["kept_bytes"] == kept_bytes
        assert (
            row["n_bytes"]
            == len((text or "").encode())
            == len(kept_bytes) + row["n_removed"]
        )


@pytest.mark.parametrize("min_bytes", [16, 50])
def test_matches_brute_force_on_duplicates_excerpts_and_edge_cases(spark, min_bytes):
    rng = random.Random(min_bytes)
    originals = [random_text(rng, rng.choice([5, 80, 400])) for _ in range(30)] + [
        random_text(rng, 30_000)
    ]
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, text, 3) for text in originals),
    ]
    for length in [min_bytes - 1, min_bytes, min_bytes + 1, 300] * 10:
        source = rng.choice(originals).encode()
        excerpt = source[rng.randrange(len(source)) :][:length].decode(errors="ignore")
        texts += [excerpt, f"<{excerpt}>{random_text(rng, 9)}<{excerpt}>"]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, min_bytes)


def test_frequent_line_does_not_cause_shard_skew(spark, set_limits, monkeypatch):
    set_limits(block_bytes=16_000)
    max_route_sizes = []
    original_match = repeats._match_in_shards

    def spy_match_in_shards(chunks_df, *args):
        route_sizes_df = (
            chunks_df.selectExpr("route", "length(piece) size")
            .groupBy("route")
            .sum("size")
        )
        max_route_sizes.append(route_sizes_df.groupBy().max("sum(size)").first()[0])
        return original_match(chunks_df, *args)

    monkeypatch.setattr(repeats, "_match_in_shards", spy_match_in_shards)
    rng = random.Random(2)
    line = random_text(rng, 12)
    page = random_text(rng, 100)
    texts = [f"{random_text(rng, 6)} {line} {random_text(rng, 6)}" for _ in range(200)]
    texts += [apply_random_edits(rng, page, 2) for _ in range(200)] + [page] * 200
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)
    assert len(max_route_sizes) == 3 and max(max_route_sizes) <= 2000


def test_duplicate_rows_do_not_produce_duplicate_spans(spark, set_limits, monkeypatch):
    set_limits(block_bytes=160_000)
    original_cut_out = repeats._cut_out

    def check_and_remove_spans(texts, spans):
        if any(len(row_spans or ()) > 10 for row_spans in spans.to_pylist()):
            raise ValueError("a row was given the spans of its copies")
        return original_cut_out(texts, spans)

    monkeypatch.setattr(repeats, "_cut_out", check_and_remove_spans)
    text = "The same sixty bytes stand in every one of these documents. "
    rows = [(1, text)] * 1000 + [(2, text)] * 100 + [(3, text + "More")] * 1000
    actual = records(remove_repeats(documents(spark, rows)))
    expected = [text.encode()] * 1000 + [b""] * 100 + [b"More"] * 1000
    assert [row["kept_bytes"] for row in actual] == expected


def test_handles_duplicate_and_null_ids_column_name_collisions_and_empty_tables(spark):
    text = "The same sixty bytes stand in every one of these documents. "
    rows = [
        (None, text),
        (1, text),
        (1, text + text),
        (2, text),
        (2, text),
        (2, "short"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS removed_spans"
    )
    actual = records(remove_repeats(docs))
    removed_counts = sorted((row["doc_id"] or 0, row["n_removed"]) for row in actual)
    assert removed_counts == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 60), (2, 60)]
    assert {(row["holder"], row["spans"], row["a.b"]) for row in actual} == {
        ("other",) * 3
    }
    assert remove_repeats(docs.limit(0)).isEmpty()
