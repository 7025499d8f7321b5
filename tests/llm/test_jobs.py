"""End-to-end job tests on full tables, checked against brute-force results or held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter
from itertools import cycle

import pytest

from quadrille.llm import jobs, jobs_sql
from quadrille.llm.chats import parse_chats
from tests.llm import brute_force
from tests.llm.support import records, split_words
from tests.llm.test_suffix_tree_model import ReferenceSuffixTree
from tests.llm.test_token_files import encode_token_ids
from tests.support.results import assert_same_rows
from tests.support.tables import run_sql, table


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(table(folder, "documents"), key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs}


@pytest.fixture
def run(spark, folder, texts):
    def run_and_check_doc_ids(job):
        actual = records(job(spark, folder))
        assert [row["doc_id"] for row in actual] == list(texts)
        return actual

    return run_and_check_doc_ids


def digest(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assign_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


def labels(folder, label_col):
    return {row["doc_id"]: row[label_col] for row in table(folder, "labels")}


def test_pii_detection(run, texts):
    actual = run(jobs.personal_data)
    for row, spans in zip(actual, map(brute_force.pattern_spans, texts.values())):
        serialized_spans, kinds = [":".join(map(str, span)) for span in spans], Counter(
            s[0] for s in spans
        )
        assert all(
            row[f"n_{kind}"] == kinds[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row["base_sha256"] == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert sum("name" in row["spans"] for row in actual) < 0.01 * len(actual)
    kinds = {
        span.partition(":")[0] for row in actual for span in row["spans"].split(",")
    }
    assert "secret" in kinds


def test_near_duplicates(run, texts):
    actual = {
        r["doc_id"]: (r["n_shingles"], r["component_id"])
        for r in run(jobs.near_duplicates)
    }
    assert actual == brute_force.near_duplicate_groups(texts, 2)


def test_toxicity_scores(run, folder):
    actual = run(jobs.toxicity_scores)
    toxicity_labels = labels(folder, "toxic")
    assert all(row["held_out"] == (assign_fold(row, 5) == 0) for row in actual)
    confusion = Counter(
        (toxicity_labels.get(r["doc_id"]), r["predicted"])
        for r in actual
        if r["held_out"]
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_repeated_passages(run, texts):
    expected = brute_force.without_repeats(texts).values()
    for row, (removed_spans, kept_bytes) in zip(run(jobs.repeated_passages), expected):
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(removed_spans),
            digest(kept_bytes),
        )
        assert row["n_removed"] == sum(end - start for start, end in removed_spans)
        assert row["n_bytes"] == row["n_removed"] + len(kept_bytes)


def test_benchmark_contamination(run, texts, folder):
    items = [(row["item_id"], row["text"]) for row in table(folder, "benchmark")]
    expected = brute_force.contamination(texts.values(), items)
    for row, (n_words, hit_positions, ids) in zip(
        run(jobs.benchmark_contamination), expected
    ):
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        assert [*row.values()][1:] == [
            n_words,
            len(hit_positions),
            len(ids),
            digest(",".join(ids)),
            is_contaminated,
        ]


def test_language_model_scores(run, docs, texts):
    actual = run(jobs.language_model_scores)
    train_texts = [row["text"] for row in docs if assign_fold(row, 10)]
    for row, baseline in zip(
        actual, brute_force.unigram_scores(train_texts, texts.values())
    ):
        assert row["held_out"] == (assign_fold(row, 10) == 0)
        assert list(row.values())[2:6] == pytest.approx(baseline, rel=1e-10)
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
    expected = list(
        map(ReferenceSuffixTree(train_texts, max_depth=4).score, texts.values())
    )
    assert [row["score"] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_quality_filtering(run, docs, texts, folder):
    actual = run(jobs.quality_verdicts)
    quality_labels = labels(folder, "quality")
    for row, text in zip(actual, texts.values()):
        assert brute_force.quality_counts(text).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and not row["broken_rules"])
    high_quality_kept = [
        row["kept"]
        for row in actual
        if quality_labels.get(row["doc_id"]) and not row["base_failed"]
    ]
    assert sum(high_quality_kept) >= 0.95 * len(high_quality_kept)
    examples = [
        (doc["lang"], doc["text"], quality_labels.get(doc["doc_id"])) for doc in docs
    ]
    thresholds = brute_force.certified_levels(
        example for example in examples if example[2] is not None
    )
    passed_baseline = [
        (doc, row) for doc, row in zip(docs, actual) if not row["base_failed"]
    ]
    for doc, row in passed_baseline:
        level = brute_force.quality_level(doc["text"])
        assert row["kept"] == (level <= thresholds.get(doc["lang"], level))
    low_quality_kept = [
        r["kept"]
        for d, r in passed_baseline
        if quality_labels.get(d["doc_id"]) == 0 and d["lang"] in thresholds
    ]
    assert low_quality_kept and sum(low_quality_kept) < len(low_quality_kept) / 2


def test_source_mix(run, docs):
    actual = run(jobs.source_mix)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc, row in zip(docs, actual):
        assert row["size"] == len(split_words(doc["text"])) >= row["taken"] / 2
        source_sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute_force.mix_targets(
        source_sizes, dict(zip(sorted_sources, cycle([3, 1, 2])))
    )
    assert [row["target"] for row in actual] == pytest.approx(
        [targets[d["source"]] for d in docs]
    )
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_token_shards(run, texts):
    start = 0
    for row, text in zip(run(jobs.token_shards), texts.values()):
        ids = [*encode_token_ids(text), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        start += len(ids)


def test_language_identification(run, docs):
    actual = run(jobs.languages)
    assert all(
        row["held_out"] == (assign_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        for row in actual
    )
    held_out = [
        (d, r)
        for d, r in zip(docs, actual)
        if r["held_out"] and d["lang"] and d["text"]
    ]
    assert sum(doc["lang"] == row["lang_pred"] for doc, row in held_out) >= 0.97 * len(
        held_out
    )


def test_best_matches(spark, folder):
    assert_same_rows(
        jobs.find_best_matches(spark, folder),
        run_sql(folder, jobs_sql.BEST_DOCUMENTS_PER_ITEM_SQL),
    )


def test_spelling_variants(spark, folder):
    assert_same_rows(
        jobs.find_spelling_variants(spark, folder),
        run_sql(folder, jobs_sql.SPELLING_GROUPS_SQL),
    )


def test_formatted_chats(spark, folder):
    actual_df = parse_chats(jobs.format_conversations(spark, folder)).selectExpr(
        "conv_id", "inline(turns)"
    )
    input_turns = table(folder, "conversations")
    assert_same_rows(
        actual_df,
        [(row["conv_id"], row["role"] or "", row["text"] or "") for row in input_turns],
    )
