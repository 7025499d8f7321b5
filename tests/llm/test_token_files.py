import os
import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from quadrille.llm import token_files
from quadrille.llm.encoding import Encoder
from quadrille.llm.frames import checkpoint_and_free_shuffle
from quadrille.llm.mixing import mix_sources
from quadrille.llm.texts import Texts
from quadrille.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    with_clashing_columns,
)

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"
FRAGMENTS = [
    *SPACES,
    " ",
    " ",
    "a",
    "It",
    "'s",
    "'",
    "à",
    "é",
    "12",
    "!",
    "猫",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def encoders(name):
    path = tokenizer_path(name)
    return Encoder(Path(path).read_text()), Tokenizer.from_file(path)


def encode_token_ids(text, name="byte_bpe_50k.json"):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    token_ids, offsets = encoders(name)[0].encode(
        Texts.of(pa.array(texts, pa.string()))
    )
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("length, end_id", [(7, 2), (2048, 70_000)])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, length, end_id):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        "# ##",
        "é 1" * 300_000,
        *(random_text(rng, n) for n in range(60)),
    ]
    rows = [
        *enumerate(texts, -5),
        (99, "same"),
        (99, "same"),
        (99, "tied"),
        (None, "last"),
    ]
    docs_df = with_clashing_columns(documents(spark, rng.sample(rows, len(rows))))
    write_token_files(docs_df, str(tmp_path), tokenizer_path(), end_id, length)
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [encode_token_ids(text) + [end_id] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )


def test_duplicate_and_null_ids_do_not_skew_shards(spark, tmp_path, set_limits):
    set_limits(block_bytes=1500)
    text_expr = "IF(id % 2 = 0, 'the very same text', concat('text number ', 100000 + id)) AS text"
    docs_df = spark.range(0, 4000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 7, NULL) AS doc_id", text_expr
    )
    manifest_df = write_token_files(docs_df, str(tmp_path), tokenizer_path(), 2)
    shard_sizes = [entry.n_tokens for entry in manifest_df.collect()]
    assert max(shard_sizes) < sum(shard_sizes) / 4
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    texts = ["the very same text"] * 2000 + [
        f"text number {n}" for n in range(100_001, 104_000, 2)
    ]
    stored_token_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual]
    assert stored_token_ids == [encode_token_ids(text) + [2] for text in texts]


def test_shard_supports_zero_copy_random_access(spark, tmp_path):
    text = "one 2 " * 300_000
    manifest_df = write_token_files(
        documents(spark, [text]), str(tmp_path), tokenizer_path(), 2
    )
    (entry,) = manifest_df.collect()
    expected = encode_token_ids(text) + [2]
    with TokenShard(str(tmp_path / entry.file)) as shard:
        assert len(shard) == entry.n_sequences == -(-len(expected) // 2048)
        allocated_before = pa.total_allocated_bytes()
        sequences = {index: shard[index] for index in (270, 0, len(shard) - 1)}
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and shard.file.num_record_batches > 1
        )
        for index, (token_ids, mask) in sequences.items():
            assert len(token_ids) == len(mask) == 2048 and not token_ids.flags.owndata
            assert (
                token_ids[mask.to_pylist()].tolist() == expected[2048 * index :][:2048]
            )


def test_task_retry_leaves_no_orphan_files(spark, tmp_path, monkeypatch):
    original_sequences = token_files._SequencePacker.sequences

    def fail_on_first_attempt(packer, rows):
        yield from original_sequences(packer, rows)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is staged by the test")

    monkeypatch.setattr(token_files._SequencePacker, "sequences", fail_on_first_attempt)
    manifest_df = write_token_files(
        documents(spark, "abc"), str(tmp_path), tokenizer_path(), 2
    )
    assert [
        row["start"] for row in records(read_token_files(spark, str(tmp_path)))
    ] == [0, 2, 4]
    assert len(list(tmp_path.iterdir())) == manifest_df.count() + 1


def test_rerun_overwrites_output_even_with_empty_input(spark, tmp_path):
    for texts in (["a", "b", "c"], ["d"], []):
        write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path(), 2)
        assert len(records(read_token_files(spark, str(tmp_path)))) == len(texts)


def test_mixture_order_is_preserved_with_every_source_in_every_shard(spark, tmp_path):
    rng = random.Random(40)
    docs_df = documents(spark, [random_text(rng, 8) for _ in range(900)])
    docs_df = docs_df.selectExpr("*", "string(doc_id DIV 300) AS source")
    mixed_df = mix_sources(
        docs_df, [1], budget=2, max_epochs=2, block_words=8
    ).documents(place="place")
    manifest_df = write_token_files(
        checkpoint_and_free_shuffle(mixed_df),
        str(tmp_path),
        tokenizer_path(),
        2,
        order_by="place",
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").toArrow()
    doc_ids = stored["doc_id"].to_numpy()
    shard_offsets = sorted(row.first_token for row in manifest_df.collect())
    shards = np.split(doc_ids, np.searchsorted(stored["start"], shard_offsets[1:]))
    assert (
        sorted(doc_ids) == sorted([*range(900)] * 2)
        and np.mean(doc_ids[1:] == doc_ids[:-1]) < 0.01
    )
    assert len(shards) > 1 and all(set(shard // 300) == {0, 1, 2} for shard in shards)
