"""Encodes a corpus as blocks of whole texts, with token ids assigned by word frequency rank.

Small ids compress to about two bytes per token, whereas one row per token would be larger than the
original text.
"""

import struct
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.llm import arrays
from quadrille.llm.frames import (
    RUN_BYTES,
    limit_arrow_batch_size,
    release_memory,
    checkpoint_and_free_shuffle,
    settled,
)
from quadrille.llm.subtrees import FIRST_WORD, UNKNOWN, RootCounts
from quadrille.llm.texts import Texts
from quadrille.plans.stages import Batches, coalesce_batches

_END_TOKEN_ID = 0
_LONGS = pa.list_(pa.int64())
_FLAGS = pa.list_(pa.bool_())
_PER_TEXT_FIELDS = {
    "doc_ids": _LONGS,
    "trains": _FLAGS,
    "is_wanted": _FLAGS,
    "n_tokens": _LONGS,
}
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), **_PER_TEXT_FIELDS, "tokens": pa.binary()}
)
_LOCAL_BLOCK_SCHEMA = pa.schema([*_BLOCK_SCHEMA, ("words", _LONGS), ("counts", _LONGS)])
_ROWS_PER_PARTITION_BITS = 33
_HEADER_FORMAT = "<qqq"


class TokenBlocks(NamedTuple):
    """An encoded corpus: one row per block, with per-text lists and :func:`packed` token ids."""

    rows: DataFrame
    tasks: int
    root: RootCounts


@contextmanager
def token_blocks(texts: DataFrame, size_in_bytes: int) -> Iterator[TokenBlocks]:
    """Encode ``texts`` as token blocks that stay materialized until the context exits.

    Expects ``doc_id``, ``text``, ``trains`` and ``is_wanted``. Only rows where ``trains`` is true
    contribute to word counts. Words are identified by 64-bit hashes.
    """

    def encode_partition(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(coalesce_batches(batches, size_in_bytes)):
            yield from _encoded(
                TaskContext.get().partitionId() << 32 | batch_index, batch
            ).to_batches()
        release_memory()

    limit_arrow_batch_size(texts.sparkSession)
    encoded = texts.mapInArrow(encode_partition, from_arrow_schema(_LOCAL_BLOCK_SCHEMA))
    with ExitStack() as stack:
        with settled(encoded) as local_blocks:
            local_counts = local_blocks.selectExpr(
                "inline(arrays_zip(words, counts))"
            ).toDF("word", "count")
            word_counts = (
                local_counts.groupBy("word")
                .agg(F.sum("count").alias("count"))
                .where("count > 0")
            )
            vocabulary = numbered(
                word_counts, F.desc("count"), "word", first=FIRST_WORD
            )
            local_ids = local_blocks.selectExpr(
                "block AS holder", "posexplode(words) AS (place, word)"
            )
            id_mapping = local_ids.join(vocabulary, "word").selectExpr(
                "holder", "place", "number"
            )
            num_partitions = max(local_blocks.count(), 1)
            blocks = local_blocks.selectExpr(
                "* EXCEPT (words, counts)", "size(words) AS n_words"
            )
            grouped = blocks.repartition(num_partitions, "block").groupBy("block")
            grouped = grouped.cogroup(
                id_mapping.repartition(num_partitions, "holder").groupBy("holder")
            )
            remapped = grouped.applyInArrow(
                _remap_token_ids, from_arrow_schema(_BLOCK_SCHEMA)
            )
            rows = stack.enter_context(settled(remapped))
        yield TokenBlocks(rows, num_partitions, _build_root_counts(vocabulary))


def numbered(df: DataFrame, *order_by: Column | str, first: int = 0) -> DataFrame:
    """Add a global row ``number`` in the given order, without moving all rows to one partition."""
    sorted_df = checkpoint_and_free_shuffle(
        df.orderBy(*order_by).withColumn("number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("number", _ROWS_PER_PARTITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(k, 0) for k in range(max(row_counts, default=0))), initial=first
    )
    local_index = F.col("number") % (1 << _ROWS_PER_PARTITION_BITS)
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return sorted_df.withColumn("number", partition_offset + local_index)


def packed(matrix: np.ndarray) -> bytes:
    """Split a matrix of small non-negative integers into byte planes and compress it with zstd."""
    byte_width = max(-(-int(matrix.max(initial=0)).bit_length() // 8), 1)
    planes = (
        np.ascontiguousarray(matrix)[..., None]
        .view(np.uint8)[..., :byte_width]
        .transpose(2, 0, 1)
    )
    compressed = pa.compress(planes.tobytes(), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, *planes.shape) + compressed


def unpacked(payload: bytes) -> np.ndarray:
    """Decode a matrix serialized by :func:`packed`."""
    byte_width, num_rows, num_columns = struct.unpack_from(_HEADER_FORMAT, payload)
    raw = pa.decompress(
        payload[struct.calcsize(_HEADER_FORMAT) :],
        byte_width * num_rows * num_columns,
        "zstd",
    )
    matrix = np.zeros((num_rows, num_columns), "<i4" if byte_width < 4 else "<i8")
    for byte_index, plane in enumerate(
        np.frombuffer(raw, np.uint8).reshape(byte_width, num_rows, num_columns)
    ):
        matrix[..., None].view(np.uint8)[..., byte_index] = plane
    return matrix


def _encoded(block: int, batch: pa.RecordBatch) -> pa.Table:
    """Encode a batch as one block whose tokens are indices into its local ``words`` dictionary."""
    hashes, lengths = [], []
    for texts in Texts.of(batch["text"]).runs(RUN_BYTES):
        words = texts.lowered().words()
        hashes.append(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN_ID)
        )
        lengths.append(np.diff(words.bounds) + 1)
    (words, local_ids), lengths = arrays.distinct(
        np.concatenate(hashes)
    ), np.concatenate(lengths)
    train_mask = batch["trains"].to_numpy(zero_copy_only=False)
    row = {
        "block": block,
        "doc_ids": batch["doc_id"].to_pylist(),
        "trains": train_mask,
        "is_wanted": batch["is_wanted"].to_pylist(),
        "n_tokens": lengths,
        "tokens": packed(local_ids[None]),
        "words": words,
        "counts": np.bincount(local_ids, train_mask.repeat(lengths)).astype(np.int64),
    }
    return pa.Table.from_pylist([row], _LOCAL_BLOCK_SCHEMA)


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    global_ids = np.full(block["n_words"][0].as_py(), UNKNOWN)
    global_ids[known["place"].to_numpy()] = known["number"].to_numpy()
    tokens = packed(global_ids[unpacked(block["tokens"][0].as_py())])
    return block.drop_columns(["n_words", "tokens"]).append_column(
        "tokens", pa.array([tokens])
    )


def _build_root_counts(vocabulary: DataFrame) -> RootCounts:
    """Collect the unigram counts, grouped by frequency.

    The result is small: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    """
    frequency_groups = vocabulary.groupBy("count").agg(
        F.min("number").alias("first"), F.count("*")
    )
    counts, first_ids, sizes = (
        c.to_numpy() for c in frequency_groups.toArrow().sort_by("first").columns
    )
    return RootCounts(
        np.append(0, first_ids),
        np.append(0, counts),
        int(counts @ sizes),
        int(sizes.sum()),
    )
