"""Writes a corpus as fixed-length token sequences in Arrow files, and reads it back.

Each shard is an Arrow IPC file: a stream of uncompressed record batches, followed by a footer with
their offsets. Each row is one sequence, with these columns:

- ``input_ids``, a fixed-size list of 16-bit ids, or 32-bit ids for a large vocabulary;
- ``attention_mask``, a fixed-size list that is false for the padding at the end of a shard;
- ``documents``, the ``doc_id`` and ``end`` position of each document that ends in the sequence.

A Parquet manifest in the same directory, written last, lists the shards in order.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm import arrays
from quadrille.llm.blocks import block_bytes
from quadrille.llm.encoding import Encoder
from quadrille.llm.frames import (
    RUN_BYTES,
    select_id_and_text,
    limit_arrow_batch_size,
    release_memory,
    total_text_bytes,
)
from quadrille.llm.texts import Texts
from quadrille.plans.stages import Batches
from quadrille.sources.files import locate, qualify_path, replacing

_MANIFEST_FILE = "manifest.parquet"
_SHARD_SUMMARY_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"
_BLOCKS_PER_SHARD = 6
_BATCH_TOKENS = 1 << 19
_PREFIX_CHARACTERS = 32


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    order_by: str = "doc_id",
) -> DataFrame:
    """Tokenize ``docs`` into ``directory`` in ascending ``order_by`` order and return the manifest.

    Every text is followed by ``end_id``. Documents can span sequences, but not shards. The manifest
    has ``shard``, ``file``, ``n_sequences``, ``n_tokens`` and each shard's global offsets,
    ``first_sequence`` and ``first_token``. Shards are written atomically, so task retries are safe.
    A rerun writes new shards and then replaces the manifest; old shards are not deleted.

    A null or empty text produces just ``end_id``, and no text is truncated. Rows with duplicate ids
    are all written, ordered by text prefix and then by text hash; null ids sort last. Other columns
    are ignored. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    location = qualify_path(spark, directory)
    run_id = uuid.uuid4().hex[:12]
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"tokens-{run_id}-{shard_id:06}.arrow"
        packer = _SequencePacker(Encoder(tokenizer_json), end_id, sequence_length)
        num_sequences = num_tokens = 0
        with replacing(f"{location}/{filename}") as sink, pa.ipc.new_file(
            sink, packer.schema
        ) as writer:
            for batch in packer.sequences(chain([first_batch], batches)):
                writer.write_batch(batch)
                num_sequences += len(batch)
                num_tokens += batch["attention_mask"].values.true_count
        summary = {
            "shard": shard_id,
            "file": filename,
            "n_sequences": num_sequences,
            "n_tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([summary])
        del packer
        release_memory()

    limit_arrow_batch_size(spark)
    num_shards = math.ceil(
        total_text_bytes(docs) / (_BLOCKS_PER_SHARD * block_bytes(spark))
    )
    sorted_docs = _partition_into_shards(
        docs, max(num_shards, spark.sparkContext.defaultParallelism), order_by
    )
    summaries = sorted_docs.mapInArrow(write_shard, _SHARD_SUMMARY_SCHEMA)
    _publish(summaries.toArrow().sort_by("shard"), location)
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per shard from the latest :func:`write_token_files` run in ``directory``."""
    return spark.read.parquet(f"{directory}/{_MANIFEST_FILE}")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the shards as documents with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    location = qualify_path(spark, directory)

    def read_shards(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with TokenShard(f"{location}/{entry['file']}") as shard:
                yield from shard.documents(entry["first_token"])

    manifest = read_manifest(spark, directory)
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped."""

    def __init__(self, location: str):
        location = location if ":" in location else f"file:{Path(location).resolve()}"
        filesystem, path = locate(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self.source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self.file = pa.ipc.open_file(self.source)
        self.batch_rows = int(self.file.schema.metadata[b"batch_rows"])

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self.source.close()

    def __len__(self) -> int:
        last_index = self.file.num_record_batches - 1
        return last_index * self.batch_rows + len(self.file.get_batch(last_index))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence, as views of the file."""
        batch_index, row_index = divmod(range(len(self))[index], self.batch_rows)
        batch = self.file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, token_offset: int = 0) -> Batches:
        """Yield batches of :func:`read_token_files` rows, given the shard's global token offset."""
        pending_ids = []
        for batch in map(self.file.get_batch, range(self.file.num_record_batches)):
            row_indices, _, ends = arrays.flatten_struct_lists(batch["documents"])
            ends = (
                sum(map(len, pending_ids))
                + row_indices * batch["input_ids"].type.list_size
                + ends
            )
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(ends):
                ids = np.concatenate(pending_ids, dtype="<u4")
                offsets = np.append(0, ends)
                packed_ids = (
                    Texts(ids.view(np.uint8), 4 * offsets).to_arrow().cast(pa.binary())
                )
                doc_ids = batch["documents"].flatten().field("doc_id")
                columns = [
                    doc_ids,
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
                pending_ids = [ids[ends[-1] :]]
                token_offset = token_offset + ends[-1]


@dataclass(frozen=True)
class _SequencePacker:
    """Packs a stream of documents into fixed-size batches of token sequences."""

    encoder: Encoder
    end_id: int
    length: int

    @property
    def batch_rows(self) -> int:
        return max(_BATCH_TOKENS // self.length, 1)

    @cached_property
    def schema(self) -> pa.Schema:
        max_token_id = max(self.end_id, *self.encoder.tokenizer.get_vocab().values())
        columns = {
            "input_ids": pa.list_(
                pa.uint16() if max_token_id < 1 << 16 else pa.uint32(), self.length
            ),
            "attention_mask": pa.list_(pa.bool_(), self.length),
            "documents": pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int32()})),
        }
        return pa.schema(
            columns, {"batch_rows": str(self.batch_rows), "end_id": str(self.end_id)}
        )

    def sequences(self, documents: Iterable[pa.RecordBatch]) -> Batches:
        batch_tokens = self.batch_rows * self.length
        ids = np.zeros(0, np.uint32)
        doc_ids = pa.array([], pa.int64())
        ends = np.zeros(0, np.int64)
        for chunk_ids, chunk_doc_ids, chunk_ends in self._encoded(documents):
            ends = np.concatenate((ends, len(ids) + chunk_ends))
            ids = np.concatenate((ids, chunk_ids))
            doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
            while len(ids) >= batch_tokens:
                num_complete = np.searchsorted(ends, batch_tokens, side="right")
                yield self._batch(
                    ids[:batch_tokens], doc_ids[:num_complete], ends[:num_complete]
                )
                ids = ids[batch_tokens:]
                doc_ids = doc_ids[num_complete:]
                ends = ends[num_complete:] - batch_tokens
        if len(ids):
            yield self._batch(ids, doc_ids, ends)

    def _encoded(self, documents: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in documents:
            doc_ids = batch["doc_id"]
            for texts in Texts.of(batch["text"]).runs(4 * RUN_BYTES):
                ids, offsets = self.encoder.encode(texts)
                ends = offsets[1:] + np.arange(1, len(offsets))
                yield np.insert(ids, offsets[1:], self.end_id), doc_ids[
                    : len(texts)
                ], ends
                doc_ids = doc_ids[len(texts) :]

    def _batch(
        self, ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray
    ) -> pa.RecordBatch:
        padding = (0, -len(ids) % self.length)
        padded = np.pad(ids, padding, constant_values=self.end_id)
        mask = np.pad(np.ones(len(ids), bool), padding)
        row_indices, last_positions = np.divmod(ends - 1, self.length)
        documents = arrays.records(doc_id=doc_ids, end=last_positions + 1)
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self.length)
            for values in (padded, mask)
        ]
        columns.append(
            arrays.to_list_array(row_indices, len(padded) // self.length, documents)
        )
        return pa.record_batch(columns, self.schema.names).cast(self.schema)


def _partition_into_shards(
    docs: DataFrame, num_shards: int, order_by: str
) -> DataFrame:
    """Range-partition and sort the rows into evenly sized shards.

    A tiebreaker lets rows with the same id, or even identical rows, be split across shards.
    """
    prefix = F.substring("text", 1, _PREFIX_CHARACTERS)
    tiebreaker = F.struct(prefix, F.xxhash64("text"), F.spark_partition_id())
    keyed_docs = select_id_and_text(docs, F.col(order_by).alias("place")).withColumn(
        "tie", tiebreaker
    )
    sort_keys = F.asc_nulls_last("doc_id" if order_by == "doc_id" else "place"), "tie"
    partitioned_docs = keyed_docs.repartitionByRange(num_shards, *sort_keys)
    return partitioned_docs.sortWithinPartitions(*sort_keys).drop("place", "tie")


def _publish(summaries: pa.Table, location: str) -> None:
    """Write the manifest, committing the listed shards as the directory's current contents."""
    for offset_column, count_column in (
        ("first_sequence", "n_sequences"),
        ("first_token", "n_tokens"),
    ):
        offsets = counts_to_offsets(summaries[count_column].to_numpy())[:-1]
        summaries = summaries.append_column(offset_column, pa.array(offsets))
    with replacing(f"{location}/{_MANIFEST_FILE}") as sink:
        pq.write_table(summaries, sink)
