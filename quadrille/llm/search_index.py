"""A persistent inverted index that can be extended incrementally as the corpus grows.

Each shard's posting lists are stored in a content-addressed file, so task retries are idempotent.
A single table holds all term statistics and shard file names. It is replaced atomically, so a
search never sees a partial update. Posting lists store raw counts that are weighted at query time,
so existing shards need not be rewritten when the corpus or the BM25 parameters change.
"""

import hashlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    release_memory,
)
from quadrille.llm.search import (
    COUNT_COLUMNS,
    SHARD_BYTES,
    TERMS_PER_BLOCK,
    Bm25,
    Postings,
    Shards,
    cut_shards,
    rank_shards,
)
from quadrille.plans.stages import Batches
from quadrille.sources.files import open_file, qualify_path, replace_file
from quadrille.sources.tables import read_table, replace_table

_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class SearchIndex:
    """An indexed corpus with the same rankings as :func:`quadrille.llm.search.rank_documents`.

    Nulls, ties, duplicate rows, long texts, extra columns and empty inputs are handled identically.
    Concurrent writes to an index are not supported.
    """

    location: str

    entries: DataFrame
    """Statistics per ``term``. Rows of ``kind`` 'shard' hold a file's name, copy count and size."""

    @classmethod
    def build(cls, docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> Self:
        """Index ``docs`` in a single pass, replacing any existing index at ``path``."""
        location = qualify_path(docs.sparkSession, path)
        return cls._publish(_write_shards(docs, location, shard_bytes), location)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the index at ``path``, written by this or an earlier application."""
        entries = read_table(spark, path)
        if not {"kind", "term"} <= set(entries.columns):
            raise ValueError(f"{path} holds no search index")
        return cls(qualify_path(spark, path), entries)

    def add(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Append documents and return the updated index, which supersedes this instance.

        Existing shards are not read. Rows are not deduplicated, so a row added twice counts twice.
        """
        existing_entries = self.open(docs.sparkSession, self.location).entries
        new_entries = _write_shards(docs, self.location, shard_bytes)
        return self._publish(existing_entries.unionByName(new_entries), self.location)

    def rank(
        self,
        queries: DataFrame,
        top_k: int = 20,
        params: Bm25 = Bm25(),
        block_terms: int = TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top documents."""
        location = self.location
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        explode_copies = "explode(array_repeat(string(term), int(documents))) AS name"
        files = self.entries.where("kind = 'shard'").selectExpr(explode_copies)
        files = files.repartition(max(files.count() // _SHARDS_PER_TASK, parallelism))

        def read_shards(batches: Batches) -> Shards:
            for batch in batches:
                yield from (
                    _load_shard(f"{location}/{name}")
                    for name in batch["name"].to_pylist()
                )

        def count_terms(terms: DataFrame) -> DataFrame:
            return (
                self.entries.where("kind = 'term'")
                .drop("kind")
                .join(terms, "term", "semi")
            )

        return rank_shards(
            files, read_shards, count_terms, queries, top_k, params, block_terms
        )

    @classmethod
    def _publish(cls, entries: DataFrame, location: str) -> Self:
        sums = (F.sum(name).alias(name) for name in ("documents", "length"))
        replace_table(
            entries.groupBy("kind", "term").agg(*sums), location, partition_by=["kind"]
        )
        return cls.open(entries.sparkSession, location)


def _write_shards(docs: DataFrame, location: str, shard_bytes: int) -> DataFrame:
    """Return each shard's index entries. Shard files are written when the result is evaluated."""

    def write_partition(batches: Batches) -> Batches:
        for ids, postings in cut_shards(batches, shard_bytes):
            content = _serialize_shard(ids, postings)
            counts = postings.counts()
            digest = hashlib.sha256(content).hexdigest()
            name = f"_shards/{digest[:2]}/{digest}.arrow"
            replace_file(f"{location}/{name}", content)
            shard_entry = pa.record_batch(
                [[name.encode()], [1], [len(content)]], counts.schema
            )
            for kind, batch in (("term", counts), ("shard", shard_entry)):
                yield batch.append_column("kind", pa.repeat(kind, len(batch)))
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        write_partition, f"{COUNT_COLUMNS}, kind string"
    )


def _serialize_shard(ids: pa.Array, postings: Postings) -> pa.Buffer:
    """Return a single-row Arrow stream with list columns for the ids and each postings field."""
    lists = [
        pa.LargeListArray.from_arrays([0, len(values)], values)
        for values in (ids, *postings)
    ]
    row = pa.record_batch(lists, ["doc_ids", *Postings._fields])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write(row)
    return sink.getvalue()


def _load_shard(path: str) -> tuple[pa.Array, Postings]:
    with open_file(path) as file:
        row = pa.ipc.open_stream(file.read_buffer()).read_next_batch()
    ids, vocabulary, *numeric_fields = (column.values for column in row.columns)
    return ids, Postings(vocabulary, *map(np.asarray, numeric_fields))
