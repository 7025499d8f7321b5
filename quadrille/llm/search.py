"""Ranks all documents against a set of queries using BM25 with exact integer arithmetic.

The first pass computes corpus statistics. The second builds posting lists for each *shard* of
documents in the task that reads it, and searches them in impact order (see
:mod:`quadrille.llm.impact_lists`). Only each shard's top-k documents are shuffled. Queries are
streamed to tasks in blocks, so their number is unbounded. :mod:`quadrille.llm.search_index`
persists the statistics and posting lists of a corpus that is searched repeatedly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrille.kernels.ragged import batch_slices, flags, counts_to_offsets
from quadrille.llm import arrays
from quadrille.llm.frames import (
    RUN_BYTES,
    ascii_lower,
    select_id_and_text,
    limit_arrow_batch_size,
    release_memory,
    checkpoint_and_free_shuffle,
)
from quadrille.llm.impact_lists import ImpactLists
from quadrille.llm.side_tables import SideTable
from quadrille.llm.texts import LETTERS_AND_DIGITS, Texts
from quadrille.plans.skew import skew_join, broadcast_if_small
from quadrille.plans.stages import Batches, coalesce_batches, local_table

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term for corpus-wide totals. It cannot occur in any text.
ALL_TERMS = b""
COUNT_COLUMNS = "term binary, documents long, length long"
TERMS_PER_BLOCK = 1 << 18
SHARD_BYTES = 16 << 20

_POSTINGS_PER_SEARCH = 1 << 21
_TASKS_PER_MERGE = 1000

Shards = Iterator[tuple[pa.Array, "Postings"]]
"""For each shard, its document ids in ascending order and the postings of those documents."""


class Bm25(NamedTuple):
    """BM25 parameters: k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = 20,
    params: Bm25 = Bm25(),
    shard_bytes: int = SHARD_BYTES,
    block_terms: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's ``top_k`` documents.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Let N be the
    number of documents with terms, L their total length in terms, and df a term's document
    frequency. For a document of length n with term frequency tf, each occurrence of the term in the
    query's ``text`` adds the following to the score, with divisions rounded down::

        floor(1000 ln((2 N + 2) / (2 df + 1))) * (10^9 tf / (1000 tf + k1 (100 - b + b n N / L)))

    Only positive scores are ranked, starting at 1. Ties are broken by ascending ``doc_id``, nulls
    last. Null and empty texts have no terms, and long texts are never truncated. Each row of
    ``docs`` is a document, so duplicate rows are counted and ranked separately. Distinct texts with
    the same ``item_id``, including null, form one query. Other columns are ignored, and the result
    is empty if either input is. Shard and block sizes do not affect the result.
    """
    docs = select_id_and_text(docs)
    shard_fn = partial(cut_shards, shard_bytes=shard_bytes)
    count_fn = partial(_count_terms, docs)
    return rank_shards(docs, shard_fn, count_fn, queries, top_k, params, block_terms)


def rank_shards(
    corpus: DataFrame,
    shard_fn: Callable[[Batches], Shards],
    count_fn: Callable[[DataFrame], DataFrame],
    queries: DataFrame,
    top_k: int,
    params: Bm25,
    block_terms: int,
) -> DataFrame:
    """Rank like :func:`rank_documents`, using ``shard_fn`` to get each corpus partition's shards.

    ``count_fn`` takes a DataFrame of terms and returns their corpus-wide COUNT_COLUMNS.
    """
    if top_k < 1 or params.k1_tenths < 0 or not 0 <= params.b_percent <= 100:
        raise ValueError(f"cannot rank the top {top_k} documents by {params}")
    limit_arrow_batch_size(corpus.sparkSession)
    terms = checkpoint_and_free_shuffle(_count_query_terms(queries))
    sentinel = local_table(corpus.sparkSession, [(ALL_TERMS,)], "term binary")
    lookup_terms = broadcast_if_small(
        checkpoint_and_free_shuffle(terms.select("term").union(sentinel).distinct())
    )
    counts = checkpoint_and_free_shuffle(count_fn(lookup_terms))
    totals = (
        counts.where(F.col("term") == ALL_TERMS).select("documents", "length").first()
    )
    scorer = _Bm25Scorer(params, *(totals or (0, 0)))

    idf = F.floor(
        1000 * F.ln((2.0 * scorer.documents + 2) / (2 * F.col("documents") + 1))
    )
    weighted = skew_join(terms, counts.select("term", idf.alias("idf")), ["term"])
    terms_agg = F.expr("collect_list(struct(term, repeats * idf AS weight)) AS terms")
    num_blocks = max(math.ceil(terms.count() / block_terms), 1)
    by_query = (
        weighted.where("idf > 0")
        .repartition(num_blocks, "item_id")
        .groupBy("item_id")
        .agg(terms_agg)
    )
    searcher = _ShardSearcher(SideTable.of(by_query), scorer, top_k, shard_fn)

    schema = StructType().add("item_id", queries.select("item_id").schema[0].dataType)
    hits = corpus.mapInArrow(
        searcher.run, schema.add("doc_id", "long").add("score", "long")
    )
    hits = hits.withColumn(
        "merge", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    for keys in (["item_id", "merge"], ["item_id"]):
        window = Window.partitionBy(keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top_k
        )
    return hits.select("item_id", "rank", "doc_id", "score")


def cut_shards(incoming: Batches, shard_bytes: int) -> Shards:
    """Index a task's documents in shards of about ``shard_bytes``, never splitting a document."""
    for shard in coalesce_batches(incoming, shard_bytes):
        shard = shard.take(pc.sort_indices(shard["doc_id"]))
        yield shard["doc_id"], Postings.of(Texts.of(shard["text"]))


def _count_query_terms(queries: DataFrame) -> DataFrame:
    texts = queries.select("item_id", F.col("text").cast("string")).distinct()
    term = F.explode(F.regexp_extract_all(ascii_lower("text"), F.lit(TERM_PATTERN), 0))
    terms = texts.select("item_id", term.alias("term")).selectExpr(
        "item_id", "binary(term) term"
    )
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the document frequency of each of ``terms``, along with the corpus-wide totals."""

    def count_partition(incoming: Batches) -> Batches:
        for batch in incoming:
            yield Postings.of(Texts.of(batch["text"])).counts()
        release_memory()

    batch_counts = docs.select("text").mapInArrow(count_partition, COUNT_COLUMNS)
    sums = (F.sum(name).alias(name) for name in ("documents", "length"))
    return batch_counts.join(terms, "term", "semi").groupBy("term").agg(*sums)


class Postings(NamedTuple):
    """The ``vocabulary`` index, text index and term frequency of each (term, text) pair."""

    vocabulary: pa.Array
    terms: np.ndarray
    texts: np.ndarray
    repeats: np.ndarray

    lengths: np.ndarray
    """The number of terms in each text."""

    @classmethod
    def of(cls, texts: Texts) -> "Postings":
        vocabularies = []
        parts = []
        term_offset = 0
        text_offset = 0
        for chunk in texts.runs(2 * RUN_BYTES):
            words = chunk.lowered().words(LETTERS_AND_DIGITS)
            (vocabulary, term_ids), lengths = words.encoded(), np.diff(words.bounds)
            text_ids = np.arange(text_offset, text_offset + len(chunk)).repeat(lengths)
            pairs, tf = np.unique(
                text_ids << 32 | term_ids + term_offset, return_counts=True
            )
            vocabularies.append(vocabulary)
            parts.append(
                [part.astype(np.int32) for part in (pairs, pairs >> 32, tf, lengths)]
            )
            term_offset = term_offset + len(vocabulary)
            text_offset = text_offset + len(chunk)
        terms, *other_fields = map(np.concatenate, zip(*parts))
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        return cls(merged.dictionary, merged.indices.to_numpy()[terms], *other_fields)

    def counts(self) -> pa.RecordBatch:
        """Return the COUNT_COLUMNS of each term, plus an ALL_TERMS row with the totals."""
        schema = pa.schema(
            {"term": pa.binary(), "documents": pa.int64(), "length": pa.int64()}
        )
        doc_freqs = np.bincount(self.terms)
        per_term = [self.vocabulary, doc_freqs, np.zeros_like(doc_freqs)]
        totals = [[ALL_TERMS], [np.count_nonzero(self.lengths)], [self.lengths.sum()]]
        return pa.concat_batches(
            [pa.record_batch(cols, schema) for cols in (per_term, totals)]
        )


class _Bm25Scorer(NamedTuple):
    constants: Bm25
    documents: int
    length: int

    def saturation(self, lengths: np.ndarray) -> np.ndarray:
        """Return k1 (100 - b + b n N / L) for each document. The numerator can exceed 64 bits."""
        k1, b = self.constants
        relative_lengths = [
            b * n * self.documents // max(self.length, 1) for n in lengths.tolist()
        ]
        return k1 * (100 - b + np.array(relative_lengths, np.int64))


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches one task's shards, using the top scores of earlier shards to prune later ones."""

    queries: SideTable
    scoring: _Bm25Scorer
    top: int
    shards: Callable[[Batches], Shards]

    def run(self, incoming: Batches) -> Batches:
        thresholds_by_block = {}
        for doc_ids, postings in self.shards(incoming):
            saturation = self.scoring.saturation(postings.lengths)
            for block_idx, block in enumerate(self.queries.blocks()):
                thresholds = thresholds_by_block.setdefault(
                    block_idx, np.ones(len(block), np.int64)
                )
                for query_idx, doc_idx, scores in self._search(
                    postings, saturation, block, thresholds
                ):
                    item_ids = block["item_id"].take(query_idx).combine_chunks()
                    columns = [item_ids, doc_ids.take(doc_idx), scores]
                    yield pa.record_batch(columns, ["item_id", "doc_id", "score"])
        release_memory()

    def _search(
        self,
        postings: Postings,
        saturation: np.ndarray,
        block: pa.Table,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the shard's top hits that meet the per-query ``thresholds``, updated in place."""
        term_lists = block["terms"].combine_chunks()
        query_terms, weights = term_lists.flatten().flatten()
        term_ids = arrays.lookup_indices(postings.vocabulary, query_terms)
        in_vocabulary = term_ids >= 0
        query_idx = pc.list_parent_indices(term_lists).to_numpy()[in_vocabulary]
        term_ids = term_ids[in_vocabulary]
        weights = weights.to_numpy()[in_vocabulary]

        is_queried = flags(len(postings.vocabulary), term_ids)[postings.terms]
        doc_idx = postings.texts[is_queried]
        tf = postings.repeats[is_queried].astype(np.int64)
        impacts = 10**9 * tf // (1000 * tf + saturation[doc_idx])
        index = ImpactLists(
            postings.terms[is_queried], doc_idx, impacts, len(saturation)
        )

        costs = np.bincount(
            query_idx, np.diff(index.spans(term_ids), axis=0)[0], len(block)
        )
        offsets = counts_to_offsets(np.bincount(query_idx, minlength=len(block)))
        for batch in batch_slices(
            costs.astype(np.int64) + self.top, _POSTINGS_PER_SEARCH
        ):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            seed_scores = thresholds[batch, None].repeat(self.top, axis=1)
            scores, hits = index.top(
                query_idx[rows] - batch.start,
                term_ids[rows],
                weights[rows],
                seed_scores,
            )
            thresholds[batch], is_new = scores[:, -1], hits < index.count
            yield batch.start + np.nonzero(is_new)[0], hits[is_new], scores[is_new]
