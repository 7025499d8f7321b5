"""Detects benchmark contamination in training documents, using one FM-index per document shard."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.kernels.ragged import expand_ranges, flags, counts_to_offsets
from quadrille.llm import arrays
from quadrille.llm.fm_index import NO_SYMBOL, FMIndex
from quadrille.llm.frames import apply_text_kernel, total_text_bytes, with_struct_fields
from quadrille.llm.side_tables import SideTable
from quadrille.llm.succinct import FIRST_SYMBOL, concatenate_texts
from quadrille.llm.texts import LETTERS_AND_DIGITS, Texts, Words
from quadrille.plans.limits import Limits
from quadrille.plans.stages import Batches, coalesce_batches

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE},"
    " clean_text string"
)
_LIST_ELEMENT_TYPES = {
    "ids": pa.string(),
    "words": pa.binary(),
    "symbols": pa.int32(),
    "sizes": pa.int64(),
}
_ITEM_BLOCK_SCHEMA = pa.schema(
    {name: pa.list_(dtype) for name, dtype in _LIST_ELEMENT_TYPES.items()}
)
_MIN_BLOCK_BYTES = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag the words in ``docs`` that overlap with the ``text`` of an item in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is an
    n-gram of ``window_words`` words from an item, or the entire item if it is shorter. A word
    inside any occurrence of a window is a *hit*. The added columns are ``n_words``, ``n_hit``,
    ``item_ids`` (as sorted strings), the merged hits as ``word_spans`` (in words) and ``spans``
    (in code points), ``clean_text`` with the hits removed, and ``contaminated``, which is true if
    there are hits and they make up at least ``min_percent`` percent of the words.

    Documents are indexed once, map-side, ``shard_bytes`` at a time. They are never shuffled or
    persisted. The benchmark is streamed through each index in blocks, so it can be of any size.

    A null or empty text has no words, and its ``clean_text`` is unchanged. Each row is evaluated
    independently and in full, regardless of its id, and empty input produces empty output. Existing
    columns named like the added ones are replaced. Benchmark rows sharing an ``item_id`` are listed
    once; an item with a null id produces hits but is not listed. An empty benchmark has no hits.
    """
    search = partial(
        _search_shard, _build_benchmark_blocks(benchmark, window_words), window_words
    )
    docs = with_struct_fields(
        docs, apply_text_kernel(search, _RESULT_SCHEMA, run_bytes=shard_bytes)
    )
    return docs.withColumns(
        {
            "clean_text": F.coalesce("clean_text", F.col("text").cast("string")),
            "contaminated": _is_contaminated(min_percent),
        }
    )


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def _build_benchmark_blocks(benchmark: DataFrame, window_words: int) -> SideTable:
    """Build a side table with one row per block of items, dictionary-encoding words per block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    memory_budget = max(Limits.of(items.sparkSession).broadcast_bytes, _MIN_BLOCK_BYTES)
    # Each word takes at least two bytes and yields a window: four bytes per word plus two offsets.
    block_size = max(memory_budget // (2 * window_words + 8), 1)

    def encode_blocks(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, block_size):
            words = _tokenize_words(Texts.of(batch["text"]))
            columns = batch["item_id"], *words.encoded(), np.diff(words.bounds)
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(x)], x) for x in columns],
                _ITEM_BLOCK_SCHEMA,
            )

    partitioned = items.repartition(
        max(math.ceil(total_text_bytes(items) / block_size), 1), *items.columns
    )
    return SideTable.of(
        partitioned.distinct().mapInArrow(
            encode_blocks, from_arrow_schema(_ITEM_BLOCK_SCHEMA)
        )
    )


@dataclass(frozen=True)
class _Shard:
    """An FM-index over a batch of texts, with its vocabulary and each text's sequence offsets."""

    index: FMIndex
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Shard":
        vocabulary, symbols = words.encoded()
        sequence, bounds = concatenate_texts(symbols, words.bounds)
        return cls(FMIndex(sequence), vocabulary, bounds)

    def windows(
        self, words: pa.Array, symbols: np.ndarray, sizes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and phrases of a block's windows that may occur in this shard.

        Every window contains an *anchor* of half its width that starts at a multiple of that half.
        Anchors serve as a prefilter: each one that is not found rules out several windows.
        """
        word_ids = arrays.lookup_indices(self.vocabulary, words).astype(np.int32)[
            symbols
        ]
        unknown_before = counts_to_offsets(word_ids < 0)
        anchor_width = (width + 1) // 2

        def build_phrases(
            starts: np.ndarray, lengths: np.ndarray, max_length: int
        ) -> np.ndarray:
            phrase_symbols = (
                word_ids.take(starts[:, None] + np.arange(max_length), mode="clip")
                + FIRST_SYMBOL
            )
            return np.where(
                np.arange(max_length) < lengths[:, None], phrase_symbols, NO_SYMBOL
            )

        items, starts = expand_ranges(
            counts_to_offsets(sizes)[:-1], np.maximum(sizes - width + 1, sizes > 0)
        )
        lengths = np.minimum(sizes, width)[items]
        in_vocab = np.flatnonzero(
            unknown_before[starts + lengths] == unknown_before[starts]
        )
        full = in_vocab[lengths[in_vocab] == width]
        short = in_vocab[lengths[in_vocab] < width]
        anchors, anchor_ids = arrays.distinct(
            -(-starts[full] // anchor_width) * anchor_width
        )
        matched, _ = self.index.search(
            build_phrases(anchors, np.full(len(anchors), anchor_width), anchor_width)
        )
        candidates = np.append(full[flags(len(anchors), matched)[anchor_ids]], short)
        return items[candidates], build_phrases(
            starts[candidates], lengths[candidates], width
        )

    def hits(self, block: pa.Table, width: int, item_ids: list[set]) -> Iterator[tuple]:
        """Yield text indices, starts and ends of a block's hits, updating ``item_ids`` in place."""
        for ids, words, symbols, sizes in zip(
            *((row.values for row in c) for c in block.columns)
        ):
            items, phrases = self.windows(
                words, symbols.to_numpy(), sizes.to_numpy(), width
            )
            phrases, phrase_ids = np.unique(phrases, axis=0, return_inverse=True)
            order = arrays.stable_argsort(phrase_ids)
            items_by_phrase = arrays.to_list_array(
                phrase_ids[order], len(phrases), ids.take(items[order])
            )
            matched, starts = self.index.find(phrases)
            text_indices = arrays.find_group_indices(starts, self.bounds)
            for text_index, phrase_id in set(
                zip(text_indices.tolist(), matched.tolist())
            ):
                item_ids[text_index].update(items_by_phrase[phrase_id].as_py())
            starts = starts - self.bounds[text_indices]
            lengths = (phrases != NO_SYMBOL).sum(axis=1)
            yield arrays.merge_spans(text_indices, starts, starts + lengths[matched])


def _tokenize_words(texts: Texts) -> Words:
    return texts.lowered().words(LETTERS_AND_DIGITS)


def _search_shard(benchmark: SideTable, width: int, texts: Texts) -> list:
    words = _tokenize_words(texts)
    item_ids = [set() for _ in range(len(texts))]
    shard = _Shard.of(words)
    spans = [np.zeros((3, 0), np.int64)]
    for block in benchmark.blocks():
        spans += shard.hits(block, width, item_ids)
    text_indices, starts, ends = arrays.merge_spans(*np.concatenate(spans, axis=1))
    byte_starts = words.starts[words.bounds[text_indices] + starts]
    byte_ends = words.ends[words.bounds[text_indices] + ends - 1]
    char_starts, char_ends = texts.code_points_before(
        text_indices, np.stack((byte_starts, byte_ends))
    )
    hit_counts = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    cleaned = texts.without(byte_starts, byte_ends)
    return [
        np.diff(words.bounds),
        hit_counts,
        [sorted(ids - {None}) for ids in item_ids],
        arrays.to_list_array(
            text_indices, len(texts), arrays.records(start=starts, end=ends)
        ),
        arrays.to_list_array(
            text_indices, len(texts), arrays.records(start=char_starts, end=char_ends)
        ),
        [
            cleaned[i].decode(errors="replace") if count else None
            for i, count in enumerate(hit_counts)
        ],
    ]
