"""Exact substring deduplication: remove passages that also occur in an earlier document.

Long matches are found by streaming text through run-length indexes. A single task cannot index the
whole corpus, so text is first sharded to co-locate all copies of each *window* (a substring of the
minimum match length):

1. A window's *fingerprint* is the minimum hash of its n-grams (a minimizer), so identical windows
   have the same fingerprint, and adjacent windows usually share one.
2. Windows whose fingerprint occurs in only one segment are pruned. All others are routed by the
   first segment containing their fingerprint. A duplicated passage is therefore shuffled in long
   *pieces* to the same shard as its other copies, which makes the shards highly repetitive.
3. Identical pieces are indexed once. A route that is still too large for one task is split again,
   first by fingerprint and then by window, so the result is exact regardless of data skew.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm import arrays
from quadrille.llm.blocks import (
    Blocks,
    Columns,
    reply_per_bucket,
    block_bytes,
    hash_to_bucket,
)
from quadrille.llm.frames import (
    RUN_BYTES,
    apply_text_kernel,
    select_id_and_text,
    checkpoint_and_free_shuffle,
    with_struct_fields,
)
from quadrille.llm.run_length_index import RunLengthIndex
from quadrille.llm.succinct import concatenate_texts
from quadrille.llm.texts import Texts
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import Batches

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PIECE_SCHEMA = "holder binary, doc_id long, offset long, route long, piece binary"
_MIN_MATCH_BYTES = 16
_FINGERPRINTS_PER_PIECE = 32
_MAX_PIECE_WINDOWS = 1024
_SEGMENT_BYTES = 1 << 16
_CACHED_WINDOWS = 1 << 15
_SHARDS_PER_BLOCK = 8


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always
    evaluated against the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal ranges, as ``start`` and ``end`` byte offsets) and ``kept_bytes``, which may contain
    partial characters at span boundaries.

    Null or empty texts have zero bytes, and long texts are searched in full. Duplicates within a
    document or between rows with the same id are retained. Rows with a null id are left intact and
    do not affect other rows. Existing columns are preserved unless an added column has the same
    name. Empty input gives an empty result.
    """
    if min_bytes < _MIN_MATCH_BYTES:
        raise ValueError(f"matches must be at least {_MIN_MATCH_BYTES} bytes long")
    row_key = F.concat_ws(":", "doc_id", F.xxhash64(F.col("text").cast("string"))).cast(
        "binary"
    )
    eligible = select_id_and_text(docs).where(
        f"doc_id IS NOT NULL AND octet_length(text) >= {min_bytes}"
    )
    pieces = _find_shared_pieces(eligible.withColumn("holder", row_key), min_bytes)
    spans = _find_repeated_spans(
        pieces, min_bytes, [_Cuts.by_fingerprint, _Cuts.by_window]
    )
    rows = docs.select(row_key.alias("holder"), F.struct("*").alias("row"))
    rows = rows.join(_collect_spans(spans), "holder", "left")
    schema = (
        f"n_bytes long, n_removed long, removed_spans {_SPANS_TYPE}, kept_bytes binary"
    )
    rows = rows.select(
        F.col("row").withField("removed_spans", F.col("spans")).alias("row")
    )
    return with_struct_fields(
        rows.select("row.*"),
        apply_text_kernel(_cut_out, schema, F.col("removed_spans")),
    )


@dataclass(frozen=True)
class _Cuts:
    """Keyed runs of consecutive windows, with ``starts`` and ``ends`` as text buffer offsets."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    @classmethod
    def by_fingerprint(cls, texts: Texts, width: int) -> "_Cuts":
        """Split texts into maximal runs of windows that share a fingerprint."""
        return cls._by_least_hash(texts, width, width * 9 // 16)

    @classmethod
    def by_window(cls, texts: Texts, width: int) -> "_Cuts":
        """Split texts into individual windows, each keyed by its own hash."""
        runs = cls._by_least_hash(texts, width, width)
        starts = arrays.concat_ranges(runs.starts, runs.ends - runs.starts)
        return cls(starts, starts + 1, np.repeat(runs.keys, runs.ends - runs.starts))

    @classmethod
    def _by_least_hash(cls, texts: Texts, width: int, ngram_size: int) -> "_Cuts":
        octets = texts.octets()
        chunks = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        is_start = np.zeros(len(octets) + 1, bool)
        is_start[texts.bounds] = True
        for pos in range(0, len(octets) - width + 1, _CACHED_WINDOWS):
            hashes = _combine_sliding_windows(
                octets[pos : pos + _CACHED_WINDOWS + width - 7],
                8,
                ngram_size,
                _hash_pair,
            )
            min_hashes = _combine_sliding_windows(
                arrays.splitmix64(hashes), 1, width - ngram_size + 1, np.minimum
            )
            is_start[pos + 1 : pos + len(min_hashes)] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            starts = np.flatnonzero(
                is_start[pos : pos + min(len(min_hashes), _CACHED_WINDOWS)]
            )
            chunks.append((pos + starts, min_hashes[starts]))
        starts, keys = map(np.concatenate, zip(*chunks))
        last_window = np.repeat(
            texts.bounds[1:] - width, np.diff(np.searchsorted(starts, texts.bounds))
        )
        ends = np.minimum(np.append(starts, len(octets))[1:], last_window + 1)
        non_empty = starts < ends
        return cls(
            starts[non_empty], ends[non_empty], arrays.splitmix64(keys[non_empty])
        )

    def rerouted(self, routes: np.ndarray) -> "_Cuts":
        """Drop runs whose route is 0, and merge adjacent runs with the same route into pieces.

        Pieces are also split at boundaries chosen by fingerprint (content-defined chunking), so
        all copies of a passage are split the same way.
        """
        starts, ends, keys, routes = (
            column[routes != 0]
            for column in (self.starts, self.ends, self.keys, routes)
        )
        is_start = arrays.changes(routes) | (keys % _FINGERPRINTS_PER_PIECE == 0)
        is_start[1:] |= starts[1:] != ends[:-1]
        return _Cuts(starts[is_start], ends[np.roll(is_start, -1)], routes[is_start])

    def pieces(
        self, texts: Texts, width: int, rows: pa.Table | pa.RecordBatch
    ) -> pa.Table:
        """Extract the text of each run, with the ``holder`` and ``doc_id`` of its source row."""
        n_pieces = (self.ends - self.starts - 1) // _MAX_PIECE_WINDOWS + 1
        offsets = _MAX_PIECE_WINDOWS * arrays.concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        starts = np.repeat(self.starts, n_pieces) + offsets
        ends = (
            np.minimum(np.repeat(self.ends, n_pieces), starts + _MAX_PIECE_WINDOWS)
            + width
            - 1
        )
        row_indices = arrays.find_group_indices(starts, texts.bounds)
        return pa.table(
            {
                "holder": rows["holder"].take(row_indices),
                "doc_id": rows["doc_id"].take(row_indices),
                "offset": starts - texts.bounds[row_indices],
                "route": np.repeat(self.keys, n_pieces).view(np.int64),
                "piece": texts.excerpts(starts, ends).to_arrow().cast(pa.binary()),
            }
        )


def _combine_sliding_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine values for windows of ``current_width`` into values for windows of ``width``."""
    while (step := min(current_width, width - current_width)) > 0:
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(first) + second


def _find_shared_pieces(docs: DataFrame, width: int) -> DataFrame:
    """Return pieces covering all windows whose fingerprint occurs in more than one segment.

    A segment is a whole document, or a fixed-size chunk of a long one.
    """
    blocks = Blocks.of_texts(docs)
    n_buckets = blocks.count
    # Truncated keys may collide. That shuffles slightly more text but never loses a match.
    dropped_bits = max(32 - n_buckets.bit_length() + 1, 0)

    def fingerprint_block(block: pa.Table) -> tuple:
        block = block.sort_by("holder")
        texts = Texts.of(block["text"])
        runs = _Cuts.by_fingerprint(texts, width)
        return block, texts, runs, *arrays.distinct(runs.keys >> dropped_bits)

    def build_requests(block: pa.Table) -> tuple[np.ndarray, Columns]:
        _, texts, runs, keys, key_ids = fingerprint_block(block)
        row_indices = arrays.find_group_indices(runs.starts, texts.bounds)
        segment_in_doc = (runs.starts - texts.bounds[row_indices]) // _SEGMENT_BYTES
        segment_ids = np.cumsum(arrays.changes(row_indices, segment_in_doc))
        first, shared_in_block = _find_first_segments(key_ids, segment_ids)
        columns = [
            keys.astype(np.uint32),
            first.astype(np.min_scalar_type(segment_ids[-1])),
            shared_in_block,
        ]
        return hash_to_bucket(keys << dropped_bits, n_buckets), columns

    def assign_routes(
        block_ids: np.ndarray,
        keys: np.ndarray,
        places: np.ndarray,
        shared_in_block: np.ndarray,
    ):
        key_ids = arrays.distinct(keys)[1]
        first, is_shared = _find_first_segments(key_ids, block_ids << 32 | places)
        is_shared[key_ids[shared_in_block]] = True
        return [(first * is_shared)[key_ids]]

    def extract_pieces(block: pa.Table, responses: Columns) -> pa.Table:
        block, texts, runs, _, key_ids = fingerprint_block(block)
        return runs.rerouted(responses[0][key_ids]).pieces(texts, width, block)

    return blocks.finish(
        reply_per_bucket(blocks.ask(build_requests), n_buckets, assign_routes),
        extract_pieces,
        _PIECE_SCHEMA,
    )


def _find_first_segments(
    keys: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each zero-based key, return its lowest segment id and whether it occurs in any other."""
    first = np.full(keys.max() + 1, places.max())
    np.minimum.at(first, keys, places)
    return first, np.bincount(keys, places != first[keys]) > 0


def _find_repeated_spans(
    pieces: DataFrame, width: int, splitters: Sequence[Callable]
) -> DataFrame:
    """Return ``holder``, ``start`` and ``end`` of spans that also occur in an earlier document."""
    shard_bytes = max(block_bytes(pieces.sparkSession) // _SHARDS_PER_BLOCK, width)
    piece_hash = F.unhex(F.sha1("piece"))
    pieces = checkpoint_and_free_shuffle(pieces)
    unique = pieces.groupBy("piece").agg(
        *(F.min(name).alias(name) for name in ("doc_id", "route"))
    )
    unique = checkpoint_and_free_shuffle(unique.withColumn("holder", piece_hash))
    route_sizes = checkpoint_and_free_shuffle(
        unique.groupBy("route").agg(F.sum(F.length("piece")).alias("load"))
    )
    total_bytes, max_route_bytes = route_sizes.selectExpr(
        "coalesce(sum(load), 1)", "coalesce(max(load), 0)"
    ).first()

    shards = math.ceil(total_bytes / shard_bytes)
    if max_route_bytes <= shard_bytes or not splitters:
        piece_spans = _match_in_shards(unique, width, shards)
    else:
        skew_flagged = lookup_join(
            unique, route_sizes.where(F.col("load") > shard_bytes), ["route"], "left"
        )
        resplit = partial(_resplit_pieces, splitters[0], width)
        resplit_pieces = skew_flagged.where("load IS NOT NULL").mapInArrow(
            resplit, _PIECE_SCHEMA
        )
        piece_spans = _match_in_shards(
            skew_flagged.where("load IS NULL"), width, shards
        )
        piece_spans = piece_spans.union(
            _find_repeated_spans(resplit_pieces, width, splitters[1:])
        )

    first_docs = unique.selectExpr("holder", "doc_id AS first_doc")
    piece_matches = checkpoint_and_free_shuffle(
        first_docs.join(_collect_spans(piece_spans), "holder", "left")
    )
    full_span_sql = "array(struct(0L AS start, bigint(size) AS end))"
    return (
        pieces.select(
            "holder",
            "doc_id",
            "offset",
            piece_hash.alias("key"),
            F.expr("length(piece) size"),
        )
        .join(piece_matches.withColumnRenamed("holder", "key"), "key")
        .selectExpr(
            "holder",
            "offset",
            f"inline(IF(doc_id > first_doc, {full_span_sql}, spans))",
        )
        .selectExpr("holder", "offset + start AS start", "offset + end AS end")
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect the distinct ``spans`` per ``holder``, so duplicate rows add no duplicate spans."""
    return spans.groupBy("holder").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _resplit_pieces(
    cutter: Callable[[Texts, int], _Cuts], width: int, batches: Batches
) -> Batches:
    for batch in batches:
        for texts in Texts.of(batch["piece"]).runs(RUN_BYTES // width):
            yield from cutter(texts, width).pieces(texts, width, batch).to_batches()
            batch = batch[len(texts) :]


def _match_in_shards(pieces: DataFrame, width: int, shards: int) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        texts = Texts.of(shard["piece"])
        sequence, bounds = concatenate_texts(texts.data, texts.bounds)
        sources, lengths = RunLengthIndex(sequence, width).matching_statistics()

        # Long matches link all copies of a window into a chain. Find its root by pointer jumping.
        matched = np.flatnonzero(lengths >= width)
        roots = np.arange(len(sequence), dtype=np.int32)
        roots[matched] = sources[matched]
        active = matched
        while len(active := active[roots[roots[active]] != roots[active]]):
            roots[active] = roots[roots[active]]
        doc_ids = np.repeat(shard["doc_id"].to_numpy(), np.diff(bounds))
        min_doc_ids = doc_ids.copy()
        np.minimum.at(min_doc_ids, roots[matched], doc_ids[matched])

        is_repeat = min_doc_ids[roots[:-1]] < doc_ids
        starts, stops = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        row_indices = arrays.find_group_indices(starts, bounds)
        spans = {
            "start": starts - bounds[row_indices],
            "end": stops + width - 1 - bounds[row_indices],
        }
        return pa.table({"holder": shard["holder"].take(row_indices), **spans})

    shard_id = F.pmod(F.xxhash64("route"), F.lit(shards)).cast("int").alias("shard")
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(max(shards // _SHARDS_PER_BLOCK, parallelism), shards)
    sharded = pieces.select(shard_id, "holder", "doc_id", "piece").repartitionById(
        n_partitions, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        match_shard, "holder binary, start long, end long"
    )


def _cut_out(texts: Texts, spans: pa.ListArray) -> list:
    row_indices, starts, ends = arrays.merge_spans(*arrays.flatten_struct_lists(spans))
    deduped = texts.without(
        texts.bounds[row_indices] + starts, texts.bounds[row_indices] + ends
    )
    removed_spans = arrays.to_list_array(
        row_indices, len(texts), arrays.records(start=starts, end=ends)
    )
    return [
        np.diff(texts.bounds),
        np.diff(texts.bounds - deduped.bounds),
        removed_spans,
        deduped.to_arrow(),
    ]
