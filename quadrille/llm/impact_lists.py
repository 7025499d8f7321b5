"""Posting lists with range-maximum queries, and best-first top-k document retrieval.

An *interval* is a range of documents plus the slice of each query term's posting list within that
range. The weighted sum of the slices' maxima is an upper bound on its scores. Intervals with the
highest bounds are split first, each at a *pivot*: the document with the largest weighted impact,
which is scored during the split. Intervals whose bound cannot reach the top k are pruned.
"""

from typing import NamedTuple

import numpy as np

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import changes, concat_ranges, stable_argsort

_MIN_SPLITS_PER_ROUND = 4


class SparseTable:
    """Precomputed maxima of all ranges with a power-of-two length, up to ``longest``."""

    def __init__(self, values: np.ndarray, longest: int):
        self.table = np.tile(values, (max(int(longest).bit_length(), 1), 1))
        for level, (prev_row, row) in enumerate(zip(self.table, self.table[1:])):
            np.maximum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )
        levels = np.frexp(np.arange(longest + 1).clip(1))[1].astype(np.int64) - 1
        self.from_start = levels * len(values)
        self.from_end = self.from_start - (1 << levels)

    def maximum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range ``[start, end)``. Ranges must be non-empty."""
        lengths = ends - starts
        left_max = self.table.take(starts + self.from_start.take(lengths))
        return np.maximum(left_max, self.table.take(ends + self.from_end.take(lengths)))


class _Intervals(NamedTuple):
    """A queue of intervals. Interval ``i`` spans ``sizes[i]`` consecutive columns of ``parts``."""

    queries: np.ndarray
    bounds: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray

    parts: np.ndarray
    """Posting list slices as three rows: start offset, end offset and term weight."""

    def take(self, indices: np.ndarray) -> "_Intervals":
        columns = concat_ranges(
            counts_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return _Intervals(
            *(field[indices] for field in self[:-1]), self.parts.take(columns, axis=1)
        )


class ImpactLists:
    """Per-term posting lists over documents numbered from 0. Lower numbers win ties.

    Documents are randomly permuted within the lists, which keeps splits balanced when impacts
    are tied or increase with the document number.
    """

    def __init__(
        self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, count: int
    ):
        self.count, self.bits = count, count.bit_length()
        self.positions = np.random.default_rng(0).permutation(count)
        keys = terms.astype(np.int64) << self.bits | self.positions[documents]
        order = stable_argsort(keys)
        self.keys = keys[order]
        # Pack entries so that, for equal impacts, the lowest document number is the maximum.
        self.entries = (impacts << self.bits | count - documents)[order]
        downcast_entries = self.entries.astype(
            np.min_scalar_type(self.entries.max(initial=0))
        )
        self.maxima = SparseTable(downcast_entries, np.bincount(terms).max(initial=0))

    def spans(self, terms: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each term's posting list."""
        return np.searchsorted(self.keys, np.stack((terms, terms + 1)) << self.bits)

    def top(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        seed_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k scores and documents, one row per query, shaped like ``seed_scores``.

        ``queries`` maps each weighted term to its query and must be sorted ascending.
        ``seed_scores`` holds scores found elsewhere, sorted descending. Each keeps its rank, with
        ``count`` as a sentinel document number, unless a document here ties or beats it.
        """
        scores = seed_scores.copy()
        documents = np.full(seed_scores.shape, self.count)
        queue = self._bounded(queries, queries, np.vstack((self.spans(terms), weights)))
        while len(queue.queries):
            # A document that reaches the bound has the pivot's impact, so its number is no lower.
            active = np.flatnonzero(_qualifies_for_top_k(scores, documents, *queue[:3]))
            active = active[np.lexsort((-queue.bounds[active], queue.queries[active]))]
            active_counts = np.bincount(queue.queries[active])
            split_limits = np.maximum(active_counts // 2, _MIN_SPLITS_PER_ROUND).repeat(
                active_counts
            )
            should_split = (
                concat_ranges(np.zeros_like(active_counts), active_counts)
                < split_limits
            )
            selected = queue.take(active[should_split])
            pivot_scores, children = self._split(selected)
            _merge_into_top_k(
                scores, documents, selected.queries, pivot_scores, selected.pivots
            )
            remaining = zip(queue.take(active[~should_split]), *children)
            queue = _Intervals(*(np.concatenate(field, axis=-1) for field in remaining))
        return scores, documents

    def _split(self, intervals: _Intervals) -> tuple[np.ndarray, list[_Intervals]]:
        """Return each pivot's exact score and the subintervals to its left and right."""
        starts, ends, weights = intervals.parts
        interval_ids = np.arange(len(intervals.sizes)).repeat(intervals.sizes)
        term_prefixes = self.keys.take(starts) >> self.bits << self.bits
        pivot_keys = term_prefixes | self.positions[intervals.pivots].take(interval_ids)
        offsets = np.searchsorted(self.keys, pivot_keys)
        has_pivot = self.keys.take(offsets, mode="clip") == pivot_keys
        term_scores = (
            has_pivot * weights * (self.entries.take(offsets, mode="clip") >> self.bits)
        )
        scores = np.add.reduceat(term_scores, counts_to_offsets(intervals.sizes)[:-1])
        sides = np.stack((starts, offsets, weights)), np.stack(
            (offsets + has_pivot, ends, weights)
        )
        return scores, [
            self._bounded(intervals.queries[interval_ids], interval_ids, side)
            for side in sides
        ]

    def _bounded(
        self, queries: np.ndarray, interval_ids: np.ndarray, parts: np.ndarray
    ) -> _Intervals:
        """Group non-empty slices by interval ID and compute each group's upper bound and pivot."""
        nonempty = np.flatnonzero(parts[0] < parts[1])
        starts, ends, weights = parts = parts.take(nonempty, axis=1)
        offsets = np.flatnonzero(changes(interval_ids[nonempty]))
        sizes = np.diff(offsets, append=len(nonempty))
        max_entries = self.maxima.maximum(starts, ends).astype(np.int64)
        term_bounds = weights * (max_entries >> self.bits)
        best_parts = np.flatnonzero(
            term_bounds == np.maximum.reduceat(term_bounds, offsets).repeat(sizes)
        )
        pivots = self.count - max_entries[
            best_parts[np.searchsorted(best_parts, offsets)]
        ] % (1 << self.bits)
        bounds = np.add.reduceat(term_bounds, offsets)
        return _Intervals(queries[nonempty[offsets]], bounds, pivots, sizes, parts)


def _qualifies_for_top_k(
    scores: np.ndarray,
    documents: np.ndarray,
    queries: np.ndarray,
    new_scores: np.ndarray,
    new_docs: np.ndarray,
) -> np.ndarray:
    """Check whether each candidate outranks its query's k-th result. Lower documents win ties."""
    kth_scores = scores[queries, -1]
    return (new_scores > kth_scores) | (new_scores == kth_scores) & (
        new_docs < documents[queries, -1]
    )


def _merge_into_top_k(
    scores: np.ndarray,
    documents: np.ndarray,
    queries: np.ndarray,
    new_scores: np.ndarray,
    new_docs: np.ndarray,
) -> None:
    """Merge scored documents into each query's top-k results, in place."""
    qualifies = _qualifies_for_top_k(scores, documents, queries, new_scores, new_docs)
    k = scores.shape[1]
    updated_queries = np.unique(queries[qualifies])
    query_ids = np.append(updated_queries.repeat(k), queries[qualifies])
    new_scores = np.append(scores[updated_queries], new_scores[qualifies])
    new_docs = np.append(documents[updated_queries], new_docs[qualifies])
    order = np.lexsort((new_docs, -new_scores, query_ids))
    top_k = order[
        np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(k)
    ]
    scores[updated_queries], documents[updated_queries] = (
        new_scores[top_k],
        new_docs[top_k],
    )
