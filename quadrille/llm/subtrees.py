"""Builds the part of a probabilistic suffix tree that covers one sorted range of *steps*.

A step is a token together with its preceding context. Steps are the columns of a matrix whose rows
hold the context (most recent token first), then the token itself, then any payload. Sorted in that
order, the steps of any context are contiguous. After range partitioning, each context therefore
falls within a single range, except for the few that are a prefix of a range *boundary*. Those are
*shared*: their global counts must be supplied, and whether to keep them is decided later, using the
statistics of all ranges.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import find_group_indices, lookup_indices

NOTHING, UNKNOWN, FIRST_WORD = range(3)
"""Token ids for start-of-text padding, out-of-vocabulary words, and the most frequent word."""

DISCOUNT = 0.8
ROOT_PSEUDOCOUNT = 0.1

_ID_BITS = 38
# Multiples of this sum exactly in all but very long texts, so identical texts get identical scores.
_QUANTIZATION_STEP = 2.0**-36


class RootCounts(NamedTuple):
    """Unigram counts. Ids are assigned by descending count, so counts are run-length encoded."""

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[find_group_indices(ids, self.first_ids)]

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ROOT_PSEUDOCOUNT) / (
            self.tokens + ROOT_PSEUDOCOUNT * (self.types + 1)
        )


class RangeBoundaries:
    """Sorted steps, each the inclusive upper bound of its range."""

    def __init__(self, steps: np.ndarray, depth: int):
        self.steps = steps
        self.depth = depth
        self.keys = []
        # For each prefix length and boundary, the index of the first boundary with that prefix.
        prefix_starts = [np.zeros(steps.shape[1], np.int64)]
        for row in steps:
            self.keys.append(_pack_keys(prefix_starts[-1], row))
            prefix_starts.append(np.searchsorted(self.keys[-1], self.keys[-1]))
        self.names = (
            np.array(prefix_starts[1:]) * depth + np.arange(len(steps))[:, None]
        )

    def __len__(self) -> int:
        return self.steps.shape[1]

    def range_of(self, steps: list[np.ndarray]) -> np.ndarray:
        """Return each step's range id, which is the number of boundaries that sort before it."""
        range_ids = np.zeros(len(steps[0]), np.int64)
        tied = np.arange(len(steps[0]))
        for row, keys in zip(steps, self.keys):
            step_keys = _pack_keys(range_ids[tied], row[tied])
            range_ids[tied] = positions = np.searchsorted(keys, step_keys)
            tied = tied[np.append(keys, -1)[positions] == step_keys]
        return range_ids

    def span(self, context_id: int) -> int:
        """Return the number of ranges that share a context."""
        first, row = divmod(context_id, self.depth)
        return (
            int(np.searchsorted(self.keys[row], self.keys[row][first], "right"))
            - first
            + 1
        )

    def shared_by(self, range_id: int) -> dict[tuple[int, ...], tuple[int, ...]]:
        """Return the tokens of a range's shared contexts, keyed by their id path from the root."""
        return {
            tuple(self.names[:length, i].tolist()): tuple(
                self.steps[:length, i].tolist()
            )
            for i in range(max(range_id - 1, 0), min(range_id + 1, len(self)))
            for length in range(1, self.depth + 1)
            if self.steps[length - 1, i] != NOTHING
        }


class SharedContext(NamedTuple):
    """Global counts for a shared context and for the tokens that follow it in this range."""

    lineage: tuple[int, ...]
    latest_first: tuple[int, ...]
    total: int
    types: int
    tokens: np.ndarray
    counts: np.ndarray


class Level(NamedTuple):
    """The contexts at one depth that are frequent enough to be tested for divergence."""

    steps: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray
    """For each step in such a context: that context and its log10 probability contribution."""

    parents: np.ndarray
    totals: np.ndarray
    gains: np.ndarray
    """For each context: its log-likelihood gain over its parent on this range's occurrences."""

    shared: dict[tuple[int, ...], int]
    """The indices of the shared contexts, keyed by lineage."""


def count_shared_contexts(
    steps: np.ndarray, is_train: np.ndarray, boundaries: RangeBoundaries, range_id: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, next tokens and next-token counts of each shared context in a range."""
    indices_by_lineage = {(): np.arange(steps.shape[1])}
    for lineage, context in boundaries.shared_by(range_id).items():
        parent_idx = indices_by_lineage[lineage[:-1]]
        idx = indices_by_lineage[lineage] = parent_idx[
            steps[len(context) - 1, parent_idx] == context[-1]
        ]
        tokens, codes = _factorize(steps[boundaries.depth, idx])
        yield lineage[-1], tokens, np.bincount(codes, is_train[idx]).astype(np.int64)


def grow_levels(
    contexts: np.ndarray,
    tokens: np.ndarray,
    is_train: np.ndarray,
    root: RootCounts,
    shared: list[SharedContext],
    min_count: int,
) -> Iterator[Level]:
    """Yield the tree levels below the root for one range. Only training steps are counted."""
    steps, parents, shared_index = (
        np.arange(len(tokens)),
        np.zeros(len(tokens), np.int32),
        {(): 0},
    )
    ids, prev_ngram_idx = _factorize(tokens)
    probs, held_out = (
        root.chance((root.count(ids) - excluded).clip(0)) for excluded in (0, 1)
    )
    for depth, row in enumerate(contexts, 1):
        keys, context_idx = _factorize(_pack_keys(parents, row[steps]))
        totals = np.bincount(context_idx, is_train[steps]) * (
            keys % (1 << _ID_BITS) != NOTHING
        )
        level_shared = [
            s for s in shared if len(s.lineage) == depth and s.total >= min_count
        ]
        shared_keys = [
            shared_index[s.lineage[:-1]] << _ID_BITS | s.latest_first[-1]
            for s in level_shared
        ]
        shared_pos = np.array([np.argmax(keys == key) for key in shared_keys], np.int64)
        totals[shared_pos] = [s.total for s in level_shared]

        is_frequent = totals >= min_count
        remap, active = np.cumsum(is_frequent, dtype=np.int32) - 1, np.flatnonzero(
            is_frequent[context_idx]
        )
        steps = steps[active]
        context_idx = remap[context_idx[active]]
        totals = totals[is_frequent]
        ngram_keys, ngram_idx = _factorize(_pack_keys(context_idx, tokens[steps]))
        ngram_ctx = ngram_keys >> _ID_BITS
        local_counts = np.bincount(ngram_idx, is_train[steps])
        counts = local_counts.copy()
        types = np.bincount(ngram_ctx, local_counts > 0)
        for pos, ctx in zip(remap[shared_pos], level_shared):
            successors = np.flatnonzero(ngram_ctx == pos)
            token_idx = lookup_indices(
                ctx.tokens, ngram_keys[successors] % (1 << _ID_BITS)
            )
            counts[successors], types[pos] = ctx.counts[token_idx], ctx.types

        backoff_idx = np.empty(len(ngram_keys), np.int32)
        backoff_idx[ngram_idx] = prev_ngram_idx[active]
        parent_probs = probs[backoff_idx], held_out[backoff_idx]
        probs, held_out = _smoothed_probabilities(
            counts, totals[ngram_ctx], types[ngram_ctx], parent_probs
        )
        weights = (
            np.rint(np.log10(probs / parent_probs[0]) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        gains = np.bincount(
            ngram_ctx, local_counts * np.log(held_out / parent_probs[1])
        )
        shared_index = {
            ctx.lineage: int(pos) for pos, ctx in zip(remap[shared_pos], level_shared)
        }
        yield Level(
            steps,
            context_idx,
            weights[ngram_idx],
            keys[is_frequent] >> _ID_BITS,
            totals,
            gains,
            shared_index,
        )
        parents, prev_ngram_idx = context_idx, ngram_idx


def find_locally_kept_contexts(
    levels: list[Level], min_divergence: float
) -> list[np.ndarray]:
    """Return per-level masks of the contexts that diverge within the range, and their ancestors."""
    keep_masks, required_parents = [], []
    for level in reversed(levels):
        keep = level.gains >= min_divergence * level.totals
        keep[list(level.shared.values())] = False
        keep[required_parents] = True
        keep_masks.insert(0, keep)
        required_parents = level.parents[keep]
    return keep_masks


def _smoothed_probabilities(
    count: np.ndarray,
    total: np.ndarray,
    types: np.ndarray,
    parent_probs: tuple[np.ndarray, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(token | context), interpolated with the parent context by absolute discounting.

    The second result is the leave-one-out estimate, with one occurrence removed from all counts.
    """
    return tuple(
        ((count - excluded - DISCOUNT).clip(0) + DISCOUNT * num_types * backoff)
        / (total - excluded)
        for excluded, num_types, backoff in zip(
            (0, 1), (types, types - (count == 1)), parent_probs
        )
    )


def _pack_keys(prefix_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    return prefix_ids.astype(np.int64) << _ID_BITS | token_ids


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in arbitrary order, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
