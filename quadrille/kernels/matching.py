"""Local spatial join of the rows that Spark has grouped into one grid cell."""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadrille.kernels import wkb
from quadrille.kernels.boxes import BoxIndex, IndexPairs, expand_boxes
from quadrille.kernels.ragged import batch_slices, expand_ranges, counts_to_offsets
from quadrille.kernels.shapes import Outlines
from quadrille.kernels.topology import (
    CONVERSE,
    DISJOINT,
    RELATIONS,
    Pairs,
    relate,
    min_distance,
)

_ROWS_PER_BATCH = 10_000
_BYTES_PER_ROW = 4096
_PACKED = -1


class JoinCondition(NamedTuple):
    """Pairs match if they satisfy one of ``relations`` and their distance is at most ``reach``."""

    relations: tuple[str, ...]
    reach: float = 0.0


class Side:
    """One side of a join, with WKB geometries deduplicated so that each is tested once.

    Decoded outlines use far more memory than WKB, so a large side is decoded on demand, one chunk
    of nearby geometries at a time.
    """

    def __init__(self, rows: pa.Table, columns: list[str]):
        encoded = rows["geometry"].dictionary_encode("encode").combine_chunks()
        self.shapes = encoded.dictionary
        shape_idx = encoded.indices.to_numpy()
        self.rows = shape_idx.argsort(kind="stable")
        self.offsets = counts_to_offsets(np.bincount(shape_idx))
        self.columns = [rows[name].combine_chunks() for name in columns]
        self.sizes = wkb.sizes(self.shapes)
        self._outlines, self._places = None, np.full(len(self.shapes), _PACKED)
        if self.sizes.sum() <= wkb.PIECE_BYTES:
            self._unpack(np.arange(len(self.shapes)))
        self.boxes = self._outlines.boxes if self._outlines else wkb.boxes(self.shapes)
        self.searchable = BoxIndex(self.boxes)
        self._ranks = np.zeros(len(self.shapes), np.int64)
        self._ranks[self.searchable.order] = np.arange(len(self.searchable.order))
        self.starts_here = np.ones((2, len(self.shapes)), bool)
        if "_starts_x" in rows.column_names:
            first_rows = self.rows[self.offsets[:-1]]
            self.starts_here[:] = [
                rows[f"_starts_{axis}"].to_numpy()[first_rows] for axis in "xy"
            ]

    def near(self, other: "Side", max_distance: float) -> IndexPairs:
        """Yield (self, other) indices of boxes within ``max_distance``, batched by locality."""
        order = self.searchable.order
        for k, other_idx in other.searchable.search(
            expand_boxes(self.boxes.take(order, axis=1), max_distance)
        ):
            yield order[k], other_idx

    def unpacked(
        self, shape_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Outlines, np.ndarray]]:
        """Decode in chunks, yielding (k, outlines, indices of ``shape_idx[k]`` in outlines)."""
        ranks, inverse = np.unique(self._ranks[shape_idx], return_inverse=True)
        unique_idx = self.searchable.order[ranks]
        for chunk in batch_slices(self.sizes[unique_idx], wkb.PIECE_BYTES):
            if (self._places[unique_idx[chunk]] == _PACKED).any():
                self._unpack(unique_idx[chunk])
            k = np.flatnonzero((chunk.start <= inverse) & (inverse < chunk.stop))
            yield k, self._outlines, self._places[shape_idx[k]]

    def values(self, rows: np.ndarray) -> list[pa.Array]:
        """Return the pass-through columns for the given row indices."""
        return [column.take(rows) for column in self.columns]

    def rows_of(
        self, shape_idx: np.ndarray, row_weights: np.ndarray | int = 1
    ) -> IndexPairs:
        """Yield (k, row) for each row with geometry ``shape_idx[k]``, batched by total weight."""
        starts = self.offsets[shape_idx]
        row_counts = self.offsets[shape_idx + 1] - starts
        for batch in batch_slices(row_counts * row_weights, _ROWS_PER_BATCH):
            k, positions = expand_ranges(starts[batch], row_counts[batch])
            yield batch.start + k, self.rows[positions]

    def _unpack(self, shape_idx: np.ndarray) -> None:
        self._outlines = Outlines(wkb.decode(self.shapes.take(shape_idx)))
        self._places[:] = _PACKED
        self._places[shape_idx] = np.arange(len(shape_idx))


class Matcher(NamedTuple):
    """Joins two sides and emits the matches as record batches with the given ``schema``."""

    condition: JoinCondition
    counting: bool
    left_columns: list[str]
    right_columns: list[str]
    schema: pa.Schema
    one_layer: bool = False

    def side(self, rows: pa.Table, is_left: bool) -> Side:
        return Side(rows, self.left_columns if is_left else self.right_columns)

    def match_cell(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Join the rows of one cell, where the ``_left`` column identifies each row's side."""
        is_left = rows["_left"].to_numpy()
        if self.one_layer:
            side = self.side(rows, is_left=False)
            yield from self.match(side, side)
        elif is_left.any() and not is_left.all():
            left = self.side(rows.filter(is_left), is_left=True)
            yield from self.match(left, self.side(rows.filter(~is_left), is_left=False))

    def match(self, left: Side, right: Side) -> Iterator[pa.RecordBatch]:
        """Yield row pairs with their relation and distance, or right rows with a match count."""
        for columns in (self._counts if self.counting else self._pairs)(left, right):
            yield pa.record_batch(columns, schema=self.schema)

    def _pairs(self, left: Side, right: Side) -> Iterator[list]:
        for i, j, relation, distance in self._matching_shapes(left, right):
            # Pass-through columns may include geometries, so use smaller batches for large ones.
            row_weights = 1 + (left.sizes[i] + right.sizes[j]) // _BYTES_PER_ROW
            for k, left_rows in left.rows_of(i):
                for m, right_rows in right.rows_of(j[k], row_weights[k]):
                    match_columns = (
                        pa.array(RELATIONS).take(relation[k[m]]),
                        distance[k[m]],
                    )
                    yield [
                        *left.values(left_rows[m]),
                        *right.values(right_rows),
                        *match_columns,
                    ]

    def _counts(self, left: Side, right: Side) -> Iterator[list]:
        row_counts = np.diff(left.offsets)
        match_counts = np.zeros(len(right.shapes), np.int64)
        for i, j, _, _ in self._matching_shapes(left, right):
            np.add.at(match_counts, j, row_counts[i])
        matched = np.flatnonzero(match_counts)
        for k, rows in right.rows_of(matched):
            yield [*right.values(rows), match_counts[matched[k]]]

    def _matching_shapes(
        self, left: Side, right: Side
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for i, j, pairs in _unpacked_candidates(left, right, self.condition.reach):
            yield _filter_candidates(
                self.condition, i, j, pairs, relate(pairs), mirrored=left is right
            )


class BatchMatcher(NamedTuple):
    """Counts matches for multiple joins in a cell that contains all of their layers."""

    conditions: dict[tuple[int, int], dict[int, JoinCondition]]
    """Maps each (left, right) pair of ``_layer`` values to its join conditions by join ID."""

    right_columns: list[str]
    schema: pa.Schema

    def match_cell(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield record batches containing the join ID, right-side columns and match count."""
        layer_ids = rows["_layer"].to_numpy()
        present_layers = set(np.unique(layer_ids))
        get_side = cache(
            lambda k: Side(rows.filter(layer_ids == k), self.right_columns)
        )
        for (left, right), conditions in self.conditions.items():
            if {left, right} <= present_layers:
                for columns in self._counts(
                    get_side(left), get_side(right), conditions
                ):
                    yield pa.record_batch(columns, schema=self.schema)

    def _counts(
        self, left: Side, right: Side, conditions: dict[int, JoinCondition]
    ) -> Iterator[list]:
        """Count matches for all conditions, computing each pair's spatial relation only once."""
        row_counts = np.diff(left.offsets)
        max_distance = max(c.reach for c in conditions.values())
        counts_by_join = {
            join_id: np.zeros(len(right.shapes), np.int64) for join_id in conditions
        }
        for i, j, pairs in _unpacked_candidates(left, right, max_distance):
            relation = relate(pairs)
            for join_id, condition in conditions.items():
                left_idx, right_idx, _, _ = _filter_candidates(
                    condition, i, j, pairs, relation, mirrored=left is right
                )
                np.add.at(counts_by_join[join_id], right_idx, row_counts[left_idx])
        for join_id, match_counts in counts_by_join.items():
            matched = np.flatnonzero(match_counts)
            for k, rows in right.rows_of(matched):
                yield [
                    np.full(len(k), join_id, np.int32),
                    *right.values(rows),
                    match_counts[matched[k]],
                ]


def _filter_candidates(
    condition: JoinCondition,
    i: np.ndarray,
    j: np.ndarray,
    pairs: Pairs,
    relation: np.ndarray,
    mirrored: bool,
) -> tuple[np.ndarray, ...]:
    """Return the candidates (i, j) that satisfy ``condition``, with their relation and distance."""
    relation_mask = np.isin(RELATIONS, condition.relations)
    distance = np.zeros(len(i))
    if relation_mask[DISJOINT]:
        is_disjoint = relation == DISJOINT
        distance[is_disjoint] = min_distance(pairs.take(is_disjoint), condition.reach)
    if mirrored:
        i, j, relation, distance = _add_mirrored_pairs(i, j, relation, distance)
    k = np.flatnonzero(relation_mask[relation] & (distance <= condition.reach))
    return i[k], j[k], relation[k], distance[k]


def _unpacked_candidates(
    left: Side, right: Side, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, Pairs]]:
    """Yield candidate pairs with their outlines, decoding one chunk per side at a time."""
    for i, j in _find_candidates(left, right, max_distance):
        for k, left_outlines, left_idx in left.unpacked(i):
            for m, right_outlines, right_idx in right.unpacked(j[k]):
                yield i[k[m]], j[k[m]], Pairs(
                    left_outlines, right_outlines, left_idx[m], right_idx
                )


def _find_candidates(left: Side, right: Side, max_distance: float) -> IndexPairs:
    """Yield pairs of nearby boxes, deduplicated across cells by the reference point method.

    Two boxes may share many cells, so a pair is kept only in the cell containing the lower-left
    corner of their intersection: the only shared cell where, on each axis, one of the boxes starts.
    """
    if len(left.shapes) <= len(right.shapes):
        candidates = left.near(right, max_distance)
    else:
        candidates = (hit[::-1] for hit in right.near(left, max_distance))
    for i, j in candidates:
        keep_mask = (
            left.starts_here.take(i, axis=1) | right.starts_here.take(j, axis=1)
        ).all(axis=0)
        if left is right:
            keep_mask &= i <= j
        yield i[keep_mask], j[keep_mask]


def _add_mirrored_pairs(
    i: np.ndarray, j: np.ndarray, relation: np.ndarray, distance: np.ndarray
) -> list[np.ndarray]:
    forward = (i, j, relation, distance)
    backward = (j, i, CONVERSE[relation], distance)
    return [
        np.append(column, mirrored[i != j])
        for column, mirrored in zip(forward, backward)
    ]
