"""Spatial indexes for finding intersecting bounding boxes without comparing all pairs.

Boxes are arrays of shape (4, n) whose rows are xmin, ymin, xmax and ymax. Bounds are inclusive, so
boxes that only touch still intersect; a box of NaNs intersects nothing.
"""

from collections.abc import Iterator

import numpy as np

from quadrille.kernels.ragged import expand_ranges, counts_to_offsets

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 1 << 15

IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]


def boxes_from_corners(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the boxes with opposite corners ``a`` and ``b``."""
    lower = np.minimum(a.real, b.real), np.minimum(a.imag, b.imag)
    return np.stack([*lower, np.maximum(a.real, b.real), np.maximum(a.imag, b.imag)])


def expand_boxes(boxes: np.ndarray, margin: np.ndarray | float) -> np.ndarray:
    """Return the boxes expanded by ``margin`` on every side."""
    return np.concatenate([boxes[:2] - margin, boxes[2:] + margin])


def merged(boxes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the bounding box of each contiguous group of boxes, delimited by ``starts``."""
    lower = np.minimum.reduceat(boxes[:2], starts, axis=1)
    return np.concatenate([lower, np.maximum.reduceat(boxes[2:], starts, axis=1)])


class GroupedBoxIndex:
    """A bounding volume hierarchy per group of boxes, such as the segments of each geometry.

    Consecutive boxes in a group are merged bottom-up into parent nodes, so a search can prune
    whole subtrees. This is effective because consecutive segments are spatially adjacent.
    """

    def __init__(self, boxes: np.ndarray, offsets: np.ndarray):
        self._leaves = boxes.shape[1]
        self._top_first = offsets[:-1].copy()
        self._top_count = np.diff(offsets)
        levels = [boxes]
        child_starts = [offsets[:0]]
        child_counts = [offsets[:0]]
        level_start, level_end = 0, self._leaves
        while len(overfull := np.flatnonzero(self._top_count > _FAN_OUT)):
            starts = self._top_first[overfull]
            counts = self._top_count[overfull]
            parent_counts = -(-counts // _FAN_OUT)
            group, rank = expand_ranges(0, parent_counts)
            child_starts.append(starts[group] + rank * _FAN_OUT)
            child_counts.append(np.minimum(counts[group] - rank * _FAN_OUT, _FAN_OUT))
            child_boxes = levels[-1].take(
                expand_ranges(starts - level_start, counts)[1], axis=1
            )
            levels.append(merged(child_boxes, counts_to_offsets(child_counts[-1])[:-1]))
            self._top_first[overfull], self._top_count[overfull] = (
                level_end + counts_to_offsets(parent_counts)[:-1],
                parent_counts,
            )
            level_start = level_end
            level_end = level_end + len(group)
        self._boxes = np.concatenate(levels, axis=1)
        self._first = np.concatenate(child_starts)
        self._count = np.concatenate(child_counts)

    def search(self, groups: np.ndarray, windows: np.ndarray) -> IndexPairs:
        """Yield bounded batches of (k, box) for boxes in ``groups[k]`` that intersect window k."""
        xmin, ymin, xmax, ymax = self._boxes
        west, south, east, north = np.ascontiguousarray(windows)
        stack = [
            (np.arange(len(groups)), self._top_first[groups], self._top_count[groups])
        ]
        matches = []
        while stack:
            batch = stack.pop()
            if len(batch[0]) > _QUERY_BATCH_SIZE:
                stack.append(tuple(column[_QUERY_BATCH_SIZE:] for column in batch))
            query, starts, counts = (column[:_QUERY_BATCH_SIZE] for column in batch)
            range_idx, node = expand_ranges(starts, counts)
            query = query[range_idx]
            hit = np.flatnonzero(
                (ymin[node] <= north[query]) & (ymax[node] >= south[query])
            )
            query, node = query[hit], node[hit]
            hit = (xmin[node] <= east[query]) & (xmax[node] >= west[query])
            leaf_hits = np.flatnonzero(hit & (node < self._leaves))
            matches.append((query[leaf_hits], node[leaf_hits]))
            if len(internal_hits := np.flatnonzero(hit & (node >= self._leaves))):
                parents = node[internal_hits] - self._leaves
                stack.append(
                    (query[internal_hits], self._first[parents], self._count[parents])
                )
            if not stack or sum(len(hits) for hits, _ in matches) >= _QUERY_BATCH_SIZE:
                yield tuple(np.concatenate(column) for column in zip(*matches))
                matches = []


class BoxIndex:
    """A spatial index over unsorted boxes. ``order`` lists the non-NaN boxes in Z-order."""

    def __init__(self, boxes: np.ndarray):
        valid_idx = np.flatnonzero(~np.isnan(boxes[0]))
        self.order = valid_idx[_z_order(boxes[:, valid_idx])]
        self._group = GroupedBoxIndex(
            boxes.take(self.order, axis=1), np.array([0, len(valid_idx)])
        )

    def search(self, windows: np.ndarray) -> IndexPairs:
        """Yield the (window, box) indices of all intersecting pairs in bounded batches."""
        for window, box in self._group.search(
            np.zeros(windows.shape[1], np.int64), windows
        ):
            yield window, self.order[box]


def _z_order(boxes: np.ndarray) -> np.ndarray:
    """Return indices that sort boxes in Z-order, which approximately preserves spatial locality."""
    x_rank, y_rank = (boxes[:2] + boxes[2:]).argsort(axis=1).argsort(axis=1)
    morton_code = np.zeros(len(y_rank), np.int64)
    for bit in range(len(y_rank).bit_length()):
        morton_code |= (x_rank & 1 << bit) << bit | (y_rank & 1 << bit) << bit + 1
    return morton_code.argsort()
