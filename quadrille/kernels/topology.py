"""Exact topological relations and distances for the candidate pairs of a spatial join.

Intersection points are never computed. Every predicate is a comparison of stored coordinates or
an exact orientation test on three stored vertices, so touching points and collinear overlaps are
detected without a tolerance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quadrille.kernels.boxes import GroupedBoxIndex, expand_boxes, boxes_from_corners
from quadrille.kernels.exact import segment_distance, turn
from quadrille.kernels.ragged import expand_ranges, flags, counts_to_offsets
from quadrille.kernels.shapes import Outlines

# Exactly one of these relations holds for any pair of shapes.
RELATIONS = (
    "disjoint",
    "touches",
    "equals",
    "contains",
    "within",
    "crosses",
    "overlaps",
)
DISJOINT, TOUCHES, EQUALS, CONTAINS, WITHIN, CROSSES, OVERLAPS = range(len(RELATIONS))
# Maps each relation to the one that holds when the left and right shapes are swapped.
CONVERSE = np.array([DISJOINT, TOUCHES, EQUALS, WITHIN, CONTAINS, CROSSES, OVERLAPS])

# Pads a search radius by a margin well above any floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-6


class Pairs(NamedTuple):
    """Pair k is shape ``i[k]`` of ``left`` with shape ``j[k]`` of ``right``; neither is empty."""

    left: Outlines
    right: Outlines
    i: np.ndarray
    j: np.ndarray

    def take(self, selection: np.ndarray) -> "Pairs":
        return Pairs(self.left, self.right, self.i[selection], self.j[selection])

    def swapped(self) -> "Pairs":
        return Pairs(self.right, self.left, self.j, self.i)


class _Contacts(NamedTuple):
    """Intersections of left segment ``s`` and right segment ``t``, spanning ``low`` to ``high``."""

    pair: np.ndarray
    s: np.ndarray
    t: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selection: np.ndarray) -> "_Contacts":
        return _Contacts(*(column[selection] for column in self))

    def swapped(self) -> "_Contacts":
        return self._replace(s=self.t, t=self.s)


def relate(pairs: Pairs) -> np.ndarray:
    """Return the relation of each left shape to its right shape, as an index into RELATIONS."""
    left_is_area = pairs.left.dimension[pairs.i] == 2
    right_is_area = pairs.right.dimension[pairs.j] == 2
    different = ~_are_identical(pairs)
    relation = np.full(len(pairs.i), EQUALS, np.int8)
    if (mask := different & ~left_is_area & ~right_is_area).any():
        relation[mask] = _relate_paths(pairs.take(mask))
    if (mask := different & ~left_is_area & right_is_area).any():
        relation[mask] = _relate_path_to_area(pairs.take(mask), enclosed=WITHIN)
    if (mask := different & left_is_area & ~right_is_area).any():
        relation[mask] = _relate_path_to_area(
            pairs.take(mask).swapped(), enclosed=CONTAINS
        )
    if (mask := different & left_is_area & right_is_area).any():
        relation[mask] = _relate_areas(pairs.take(mask))
    return relation


def min_distance(pairs: Pairs, limit: np.ndarray | float) -> np.ndarray:
    """Return the minimum distance between disjoint shapes that are at most ``limit`` apart.

    Pairs farther apart get an unspecified value above ``limit``. The threshold test is exact.
    """
    left, right = pairs.left, pairs.right
    radius = np.full(len(pairs.i), limit, float)
    distance = np.full(len(pairs.i), np.inf)
    for pair, s, t in _nearby_segments(pairs, radius):
        a = left.start[s]
        b = left.end[s]
        c = right.start[t]
        d = right.end[t]
        for points in ((a, c, d), (b, c, d), (c, a, b), (d, a, b)):
            np.minimum.at(distance, pair, segment_distance(*points, radius[pair]))
    return np.maximum(distance, np.finfo(float).smallest_subnormal)


def distance_upper_bound(pairs: Pairs) -> np.ndarray:
    """Return an upper bound on each pair's distance using alternating nearest-vertex searches."""
    current = pairs.left.start[pairs.left.offsets[pairs.i]]
    for _, other, _, shape in (pairs, pairs.swapped(), pairs):
        counts = other.offsets[shape + 1] - other.offsets[shape]
        pair, segment = expand_ranges(other.offsets[shape], counts)
        distances = np.abs(other.start[segment] - current[pair])
        bound = np.minimum.reduceat(distances, counts_to_offsets(counts)[:-1])
        nearest = distances == bound[pair]
        current[pair[nearest]] = other.start[segment[nearest]]
    return bound * _TOLERANCE_FACTOR


def _are_identical(pairs: Pairs) -> np.ndarray:
    """Check whether both shapes have identical segments, as happens once per row in a self-join."""
    left, right, i, j = pairs
    count = left.offsets[i + 1] - left.offsets[i]
    identical = count == right.offsets[j + 1] - right.offsets[j]
    identical &= (left.dimension[i] == right.dimension[j]) & (
        left.boxes[0, i] == right.boxes[0, j]
    )
    pair, segment_idx = expand_ranges(0, count * identical)
    s = left.offsets[i[pair]] + segment_idx
    t = right.offsets[j[pair]] + segment_idx
    identical[
        pair[(left.start[s] != right.start[t]) | (left.end[s] != right.end[t])]
    ] = False
    return identical


def _nearby_segments(
    pairs: Pairs, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (pair, left segment, right segment) where the bounding boxes are within ``radius``."""
    left, right, i, j = pairs
    for pair, s in left.segments.search(
        i, expand_boxes(right.boxes.take(j, axis=1), radius)
    ):
        windows = boxes_from_corners(left.start[s], left.end[s])
        if radius.any():
            # A gap to the right shape along one axis reduces the search distance along the other.
            right_boxes = right.boxes.take(j[pair], axis=1)
            gaps = np.maximum(
                right_boxes[:2] - windows[2:], windows[:2] - right_boxes[2:]
            ).clip(0)
            squared_margin = (radius[pair] * _TOLERANCE_FACTOR) ** 2 - gaps[::-1] ** 2
            windows = expand_boxes(windows, np.sqrt(squared_margin.clip(0)))
        for k, t in right.segments.search(j[pair], windows):
            yield pair[k], s[k], t


def _find_contacts(pairs: Pairs) -> tuple[_Contacts, np.ndarray]:
    """Return the intersections at stored vertices and a mask of the pairs that cross elsewhere."""
    left, right = pairs.left, pairs.right
    batches = []
    for pair, s, t in _nearby_segments(pairs, np.zeros(len(pairs.i))):
        a = left.start[s]
        b = left.end[s]
        c = right.start[t]
        d = right.end[t]
        sides = np.stack([turn(c, d, a), turn(c, d, b), turn(a, b, c), turn(a, b, d)])
        hits = np.flatnonzero((sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0))
        a = a[hits]
        b = b[hits]
        c = c[hits]
        d = d[hits]
        on_other = sides.take(hits, axis=1) == 0
        vertex = np.select(list(on_other), [a, b, c, d], np.nan)
        collinear = on_other.all(axis=0)
        low = np.where(
            collinear, np.maximum(np.minimum(a, b), np.minimum(c, d)), vertex
        )
        high = np.where(
            collinear, np.minimum(np.maximum(a, b), np.maximum(c, d)), vertex
        )
        batches.append((pair[hits], s[hits], t[hits], low, high))
    contacts = _Contacts(*(np.concatenate(column) for column in zip(*batches)))
    _node_crossings(pairs, contacts)
    is_crossing = np.isnan(contacts.low)
    return contacts.take(~is_crossing), flags(len(pairs.i), contacts.pair[is_crossing])


def _node_crossings(pairs: Pairs, contacts: _Contacts) -> None:
    """Set, in place, the position of each segment crossing that lies on a third segment's vertex.

    Such a crossing is inconclusive on its own: a line may end there, or a second ring may touch.
    """
    left = pairs.left
    right = pairs.right
    count = len(pairs.i)
    unnoded = np.isnan(contacts.low)
    noded = contacts.take(
        ~unnoded & flags(count, contacts.pair[unnoded])[contacts.pair]
    )
    vertices = np.column_stack([noded.low, noded.high])[noded.pair.argsort()].ravel()
    offsets = 2 * counts_to_offsets(np.bincount(noded.pair, minlength=count))
    spatial_index = GroupedBoxIndex(boxes_from_corners(vertices, vertices), offsets)
    crossing = np.flatnonzero(unnoded)
    s, t = contacts.s[crossing], contacts.t[crossing]
    a = left.start[s]
    b = left.end[s]
    c = right.start[t]
    d = right.end[t]
    for k, vertex_idx in spatial_index.search(
        contacts.pair[crossing], boxes_from_corners(a, b)
    ):
        vertex = vertices[vertex_idx]
        hit = (turn(a[k], b[k], vertex) == 0) & (turn(c[k], d[k], vertex) == 0)
        contacts.low[crossing[k[hit]]] = contacts.high[crossing[k[hit]]] = vertex[hit]


def _relate_paths(pairs: Pairs) -> np.ndarray:
    """Compute relations for pairs in which both shapes are points or lines."""
    left, right, i, j = pairs
    contacts, has_crossing = _find_contacts(pairs)
    on_boundary = _is_boundary_point(left, i[contacts.pair], contacts.low)
    on_boundary |= _is_boundary_point(right, j[contacts.pair], contacts.low)
    has_overlap = flags(len(i), contacts.pair[contacts.low != contacts.high])
    interiors_intersect = (
        has_crossing | has_overlap | flags(len(i), contacts.pair[~on_boundary])
    )
    candidates = contacts.take(interiors_intersect[contacts.pair])
    within = _is_left_covered(pairs, candidates)
    contains = _is_left_covered(pairs.swapped(), candidates.swapped())
    both_lines = (left.dimension[i] == 1) & (right.dimension[j] == 1)
    return _select_first_match(
        (~has_crossing & ~flags(len(i), contacts.pair), DISJOINT),
        (~interiors_intersect, TOUCHES),
        (both_lines & ~has_overlap, CROSSES),
        (within & contains, EQUALS),
        (contains, CONTAINS),
        (within, WITHIN),
        (left.dimension[i] != right.dimension[j], CROSSES),
        otherwise=OVERLAPS,
    )


def _is_boundary_point(
    outlines: Outlines, shape: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Check whether the position matches an odd number of the shape's endpoints (mod-2 rule)."""
    endpoint_counts = np.zeros(len(shape), np.int64)
    for k, _ in outlines.tips.search(shape, boxes_from_corners(position, position)):
        np.add.at(endpoint_counts, k, 1)
    return endpoint_counts % 2 == 1


def _is_left_covered(pairs: Pairs, contacts: _Contacts) -> np.ndarray:
    """Check whether the contacts fully cover every segment of the left shape."""
    left = pairs.left
    pair = np.tile(contacts.pair, 2)
    segment = np.tile(contacts.s, 2)
    position = np.concatenate([contacts.low, contacts.high])
    # The sort is stable, so interval starts precede interval ends at the same position.
    order = np.lexsort((position.imag, position.real, segment, pair))
    depth = np.where(order < len(contacts.pair), 1, -1).cumsum()
    starts = order[np.roll(depth == 0, 1)]
    ends = order[depth == 0]
    a = left.start[segment[starts]]
    b = left.end[segment[starts]]
    is_covered = (position[starts] == np.minimum(a, b)) & (
        position[ends] == np.maximum(a, b)
    )
    covered_counts = np.bincount(pair[starts[is_covered]], minlength=len(pairs.i))
    return covered_counts == left.offsets[pairs.i + 1] - left.offsets[pairs.i]


def _relate_path_to_area(pairs: Pairs, enclosed: int) -> np.ndarray:
    """Compute relations of points and lines on the left to polygons on the right."""
    count = len(pairs.i)
    contacts, has_crossing = _find_contacts(pairs)
    pair, origin, target = _find_outgoing_segments(pairs, contacts, ~has_crossing)
    inside, _, on_ring = _locate(pairs.right, pairs.j[pair], origin, target)
    in_interior = has_crossing | flags(count, pair[inside & ~on_ring])
    in_exterior = (
        has_crossing
        | flags(count, pair[~inside & ~on_ring])
        | _left_exceeds_right_bbox(pairs)
    )
    return _select_first_match(
        (in_interior & in_exterior, CROSSES),
        (in_interior, enclosed),
        (flags(count, contacts.pair), TOUCHES),
        otherwise=DISJOINT,
    )


def _relate_areas(pairs: Pairs) -> np.ndarray:
    """Compute relations between polygons."""
    contacts, has_crossing = _find_contacts(pairs)
    both, left_only, right_only = (
        _classify_faces(pairs, contacts, ~has_crossing)
        | _classify_faces(pairs.swapped(), contacts.swapped(), ~has_crossing)[[0, 2, 1]]
        | has_crossing
    )
    return _select_first_match(
        (both & left_only & right_only, OVERLAPS),
        (both & left_only, CONTAINS),
        (both & right_only, WITHIN),
        (both, EQUALS),
        (flags(len(pairs.i), contacts.pair), TOUCHES),
        otherwise=DISJOINT,
    )


def _classify_faces(
    pairs: Pairs, contacts: _Contacts, unresolved: np.ndarray
) -> np.ndarray:
    """Flag whether the left rings border faces in both shapes, the left only and the right only."""
    pair, origin, target = _find_outgoing_segments(pairs, contacts, unresolved)
    *in_right, on_ring = _locate(pairs.right, pairs.j[pair], origin, target)
    # Which side of a ring is the interior only matters on the other shape's boundary.
    in_left = [np.ones(len(pair), bool), np.zeros(len(pair), bool)]
    left_location = _locate(
        pairs.left, pairs.i[pair[on_ring]], origin[on_ring], target[on_ring]
    )
    in_left[0][on_ring], in_left[1][on_ring], _ = left_location
    faces = np.zeros((3, len(pairs.i)), bool)
    faces[1] = _left_exceeds_right_bbox(pairs)
    for left, right in zip(in_left, in_right):
        for face, mask in zip(faces, (left & right, left & ~right, ~left & right)):
            face[pair[mask]] = True
    return faces


def _left_exceeds_right_bbox(pairs: Pairs) -> np.ndarray:
    """Check whether the left bounding box extends beyond the right one."""
    left = pairs.left.boxes.take(pairs.i, axis=1)
    right = pairs.right.boxes.take(pairs.j, axis=1)
    return ((left[:2] < right[:2]) | (left[2:] > right[2:])).any(axis=0)


def _find_outgoing_segments(
    pairs: Pairs, contacts: _Contacts, unresolved: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (pair, origin, target) for each left segment leaving a path start or a contact.

    Without a crossing, a path stays inside, outside or on the other shape between consecutive
    origins, so locating the outgoing segments is enough to classify the whole path.
    """
    left = pairs.left
    contacts = contacts.take(unresolved[contacts.pair])
    overlaps = contacts.take(contacts.low != contacts.high)
    batches = [(contacts.pair, contacts.s, contacts.low)]
    batches.append((overlaps.pair, overlaps.s, overlaps.high))
    unresolved_idx = np.flatnonzero(unresolved)
    windows = pairs.right.boxes.take(pairs.j[unresolved_idx], axis=1)
    for k, endpoint in left.tips.search(pairs.i[unresolved_idx], windows):
        segment = left.first_segment[endpoint[endpoint % 2 == 0] // 2]
        batches.append(
            (unresolved_idx[k[endpoint % 2 == 0]], segment, left.start[segment])
        )
    pair, segment, origin = (np.concatenate(column) for column in zip(*batches))
    is_outgoing = (origin != left.end[segment]) | (origin == left.start[segment])
    return pair[is_outgoing], origin[is_outgoing], left.end[segment[is_outgoing]]


def _locate(polygons: Outlines, shape, origin, target) -> tuple[np.ndarray, ...]:
    """Locate an infinitesimal step from ``origin`` towards ``target`` relative to a polygon.

    Returns whether the polygon lies to the left of the step, whether it lies to the right and
    whether the step lies on a ring. Uses ray casting in the +x direction from the step's left side.
    """
    crossings, overlaps = np.zeros((2, len(shape)), np.int64)
    direction = target - origin
    descending = (direction.imag < 0) | (direction.imag == 0) & (direction.real < 0)
    rays = np.stack(
        [origin.real, origin.imag, np.full(len(shape), np.inf), origin.imag]
    )
    for k, segment in polygons.segments.search(shape, rays):
        a, b, y = polygons.start[segment], polygons.end[segment], origin.imag[k]
        a_above, b_above = (
            (end.imag > y) | (end.imag == y) & descending[k] for end in (a, b)
        )
        side = turn(a, b, origin[k])
        collinear = np.flatnonzero(side == 0)
        side[collinear] = turn(a[collinear], b[collinear], target[k[collinear]])
        collinear = collinear[side[collinear] == 0]
        a, b, src, dst = (
            a[collinear],
            b[collinear],
            origin[k[collinear]],
            target[k[collinear]],
        )
        side[collinear] = np.where((b > a) == (dst > src), 1, -1)
        low, high = np.minimum(a, b), np.maximum(a, b)
        after_low = (low < src) | (low == src) & (dst >= src)
        before_high = (src < high) | (src == high) & (dst <= src)
        np.add.at(overlaps, k[collinear[after_low & before_high]], 1)
        np.add.at(crossings, k[(a_above != b_above) & ((side > 0) == b_above)], 1)
    return crossings % 2 == 1, (crossings + overlaps) % 2 == 1, overlaps > 0


def _select_first_match(*cases: tuple[np.ndarray, int], otherwise: int) -> np.ndarray:
    return np.select(*zip(*cases), otherwise)
