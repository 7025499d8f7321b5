"""Brute-force reference geometry operations using exact rational arithmetic."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

from tests.support.shapes import Shape

INTERIOR = "interior"
BOUNDARY = "boundary"
EXTERIOR = "exterior"
_EPSILON = Fraction(1, 10**40)


def _rational(vertex):
    return Fraction(vertex[0]), Fraction(vertex[1])


def _cross(a, b, c):
    (ax, ay), (bx, by), (cx, cy) = map(_rational, (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _interpolate(a, b, t):
    (ax, ay), (bx, by) = _rational(a), _rational(b)
    return ax + t * (bx - ax), ay + t * (by - ay)


def _on_segment(p, a, b):
    in_bbox = all(min(a[k], b[k]) <= p[k] <= max(a[k], b[k]) for k in (1, 0))
    return in_bbox and _cross(a, b, p) == 0


def locate(p, shape: Shape):
    candidates = [
        (a, b)
        for a, b in shape.segments
        if a[1] <= p[1] <= b[1] or b[1] <= p[1] <= a[1]
    ]
    if any(_on_segment(p, a, b) for a, b in candidates):
        endpoint_count = sum((path[0] == p) + (path[-1] == p) for path in shape.paths)
        return BOUNDARY if shape.dimension == 2 or endpoint_count % 2 else INTERIOR
    straddling = [(a, b) for a, b in candidates if (a[1] > p[1]) != (b[1] > p[1])]
    ray_crossings = sum((_cross(a, b, p) > 0) == (b[1] > a[1]) for a, b in straddling)
    return INTERIOR if shape.dimension == 2 and ray_crossings % 2 else EXTERIOR


def _sample_points(segments):
    """Yield (point, dimension) samples for every node, edge and face of the segment arrangement."""
    for a, b in segments:
        nodes = {a, b}
        for c, d in segments:
            nodes |= {endpoint for endpoint in (c, d) if _on_segment(endpoint, a, b)}
            cross_a = _cross(c, d, a)
            cross_b = _cross(c, d, b)
            if cross_a * cross_b < 0 and _cross(a, b, c) * _cross(a, b, d) < 0:
                nodes.add(_interpolate(a, b, cross_a / (cross_a - cross_b)))
        yield from ((node, 0) for node in nodes)
        for p, q in pairwise(sorted(map(_rational, nodes))):
            x, y = _interpolate(p, q, Fraction(1, 2))
            yield (x, y), 1
            for offset in (_EPSILON, -_EPSILON):
                yield (x + offset * (q[1] - p[1]), y - offset * (q[0] - p[0])), 2


def relation(a: Shape, b: Shape):
    (xmin, ymin, xmax, ymax), b_bounds = a.bounds, b.bounds
    if (
        xmin > b_bounds[2]
        or ymin > b_bounds[3]
        or xmax < b_bounds[0]
        or ymax < b_bounds[1]
    ):
        return "disjoint"
    locations = {
        (locate(p, a), locate(p, b), d)
        for p, d in set(_sample_points(a.segments + b.segments))
    }
    interior_dims = [d for loc_a, loc_b, d in locations if loc_a == loc_b == INTERIOR]
    a_outside_b = any(loc_a != EXTERIOR == loc_b for loc_a, loc_b, _ in locations)
    b_outside_a = any(loc_a == EXTERIOR != loc_b for loc_a, loc_b, _ in locations)
    if all(EXTERIOR in sample for sample in locations):
        return "disjoint"
    if not interior_dims:
        return "touches"
    if not a_outside_b or not b_outside_a:
        return "contains" if a_outside_b else "within" if b_outside_a else "equals"
    return "overlaps" if a.dimension == b.dimension == max(interior_dims) else "crosses"


def squared_distance(a: Shape, b: Shape) -> Fraction:
    """Return the squared distance between two disjoint shapes."""

    def squared_distance_to_segment(p, start, end):
        (px, py), (sx, sy), (ex, ey) = map(_rational, (p, start, end))
        length_sq = (ex - sx) ** 2 + (ey - sy) ** 2
        t = (
            ((px - sx) * (ex - sx) + (py - sy) * (ey - sy)) / length_sq
            if length_sq
            else 0
        )
        x, y = _interpolate(start, end, min(max(t, 0), 1))
        return (px - x) ** 2 + (py - y) ** 2

    pairs = [*product(a.vertices, b.segments), *product(b.vertices, a.segments)]
    return min(squared_distance_to_segment(p, *segment) for p, segment in pairs)


def ring_area(ring) -> Fraction:
    """Return the signed area of the ring, positive if it is counterclockwise."""
    return sum(_cross((0, 0), a, b) for a, b in pairwise(ring)) / 2


def centroid(shape: Shape | None):
    if not shape or not shape.parts:
        return None, None
    triangles = []
    for part in shape.parts if shape.dimension == 2 else []:
        for ring in part:
            sign = (1 if ring is part[0] else -1) * (1 if ring_area(ring) > 0 else -1)
            for a, b in pairwise(map(_rational, ring)):
                centre = (a[0] + b[0]) / 3, (a[1] + b[1]) / 3
                triangles.append((sign * _cross((0, 0), a, b), *centre))
    segments = [
        (math.dist(a, b), (a[0] + b[0]) / 2, (a[1] + b[1]) / 2)
        for a, b in shape.segments
    ]
    for weighted_points in (
        triangles,
        segments,
        [(1, *path[0]) for path in shape.paths],
    ):
        if total_weight := sum(p[0] for p in weighted_points):
            return tuple(
                float(sum(p[0] * p[k] for p in weighted_points) / total_weight)
                for k in (1, 2)
            )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def density_clusters(ids, neighbour_pairs, min_points):
    """Return DBSCAN (id, neighbour count, role, cluster) rows from all ordered neighbour pairs."""
    counts = Counter(a for a, _ in neighbour_pairs)
    core_ids = {a for a in ids if counts[a] >= min_points}
    labels = components(
        core_ids, [(a, b) for a, b in neighbour_pairs if {a, b} <= core_ids]
    )
    for a, b in neighbour_pairs:
        if b in core_ids and a not in core_ids:
            labels[a] = min(labels[b], labels.get(a, math.inf))
    roles = {
        a: "core" if a in core_ids else "border" if a in labels else "noise"
        for a in ids
    }
    return [(a, counts[a], roles[a], labels.get(a)) for a in ids]


def mercator(lon, lat):
    y = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return 6378137 * math.radians(lon), 6378137 * y


def exact_outline(shape, bounds, width, height):
    """Rasterize a shape's paths using exact fractions. Either axis may have zero extent."""
    xmin, ymin, xmax, ymax = map(Fraction, bounds)
    extents = (xmax - xmin, ymax - ymin)
    sizes = (width, height)
    limits = [size if extent else 0 for size, extent in zip(sizes, extents)]

    def to_pixel_coords(vertex):
        offsets = Fraction(vertex[0]) - xmin, ymax - Fraction(vertex[1])
        return [
            offset * size / (extent or 1)
            for offset, size, extent in zip(offsets, sizes, extents)
        ]

    pixels = set()
    for a, b in (map(to_pixel_coords, segment) for segment in shape.segments):
        t_values = {Fraction(0), Fraction(1)} | {
            (grid_line - p) / (q - p)
            for p, q, limit in zip(a, b, limits)
            for grid_line in range(
                max(math.ceil(min(p, q)), 0), min(math.floor(max(p, q)), limit) + 1
            )
            if p != q
        }
        for t in t_values | {(p + q) / 2 for p, q in pairwise(sorted(t_values))}:
            point = _interpolate(a, b, t)
            if all(0 <= coord <= limit for coord, limit in zip(point, limits)):
                pixels.add(
                    tuple(
                        min(size - 1, math.floor(coord))
                        for coord, size in zip(point, sizes)
                    )
                )
    return pixels


class Map:
    """Reference rasterizer for a north-up pixel grid."""

    def __init__(self, xmin, ymin, xmax, ymax, width, height):
        self.bounds = (xmin, ymin, xmax, ymax)
        self.width = width
        self.height = height

    def _place(self, vertex):
        (xmin, ymin, xmax, ymax), (x, y) = self.bounds, vertex
        u = self.width if x == xmax else (x - xmin) * self.width / (xmax - xmin)
        return u, self.height if y == ymin else (ymax - y) * self.height / (ymax - ymin)

    def _pixel_at(self, u, v):
        if 0 <= u <= self.width and 0 <= v <= self.height:
            return min(self.width - 1, math.floor(u)), min(
                self.height - 1, math.floor(v)
            )

    def pixel(self, vertex):
        return self._pixel_at(*self._place(vertex))

    def counts(self, vertices):
        return Counter(filter(None, map(self.pixel, vertices)))

    def outline(self, shape):
        """Rasterize segments by sampling endpoints, grid crossings and midpoints between crossings."""
        pixels = set()
        for segment in shape.segments:
            a, b = map(self._place, segment)
            pixels |= {self._pixel_at(*a), self._pixel_at(*b)}
            t_values = {
                (grid_line - Fraction(a[k])) / (Fraction(b[k]) - Fraction(a[k]))
                for k in (0, 1)
                for grid_line in range(
                    math.ceil(min(a[k], b[k])), math.floor(max(a[k], b[k])) + 1
                )
                if a[k] != b[k]
            }
            t_values |= {(p + q) / 2 for p, q in pairwise(sorted(t_values))}
            pixels |= {self._pixel_at(*_interpolate(a, b, t)) for t in t_values}
        return pixels - {None}

    def fill(self, shape):
        pixel_shape = Shape(3, [[list(map(self._place, ring)) for ring in shape.paths]])
        left, top, right, bottom = map(math.floor, pixel_shape.bounds)
        columns = range(max(0, left), min(self.width, right + 1))
        pixels = product(columns, range(max(0, top), min(self.height, bottom + 1)))
        return {
            (px, py)
            for px, py in pixels
            if locate((px + 0.5, py + 0.5), pixel_shape) != EXTERIOR
        }

    def blur(self, counts, kernel):
        blurred = Counter()
        taps = list(enumerate(kernel, start=-(len(kernel) // 2)))
        for ((px, py), count), (i, x_weight), (j, y_weight) in product(
            counts.items(), taps, taps
        ):
            if 0 <= px + i < self.width and 0 <= py + j < self.height:
                blurred[px + i, py + j] += count * x_weight * y_weight
        return blurred
