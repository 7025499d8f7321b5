"""Point-by-point reference implementation and assertions for spatial partitioning."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.support.shapes import compute_bounds


class QuadkeyPartitioner:
    """Assign each point its shortest quadkey prefix shared by at most 1 / ``parts`` of points."""

    def __init__(self, points: dict, parts: int):
        self.bounds = compute_bounds(list(points.values()))
        quadkeys = {point_id: self._key(*point) for point_id, point in points.items()}
        self.sizes = Counter(
            key[:depth] for key in quadkeys.values() for depth in range(17)
        )
        capacity = math.ceil(len(points) / parts)
        self.zones = {
            point_id: next(
                (key[:d] for d in range(17) if self.sizes[key[:d]] <= capacity), key
            )
            for point_id, key in quadkeys.items()
        }

    def _cell(self, value, axis):
        low = self.bounds[axis]
        high = self.bounds[axis + 2]
        return (
            min(65535, math.floor((value - low) * 65536 / (high - low)))
            if high > low
            else 0
        )

    def _key(self, x, y):
        bits = zip(f"{self._cell(x, 0):016b}", f"{self._cell(y, 1):016b}")
        return "".join(str(int(x_bit) + 2 * int(y_bit)) for x_bit, y_bit in bits)

    def assignments(self):
        return [
            (point_id, zone, len(zone), self.sizes[zone])
            for point_id, zone in self.zones.items()
        ]

    def reached_by(self, shape):
        zones = set(self.zones.values())
        for axis in (0, 1):
            low = max(shape.bounds[axis], self.bounds[axis])
            high = min(shape.bounds[axis + 2], self.bounds[axis + 2])
            if low > high:
                return []
            first, last = (f"{self._cell(value, axis):016b}" for value in (low, high))
            digit_to_bit = str.maketrans("0123", "0011" if axis else "0101")
            zones = {
                z
                for z in zones
                if first[: len(z)] <= z.translate(digit_to_bit) <= last[: len(z)]
            }
        return [(zone, self.sizes[zone]) for zone in zones]


def assert_zones_balanced(zones, positions):
    """Assert that the zones tile the points' bounding box and that none is overloaded.

    Each zone is a row of (id, xmin, ymin, xmax, ymax, count).
    """
    bbox = compute_bounds(positions)
    point_counts = Counter(positions)

    def area(xmin, ymin, xmax, ymax):
        return (Fraction(xmax) - Fraction(xmin)) * (Fraction(ymax) - Fraction(ymin))

    assert len(zones) <= 128 and sum(zone[5] for zone in zones) == len(positions)
    assert (
        compute_bounds([corner for z in zones for corner in (z[1:3], z[3:5])]) == bbox
    )
    assert sum(area(*zone[1:5]) for zone in zones) == area(*bbox)
    for a, b in combinations(zones, 2):
        assert a[3] <= b[1] or b[3] <= a[1] or a[4] <= b[2] or b[4] <= a[2]
    for _, xmin, ymin, xmax, ymax, count in zones:
        east, north = (math.inf if xmax == bbox[2] else xmax), (
            math.inf if ymax == bbox[3] else ymax
        )
        counts_in_zone = [
            n
            for (x, y), n in point_counts.items()
            if xmin <= x < east and ymin <= y < north
        ]
        assert sum(counts_in_zone) == count
        assert count - max(counts_in_zone, default=0) <= math.ceil(len(positions) / 32)


def assert_centres_fit_better_than_grid(clusters, positions):
    """Assert that the clusters are consistent and their squared error is at most a 4 x 4 grid's.

    ``clusters`` holds sorted rows of (id, x, y, count, squared error).
    """
    positions, centres = np.array(positions, float), [
        cluster[1:3] for cluster in clusters
    ]
    assert [cluster[0] for cluster in clusters] == list(range(1, len(clusters) + 1))
    assert centres == sorted(set(centres))
    assert len(centres) == min(16, len(np.unique(positions, axis=0)))
    errors = ((positions[:, None] - np.array(centres)) ** 2).sum(axis=2)
    nearest = errors.argmin(axis=1)
    assert [cluster[3] for cluster in clusters] == np.bincount(nearest).tolist()
    assert [cluster[4] for cluster in clusters] == pytest.approx(
        np.bincount(nearest, errors.min(axis=1))
    )

    span = np.maximum(np.ptp(positions, axis=0), 1e-300)
    cell_ids = np.minimum(3, (positions - positions.min(axis=0)) * 4 // span) @ [4, 1]
    cell_groups = (positions[cell_ids == cell_id] for cell_id in np.unique(cell_ids))
    grid_error = sum(((group - group.mean(axis=0)) ** 2).sum() for group in cell_groups)
    assert sum(cluster[4] for cluster in clusters) <= grid_error * (1 + 1e-9)
