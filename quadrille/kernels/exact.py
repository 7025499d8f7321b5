"""Robust geometric predicates that are exact for the input doubles, even when near-degenerate.

Each is first evaluated in floating point. The few results that fall within the error bound of the
decision threshold are recomputed with arbitrary-precision integers.
"""

import numpy as np

# Bound on the relative error of a 2 x 2 determinant of differences (Shewchuk, 1997).
ORIENTATION_ERROR_BOUND = 4 * 2.0**-53
_DISTANCE_ERROR_BOUND = 2.0**-48


def turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the orientation of ``c`` to the line ``a`` -> ``b``: 1 left, -1 right, 0 collinear."""
    u, v = a - c, b - c
    det_left = u.real * v.imag
    det_right = u.imag * v.real
    sign = np.sign(det_left - det_right).astype(np.int8)
    uncertain = np.abs(det_left - det_right) < ORIENTATION_ERROR_BOUND * np.abs(
        det_left + det_right
    )
    if len(k := np.flatnonzero(uncertain & (a != b))):
        ax, ay, bx, by, cx, cy = _to_scaled_integers(
            *_split_coordinates(a[k], b[k], c[k])
        )
        sign[k] = np.sign((ax - cx) * (by - cy) - (ay - cy) * (bx - cx))
    return sign


def segment_distance(
    p: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the distance from ``p`` to segment ``a``-``b``; comparison with ``limit`` is exact."""
    direction, offset = b - a, p - a
    length = _vector_length(direction)
    dot_product = offset.real * direction.real + offset.imag * direction.imag
    distance = np.minimum(_vector_length(offset), _vector_length(p - b))
    k = np.flatnonzero((dot_product > 0) & (dot_product < length * length))
    unit_x = direction.real[k] / length[k]
    unit_y = direction.imag[k] / length[k]
    distance[k] = np.abs(offset.real[k] * unit_y - offset.imag[k] * unit_x)
    if len(
        k := np.flatnonzero(
            np.abs(distance - limit) <= _DISTANCE_ERROR_BOUND * (length + limit)
        )
    ):
        sign = _compare_distance(p[k], a[k], b[k], limit[k])
        distance[k] = limit[k] + sign * np.spacing(limit[k])
    return distance


def _vector_length(vector: np.ndarray) -> np.ndarray:
    return np.sqrt(vector.real * vector.real + vector.imag * vector.imag)


def _compare_distance(
    p: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    px, py, ax, ay, bx, by, limit = _to_scaled_integers(
        *_split_coordinates(p, a, b), limit
    )
    px = px - ax
    py = py - ay
    bx = bx - ax
    by = by - ay
    scale = np.maximum(bx * bx + by * by, 1)
    projection = np.minimum(np.maximum(px * bx + py * by, 0), scale)
    scaled_distance_sq = (px * scale - bx * projection) ** 2 + (
        py * scale - by * projection
    ) ** 2
    return np.sign(scaled_distance_sq - (limit * scale) ** 2).astype(int)


def _split_coordinates(*positions: np.ndarray) -> list[np.ndarray]:
    return [axis for position in positions for axis in (position.real, position.imag)]


def _to_scaled_integers(*values: np.ndarray) -> np.ndarray:
    """Convert the values to Python integers, scaled by a common power of two."""
    mantissa, exponent = np.frexp(np.stack(values))
    int_mantissa = (mantissa * 2.0**53).astype(np.int64).astype(object)
    return int_mantissa << (exponent - exponent.min(axis=0)).astype(object)
