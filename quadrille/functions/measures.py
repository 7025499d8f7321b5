"""Planar area and centroid.

Both sum over all segments of a geometry. They run as Arrow UDFs because Spark interprets its
higher-order array functions element by element, which is many times slower for these sums.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quadrille.functions.expressions import ColumnOrName
from quadrille.functions.geometry import POSITION
from quadrille.kernels.ragged import expand_ranges
from quadrille.kernels.shapes import POLYGON, Shapes


def area(geom: ColumnOrName) -> Column:
    """Compute a polygon's area, excluding holes; 0 for points and lines."""
    return F.arrow_udf(measure_areas, DoubleType())(geom)


def centroid(geom: ColumnOrName) -> Column:
    """Compute the centroid as ``struct<x, y>``; null for a null or empty geometry.

    Polygons are weighted by area, lines by length and points equally. A zero-area polygon is
    treated as its rings, and a zero-length line as a point.
    """
    return F.arrow_udf(find_centroids, POSITION)(geom)


def measure_areas(column: pa.Array) -> pa.Array:
    """Compute :func:`area` for an Arrow array of geometries."""
    shapes = Shapes.from_arrow(column)
    geom_idx, _ = expand_ranges(0, np.diff(shapes.shape_positions()))
    areas = np.bincount(geom_idx, _triangle_areas(shapes), len(column))
    return pa.array(areas, pa.float64(), mask=shapes.kind == 0)


def find_centroids(column: pa.Array) -> pa.Array:
    """Compute :func:`centroid` for an Arrow array of geometries."""
    shapes = Shapes.from_arrow(column)
    geom_idx, _ = expand_ranges(0, np.diff(shapes.shape_positions()))
    # Work relative to each geometry's first vertex to avoid cancellation with large coordinates.
    origin = np.append(shapes.positions, 0)[shapes.shape_positions()[:-1]]
    apex, a, b = (vertex - origin[geom_idx] for vertex in shapes.fans())
    centroids = np.full(len(column), np.nan, complex)
    vertex_counts = np.diff(shapes.position_offsets)
    for weight, centre in (
        (np.repeat(1 / vertex_counts, vertex_counts), a),
        (np.abs(b - a), (a + b) / 2),
        (_triangle_areas(shapes), (apex + a + b) / 3),
    ):
        mass, x, y = (
            np.bincount(geom_idx, weight * v) for v in (1, centre.real, centre.imag)
        )
        k = np.flatnonzero(mass > 0)
        centroids[k] = origin[k] + (x[k] + 1j * y[k]) / mass[k]
    null_mask = pa.array(np.isnan(centroids))
    return pa.StructArray.from_arrays(
        [centroids.real, centroids.imag], POSITION.names, mask=null_mask
    )


def _triangle_areas(shapes: Shapes) -> np.ndarray:
    """Return fan triangle areas, signed so that shells sum to positive and holes to negative."""
    areas = shapes.fan_areas()
    ring_sign = np.full(len(shapes.position_offsets) - 1, -1)
    ring_sign[shapes.path_offsets[:-1]] = 1
    ring_sign *= np.repeat(shapes.kind % POLYGON == 0, np.diff(shapes.shape_paths()))
    orientation = np.sign(np.add.reduceat(areas, shapes.position_offsets[:-1]))
    return areas * np.repeat(ring_sign * orientation, np.diff(shapes.position_offsets))
