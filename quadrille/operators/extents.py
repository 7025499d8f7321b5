"""Layer extents and counts, using built-in aggregates with map-side partial aggregation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName, as_column
from quadrille.functions.geometry import rectangle
from quadrille.kernels.shapes import BOUNDS


class Extent(NamedTuple):
    """A bounding box."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @property
    def area(self) -> float:
        return (self.xmax - self.xmin) * (self.ymax - self.ymin)

    @property
    def longer_side(self) -> float:
        return max(self.xmax - self.xmin, self.ymax - self.ymin)


def bounds_agg(shape: ColumnOrName = "geometry") -> list[Column]:
    """Return the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` aggregates for a geometry column."""
    bbox = as_column(shape)["bbox"]
    agg_funcs = (F.min, F.min, F.max, F.max)
    return [
        agg_func(bbox[bound]).alias(bound) for agg_func, bound in zip(agg_funcs, BOUNDS)
    ]


def envelope_agg(shape: ColumnOrName = "geometry") -> Column:
    """Aggregate a group into its bounding polygon, or null if the group has no shapes."""
    return rectangle(*bounds_agg(shape))


def summarize(layer: DataFrame, *keys: str) -> DataFrame:
    """Return ``row_count``, ``shape_count`` (non-null, non-empty shapes) and bounds per group."""
    counts = F.count("*").alias("row_count"), F.count("geometry.bbox").alias(
        "shape_count"
    )
    return layer.groupBy(*keys).agg(*counts, *bounds_agg())


def layer_extent(layer: DataFrame) -> Extent:
    """Return the layer's bounding box, or an empty (inverted) extent if it has no shapes."""
    bounds = layer.agg(*bounds_agg()).first()
    return Extent(1, 1, 0, 0) if bounds.xmin is None else Extent(*bounds)


def measure_points(points: DataFrame, weight: str = "1") -> tuple[int, Extent]:
    """Return the points' total ``weight`` and bounding box, or all zeros for empty input."""
    stats = points.selectExpr(
        f"sum({weight})", "min(x)", "min(y)", "max(x)", "max(y)"
    ).first()
    return stats[0] or 0, Extent(*(bound or 0.0 for bound in stats[1:]))


def core_extent(
    points: DataFrame, tail: float = 0.01, accuracy: int = 2_500
) -> DataFrame:
    """Return one row with ``point_count`` and bounds trimmed by the fraction ``tail`` per side.

    Each bound is a value from the data, with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = (
        F.percentile_approx(axis, [tail, 1 - tail], accuracy).alias(axis)
        for axis in "xy"
    )
    return points.agg(F.count("*").alias("point_count"), *quantiles).selectExpr(
        "point_count", "x[0] AS xmin", "y[0] AS ymin", "x[1] AS xmax", "y[1] AS ymax"
    )
