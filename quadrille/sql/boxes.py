"""SQL expressions that compare the bounding boxes of two geometries named ``a`` and ``b``.

Disjoint boxes imply disjoint geometries. Boxes also give exact results for points and axis-aligned
rectangles, which equal their boxes. RELATION and DISTANCE are null when the boxes are inconclusive.
"""

from quadrille.functions.geometry import bbox_ring
from quadrille.kernels.shapes import BOUNDS, POINT, POLYGON


def intersects_sql(operator: str = "<=", reach: str | None = None) -> str:
    """Return SQL testing whether the boxes intersect, optionally expanding one by ``reach``."""
    padding = f" + {reach}" if reach else ""
    comparisons = ((p, q, axis) for p, q in ("ab", "ba") for axis in "xy")
    return " AND ".join(
        f"{p}.bbox.{axis}min {operator} {q}.bbox.{axis}max{padding}"
        for p, q, axis in comparisons
    )


def covers(outer: str, inner: str) -> str:
    """Return SQL testing whether the bounding box of ``outer`` covers that of ``inner``."""
    return " AND ".join(
        f"{outer}.bbox.{bound} {'<=' if bound.endswith('min') else '>='} {inner}.bbox.{bound}"
        for bound in BOUNDS
    )


def _equals_bbox_sql(shape: str) -> str:
    xmin, ymin, xmax, ymax = bounds = [f"{shape}.bbox.{bound}" for bound in BOUNDS]
    ring = ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in bbox_ring(*bounds))
    return f"""({shape}.kind = {POINT} AND {xmin} = {xmax}
        OR {shape}.kind = {POLYGON} AND {xmin} < {xmax} AND {ymin} < {ymax}
           AND {shape}.coords = array(array(array({ring}))))"""


def _squared_distance_sql(axis: str) -> str:
    gap = f"greatest(0, a.bbox.{axis}min - b.bbox.{axis}max, b.bbox.{axis}min - a.bbox.{axis}max)"
    return f"{gap} * {gap}"


_BOTH_EQUAL_BBOX_SQL = f"{_equals_bbox_sql('a')} AND {_equals_bbox_sql('b')}"

RELATION = f"""CASE
    WHEN NOT ({intersects_sql()}) THEN 'disjoint'
    WHEN {_BOTH_EQUAL_BBOX_SQL} THEN CASE
        WHEN a.bbox = b.bbox THEN 'equals'
        WHEN NOT ({intersects_sql("<")}) THEN 'touches'
        WHEN {covers("a", "b")} THEN 'contains'
        WHEN {covers("b", "a")} THEN 'within'
        ELSE 'overlaps' END
    END"""

DISTANCE = f"IF({_BOTH_EQUAL_BBOX_SQL}, sqrt({_squared_distance_sql('x')} + {_squared_distance_sql('y')}), NULL)"
