"""Row-wise spatial predicates and distance between two geometry columns.

Predicates follow DE-9IM semantics and are exact on the stored coordinates. To join two layers,
use :mod:`quadrille.operators.spatial_join` rather than a join condition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from quadrille.functions.expressions import ColumnOrName
from quadrille.kernels.shapes import Outlines, Shapes
from quadrille.kernels.topology import (
    DISJOINT,
    RELATIONS,
    Pairs,
    relate,
    min_distance,
    distance_upper_bound,
)

# Maps each predicate to the topological relations that satisfy it.
PREDICATES = {
    "intersects": ("touches", "equals", "contains", "within", "crosses", "overlaps"),
    "contains": ("contains", "equals"),
    "within": ("within", "equals"),
    "equals": ("equals",),
    "touches": ("touches",),
    "crosses": ("crosses",),
    "overlaps": ("overlaps",),
}


def get_predicate_relations(predicate: str) -> tuple[str, ...]:
    """Return the relations that satisfy a predicate. The name is case-insensitive."""
    if predicate.lower() not in PREDICATES:
        raise ValueError(
            f"unknown predicate {predicate!r}; choose from {', '.join(PREDICATES)}"
        )
    return PREDICATES[predicate.lower()]


def relation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the relation of ``a`` to ``b``: one of RELATIONS, or null if either is null."""
    return F.arrow_udf(relate_rows, StringType())(a, b)


def holds(a: ColumnOrName, predicate: str, b: ColumnOrName) -> Column:
    """Evaluate the named spatial predicate on ``a`` and ``b``, in that order."""
    return relation(a, b).isin(*get_predicate_relations(predicate))


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the minimum planar distance: 0 if intersecting, null if either is null or empty."""
    return F.arrow_udf(measure_rows, DoubleType())(a, b)


def dwithin(a: ColumnOrName, b: ColumnOrName, limit: Column | float) -> Column:
    """Return whether the geometries are at most ``limit`` apart."""
    return F.arrow_udf(rows_within, BooleanType())(a, b, F.lit(limit))


def relate_rows(a: pa.Array, b: pa.Array) -> pa.Array:
    """Evaluate :func:`relation` on an Arrow batch."""
    pairs = _build_row_pairs(a, b)
    relation_codes = np.full(len(a), DISJOINT)
    relation_codes[pairs.i] = relate(pairs)
    return pa.array(RELATIONS).take(pa.array(relation_codes, mask=_any_null(a, b)))


def measure_rows(a: pa.Array, b: pa.Array) -> pa.Array:
    """Evaluate :func:`distance` on an Arrow batch."""
    pairs = _build_row_pairs(a, b)
    distances = np.full(len(a), np.nan)
    distances[pairs.i] = _compute_distances(pairs)
    return pa.array(distances, mask=np.isnan(distances))


def rows_within(a: pa.Array, b: pa.Array, limit: pa.Array) -> pa.Array:
    """Evaluate :func:`dwithin` on an Arrow batch."""
    pairs = _build_row_pairs(a, b)
    limits = limit.cast(pa.float64()).fill_null(0).to_numpy()[pairs.i]
    within_limit = np.zeros(len(a), bool)
    within_limit[pairs.i] = _compute_distances(pairs, limits) <= limits
    return pa.array(within_limit, mask=_any_null(a, b, limit))


def _build_row_pairs(a: pa.Array, b: pa.Array) -> Pairs:
    left = Outlines(Shapes.from_arrow(a))
    right = Outlines(Shapes.from_arrow(b))
    valid_indices = np.flatnonzero(~np.isnan(left.boxes[0]) & ~np.isnan(right.boxes[0]))
    return Pairs(left, right, valid_indices, valid_indices)


def _compute_distances(pairs: Pairs, limits: np.ndarray | None = None) -> np.ndarray:
    is_disjoint = relate(pairs) == DISJOINT
    distances = np.zeros(len(is_disjoint))
    disjoint_pairs = pairs.take(is_disjoint)
    search_radii = (
        distance_upper_bound(disjoint_pairs) if limits is None else limits[is_disjoint]
    )
    distances[is_disjoint] = min_distance(disjoint_pairs, search_radii)
    return distances


def _any_null(*columns: pa.Array) -> np.ndarray:
    return np.any(
        [column.is_null().to_numpy(zero_copy_only=False) for column in columns], axis=0
    )
