"""An exact point-in-polygon test in Spark SQL, so that point tables never leave the JVM.

Each polygon's edges are bucketed once into horizontal strips. A point is then tested by casting
a ray east and counting crossings, using only the edges in its own strip.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quadrille.functions.expressions import ColumnOrName, double, let
from quadrille.functions.geometry import BOX, each_segment_sql
from quadrille.kernels.exact import ORIENTATION_ERROR_BOUND
from quadrille.kernels.ragged import expand_ranges, counts_to_offsets
from quadrille.kernels.shapes import POLYGON, Outlines, Shapes

OUTSIDE, INSIDE, ON_BOUNDARY = 0, 1, 2

_EDGE_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("x0", "y0", "x1", "y1")]
)
_STRIP_INDEX_SCHEMA = (
    StructType().add("bbox", BOX).add("strips", ArrayType(ArrayType(_EDGE_SCHEMA)))
)
_MAX_UNROLLED_EDGES = 6
# Multiplier that splits a double into high and low parts whose products are exact (Dekker, 1971).
_SPLITTER = double(2**27 + 1)


def build_strip_index(geom: ColumnOrName) -> Column:
    """Compute a polygon's ``bbox`` and ``strips``; both are null for empty or non-polygon input.

    Strips have equal height and are ordered south to north. Each is an array of northward edges.
    """
    return F.arrow_udf(_index_polygons, _STRIP_INDEX_SCHEMA)(geom)


def _index_polygons(shapes: pa.Array) -> pa.Array:
    kind, bbox, _ = shapes.flatten()
    skip_mask = (kind.fill_null(0).to_numpy() % POLYGON != 0) | np.asarray(
        bbox.is_null()
    )
    polygons = shapes.take(pa.array(np.arange(len(shapes)), mask=skip_mask))
    fields = polygons.flatten()[1], _bucket_edges_by_strip(polygons)
    return pa.StructArray.from_arrays(fields, _STRIP_INDEX_SCHEMA.names)


def _bucket_edges_by_strip(polygons: pa.Array) -> pa.Array:
    rings = Outlines(Shapes.from_arrow(polygons))
    edge_counts = np.diff(rings.offsets)
    polygon_idx = np.repeat(np.arange(len(polygons)), edge_counts)
    is_upward = rings.start.imag <= rings.end.imag
    low = np.where(is_upward, rings.start, rings.end)
    high = np.where(is_upward, rings.end, rings.start)
    ymin = rings.boxes[1, polygon_idx]
    height = rings.boxes[3, polygon_idx] - rings.boxes[1, polygon_idx]
    # Normalize each endpoint's y to its polygon's height. strip_at_sql computes the same fraction.
    y_fractions = [
        (end.imag - ymin) / np.where(height > 0, height, 1) for end in (low, high)
    ]
    # An edge is replicated to every strip it overlaps. Dividing by the mean number of crossings
    # per scanline bounds the total index size at twice the size of the polygon.
    mean_crossings = np.bincount(
        polygon_idx, y_fractions[1] - y_fractions[0], len(polygons)
    )
    strip_counts = np.where(
        mean_crossings > 0, np.maximum(1, edge_counts // (mean_crossings + 1)), 1
    ).astype(np.int64)
    first, last = (
        np.minimum(
            strip_counts[polygon_idx] - 1, frac * strip_counts[polygon_idx]
        ).astype(int)
        for frac in y_fractions
    )
    edge_idx, strip_idx = expand_ranges(
        counts_to_offsets(strip_counts)[polygon_idx] + first, last - first + 1
    )
    edge_idx = edge_idx[strip_idx.argsort()]
    edge_coords = [
        axis[edge_idx] for end in (low, high) for axis in (end.real, end.imag)
    ]
    edges = pa.StructArray.from_arrays(edge_coords, _EDGE_SCHEMA.names)
    edges_by_strip = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(strip_idx, None, strip_counts.sum())), edges
    )
    return pa.ListArray.from_arrays(counts_to_offsets(strip_counts), edges_by_strip)


def strip_at_sql(strips: str, bbox: str, y: str) -> str:
    """Build SQL to look up the strip containing ``y``, which must be within the polygon's bbox."""
    y_fraction = f"try_divide({y} - {bbox}.ymin, {bbox}.ymax - {bbox}.ymin)"
    return f"{strips}[least(size({strips}) - 1, int({y_fraction} * size({strips})))]"


def location_sql(edges: str, x: str, y: str) -> str:
    """Build SQL to classify a point as OUTSIDE, INSIDE or ON_BOUNDARY from its strip's edges."""
    return f"coalesce({_fast_location_sql(edges, x, y)}, {_exact_location_sql(edges, x, y)})"


def edges_sql(polygon: str) -> str:
    """Build SQL that returns all edges of a polygon as a single strip."""
    forward_edge, reversed_edge = (
        f"named_struct('x0', {low}.x, 'y0', {low}.y, 'x1', {high}.x, 'y1', {high}.y)"
        for low, high in ("ab", "ba")
    )
    edges = each_segment_sql("ring", f"IF(a.y <= b.y, {forward_edge}, {reversed_edge})")
    return f"flatten(transform(flatten({polygon}.coords), ring -> {edges}))"


def edges_disjoint_from_box_sql(edges: str, bbox: str) -> str:
    """Build SQL to test that no edge intersects a bbox; false if rounding makes it inconclusive."""

    def orientation_sign_sql(x: str, y: str) -> str:
        det_left = f"(e.x0 - {x}) * (e.y1 - {y})"
        det_right = f"(e.y0 - {y}) * (e.x1 - {x})"
        is_reliable = f"abs({det_left} - {det_right}) > {double(ORIENTATION_ERROR_BOUND)} * abs({det_left} + {det_right})"
        return f"IF({is_reliable}, signum({det_left} - {det_right}), 0)"

    suffixes = ("min", "max")
    sign_sum = " + ".join(
        orientation_sign_sql(f"{bbox}.x{x}", f"{bbox}.y{y}")
        for x in suffixes
        for y in suffixes
    )
    return f"""forall({edges}, e -> {bbox}.ymax < e.y0 OR {bbox}.ymin > e.y1
        OR {bbox}.xmax < least(e.x0, e.x1) OR {bbox}.xmin > greatest(e.x0, e.x1)
        OR abs({sign_sum}) = 4)"""


def _fast_location_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for the common case, unrolled to allow Spark codegen; null if inconclusive."""
    crossings = []
    for e in (f"get({edges}, {k})" for k in range(_MAX_UNROLLED_EDGES)):
        det_left = f"({e}.x0 - {x}) * ({e}.y1 - {y})"
        det_right = f"({e}.y0 - {y}) * ({e}.x1 - {x})"
        is_reliable = f"abs({det_left} - {det_right}) > {double(2 * ORIENTATION_ERROR_BOUND)} * abs({det_left})"
        crossing = (
            f"IF({is_reliable}, int({det_left} > {det_right} AND {y} < {e}.y1), NULL)"
        )
        crossings.append(f"IF({y} >= {e}.y0 AND {y} <= {e}.y1, {crossing}, 0)")
    return f"IF(size({edges}) <= {_MAX_UNROLLED_EDGES}, {' ^ '.join(crossings)}, NULL)"


def _exact_location_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for the exact even-odd test; a point on any edge yields ON_BOUNDARY."""
    next_state = f"state ^ int({y} < e.y1)"
    return f"""aggregate({edges}, {OUTSIDE}, (state, e) -> CASE
        WHEN {y} < e.y0 OR {y} > e.y1 OR {x} > greatest(e.x0, e.x1) OR state = {ON_BOUNDARY}
            THEN state
        WHEN {x} < least(e.x0, e.x1) THEN {next_state}
        ELSE array(state, {ON_BOUNDARY}, {next_state})[1 + int(signum({_orientation_sql(x, y)}))] END)"""


def _orientation_sql(x: str, y: str) -> str:
    """Build SQL that is positive if the point is left of edge ``e`` and zero only if collinear."""
    products = f"""struct((e.x0 - {x}) * (e.y1 - {y}) AS first,
                          (e.y0 - {y}) * (e.x1 - {x}) AS second)"""
    is_reliable = f"abs(p.first - p.second) >= {double(ORIENTATION_ERROR_BOUND)} * abs(p.first + p.second)"
    vertices = [("e.x0", "e.y0"), ("e.x1", "e.y1"), (x, y)]
    factors = []
    for (ax, ay), (bx, by) in zip(vertices, vertices[1:] + vertices[:1]):
        factors += [(ax, by), (f"-{ay}", bx)]
    return let(
        "p",
        products,
        f"IF({is_reliable}, p.first - p.second, {_leading_term_sql(factors)})",
    )


def _leading_term_sql(factors: list[tuple[str, str]]) -> str:
    """Build SQL for a double with the exact sign of a sum of products (Shewchuk, 1997).

    Every product and addition retains its rounding error, so no precision is lost. The sum is a
    floating-point expansion in order of increasing magnitude, whose last term determines the sign.
    """
    pairs = ", ".join(f"array({a}, {b})" for a, b in factors)
    high_parts = f"transform(f, v -> v * {_SPLITTER} - (v * {_SPLITTER} - v))"
    product_error = """(f[0] - h[0]) * (f[1] - h[1])
        - (f[0] * f[1] - h[0] * h[1] - (f[0] - h[0]) * h[1] - h[0] * (f[1] - h[1]))"""
    product = f"array({let('h', high_parts, product_error)}, f[0] * f[1])"
    virtual_part = "(s.carry + part - s.carry)"
    sum_error = (
        f"(s.carry - (s.carry + part - {virtual_part})) + (part - {virtual_part})"
    )
    return f"""aggregate(
        flatten(transform(array({pairs}), f -> {product})),
        array(0D),
        (parts, term) -> aggregate(
            parts,
            struct(term AS carry, array(0D) AS lost),
            (s, part) -> struct(s.carry + part AS carry, s.lost || array({sum_error}) AS lost),
            s -> filter(s.lost || array(s.carry), v -> v != 0)),
        parts -> coalesce(try_element_at(parts, -1), 0D))"""
