"""The geometry column: its schema, constructors, accessors and interchange formats.

A geometry is a plain struct, so Spark can filter on its bounding box and prune its coordinates::

    kind    1 point, 2 line, 3 polygon, 4 to 6 their multipart variants
    bbox    struct<xmin, ymin, xmax, ymax>; null for an empty geometry
    coords  part > path > struct<x, y>; a polygon's first path is its shell, the rest are holes

A *layer* is any DataFrame with such a column named ``geometry``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DoubleType,
    StructField,
    StructType,
)

from quadrille.functions.expressions import (
    ColumnOrName,
    apply_sql_expr,
    as_column,
    let,
    make_struct,
)
from quadrille.kernels import wkb
from quadrille.kernels.shapes import BOUNDS, POINT, POLYGON, Shapes

POSITION = StructType([StructField(axis, DoubleType()) for axis in "xy"])
BOX = StructType([StructField(bound, DoubleType()) for bound in BOUNDS])
GEOMETRY = (
    StructType()
    .add("kind", ByteType())
    .add("bbox", BOX)
    .add("coords", ArrayType(ArrayType(ArrayType(POSITION))))
)
KIND_NAMES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)


def position(x: Column, y: Column) -> Column:
    """Build a ``struct<x, y>`` vertex."""
    return make_struct(x=x, y=y)


def box(*bounds: ColumnOrName | float) -> Column:
    """Build a bounding box from xmin, ymin, xmax and ymax."""
    return make_struct(**dict(zip(BOUNDS, map(as_column, bounds), strict=True)))


def boxes_intersect(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Check whether two bounding boxes intersect, boundaries included."""
    a, b = as_column(a), as_column(b)
    return (
        (a.xmax >= b.xmin)
        & (a.xmin <= b.xmax)
        & (a.ymax >= b.ymin)
        & (a.ymin <= b.ymax)
    )


def make_geometry(kind: Column | int, bbox: Column, coords: Column) -> Column:
    """Build a geometry struct from its three fields."""
    return make_struct(kind=F.lit(kind).cast("tinyint"), bbox=bbox, coords=coords)


def point(x: ColumnOrName | float, y: ColumnOrName | float) -> Column:
    """Build a point at (x, y); null if either coordinate is null."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    geom = _make_single_path_geometry(POINT, box(x, y, x, y), F.array(position(x, y)))
    return _propagate_null(x + y, geom)


def rectangle(*corners: ColumnOrName | float) -> Column:
    """Build a rectangular polygon from opposite corners x1, y1 and x2, y2, given in any order."""
    x1, y1, x2, y2 = (as_column(corner).cast("double") for corner in corners)
    bounds = F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)
    ring = F.array([position(x, y) for x, y in bbox_ring(*bounds)])
    return _propagate_null(
        x1 + y1 + x2 + y2, _make_single_path_geometry(POLYGON, box(*bounds), ring)
    )


def envelope(bbox: ColumnOrName) -> Column:
    """Convert a bounding box to a polygon."""
    return rectangle(*(as_column(bbox)[bound] for bound in BOUNDS))


def bbox_ring[V](xmin: V, ymin: V, xmax: V, ymax: V) -> list[tuple[V, V]]:
    """Return a bounding box's closed ring, clockwise from the south-west corner."""
    return [(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]


def polygon(rings: ColumnOrName) -> Column:
    """Build a polygon from closed rings, with the shell first."""
    rings = as_column(rings)
    shell = F.get(rings, 0)
    x, y = shell["x"], shell["y"]
    bbox = box(F.array_min(x), F.array_min(y), F.array_max(x), F.array_max(y))
    return _propagate_null(shell, make_geometry(POLYGON, bbox, F.array(rings)))


def polygon_literal(*corners: tuple[float, float]) -> Column:
    """Build a polygon literal from (x, y) corners, closing the ring automatically."""
    xs, ys = ([float(value) for value in axis] for axis in zip(*corners, corners[0]))
    ring = F.array([position(F.lit(x), F.lit(y)) for x, y in zip(xs, ys)])
    return _make_single_path_geometry(
        POLYGON, box(min(xs), min(ys), max(xs), max(ys)), ring
    ).cast(GEOMETRY)


def _make_single_path_geometry(kind: int, bbox: Column, path: Column) -> Column:
    return make_geometry(kind, bbox, F.array(F.array(path)))


def _propagate_null(source: Column, geom: Column) -> Column:
    """Return ``geom``, or null if ``source`` is null.

    The typed null also makes every nested field nullable, matching the GEOMETRY schema.
    """
    return F.when(source.isNotNull(), geom).otherwise(F.lit(None).cast(GEOMETRY))


def vertices(geom: ColumnOrName) -> Column:
    """Return all stored vertices in order, including ring-closing and duplicate vertices."""
    return F.flatten(F.flatten(as_column(geom)["coords"]))


def vertex_count(geom: ColumnOrName) -> Column:
    """Return the number of stored vertices."""
    return F.array_size(vertices(geom))


def geometry_type_name(geom: ColumnOrName) -> Column:
    """Return the geometry type name, such as ``MultiPolygon``."""
    return F.elt(as_column(geom)["kind"].cast("int"), *map(F.lit, KIND_NAMES))


def is_polygonal(geom: ColumnOrName) -> Column:
    """Check whether the geometry is a polygon or a multipolygon."""
    return as_column(geom)["kind"] % POLYGON == 0


def each_segment_sql(path: str, body: str) -> str:
    """Build SQL that evaluates ``body`` for each path segment, with endpoints ``a`` and ``b``."""
    starts, ends = (f"slice({path}, {first}, size({path}) - 1)" for first in (1, 2))
    return f"zip_with({starts}, {ends}, (a, b) -> {body})"


def decode_wkb(values: pa.Array) -> pa.Array:
    """Decode an Arrow array of WKB values to geometries."""
    return wkb.decode(values).to_arrow()


def encode_wkb(shapes: pa.Array) -> pa.Array:
    """Encode an Arrow array of geometries as WKB."""
    return wkb.encode(Shapes.from_arrow(shapes))


def measure_wkb(values: pa.Array) -> pa.Array:
    """Compute bounding boxes for an Arrow array of WKB values."""
    boxes = wkb.boxes(values)
    return pa.StructArray.from_arrays(
        list(boxes), BOUNDS, mask=pa.array(np.isnan(boxes[0]))
    )


def bbox_from_wkb(values: ColumnOrName) -> Column:
    """Compute the same bounding box as :func:`from_wkb` without returning vertices to Spark."""
    return F.arrow_udf(measure_wkb, BOX)(values)


def from_wkb(values: ColumnOrName) -> Column:
    """Decode well-known binary (WKB) in either byte order; null for invalid input."""
    return F.arrow_udf(decode_wkb, GEOMETRY)(values)


def to_wkb(geom: ColumnOrName) -> Column:
    """Encode a geometry as little-endian WKB."""
    return F.arrow_udf(encode_wkb, BinaryType())(geom)


def fingerprint(geom: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the WKB, which matches only for identically stored geometries."""
    return F.unhex(F.sha2(to_wkb(geom), 256))


def _wkt_sql() -> str:
    def format_list(items: str) -> str:
        return f"concat('(', array_join({items}, ', '), ')')"

    path = format_list("transform(path, v -> concat(v.x, ' ', v.y))")
    part = let(
        "paths",
        f"transform(part, path -> {path})",
        f"IF(shape.kind % {POLYGON} = 0, {format_list('paths')}, paths[0])",
    )
    body = f"""CASE WHEN size(parts) = 0 THEN 'EMPTY'
                    WHEN shape.kind > {POLYGON} THEN {format_list("parts")}
                    ELSE parts[0] END"""
    type_name = f"upper(get(array{KIND_NAMES}, shape.kind - 1))"
    return let(
        "parts",
        f"transform(shape.coords, part -> {part})",
        f"concat({type_name}, ' ', {body})",
    )


WKT_SQL = _wkt_sql()


def to_wkt(geom: ColumnOrName) -> Column:
    """Format a geometry as well-known text (WKT) whose coordinates round-trip exactly."""
    return apply_sql_expr(WKT_SQL, shape=geom)
