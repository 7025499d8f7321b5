"""Register the geometry, raster and map operations for use in Spark SQL.

Where possible they are SQL UDFs, which Spark inlines and optimises like any other expression.
The rest are Arrow UDFs. Predicates start with a bounding box test, which is pushed down to the
scan of a stored layer, and send a pair to Python only when its boxes are inconclusive.

Spark 4.1 restricts SQL UDFs: they cannot appear in ``ORDER BY`` or inside ``explode``, and a
subquery passed to one must read a view, not a CTE.

``ST_Pixelize`` returns an array, for ``LATERAL VIEW explode(ST_Pixelize(..))``. It is also a table
function, for ``FROM shapes, LATERAL ST_Pixelize(..)``, whose column is named ``pixel``. With plain
``spark.sql``, its shape and extent must be columns or subqueries.

``ST_Render`` renders each group in a single task, so aggregate by pixel first. ``ST_Tile`` splits a
larger map into tiles that can be rendered in parallel.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType

from quadrille.functions import geometry, measures, predicates, raster
from quadrille.functions.colors import CHANNELS, NAMED_COLORS
from quadrille.functions.pixels import Canvas
from quadrille.kernels.shapes import BOUNDS, POINT, POLYGON
from quadrille.sources.geotiff import decode_header, decode_whole
from quadrille.sources.images import BASE64_SQL, MAX_TILE_PIXELS, encode_png
from quadrille.sql import boxes
from quadrille.sql.pixelize import PIXEL, pixelize

_SHAPE = geometry.GEOMETRY.simpleString()
_RASTER = raster.RASTER.simpleString()


class SqlFunction(NamedTuple):
    """A SQL UDF definition: its body and a mapping from parameter name to type."""

    body: str
    parameters: dict[str, str]


def register_functions(spark: SparkSession) -> None:
    """Register the ``ST_`` and ``RS_`` functions on a session. Names are case-insensitive."""
    if spark.catalog.functionExists(next(reversed(SQL_FUNCTIONS))):
        return
    _register_pixelize(spark)
    for name, (function, return_type) in ARROW_FUNCTIONS.items():
        spark.udf.register(name, F.arrow_udf(function, return_type))
    for name, (body, parameters) in SQL_FUNCTIONS.items():
        signature = ", ".join(map(" ".join, parameters.items()))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURN {body}"
        )


def _register_pixelize(spark: SparkSession) -> None:
    """Register ``ST_Pixelize`` as both a table function and a scalar function.

    Spark lets them share a name only if the table function is registered first.
    """
    pixelize_udf = F.arrow_udf(pixelize, f"array<{PIXEL}>")
    spark.udf.register("_ST_Pixels", pixelize_udf)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION
            ST_Pixelize(shape {_SHAPE}, width int, height int, extent {_SHAPE})
            RETURNS TABLE(pixel {PIXEL})
            RETURN SELECT * FROM explode(_ST_Pixels(shape, width, height, extent))""")
    spark.udf.register("ST_Pixelize", pixelize_udf)


def _sql_function(body: str, **parameters: str) -> SqlFunction:
    return SqlFunction(body, parameters)


def _geometry_constructor(
    kind: int, bounds: list[str], coords: list[tuple], *param_names: str
) -> SqlFunction:
    bbox = ", ".join(f"'{name}', {value}" for name, value in zip(BOUNDS, bounds))
    vertices = ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in coords)
    body = f"""IF({" + ".join(param_names)} IS NULL, CAST(NULL AS {_SHAPE}), named_struct(
        'kind', {kind}Y,
        'bbox', named_struct({bbox}),
        'coords', array(array(array({vertices})))))"""
    return SqlFunction(body, dict.fromkeys(param_names, "double"))


def _rectangle_constructor() -> SqlFunction:
    bounds = ["least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"]
    return _geometry_constructor(
        POLYGON, bounds, geometry.bbox_ring(*bounds), "x1", "y1", "x2", "y2"
    )


def _bbox_fast_path_sql(bbox_sql: str, exact_udf: str, *extra_args: str) -> str:
    """Return SQL that falls back to an Arrow UDF when the bounding box result is null.

    The UDF receives null geometries for pairs that the boxes already resolve.
    """
    masked_args = (f"IF(({bbox_sql}) IS NULL, {shape}, NULL)" for shape in "ab")
    return (
        f"coalesce({bbox_sql}, {exact_udf}({', '.join([*masked_args, *extra_args])}))"
    )


def _predicate_function(name: str) -> SqlFunction:
    relations = ", ".join(
        f"'{relation}'" for relation in predicates.get_predicate_relations(name)
    )
    bbox_filters = {
        "contains": boxes.covers("a", "b"),
        "within": boxes.covers("b", "a"),
    }
    body = f"{bbox_filters.get(name, boxes.intersects_sql())} AND ST_Relation(a, b) IN ({relations})"
    return _sql_function(body, a=_SHAPE, b=_SHAPE)


def _within_distance() -> SqlFunction:
    dwithin_sql = _bbox_fast_path_sql(
        f"{boxes.DISTANCE} <= reach", "_ST_ExactDWithin", "reach"
    )
    return _sql_function(
        f"{boxes.intersects_sql(reach='reach')} AND {dwithin_sql}",
        a=_SHAPE,
        b=_SHAPE,
        reach="double",
    )


def _add_band() -> SqlFunction:
    grid_fields = ("width", "height", *raster.TILE_WINDOW)
    grids_match = " AND ".join(f"raster.{name} = source.{name}" for name in grid_fields)
    other_fields = ", ".join(
        f"'{name}', raster.{name}" for name in raster.RASTER.names if name != "bands"
    )
    bands = "array_append(raster.bands, element_at(source.bands, band_no))"
    body = f"""CASE WHEN {grids_match} THEN named_struct({other_fields}, 'bands', {bands})
                    WHEN NOT ({grids_match}) THEN raise_error('{raster.SIZE_MISMATCH_MESSAGE}') END"""
    return _sql_function(body, raster=_RASTER, source=_RASTER, band_no="int")


def _point_pixel() -> SqlFunction:
    """Build ``ST_PointPixel``, which returns a point's pixel, or null if it is outside the extent.

    It uses floating-point arithmetic and runs entirely in the JVM.
    """
    canvas = Canvas(*(f"extent.bbox.{bound}" for bound in BOUNDS), "width", "height")
    corner = "shape.bbox.xmin", "shape.bbox.ymin"
    px, py = canvas.pixel(*corner)
    pixel = f"named_struct('px', {px}, 'py', {py}, 'width', width, 'height', height)"
    body = f"IF(shape.kind = {POINT} AND {canvas.shows(*corner)}, {pixel}, NULL)"
    return _sql_function(body, shape=_SHAPE, width="int", height="int", extent=_SHAPE)


def _tile() -> SqlFunction:
    """Build ``ST_Tile``, which locates a pixel in a grid of equal-sized tiles.

    The result holds ``tile_x``, ``tile_y`` and the tile-relative ``pixel``.
    """
    width = "int(pixel.width DIV across)"
    height = "int(pixel.height DIV down)"
    tile_pixel = f"""named_struct(
        'px', pixel.px % {width}, 'py', pixel.py % {height},
        'width', {width}, 'height', {height})"""
    is_divisible = (
        "least(across, down) > 0 AND pixel.width % across + pixel.height % down = 0"
    )
    body = f"""CASE WHEN {is_divisible} THEN named_struct(
            'tile_x', int(pixel.px DIV {width}),
            'tile_y', int(pixel.py DIV {height}),
            'pixel', {tile_pixel})
        WHEN NOT ({is_divisible}) THEN raise_error('the map does not divide into that many tiles') END"""
    return _sql_function(body, pixel=PIXEL, across="int", down="int")


def _colorize() -> SqlFunction:
    """Build ``ST_Colorize``, a ramp from black at zero weight to the named colour at the maximum."""
    color_entries = ", ".join(
        f"'{name}', array{rgb}" for name, rgb in NAMED_COLORS.items()
    )
    base_rgb = f"coalesce(map({color_entries})[lower(color)], raise_error('unknown colour: ' || color))"
    intensity = "floor(255 * weight / max_weight)"
    channels = (
        f"'{CHANNELS[k]}', int({base_rgb}[{k}] * {intensity} DIV 255)" for k in range(3)
    )
    body = f"named_struct({', '.join(channels)}, 'alpha', 255)"
    return _sql_function(body, weight="double", max_weight="double", color="string")


def _render_group_png(pixels: pa.Array, colors: pa.Array) -> bytes:
    """Render a PNG from one row per pixel, which limits the group size to the image size.

    A pixel with a null colour is not drawn but still sets the dimensions, even of a blank image.
    If a pixel has several colours, the greatest is used, matching ``max(color)``.
    """
    px, py, *sizes = pixels.flatten()
    width, height = (pc.max(size).as_py() for size in sizes)
    if width is None:
        return None
    if width * height > MAX_TILE_PIXELS:
        raise ValueError(
            f"an image of {width} x {height} pixels is too large; group by ST_Tile"
        )
    pixel_table = pa.table([px, py, *colors.flatten()], ["px", "py", *CHANNELS])
    px, py, *channels = map(np.array, pixel_table.drop_null().columns)
    image = np.zeros((height, width), np.uint32)
    np.maximum.at(
        image, (py, px), np.column_stack(channels).astype(np.uint8).view(">u4")[:, 0]
    )
    return encode_png(
        image.astype(">u4").view(np.uint8).reshape(height, width, len(CHANNELS))
    )


ARROW_FUNCTIONS = {
    "ST_GeomFromWKB": (geometry.decode_wkb, geometry.GEOMETRY),
    "ST_BoxOfWKB": (geometry.measure_wkb, geometry.BOX),
    "ST_AsBinary": (geometry.encode_wkb, BinaryType()),
    "ST_Area": (measures.measure_areas, DoubleType()),
    "ST_CentroidXY": (measures.find_centroids, geometry.POSITION),
    "_ST_ExactRelation": (predicates.relate_rows, StringType()),
    "_ST_ExactDistance": (predicates.measure_rows, DoubleType()),
    "_ST_ExactDWithin": (predicates.rows_within, BooleanType()),
    "RS_FromGeoTiff": (decode_whole, raster.RASTER),
    "RS_HeaderFromGeoTiff": (decode_header, raster.RASTER),
    "ST_Render": (_render_group_png, BinaryType()),
}

SQL_FUNCTIONS = {
    "ST_Point": _geometry_constructor(
        POINT, ["x", "y", "x", "y"], [("x", "y")], "x", "y"
    ),
    "ST_PolygonFromEnvelope": _rectangle_constructor(),
    "ST_Relation": _sql_function(
        _bbox_fast_path_sql(boxes.RELATION, "_ST_ExactRelation"), a=_SHAPE, b=_SHAPE
    ),
    "ST_Distance": _sql_function(
        _bbox_fast_path_sql(boxes.DISTANCE, "_ST_ExactDistance"), a=_SHAPE, b=_SHAPE
    ),
    "ST_DWithin": _within_distance(),
    **{
        f"ST_{name.title()}": _predicate_function(name)
        for name in predicates.PREDICATES
    },
    "ST_Centroid": _sql_function(
        "ST_Point(ST_CentroidXY(a).x, ST_CentroidXY(a).y)", a=_SHAPE
    ),
    "ST_AsText": _sql_function(geometry.WKT_SQL, shape=_SHAPE),
    "RS_Metadata": _sql_function(raster.METADATA_SQL, raster=_RASTER),
    "RS_GeoReference": _sql_function(raster.GEOREFERENCE_SQL, raster=_RASTER),
    "RS_NumBands": _sql_function("array_size(raster.bands)", raster=_RASTER),
    "RS_AddBand": _add_band(),
    "ST_PointPixel": _point_pixel(),
    "ST_Tile": _tile(),
    "ST_Colorize": _colorize(),
    "ST_EncodeImage": _sql_function(BASE64_SQL, image="binary"),
}
