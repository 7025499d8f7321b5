"""Conversion between degrees (EPSG:4326, longitude first) and Web Mercator (EPSG:3857)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quadrille.functions.crs import DEGREES, WEB_MERCATOR, with_srid
from quadrille.functions.expressions import ColumnOrName, as_column
from quadrille.functions.geometry import make_geometry, box, from_wkb, position

EARTH_RADIUS = 6378137.0
MAX_LONGITUDE, MAX_LATITUDE = 180, 85


def mercator_x(lon: ColumnOrName) -> Column:
    """Convert longitude to Web Mercator x, in metres east of Greenwich."""
    return F.radians(lon) * EARTH_RADIUS


def mercator_y(lat: ColumnOrName) -> Column:
    """Convert latitude to Web Mercator y, in metres north of the equator."""
    return isometric_latitude(lat) * EARTH_RADIUS


def isometric_latitude(lat: ColumnOrName) -> Column:
    """Return the Mercator y coordinate on a unit sphere."""
    return F.ln(F.tan(F.radians(lat) / 2 + math.pi / 4))


def longitude(x: ColumnOrName) -> Column:
    """Convert Web Mercator x to longitude; the inverse of :func:`mercator_x`."""
    return F.degrees(as_column(x) / EARTH_RADIUS)


def latitude(y: ColumnOrName) -> Column:
    """Convert Web Mercator y to latitude; the inverse of :func:`mercator_y`."""
    return F.degrees(F.atan(F.exp(as_column(y) / EARTH_RADIUS)) * 2 - math.pi / 2)


def is_projectable(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return whether the coordinates are within the Web Mercator bounds."""
    return (F.abs(lon) <= MAX_LONGITUDE) & (F.abs(lat) <= MAX_LATITUDE)


def to_mercator(geometry: ColumnOrName) -> Column:
    """Project a geometry to Web Mercator, returning null if any vertex is out of range."""
    geometry = as_column(geometry)
    bbox = geometry["bbox"]

    def project_path(path: Column) -> Column:
        return F.transform(path, lambda v: position(mercator_x(v.x), mercator_y(v.y)))

    coords = F.transform(
        geometry["coords"], lambda part: F.transform(part, project_path)
    )
    projected_bbox = box(
        mercator_x(bbox.xmin),
        mercator_y(bbox.ymin),
        mercator_x(bbox.xmax),
        mercator_y(bbox.ymax),
    )
    in_range = is_projectable(bbox.xmin, bbox.ymin) & is_projectable(
        bbox.xmax, bbox.ymax
    )
    projected = make_geometry(geometry["kind"], projected_bbox, coords)
    return F.when(in_range, projected).when(bbox.isNull(), geometry)


def reproject(layer: DataFrame, source_srid: int, target_srid: int) -> DataFrame:
    """Reproject a layer or point table from ``source_srid`` to ``target_srid``.

    A layer whose known SRID differs from ``source_srid`` is rejected to prevent double
    projection. The result is tagged with ``target_srid``; out-of-range geometries become null.
    """
    layer = with_srid(layer, source_srid)
    if source_srid == target_srid:
        return layer
    if (source_srid, target_srid) != (DEGREES, WEB_MERCATOR):
        raise ValueError(
            f"there is no projection from EPSG:{source_srid} to EPSG:{target_srid}"
        )
    if "geometry" not in layer.columns:
        in_range = is_projectable("x", "y")
        projected = {
            "x": F.when(in_range, mercator_x("x")),
            "y": F.when(in_range, mercator_y("y")),
        }
        return with_srid(layer.withColumns(projected), target_srid)
    if layer.schema["geometry"].dataType == BinaryType():
        layer = layer.withColumn("geometry", from_wkb("geometry"))
    return with_srid(layer.withColumn("geometry", to_mercator("geometry")), target_srid)
