"""A layer's coordinate reference system (CRS), stored as an EPSG code in geometry column metadata.

Spark preserves column metadata through selects, filters, joins, views and Parquet files, so there
is no per-row overhead. Derived columns have an unknown CRS, and a union inherits the CRS of its
first input. Point tables store the code on the ``x`` column.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName, as_column, quoted

UNKNOWN, DEGREES, WEB_MERCATOR = 0, 4326, 3857
SRID_KEY = "srid"

# Patterns that identify WGS 84 and Web Mercator in .prj files across common WKT dialects.
_PRJ_PATTERNS = {
    DEGREES: r'(?is)^\s*GEO(GCS|GCRS|DCRS)\b(?=.*UNIT\s*\[\s*"degree)'
    r'(?=.*(DATUM|ENSEMBLE)\s*\[\s*"(D_)?(WGS|World.Geodetic.System).?(19)?84)',
    WEB_MERCATOR: r"(?is)^\s*PROJC(S|RS)\b.*((Web|Pseudo).Mercator|Mercator.Auxiliary.Sphere"
    r'|"EPSG"\s*,\s*"?3857\b)',
}


def srid_of(layer: DataFrame, column: str | None = None) -> int:
    """Return the EPSG code of a layer or point table, or UNKNOWN if it has none."""
    name = column or _get_spatial_column(layer)
    return (
        layer.schema[name].metadata.get(SRID_KEY, UNKNOWN)
        if name in layer.columns
        else UNKNOWN
    )


def with_srid(layer: DataFrame, srid: int, column: str | None = None) -> DataFrame:
    """Set the layer's SRID metadata. Raise ValueError if it conflicts with an existing SRID."""
    name = column or _get_spatial_column(layer)
    current_srid = srid_of(layer, name)
    if srid in (UNKNOWN, current_srid):
        return layer
    if current_srid != UNKNOWN:
        raise ValueError(f"the layer is in EPSG:{current_srid}, not in EPSG:{srid}")
    return layer.withColumn(
        name, F.col(quoted(name)).alias(name, metadata={SRID_KEY: srid})
    )


def require_same_crs(*layers: DataFrame) -> None:
    """Raise ValueError if the layers have conflicting SRIDs, ignoring unknown ones."""
    resolve_common_srid(set(map(srid_of, layers)))


def resolve_common_srid(srids: set[int]) -> int:
    """Return the single known SRID, or UNKNOWN if there is none. Raise ValueError on a conflict."""
    known_srids = sorted(srids - {UNKNOWN})
    if len(known_srids) > 1:
        crs_names = " and ".join(f"EPSG:{srid}" for srid in known_srids)
        raise ValueError(
            f"coordinates in {crs_names} do not go together; project one of them first"
        )
    return known_srids[0] if known_srids else UNKNOWN


def declared_srid(prj: ColumnOrName) -> Column:
    """Detect the SRID from a column of .prj text; UNKNOWN if null or unrecognized."""
    codes = (
        F.when(as_column(prj).rlike(pattern), srid)
        for srid, pattern in _PRJ_PATTERNS.items()
    )
    return F.coalesce(*codes, F.lit(UNKNOWN))


def parse_prj_srid(prj: str | None) -> int:
    """Detect the SRID from a single .prj string, using the rules of :func:`declared_srid`."""
    codes = (
        srid for srid, pattern in _PRJ_PATTERNS.items() if re.search(pattern, prj or "")
    )
    return next(codes, UNKNOWN)


def to_projjson(srid: int) -> dict | None:
    """Convert an SRID to GeoParquet PROJJSON. All but the two built-in CRSs get only an id."""
    if srid == UNKNOWN:
        return None
    return _PROJJSON_BY_SRID.get(srid, {}) | _epsg_identifier(srid)


def from_projjson(crs: dict | None) -> int:
    """Extract the SRID from PROJJSON, inverting :func:`to_projjson`. Also accepts OGC:CRS84."""
    crs_id = crs.get("id", {}) if isinstance(crs, dict) else {}
    if (crs_id.get("authority"), crs_id.get("code")) == ("OGC", "CRS84"):
        return DEGREES
    return int(crs_id["code"]) if crs_id.get("authority") == "EPSG" else UNKNOWN


def _get_spatial_column(layer: DataFrame) -> str:
    return "geometry" if "geometry" in layer.columns else "x"


def _epsg_identifier(code: int) -> dict:
    return {"id": {"authority": "EPSG", "code": code}}


def _axes(subtype: str, unit: str, *axes: tuple[str, str, str]) -> dict:
    axis_defs = [
        dict(zip(("name", "abbreviation", "direction"), axis), unit=unit)
        for axis in axes
    ]
    return {"subtype": subtype, "axis": axis_defs}


# The EPSG definitions of WGS 84 and of Web Mercator, as PROJJSON.
_WGS_84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": _axes(
        "ellipsoidal",
        "degree",
        ("Geodetic latitude", "Lat", "north"),
        ("Geodetic longitude", "Lon", "east"),
    ),
}
_PSEUDO_MERCATOR = {
    "type": "ProjectedCRS",
    "name": "WGS 84 / Pseudo-Mercator",
    "base_crs": _WGS_84 | _epsg_identifier(DEGREES),
    "conversion": {
        "name": "Popular Visualisation Pseudo-Mercator",
        "method": {"name": "Popular Visualisation Pseudo Mercator"}
        | _epsg_identifier(1024),
        "parameters": [
            {"name": name, "value": 0, "unit": unit} | _epsg_identifier(code)
            for name, unit, code in (
                ("Latitude of natural origin", "degree", 8801),
                ("Longitude of natural origin", "degree", 8802),
                ("False easting", "metre", 8806),
                ("False northing", "metre", 8807),
            )
        ],
    },
    "coordinate_system": _axes(
        "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
    ),
}
_PROJJSON_BY_SRID = {DEGREES: _WGS_84, WEB_MERCATOR: _PSEUDO_MERCATOR}
