"""Operations on DataFrames that store raster tiles in a ``raster`` column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions import projection
from quadrille.functions.crs import DEGREES, WEB_MERCATOR, with_srid
from quadrille.functions.geometry import box, polygon, position, bbox_ring
from quadrille.functions.raster import (
    TILE_WINDOW,
    add_band,
    grid_position,
    world_position,
)
from quadrille.operators.point_join import points_in_boxes, points_in_polygons
from quadrille.operators.spatial_join import relation_join
from quadrille.plans.stages import materialize

_HAS_KNOWN_SYSTEM = f"raster.srid IN ({DEGREES}, {WEB_MERCATOR})"
# Padding, in cells, so projection rounding errors do not exclude points on a tile's boundary.
_FOOTPRINT_MARGIN = 0.01


def bands(tiles: DataFrame) -> DataFrame:
    """Explode tiles to one row per band, with ``num_bands``, 1-based ``band_no`` and band fields.

    The ``raster`` column retains only the georeferencing and the tile window.
    """
    other_cols = [name for name in tiles.columns if name != "raster"]
    return (
        tiles.select(
            *other_cols,
            F.col("raster").dropFields("bands").alias("raster"),
            "raster.bands",
        )
        .selectExpr("*", "size(bands) AS num_bands")
        .selectExpr("* EXCEPT (bands)", "posexplode(bands) AS (_index, _band)")
        .selectExpr("* EXCEPT (_index, _band)", "_index + 1 AS band_no", "_band.*")
    )


def cell_rows(tiles: DataFrame) -> DataFrame:
    """Like :func:`bands`, but with one row of ``cells`` per output row, indexed by ``row_no``."""
    rows_sql = """transform(sequence(0, raster.tile_height - 1), k -> struct(
        raster.row_off + k AS row_no,
        slice(cells, k * raster.tile_width + 1, raster.tile_width) AS cells))"""
    return bands(tiles).selectExpr("* EXCEPT (cells)", f"inline({rows_sql})")


def band_statistics(tiles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, min, max and mean of non-null cells per ``group_cols`` and ``band_no``."""
    cells = bands(tiles).select(
        *group_cols, "band_no", F.explode("cells").alias("value")
    )
    return cells.groupBy(cells.columns[:-1]).agg(
        F.count("value").alias("cell_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def stack_band(
    tiles: DataFrame, source: DataFrame, join_key: str, band_no: int = 1
) -> DataFrame:
    """Append a band from the ``source`` raster with the same join key; the tiling must match.

    The result keeps the georeferencing of ``tiles``. Rasters with mismatched sizes are dropped.
    """
    tile_window = F.array(
        *(f"raster.{name}" for name in ("width", "height", *TILE_WINDOW))
    )
    single_band_raster = F.col("raster").withField(
        "bands", F.slice("raster.bands", band_no, 1)
    )
    source = source.select(
        join_key, tile_window.alias("_window"), single_band_raster.alias("_source")
    )
    joined_df = tiles.withColumn("_window", tile_window).join(
        source, [join_key, "_window"]
    )
    return joined_df.withColumn("raster", add_band("raster", "_source")).drop(
        "_window", "_source"
    )


def size_conflicts(tiles: DataFrame, source: DataFrame, join_key: str) -> DataFrame:
    """Return the join keys that :func:`stack_band` drops because the raster sizes differ."""

    def select_sizes(rasters: DataFrame, alias: str) -> DataFrame:
        origin_tiles = rasters.where("raster.col_off = 0 AND raster.row_off = 0")
        return origin_tiles.selectExpr(
            join_key, f"concat(raster.width, ' x ', raster.height) AS {alias}"
        )

    return (
        select_sizes(tiles, "size")
        .join(select_sizes(source, "source_size"), join_key)
        .where("size != source_size")
    )


def footprints(headers: DataFrame, srid: int) -> DataFrame:
    """Return a layer of footprints (outer-corner parallelograms) for rasters in ``srid``."""
    filtered_df = headers.where(F.col("raster.srid") == srid)
    raster = F.col("raster")
    corners = bbox_ring(F.lit(0), F.lit(0), raster.width, raster.height)
    ring = F.array([position(*world_position(raster, *corner)) for corner in corners])
    footprints_df = filtered_df.withColumns(
        {"srid": raster.srid, "geometry": polygon(F.array(ring))}
    )
    return with_srid(footprints_df.drop("raster"), srid)


def join_rasters(layer: DataFrame, headers: DataFrame) -> DataFrame:
    """Join a layer in degrees to the rasters whose footprints intersect its geometries.

    ``headers`` has one row per raster. Each raster is joined in its native CRS, either degrees or
    Web Mercator; rasters in any other CRS are dropped. ``is_covered`` is true if no part of the
    geometry is outside the footprint. Both inputs are scanned once per CRS.
    """
    joined_dfs = (
        relation_join(
            projection.reproject(layer, DEGREES, srid), footprints(headers, srid)
        )
        for srid in (DEGREES, WEB_MERCATOR)
    )
    is_covered_sql = "relation IN ('within', 'equals') AS is_covered"
    return reduce(DataFrame.union, joined_dfs).selectExpr(
        "* EXCEPT (relation)", is_covered_sql
    )


def sample_rasters_at_points(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Sample every raster in degrees or Web Mercator at points given in degrees.

    Returns one row per point, raster and band, with ``band_no``, ``col_no``, ``row_no`` and
    ``cell_value``.
    """
    tiles_with_bbox = materialize(
        tiles.where(_HAS_KNOWN_SYSTEM).withColumn("bbox", _footprint())
    )
    is_mercator = F.col("raster.srid") == WEB_MERCATOR
    x = F.when(is_mercator, projection.mercator_x("x")).otherwise(F.col("x"))
    y = F.when(is_mercator, projection.mercator_y("y")).otherwise(F.col("y"))
    column, row = grid_position("raster", x, y)
    value_sql = "raster.bands[band_no - 1].cells[_down * raster.tile_width + _across] AS cell_value"

    def extract_cell_values(candidates: DataFrame) -> DataFrame:
        return (
            candidates.withColumns({"col_no": F.floor(column), "row_no": F.floor(row)})
            .selectExpr(
                "*", "col_no - raster.col_off _across", "row_no - raster.row_off _down"
            )
            .where("_across >= 0 AND _across < raster.tile_width")
            .where("_down >= 0 AND _down < raster.tile_height")
            .selectExpr("*", "explode(sequence(1, size(raster.bands))) AS band_no")
            .selectExpr("* EXCEPT (raster, bbox, _across, _down)", value_sql)
            .withColumns(
                {name: F.col(name).cast("int") for name in ("col_no", "row_no")}
            )
        )

    return points_in_boxes(
        with_srid(points, DEGREES, "x"), tiles_with_bbox, then=extract_cell_values
    )


def cell_centres(tiles: DataFrame, band_no: int = 1) -> DataFrame:
    """Return the ``value`` and centre (``x``, ``y`` in degrees) of each non-null cell in a band."""
    cells = (
        bands(tiles.where(_HAS_KNOWN_SYSTEM).select("raster"))
        .where(F.col("band_no") == band_no)
        .select("raster", F.posexplode("cells").alias("offset", "value"))
        .where("value IS NOT NULL")
    )
    column = F.expr("raster.col_off + offset % raster.tile_width + 0.5D")
    row = F.expr("raster.row_off + offset DIV raster.tile_width + 0.5D")
    x, y = _to_lon_lat(*world_position("raster", column, row))
    return with_srid(cells.select(x.alias("x"), y.alias("y"), "value"), DEGREES)


def zonal_statistics(
    polygons: DataFrame, tiles: DataFrame, band_no: int = 1
) -> DataFrame:
    """Aggregate the cells whose centres are inside each polygon or on its boundary.

    Polygons must be in degrees and are grouped by their non-geometry columns. Polygons with no
    matching cells are omitted.
    """
    group_cols = [name for name in polygons.columns if name != "geometry"]
    return (
        points_in_polygons(cell_centres(tiles, band_no), polygons)
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("cell_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def _to_lon_lat(x: Column, y: Column) -> tuple[Column, Column]:
    is_mercator = F.col("raster.srid") == WEB_MERCATOR
    lon = projection.longitude(x)
    lat = projection.latitude(y)
    return F.when(is_mercator, lon).otherwise(x), F.when(is_mercator, lat).otherwise(y)


def _footprint() -> Column:
    """Return a tile's bounding box in degrees."""
    tile = F.col("raster")
    half_width = tile.tile_width / 2
    half_height = tile.tile_height / 2
    x, y = world_position(tile, tile.col_off + half_width, tile.row_off + half_height)
    half_width = half_width + _FOOTPRINT_MARGIN
    half_height = half_height + _FOOTPRINT_MARGIN
    dx = F.abs(tile.scale_x) * half_width + F.abs(tile.skew_x) * half_height
    dy = F.abs(tile.skew_y) * half_width + F.abs(tile.scale_y) * half_height
    bounds = box(*_to_lon_lat(x - dx, y - dy), *_to_lon_lat(x + dx, y + dy))
    return F.when(F.abs(x + y) + dx + dy < float("inf"), bounds)
