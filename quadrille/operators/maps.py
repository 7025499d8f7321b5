"""Aggregates layers into pixel tables, which have ``px``, ``py`` and usually a ``weight``.

Geometries are reduced to pixels or pixel ranges before any shuffle, so shuffle size is bounded
by the size of the map rather than by the size of the layer.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.colors import CHANNELS
from quadrille.functions.pixels import Canvas
from quadrille.functions.projection import isometric_latitude
from quadrille.operators.filters import drop_empty_shapes
from quadrille.plans.stages import materialize

PIXEL_COLUMNS = ["px", "py"]
WEB_TILE_PIXELS = 256


def point_pixels(points: DataFrame, canvas: Canvas) -> DataFrame:
    """Replace ``x`` and ``y`` with pixel coordinates, dropping points outside the canvas."""
    px, py = canvas.pixel("x", "y")
    visible_points = points.where(canvas.shows("x", "y"))
    return visible_points.selectExpr("* EXCEPT (x, y)", f"{px} AS px", f"{py} AS py")


def outline_pixels(layer: DataFrame, canvas: Canvas) -> DataFrame:
    """Rasterize points, lines and rings, returning one row per input row and pixel touched."""
    pixel_indices = layer.selectExpr(
        "* EXCEPT (geometry)", f"explode({canvas.outline('geometry')}) _n"
    )
    px = f"int(_n % {canvas.width}) AS px"
    py = f"int(_n DIV {canvas.width}) AS py"
    return pixel_indices.selectExpr("* EXCEPT (_n)", px, py)


def filled_pixels(polygons: DataFrame, canvas: Canvas) -> DataFrame:
    """Return one row per polygon and pixel whose centre is inside it or on its boundary."""
    runs = polygons.selectExpr(
        "* EXCEPT (geometry)", f"inline({canvas.fill('geometry')})"
    )
    px_sql = "explode(sequence(first_px, last_px)) AS px"
    return runs.selectExpr("* EXCEPT (py, first_px, last_px)", px_sql, "py")


def count_per_pixel(pixels: DataFrame) -> DataFrame:
    """Return the row count per pixel as ``weight``."""
    return pixels.groupBy(PIXEL_COLUMNS).agg(F.count("*").alias("weight"))


def choropleth(polygons: DataFrame, canvas: Canvas) -> DataFrame:
    """Return the maximum ``weight`` of the polygons covering each pixel's centre."""
    pixels = filled_pixels(polygons.select("geometry", "weight"), canvas)
    return pixels.groupBy(PIXEL_COLUMNS).agg(F.max("weight").alias("weight"))


def box_coverage(layer: DataFrame, canvas: Canvas) -> DataFrame:
    """Return the number of bounding boxes overlapping each pixel as ``weight``.

    Uses a 2D difference array: each box emits +1 or -1 at its four corners, and running sums
    along both axes recover the counts. The cost of a box is therefore independent of its size.
    """
    bounds = [f"geometry.bbox.{bound}" for bound in ("xmin", "ymin", "xmax", "ymax")]
    (u0, v0), (u1, v1) = canvas.pixel(*bounds[:2]), canvas.pixel(*bounds[2:])
    deltas = (
        drop_empty_shapes(layer)
        .where(canvas.meets(*bounds))
        .selectExpr(
            f"{u0} AS left", f"{v1} AS top", f"{u1} + 1 AS right", f"{v0} + 1 AS bottom"
        )
        .selectExpr(
            """stack(4, left, top, 1, right, top, -1, left, bottom, -1, right, bottom, 1)
               AS (px, py, weight)"""
        )
        .groupBy(PIXEL_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )
    return _running_sum(
        _running_sum(deltas, along="py", within="px"), along="px", within="py"
    )


def blur(weights: DataFrame, canvas: Canvas, radius: int) -> DataFrame:
    """Blur ``weight`` with a separable kernel extending ``radius`` pixels in each direction.

    The binomial kernel (e.g. 1 4 6 4 1) approximates a Gaussian and keeps sums exact.
    """
    kernel_sql = ", ".join(
        f"struct({k - radius} AS shift, {math.comb(2 * radius, k)}L AS share)"
        for k in range(2 * radius + 1)
    )
    num_partitions = weights.sparkSession.sparkContext.defaultParallelism
    for axis, partition_col, size in (
        ("px", "py", canvas.width),
        ("py", "px", canvas.height),
    ):
        weights = (
            weights.repartition(num_partitions, partition_col)
            .selectExpr("*", f"inline(array({kernel_sql}))")
            .withColumn(axis, F.expr(f"{axis} + shift"))
            .where(f"{axis} >= 0 AND {axis} < {size}")
            .groupBy(PIXEL_COLUMNS)
            .agg(F.expr("sum(weight * share) AS weight"))
        )
    return weights


def with_max_weight(weights: DataFrame) -> DataFrame:
    """Add the global ``max_weight``, materializing the input to avoid recomputing it."""
    weights = materialize(weights)
    return weights.withColumn("max_weight", weights.agg(F.max("weight")).scalar())


def paint(pixels: DataFrame, color: Column) -> DataFrame:
    """Add the four channels of a colour as columns."""
    return pixels.withColumn("_color", color).select(*pixels.columns, "_color.*")


def overlay(
    background: DataFrame, foreground: DataFrame, opaque: float = 255
) -> DataFrame:
    """Composite two coloured pixel tables using the Porter-Duff source-over operator.

    ``opaque`` is the channel value for full opacity. Channels are rounded if it is an integer.
    Other columns from both inputs are preserved, and are null where that input has no pixel.
    """
    background, foreground = (
        df.withColumnsRenamed({name: f"{prefix}_{name}" for name in CHANNELS})
        for df, prefix in ((background, "_back"), (foreground, "_front"))
    )
    bg, fg = (
        {name: F.coalesce(f"{prefix}_{name}", F.lit(0)) for name in CHANNELS}
        for prefix in ("_back", "_front")
    )
    bg_weight = bg["alpha"] * (1 - fg["alpha"] / opaque)
    alpha = fg["alpha"] + bg_weight
    blended = {
        name: F.try_divide(fg[name] * fg["alpha"] + bg[name] * bg_weight, alpha)
        for name in CHANNELS[:3]
    }
    blended = {name: F.coalesce(value, F.lit(0)) for name, value in blended.items()} | {
        "alpha": alpha
    }
    if isinstance(opaque, int):
        blended = {name: F.rint(value).cast("int") for name, value in blended.items()}
    temp_cols = [
        f"{prefix}_{name}" for prefix in ("_back", "_front") for name in CHANNELS
    ]
    return (
        background.join(foreground, PIXEL_COLUMNS, "full")
        .withColumns(blended)
        .drop(*temp_cols)
    )


def web_pyramid(points: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Compute web map tile pixel weights per zoom level from ``x`` and ``y`` in degrees.

    Points are scanned only for ``max_zoom``; lower zoom levels are rolled up from its pixels.
    """
    map_size = WEB_TILE_PIXELS << max_zoom
    column = F.least(F.lit(map_size - 1), F.floor((F.col("x") + 180) / 360 * map_size))
    row = F.floor((1 - isometric_latitude("y") / math.pi) / 2 * map_size)
    weights = materialize(
        points.groupBy(column.alias("column"), row.alias("row"))
        .count()
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *(
                F.expr(f"{axis} >> ({max_zoom} - zoom) AS {axis}")
                for axis in ("column", "row")
            ),
        )
        .agg(F.sum("count").alias("weight"))
    )
    max_weights = weights.groupBy("zoom").agg(F.max("weight").alias("max_weight"))
    return weights.join(F.broadcast(max_weights), "zoom").selectExpr(
        "zoom",
        f"int(column DIV {WEB_TILE_PIXELS}) AS tile_x",
        f"int(row DIV {WEB_TILE_PIXELS}) AS tile_y",
        f"int(column % {WEB_TILE_PIXELS}) AS px",
        f"int(row % {WEB_TILE_PIXELS}) AS py",
        "weight",
        "max_weight",
    )


def _running_sum(deltas: DataFrame, along: str, within: str) -> DataFrame:
    """Accumulate ``weight`` deltas along one axis, returning each pixel with a non-zero total."""
    window = Window.partitionBy(within).orderBy(along)
    runs = deltas.select(
        *PIXEL_COLUMNS,
        F.sum("weight").over(window).alias("weight"),
        F.lead(along).over(window).alias("stop"),
    )
    explode_sql = f"explode(sequence({along}, stop - 1)) AS {along}"
    return (
        runs.where("weight != 0")
        .selectExpr(within, explode_sql, "weight")
        .select(*PIXEL_COLUMNS, "weight")
    )
