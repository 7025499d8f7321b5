"""Mainland maps of the country-wide CSV files. Each job returns the pixels it renders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions import colors
from quadrille.functions.colors import BLACK, CHANNELS, WHITE
from quadrille.functions.pixels import Canvas
from quadrille.jobs.country_files import MAINLAND_EXTENT
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators import maps
from quadrille.operators.point_join import count_points
from quadrille.plans.stages import materialize
from quadrille.sources.images import render, save_image, save_tiles, to_base64
from quadrille.sql import register_functions

CANVAS = Canvas(*MAINLAND_EXTENT, width=1000, height=600)
BLUR_RADIUS = 2
TILES_PER_SIDE = 4
SQL_MAP_PIXELS = 256

_TILE_WIDTH = CANVAS.width // TILES_PER_SIDE
_TILE_HEIGHT = CANVAS.height // TILES_PER_SIDE
_TILE_INDEX_EXPRS = [
    f"int(px DIV {_TILE_WIDTH}) AS tile_x",
    f"int(py DIV {_TILE_HEIGHT}) AS tile_y",
]
_WINDOW_SQL = f"ST_PolygonFromEnvelope{tuple(MAINLAND_EXTENT)}"

_POINT_VIEWS = {
    "density_points": f"""
        SELECT ST_Point(x, y) AS shape
        FROM density_input
        WHERE x > {MAINLAND_EXTENT.xmin} AND x < {MAINLAND_EXTENT.xmax}
          AND y > {MAINLAND_EXTENT.ymin} AND y < {MAINLAND_EXTENT.ymax}""",
    "density_pixels": f"""
        SELECT ST_PointPixel(shape, {SQL_MAP_PIXELS}, {SQL_MAP_PIXELS}, {_WINDOW_SQL}) AS pixel, shape
        FROM density_points""",
}
_PIXEL_WEIGHTS_SQL = (
    "SELECT pixel, count(*) AS weight FROM density_pixels GROUP BY pixel"
)
_IMAGE_VIEWS = {
    "density_colors": """
        SELECT *, ST_Colorize(weight, max_weight, 'red') AS color
        FROM (SELECT *, (SELECT max(weight) FROM density_weights) AS max_weight
              FROM density_weights)""",
    "density_image": f"""
        SELECT ST_Render(pixel, color) AS png
        FROM (SELECT pixel, color FROM density_colors
              UNION ALL
              SELECT struct(0 px, 0 py, {SQL_MAP_PIXELS} width, {SQL_MAP_PIXELS} height), NULL)""",
    "density_image_text": "SELECT ST_EncodeImage(png) AS png_base64 FROM density_image",
}


def scatter_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render the polygon outlines and save the map as a PNG."""
    polygons = Inputs.of(spark, source).polygons().select("geometry")
    magenta = colors.color_ramp(F.lit(255), WHITE, "green", inverted=True)
    pixels = maps.paint(maps.outline_pixels(polygons, CANVAS).distinct(), magenta)
    return _save_map(materialize(pixels), output, "scatter.png")


def heat_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render a blurred heat map of rectangle density and save it as a PNG."""
    return _save_map(_build_rectangle_heatmap(spark, source), output, "heat.png")


def tiled_heat_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save the heat map as a 4x4 grid of PNG tiles, blurring before tiling to avoid seams."""
    pixels = _build_rectangle_heatmap(spark, source)
    save_tiles(_render_tiles(pixels), output_path(spark, output, "heat_tiles"))
    local_coord_exprs = (
        f"px % {_TILE_WIDTH} AS local_x",
        f"py % {_TILE_HEIGHT} AS local_y",
    )
    return pixels.selectExpr(
        *_TILE_INDEX_EXPRS, *local_coord_exprs, "weight", *CHANNELS
    )


def outlined_choropleth(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render and save a choropleth of point counts, with every polygon outlined."""
    inputs = Inputs.of(spark, source)
    polygons = materialize(inputs.polygons())
    counts = materialize(
        count_points(inputs.points(), polygons).toDF("line_id", "weight")
    )
    intensity = colors.intensity("weight", counts.agg(F.max("weight")).scalar())
    fills = maps.choropleth(polygons.join(counts, "line_id"), CANVAS)
    outlines = maps.outline_pixels(polygons.select("geometry"), CANVAS).distinct()
    composite = maps.overlay(
        maps.paint(fills, colors.color_ramp(intensity, WHITE, "red", inverted=True)),
        maps.paint(outlines.withColumn("outline", F.lit(True)), colors.color(*BLACK)),
    )
    return _save_map(
        materialize(composite.fillna({"outline": False})), output, "choropleth.png"
    )


def sql_density_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render point density using a chain of SQL views, and save the map as a PNG.

    These temp views remain registered: ``density_points``, ``density_pixels``, ``density_weights``,
    ``density_colors``, ``density_image`` and ``density_image_text`` (the Base64-encoded image).
    """
    register_functions(spark)
    Inputs.of(spark, source).points().createOrReplaceTempView("density_input")
    _create_temp_views(spark, _POINT_VIEWS)
    materialize(spark.sql(_PIXEL_WEIGHTS_SQL)).createOrReplaceTempView(
        "density_weights"
    )
    _create_temp_views(spark, _IMAGE_VIEWS)
    save_image(spark.table("density_image"), output_path(spark, output, "density.png"))
    intensity = colors.intensity("weight", "max_weight").alias("intensity")
    return spark.table("density_colors").select(
        "pixel.px", "pixel.py", "weight", "max_weight", intensity, "color.*"
    )


def pixelize_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Rasterize points and polygon outlines and fills, returning a row per geometry and pixel."""
    inputs = Inputs.of(spark, source)
    polygons = inputs.polygons()
    marked_exprs = ("*", "true AS marked", "false AS filled")
    filled_exprs = ("*", "false marked", "true filled")
    polygon_pixels = (
        maps.outline_pixels(polygons, CANVAS)
        .selectExpr(*marked_exprs)
        .unionByName(maps.filled_pixels(polygons, CANVAS).selectExpr(*filled_exprs))
        .groupBy("line_id", "px", "py")
        .agg(F.max("marked").alias("marked"), F.max("filled").alias("filled"))
    )
    return polygon_pixels.union(
        maps.point_pixels(inputs.points(), CANVAS).selectExpr(*marked_exprs)
    )


def encode_map_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Render point density as a 4x4 grid of Base64-encoded PNG tiles for embedding."""
    weights = _compute_point_density(spark, source)
    red = colors.color_ramp(colors.intensity("weight", "max_weight"), BLACK, "red")
    totals = weights.groupBy(*map(F.expr, _TILE_INDEX_EXPRS)).agg(
        F.count("*").cast("int").alias("painted"), F.sum("weight").alias("point_count")
    )
    tiles = (
        _render_tiles(maps.paint(weights, red))
        .join(totals, ["tile_x", "tile_y"], "left")
        .fillna(0)
    )
    return tiles.select(*totals.columns, to_base64("png").alias("png_base64"))


def overlay_maps(spark: SparkSession, source: Source) -> DataFrame:
    """Alpha-blend point density (red) over rectangle coverage (blue), with channels in [0, 1]."""
    coverage = maps.box_coverage(Inputs.of(spark, source).rectangles(), CANVAS).drop(
        "weight"
    )
    background = maps.paint(coverage, colors.color(0.0, 0.0, 1.0, 0.5))
    opacity = F.col("weight") / F.col("max_weight")
    foreground = maps.paint(
        _compute_point_density(spark, source), colors.color(1.0, 0.0, 0.0, opacity)
    )
    return maps.overlay(background, foreground, opaque=1.0).select(
        "px", "py", *CHANNELS
    )


def _compute_point_density(spark: SparkSession, source: Source) -> DataFrame:
    pixels = maps.point_pixels(Inputs.of(spark, source).points(), CANVAS)
    return maps.with_max_weight(maps.count_per_pixel(pixels))


def _build_rectangle_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    counts = maps.box_coverage(Inputs.of(spark, source).rectangles(), CANVAS)
    weights = maps.with_max_weight(maps.blur(counts, CANVAS, BLUR_RADIUS))
    return maps.paint(weights, colors.heat("weight", "max_weight")).drop("max_weight")


def _render_tiles(pixels: DataFrame) -> DataFrame:
    return render(pixels, CANVAS.width, CANVAS.height, TILES_PER_SIDE, TILES_PER_SIDE)


def _save_map(pixels: DataFrame, output: str | None, filename: str) -> DataFrame:
    image = render(pixels, CANVAS.width, CANVAS.height)
    save_image(image, output_path(pixels.sparkSession, output, filename))
    return pixels


def _create_temp_views(spark: SparkSession, views: dict[str, str]) -> None:
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
